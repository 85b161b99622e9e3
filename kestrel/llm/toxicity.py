"""Toxic text by non-negative positive-unlabelled learning.

Only toxic documents are trusted labels; all other text counts as unlabelled, for it may
hold toxic documents that nobody marked.  A linear model over five-letter sequences is
trained on the class-prior-corrected risk: the positives' part is taken out of the
unlabelled loss, and when that estimate falls below zero the step goes back up, which keeps
the model from learning the positives by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import LOWER, sorted_distinct, text_chunks, window_hashes
from kestrel.llm.language_id import held_out

SLOTS = 1 << 20  # hashed letter sequences
SEQUENCE = 5
POSITIVE_ROWS, UNLABELLED_ROWS = 2_000, 6_000  # training texts at most, taken by a hash of the id
LEAST_SCORE = 0.3
ROUNDS, RATE, BATCH = 20, 0.3, 200
LEAST_EXCESS = 3.0  # standard deviations by which a sequence must be commoner in toxic texts
LEAST_PURITY = 0.6  # estimated toxic share among the texts with a sequence

# bytes of letters (A-Z in lower case, and all of other scripts); the rest counts as a gap
_LETTER = LOWER.astype(np.uint64)
_LETTER[[b for b in range(128) if not 97 <= LOWER[b] <= 122]] = 32
_CODES = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)[_LETTER.astype(np.int64)]


def sequence_slots(text: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the distinct slots of its byte sequences; a gap stands before and
    after it."""
    gap = np.full(1, _CODES[32])
    codes = _CODES[text]
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        runs = window_hashes(np.concatenate([gap, codes[lo:hi], gap]), SEQUENCE)
        yield sorted_distinct((runs >> np.uint64(44)).astype(np.int32))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per slot
    offset: float

    def score(self, slots: np.ndarray) -> float:
        """Between 0 and 1; higher is likelier toxic."""
        return float(_sigmoid(self.weights[slots].sum(dtype=np.float64) + self.offset))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Minimise prior * R(positive as toxic) + max(0, R(unlabelled as clean) - prior *
    R(positive as clean)) for the sigmoid loss R, in mini-batches with a step size per
    weight.  ``prior`` is the share of toxic documents in all text.  Only sequences that
    are clearly commoner in toxic texts, and found in few others, get a weight."""
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(SLOTS, np.float32), -4.0)
    often_p = np.bincount(np.concatenate(positive), minlength=SLOTS) / len(positive)
    often_u = np.bincount(np.concatenate(unlabelled), minlength=SLOTS) / len(unlabelled)
    excess = (often_p - often_u) / np.sqrt((often_u + 1 / len(unlabelled)) / len(positive))
    used = np.flatnonzero((excess > LEAST_EXCESS) & (often_p * len(positive) > 2.5)
                          & (prior * often_p >= LEAST_PURITY * often_u))
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    positive, unlabelled = ([p[p >= 0] for p in (place[x] for x in texts)] for texts in (positive, unlabelled))

    random = np.random.default_rng(5)
    weights, energy = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-8)  # the last is the offset
    weights[-1] = np.log(prior / (1 - prior))
    for _ in range(ROUNDS):
        order = random.permutation(len(unlabelled))
        for at in range(0, len(order), BATCH):
            parts = [positive[i] for i in random.integers(0, len(positive), BATCH)]
            parts += [unlabelled[i] for i in order[at:at + BATCH]]
            known = np.arange(len(parts)) < BATCH
            owner, slots = np.repeat(np.arange(len(parts)), [len(x) for x in parts]), np.concatenate(parts)
            chance = _sigmoid(np.bincount(owner, weights[slots], len(parts)) + weights[-1])
            as_clean = chance[~known].mean() - prior * chance[known].mean()
            # gradient of the whole risk, or back up that of a negative estimate alone
            share = np.where(known, -2 * prior / BATCH, 1 / max(1, (~known).sum())) if as_clean >= 0 else \
                np.where(known, prior / BATCH, -1 / max(1, (~known).sum()))
            pull = share * chance * (1 - chance)
            step = np.append(np.bincount(slots, pull[owner], len(used)), pull.sum())
            energy += step ** 2
            weights -= RATE * step / np.sqrt(energy)
            np.maximum(weights[:-1], 0, out=weights[:-1])  # a telling sequence never speaks for a text
    spread = np.zeros(SLOTS, np.float32)
    spread[used] = weights[:-1]
    return ToxicityModel(spread, float(weights[-1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).  It
    learns from at most ``POSITIVE_ROWS`` toxic documents and ``UNLABELLED_ROWS`` of all
    documents; the prior is the toxic share of all labels.  A repeated doc_id counts once, with
    one of its texts."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where("toxic = 1").select("doc_id").distinct().orderBy(*by_hash).limit(POSITIVE_ROWS)
              .withColumn("toxic", F.lit(True))
              .union(documents.where("doc_id is not null").select("doc_id").distinct().orderBy(*by_hash)
                     .limit(UNLABELLED_ROWS).withColumn("toxic", F.lit(False))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text, offsets in text_chunks(batch):
                slots = [s.tobytes() for s in sequence_slots(text, offsets)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(slots, pa.binary())],
                                                 ["doc_id", "toxic", "slots"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a bounded sample
            .select("doc_id", "toxic", "text").mapInArrow(encode, "doc_id long, toxic boolean, slots binary")
            .groupBy("doc_id", "toxic").agg(F.min("slots").alias("slots")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.slots))
    texts = {kind: [np.frombuffer(r.slots, np.int32) for r in rows if r.toxic == kind] for kind in (True, False)}
    return train(texts[True], texts[False], min(max(prior, 0.001), 0.9))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``documents`` (doc_id, text; other
    columns are ignored); predicted is 1 from a score of ``LEAST_SCORE`` on.  Null and empty
    texts get the score of a text without telling words.  Whole texts are read."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text, offsets in text_chunks(batch):
                scores = np.array([model.score(s) for s in sequence_slots(text, offsets)], np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= LEAST_SCORE).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_toxicity(documents.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
