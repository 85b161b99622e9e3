"""Document quality: fixed rules on text statistics, then boosted trees learned from labels.

The statistics of every text are computed once and stored; the trees learn from those of
labelled documents and judge all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import SPACE, mix, span_hashes, text_chunks, window_hashes, word_spans
from kestrel.llm.boosted_trees import BoostedTrees, fit
from kestrel.session import work_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks")
SHAPE = ", ".join(f"{name} long" for name in COUNTS)
REPEAT_WIDTH = 8  # words in a repeated passage
LEAST_WORDS, MOST_REPEATED = 20, 30  # words, percent of words
TRAINING_ROWS = 20_000  # labelled documents that the trees learn from at most
LEAST_CHANCE = 0.4  # of good quality, to be kept

# features of the trees, and how each may move the result: more symbols, repeated lines and
# repeated passages never raise it
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "upper": 0,
            "digits": 0, "marks": 0}


def _table(letters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in letters]] = True
    return table


_SYMBOLS = _table("#*$%&|<>")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")
_MARKS = _table("!?.,;:-\"'()[]{}")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_statistics(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags, dtype=np.int64))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    n = len(offsets) - 1
    starts, ends, first = word_spans(text, offsets)
    words = np.diff(first)
    of_word = np.repeat(np.arange(n), words)

    # lines with a word; their hashes are salted by text, so that only lines of one text meet
    breaks = np.flatnonzero(text == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(text)]
    of_line = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.minimum(offsets[of_line + 1],
                           np.append(breaks, len(text))[np.searchsorted(breaks, line_starts)])
    spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, of_line = line_starts[spoken], line_ends[spoken], of_line[spoken]
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    keys = mix(span_hashes(text, line_starts, line_ends) ^ salt[of_line])
    lines = np.bincount(of_line, minlength=n)
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    dup_lines = np.bincount(of_line[again], minlength=n)

    runs = window_hashes(span_hashes(text, starts, ends), REPEAT_WIDTH)
    whole = of_word[:len(runs)] == of_word[REPEAT_WIDTH - 1:] if len(runs) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    at = at[_repeated(mix(runs[at] ^ salt[of_word[at]]))]
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[at] += 1
    cover[at + REPEAT_WIDTH] -= 1
    repeats = np.bincount(of_word[np.cumsum(cover[:-1]) > 0], minlength=n)

    return np.stack([words, per_text(~SPACE[text] & (text & 0xC0 != 0x80)), per_text(_SYMBOLS[text]), dup_lines,
                     repeats, lines, per_text(_UPPER[text]), per_text(_DIGITS[text]), per_text(_MARKS[text])], 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, text, offsets in text_chunks(batch):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, text_statistics(text, offsets).T)], ["doc_id", *COUNTS])


def features(counts: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, lines, upper, digits, marks = counts.T.astype(np.float64)
    letters = np.maximum(chars, 1)
    return np.stack([np.log1p(words), chars / np.maximum(words, 1), symbols / letters,
                     dup_lines / np.maximum(lines, 1), repeats / np.maximum(words, 1), upper / letters,
                     digits / letters, marks / letters], 1)


def learn_quality(statistics: DataFrame, labels: DataFrame) -> BoostedTrees | None:
    """Trees from the labelled documents (doc_id, quality 0 or 1), at most ``TRAINING_ROWS``
    of them, taken by a hash of the id.  A repeated doc_id counts once: with its lowest label and
    the statistics of one of its texts.  None if the labels do not hold both classes."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = (statistics.join(chosen, "doc_id").groupBy("doc_id", "quality")
            .agg(F.min(F.struct(*COUNTS)).alias("counts")).select("quality", "counts.*")
            .toPandas().sort_values(["quality", *COUNTS]))
    if rows["quality"].nunique() < 2:
        return None
    return fit(features(rows[list(COUNTS)].to_numpy()), rows["quality"].to_numpy(float), np.array([*FEATURES.values()]))


def judge_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, the counts, chance, base_failed, kept) for every row of ``documents``
    (doc_id, text; other columns are ignored).

    A document fails the base rules with fewer than 20 words, or with over 30% of its words
    in eight-word passages that it repeats; null, empty and blank texts fail.  The others
    are kept if the trees give good quality a chance of ``LEAST_CHANCE`` or more, or if
    there was nothing to learn from.  Repeated rows and null ids are judged like others."""
    path = work_path(spark, "quality")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(_measure, f"doc_id long, {SHAPE}").write.parquet(path))
    statistics = spark.read.parquet(path)
    trees = learn_quality(statistics, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], 1)
            chance = trees.probability(features(counts)) if trees else np.ones(len(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "chance"])

    failed = F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words")
    return (statistics.mapInArrow(judge, f"doc_id long, {SHAPE}, chance double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("chance") >= LEAST_CHANCE)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on the document table, learned from its labels."""
    judged = judge_quality(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "chance")
