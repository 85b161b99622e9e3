"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each shifted by its place, so that different sequences
are nearly at right angles.  The profile of a text is the sum over its sequences, the
prototype of a language the sum over its texts, and a text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import schema_with

UNKNOWN = "und"
DIMENSIONS = 1024
LETTERS = 64  # codes; 0 stands for everything between words
_SHIFTS = (2, 1, 0)

_letters = np.random.default_rng(88).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
_first, _second, _third = (np.roll(_letters, shift, axis=1) for shift in _SHIFTS)
_pairs = (_first[:, None] * _second[None]).reshape(-1, DIMENSIONS)


def _letter_codes() -> np.ndarray:
    """The code of each character of the Basic Multilingual Plane: a to z have their own,
    other letters share the rest; upper and lower case agree."""
    codes = np.zeros(0x10000, np.uint8)
    for point in range(0x10000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 7 % (LETTERS - 27)
    return codes


_CODES = _letter_codes()


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the three-letter sequences of a text, word edges included."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = _CODES[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]):  # rare letters of the other planes
        if chr(point).isalpha():
            codes[points == point] = 27 + int(point) * 7 % (LETTERS - 27)
    codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]  # one gap between words
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.sort((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys)))


def profile(sequences: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bundled vector of counted sequences."""
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(sequences), 2048):
        part = sequences[at:at + 2048]
        bound = _pairs[part // LETTERS] * _third[part % LETTERS]
        total += counts[at:at + 2048].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_prototypes(documents: DataFrame) -> dict[str, np.ndarray]:
    """The unit prototype of every language in ``documents`` (text, lang), from all rows in
    which neither is null.  Each task sums the sequence counts of its texts, every text
    weighted by its length; one vector per task and language leaves it."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sequences, counts = sequence_counts(text)
                if len(sequences):
                    total = sums.setdefault(lang, np.zeros(LETTERS ** 3))
                    total[sequences] += counts / counts.sum()
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32),
                 "value": profile(found, total[found]).astype(np.float64)})

    rows = (documents.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("values")).collect())
    vectors = {r.lang: np.array([v.value for v in r["values"]], np.float32) for r in sorted(rows)}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items()}


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` (with a ``text``) and, for each row, ``lang_pred`` and ``score``: the
    language of the nearest prototype and its cosine, not below 0.  A text that is null or
    has no letter, and every text where no language was learned, gets ``und`` and 0.
    Columns that already have these names are replaced."""
    documents = documents.drop("lang_pred", "score")
    names = [*prototypes, UNKNOWN]
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)])

    def score(text: str | None) -> tuple[str, float]:
        sequences, counts = sequence_counts(text or "")
        if not len(sequences) or len(names) == 1:
            return UNKNOWN, 0.0
        vector = profile(sequences, counts)
        cosines = matrix[:-1] @ vector / max(np.linalg.norm(vector), 1e-9)
        best = int(cosines.argmax())
        return names[best], float(min(max(cosines[best], 0.0), 1.0))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(predict, schema_with(documents, "lang_pred string, score double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fixed quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not
    held out."""
    documents = (spark.read.parquet(f"{data_dir}/documents.parquet")
                 .select("doc_id", "text", "lang", held_out().alias("held_out")))
    prototypes = learn_prototypes(documents.where("not held_out"))
    return (identify_languages(documents.select("doc_id", "held_out", "text"), prototypes)
            .select("doc_id", "held_out", "lang_pred", "score"))
