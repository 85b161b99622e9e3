"""Word and hash arithmetic over whole Arrow batches of text.

The operators that need more than Spark's string functions read documents as Arrow
batches.  These helpers cut a batch into slices of bounded size and compute word
positions and hashes for all texts of a slice at once, so that no Python code runs per
word.  A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20260504).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def text_chunks(batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about ``chunk_bytes`` of text each (a longer text is a
    slice of its own), as (slice, its UTF-8 bytes, byte offsets).  Null texts are empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield (batch.slice(at, end - at), data[offsets[at]:offsets[end]],
               offsets[at:end + 1] - offsets[at])
        at = end


def schema_with(table: DataFrame, added: str) -> StructType:
    """The schema of ``table`` with more fields, given in DDL."""
    return StructType(table.schema.fields + StructType.fromDDL(added).fields)


def word_spans(text: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and for each text the index of its first word
    (with the total at the end)."""
    if not len(text):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~SPACE[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(text))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        size = max(size, CHUNK_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 16 * CHUNK_BYTES:
            _powers[name] = table
    return table


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal spans wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[text] * _power_table("up", _BASE, len(text))[:len(text)],
              out=sums[1:])
    back = _power_table("down", pow(_BASE, -1, 1 << 64), len(text))
    return mix((sums[ends] - sums[starts]) * back[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive entries, in order."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
    return mix(total)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values if len(values) < 2 else values[np.append(True, values[1:] != values[:-1])]


def shingle_sets(text: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles, A-Z in
    lower case.  A text with fewer words gives one hash of all its words, a text without
    words an empty set."""
    text = LOWER[text]
    starts, ends, first = word_spans(text, offsets)
    words = span_hashes(text, starts, ends)
    runs = window_hashes(words, width)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if hi - lo >= width:
            yield sorted_distinct(runs[lo:hi - width + 1])
        elif hi > lo:
            yield window_hashes(words[lo:hi], hi - lo) + np.uint64(hi - lo)
        else:
            yield np.zeros(0, np.uint64)
