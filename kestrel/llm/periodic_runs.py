"""Periodic runs: stretches of words that repeat with a fixed period, as in looping text.

A run is a stretch of at least ``min_words`` words that holds its smallest period at least
``min_repeats`` times and can't be extended on either side.  If a run of length ``n`` has the
period ``q``, its first ``n - q`` words stand at its start and again ``q`` words later; the
words before these two copies differ, and so do the words after them.  Such a maximal pair,
whose distance is small against its length, is a run as it stands.  The pairs are read from
the tree of common prefixes of a text's sorted suffixes, from the longest prefixes to the
shortest: each node holds the occurrences of its prefix in text order, each with the class
of its left word, and where two nodes join, neighbouring occurrences of different classes
form the pairs.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrays import span_hashes, text_chunks, window_hashes, word_spans

MIN_WORDS = 24
MIN_REPEATS = 3
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _texts_with_repeats(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` words in a row occur twice (in rare cases also
    others, by equal marks).  ``first`` holds the index of each text's first word."""
    windows = window_hashes(words, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:len(windows)] == text[width - 1:]
    marks = np.sort((text[:len(windows)][inside].astype(np.uint64) << np.uint64(40))
                    | (windows[inside] >> np.uint64(24)))
    return np.unique(marks[1:][marks[1:] == marks[:-1]] >> np.uint64(40)).astype(np.int64)


def _sorted_suffixes(codes: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``codes`` in order, by doubling the sorted prefix, and for each
    position the group of suffixes that share its first ``near`` codes (a power of two)."""
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.full(size + 1, -1, np.int64)
    slots, keys, width = np.arange(size), codes[order], 1
    groups = None
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if width == near or (groups is None and not len(slots)):
            groups = rank.copy()
        if not len(slots):
            return order, groups
        at = order[slots]
        keys = rank[at] * (size + 1) + rank[at + width] + 1
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = at[by_key], keys[by_key]
        width *= 2


def _shared_lengths(codes: memoryview, positions: list[int], others: list[int], near: int) -> list[int]:
    """How many codes each position (ascending) shares with its neighbour in suffix order,
    known to be ``near`` or more.  The next position shares at most one code less."""
    lengths, shared, last = [], 0, 0
    for i, j in zip(positions, others, strict=True):
        shared = max(near, shared - i + last)
        while codes[i + shared] == codes[j + shared]:
            shared += 1
        lengths.append(shared)
        last = i
    return lengths


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """For each text its runs as (first word, words, period), by start, then period.
    ``words`` holds one number per word, ``first`` the index of each text's first word with
    the total at the end."""
    found: list[dict[tuple[int, int], int]] = [{} for _ in range(len(first) - 1)]
    shortest = -(-min_words * (min_repeats - 1) // min_repeats)  # words in the pair of a run
    if len(words) < min_words:
        return [[] for _ in found]
    texts = _texts_with_repeats(words, first, shortest)
    if not len(texts):
        return [[] for _ in found]
    sizes = np.diff(first)[texts]
    begins = np.append(0, np.cumsum(sizes))
    text = np.repeat(np.arange(len(texts)), sizes)
    taken = np.arange(begins[-1]) + (first[texts] - begins[:-1])[text]
    distinct, codes = np.unique(words[taken], return_inverse=True)
    codes = codes + text * len(distinct)  # texts share no code, so no prefix crosses their ends
    near = 1 << (shortest.bit_length() - 1)
    order, groups = _sorted_suffixes(codes, near)
    codes = memoryview(np.append(codes, -1))

    joined = np.flatnonzero(groups[order[1:]] == groups[order[:-1]]) + 1
    by_place = joined[np.argsort(order[joined])]
    shared = np.zeros(len(order), np.int64)
    shared[by_place] = _shared_lengths(codes, order[by_place].tolist(), order[by_place - 1].tolist(), near)

    def join(a: list[int], b: list[int], length: int) -> list[int]:
        """Occurrences of a common prefix of ``length`` words from two nodes, in text order."""
        if len(a) < len(b):
            a, b = b, a
        for x in b:
            at = bisect(a, x)
            for y in a[max(at - 1, 0):at + 1]:
                low, period = min(x, y), abs(x - y)
                whole = length + period
                if whole >= min_repeats * period and whole >= min_words and codes[x - 1] != codes[y - 1]:
                    place = text[low]
                    runs, key = found[texts[place]], (int(low - begins[place]), whole)
                    # a multiple of the period can give the same stretch
                    runs[key] = min(period, runs.get(key, period))
        if len(b) < 32:
            for x in b:
                insort(a, x)
        else:
            a += b
            a.sort()
        return a

    slots = np.union1d(joined, joined - 1)
    nodes: list[tuple[int, list[int]]] = []
    node: list[int] = []
    for place, length in zip(order[slots].tolist(), shared[slots].tolist(), strict=True):
        while nodes and nodes[-1][0] >= length:
            depth, before = nodes.pop()
            node = join(before, node, depth)
        if length:
            nodes.append((length, node))
        node = [place]
    while nodes:
        depth, before = nodes.pop()
        node = join(before, node, depth)
    return [sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2])) for runs in found]


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return list(compress(words, keep.tolist()))


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(doc_id, runs, n_words, collapsed) for every row of ``documents`` (doc_id, text; other
    columns are ignored): all runs of the whole text as (start, length, period) in words, by
    start, then period, and the text with each run cut to its first period, words joined by
    one space.  Words are divided by ASCII white space and compared exactly.  A null, empty
    or blank text has no runs and collapses to an empty one; repeated rows and null ids are
    kept as they are.  Time and memory grow with the longest text, whatever it repeats."""
    if min_repeats < 3:
        raise ValueError("a run holds its period three times or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch):
                starts, ends, first = word_spans(data, offsets)
                runs = find_runs(span_hashes(data, starts, ends), first, min_words, min_repeats)
                text, texts = data.tobytes(), []
                for lo, hi, own in zip(offsets[:-1].tolist(), offsets[1:].tolist(), runs, strict=True):
                    words = text[lo:hi].split()
                    texts.append(b" ".join(_without_repeats(words, own) if own else words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own]
                               for own in runs], pa.list_(_RUN)),
                     pa.array(np.diff(first)), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "n_words", "collapsed"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                "n_words long, collapsed string"))
