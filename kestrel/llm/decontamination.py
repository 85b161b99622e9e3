"""Benchmark items inside documents, exact or slightly edited.

By the pigeonhole principle, a copy of an item with at most k edits leaves one of any k + 1
pieces of it untouched.  All pieces of a block of items are searched in one pass over each
text, and around every hit the edit distance of the whole item is computed with Myers'
bit-parallel columns, which confirms or refutes the copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import text_chunks

EDIT_SHARE = 0.06  # edits allowed per letter of an item
LEAST_PIECE = 8  # letters; shorter pieces would hit everywhere, so short items allow fewer edits
BLOCK_LETTERS = 4_000_000  # of benchmark text searched in one pass over the documents
_GAPS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return _GAPS.sub(" ", text.lower())


def allowed_edits(length: int) -> int:
    return min(int(length * EDIT_SHARE), max(0, length // LEAST_PIECE - 1))


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece) for one piece more than the edits that the item allows."""
    count = allowed_edits(len(item)) + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def closest_end(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` that is closest to the item: Myers' algorithm,
    with the differences of a whole column in two integers."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, edits = full, 0, length
    best, end = length, 0
    for at, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(across | plus) & full
        down = plus & across
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
        up, down = up << 1, down << 1
        equal |= minus
        plus = (down | ~(equal | up)) & full
        minus = up & equal & full
        if edits < best:
            best, end = edits, at
    return best, end


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether a passage begins and ends with whole words.  Short items have to: "yes" isn't
    in "eyes"."""
    return (start == 0 or text[start - 1] == " ") and (end == len(text) or text[end] == " ")


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, t) for i, t in ((i, plain(t).strip()) for i, t in items) if t]
        self.masks = [letter_masks(t) for _, t in self.items]
        self.words = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": None}

    def _automaton(self) -> ahocorasick.Automaton:
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(self.items):
            for offset, piece in pieces(item):
                found.setdefault(piece, []).append((n, offset))
        words = ahocorasick.Automaton()
        for piece, places in found.items():
            words.add_word(piece, (len(piece), places))
        words.make_automaton()
        return words

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of the closest copy of every item in the text; the
        positions count letters of the plain form, and the start is the item's length
        before the end."""
        if self.words is None:
            self.words = self._automaton()
        text = plain(text)
        seen: dict[int, int] = {}  # where the last window of each item ended
        best: dict[int, tuple[int, int]] = {}
        for last, (size, places) in self.words.iter(text):
            for n, offset in places:
                item = self.items[n][1]
                edits = allowed_edits(len(item))
                start = last - size + 1 - offset
                if start <= seen.get(n, -len(item)) or best.get(n, (1,))[0] == 0:
                    continue
                if text.startswith(item, max(start, 0)) and start >= 0:
                    if edits or _whole_words(text, start, start + len(item)):
                        best[n] = 0, start + len(item)
                        continue
                if not edits:
                    continue
                begin = max(0, start - edits)
                distance, end = closest_end(self.masks[n], len(item), text[begin:start + len(item) + edits])
                if distance <= edits and distance < best.get(n, (edits + 1,))[0]:
                    best[n] = distance, begin + end
                    seen[n] = start + edits
        return [(self.items[n][0], edits, max(0, end - len(self.items[n][1])), end)
                for n, (edits, end) in sorted(best.items())]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items (item_id, text) in blocks of bounded size; nulls and repeated items
    are left out."""
    block, size = [], 0
    rows = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_LETTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` (with a ``text``) and the array ``leaks`` of (item_id, edits,
    passage_start, passage_end), one for each benchmark item that the text holds with at
    most 6% of its letters edited.  Case, punctuation and spacing do not count.  Texts are
    searched whole; null and empty ones hold nothing, like all texts when there are no
    items.  A column that is already named ``leaks`` is replaced."""
    found = documents.drop("leaks").withColumn("leaks", F.expr(
        "cast(array() as array<struct<item_id:long,edits:int,passage_start:int,passage_end:int>>)"))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("passage_start", pa.int32()),
                               ("passage_end", pa.int32())]))
    for block in item_blocks(items):
        search = ItemSearch(block)

        def add(batches: Iterator[pa.RecordBatch], search: ItemSearch = search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, _, _ in text_chunks(batch):
                    leaks = [before + [dict(zip(("item_id", "edits", "passage_start", "passage_end"), m, strict=True))
                                       for m in search.matches(text or "")]
                             for before, text in zip(part.column("leaks").to_pylist(), part.column("text").to_pylist(),
                                                     strict=True)]
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(leaks, kind)], part.schema.names)

        found = found.mapInArrow(add, found.schema)
    return found


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document that holds it: (doc_id, item_id, edits,
    passage_start, passage_end)."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))
