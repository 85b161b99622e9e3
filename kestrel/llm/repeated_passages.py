"""Passages that documents share, exact or fuzzy, by chaining common word sequences.

Every document gives seeds: hashes of six-word sequences, thinned so that any twenty words
in a row keep one.  All documents with a seed are matched with one of them, the shortest, so
that a passage found in very many documents gives one match each and not one for each pair.
Runs of two and three seeds are matched in the same way: documents that share a passage meet
by these even where each of its lines also stands in a shorter document.  The matches of two
documents are chained where they follow each other in both.  Short codes of the words around
a chain tell whether it can grow to a passage; if so, it is aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import LOWER, span_hashes, text_chunks, window_hashes, word_spans
from kestrel.session import work_path

SEED_WORDS = 6
WINDOW = 15  # consecutive sequences of which the one with the least hash is a seed
RUNS = 3  # seeds in the longest run that is matched; any fifty words in a row hold as many
LEAST_WORDS = 50  # of a reported passage
LEAST_ALIKE = 0.7  # share of the passage's words that the alignment matches
GAP_COST = 0.08  # of a word skipped between two matches, in matched words
MISMATCH, GIVE_UP = 2, 6  # cost of a different word past a chain's end, and where to stop

_SEEDS = "seed long, n_words int, doc_id long, place int"
_MATCHES = "seed long, doc_id long, place int, other_id long, other_place int, other_words int, edge boolean"
_CHAINS = "doc_id long, start int, end int, other_id long, other_start int, other_end int"
_SIDES = ("before", "after", "other_before", "other_after")  # codes of the words around a chain


def _word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text = LOWER[text]
    starts, ends, first = word_spans(text, offsets)
    return span_hashes(text, starts, ends), first


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of every seed, and of every run of up to ``RUNS`` seeds, in each document."""
    reach = SEED_WORDS + WINDOW - 2
    for batch in batches:
        for part, text, offsets in text_chunks(batch):
            words, first = _word_hashes(text, offsets)
            if len(words) <= reach:
                continue
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(part)), sizes)
            runs = window_hashes(words, SEED_WORDS)
            windows = np.flatnonzero(owner[:len(owner) - reach] == owner[reach:])
            at = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1)[windows] + windows
            at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
            # words that repeat without pause tie in every window: keep one place in ``WINDOW``
            of, cell = owner[at], (at - first[owner[at]]) // WINDOW
            tied = (runs[at[1:]] == runs[at[:-1]]) & (of[1:] == of[:-1]) & (cell[1:] == cell[:-1])
            at = at[np.append(True, ~tied)] if len(at) else at
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            for length in range(1, min(RUNS, len(at)) + 1):
                seeds = runs[at] if length == 1 else window_hashes(runs[at], length)
                whole = owner[at[:len(seeds)]] == owner[at[length - 1:]]
                seeds, places = seeds[whole], at[:len(seeds)][whole]
                of = owner[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(sizes[of].astype(np.int32)), pa.array(ids[of]),
                     pa.array((places - first[of]).astype(np.int32))], ["seed", "n_words", "doc_id", "place"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the rows of each seed, which stand together, with the first of them, also where
    both are of one document.  A seed
    may reach into other partitions: the first rows of a partition's first and last seed
    are passed on as edges, by which the parts are joined later."""
    names = ["seed", "doc_id", "place", "other_id", "other_place", "other_words", "edge"]

    def rows(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    head = None  # seed, doc, place and words of the current seed's first row
    for batch in batches:
        if not len(batch):
            continue
        seed, words, doc, place = (c.to_numpy() for c in batch.columns)
        begin = np.append(head is None or seed[0] != head[0], seed[1:] != seed[:-1])
        if head is None:
            yield rows(seed[:1], doc[:1], place[:1], doc[:1], place[:1], words[:1], np.array([True]))
        at = np.maximum.accumulate(np.where(begin, np.arange(len(seed)), -1))
        fixed = head or (0, 0, 0, 0)
        other = [np.where(at < 0, np.array(old, new.dtype), new[at])
                 for old, new in zip(fixed[1:], (doc, place, words), strict=True)]
        keep = ~begin & ((other[0] != doc) | (other[1] != place))
        yield rows(seed[keep], doc[keep], place[keep], other[0][keep], other[1][keep], other[2][keep],
                   np.zeros(keep.sum(), bool))
        head = (seed[-1], other[0][-1], other[1][-1], other[2][-1])
    if head is not None:
        seed, doc, place, words = (np.array([v]) for v in head)
        yield rows(seed, doc, place, doc, place, words, np.array([True]))


def chains(places: list[int], others: list[int]) -> list[tuple[int, int]]:
    """Chains of matches (place in one document, place in the other; by the first, and from the
    last of the second where that is equal) as their first and last match.  A match continues the best chain that ends before it in both
    documents, where that outweighs the words skipped between; a Fenwick tree over the
    second document's places gives the best one."""
    rank = {p: i + 1 for i, p in enumerate(sorted(set(others)))}
    size = len(rank) + 1
    tree: list[tuple[float, int]] = [(-1e18, -1)] * size
    score, before = [], []
    for i, (a, b) in enumerate(zip(places, others, strict=True)):
        best, j = (-1e18, -1), rank[b] - 1
        while j > 0:
            best = max(best, tree[j])
            j &= j - 1
        gained = best[0] - GAP_COST * (a + b)
        score.append(SEED_WORDS + max(0.0, gained))
        before.append(best[1] if gained > 0 else -1)
        entry, j = (score[i] + GAP_COST * (a + b), i), rank[b]
        while j < size:
            tree[j] = max(tree[j], entry)
            j += j & -j
    found, used = [], [False] * len(score)
    for last in sorted(range(len(score)), key=lambda i: -score[i]):
        if used[last]:
            continue
        first = at = last
        while at >= 0 and not used[at]:
            used[at], first, at = True, at, before[at]
        found.append((first, last))
    return found


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of every pair of documents; a pair's matches stand together, by place, and equal
    ones count once."""
    def close(group: list[np.ndarray]) -> list[tuple]:
        columns = [np.concatenate(c) for c in zip(*group, strict=True)]
        fresh = np.append(True, (columns[1][1:] != columns[1][:-1]) | (columns[3][1:] != columns[3][:-1]))
        doc, place, other, other_place = (c[fresh].tolist() for c in columns)
        return [(doc[0], place[i], place[j] + SEED_WORDS, other[0], other_place[i], other_place[j] + SEED_WORDS)
                for i, j in chains(place, other_place)]

    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [c.to_numpy() for c in batch.columns]
        doc, _, other, _ = columns
        cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (other[1:] != other[:-1])) + 1
        out = []
        if held and (held[-1][0][-1] != doc[0] or held[-1][2][-1] != other[0]):
            out += close(held)
            held = []
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc)], strict=True):
            held.append([c[lo:hi] for c in columns])
            if hi < len(doc):
                out += close(held)
                held = []
        yield _rows(out)
    if held:
        yield _rows(close(held))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "other_id": pa.int64(),
             "other_start": pa.int32(), "other_end": pa.int32(), "matched": pa.int32()}
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=False)],
                                      [*kinds][:len(columns)])


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a whole column at a time in one integer."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    masks: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences go on together, a few different ones included."""
    size = min(len(a), len(b))
    score = np.cumsum(np.where(a[:size] == b[:size], 1, -MISMATCH))
    if not size:
        return 0
    peak = np.maximum.accumulate(np.maximum(score, 0))
    stop = np.flatnonzero(peak - score > GIVE_UP)
    score = score[:stop[0]] if len(stop) else score
    return int(score.argmax()) + 1 if len(score) and score.max() > 0 else 0


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text as one byte per word, from 2 on."""
    for batch in batches:
        for part, text, offsets in text_chunks(batch):
            words, first = _word_hashes(text, offsets)
            codes = ((words >> np.uint64(32)) % np.uint64(254) + np.uint64(2)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([codes[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)],
                                                 pa.binary())], ["doc_id", "codes"])


def _around(chain: DataFrame, codes: DataFrame, side: str, pad: str) -> DataFrame:
    """``chain`` with the codes of the ``LEAST_WORDS`` words before and after it in one of its
    documents, filled up with ``pad`` past the text's ends."""
    start, end = F.col(f"{side}start"), F.col(f"{side}end")
    fill, size = F.unhex(F.lit(pad)), F.lit(LEAST_WORDS)
    before = F.substring("codes", F.greatest(start - size, F.lit(0)) + 1, F.least(start, size))
    return (chain.join(codes.withColumnRenamed("doc_id", f"{side or 'doc_'}id"), f"{side or 'doc_'}id")
            .withColumn(f"{side}before", F.lpad(before, size, fill))
            .withColumn(f"{side}after", F.rpad(F.substring("codes", end + 1, size), size, fill)).drop("codes"))


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_extension`` for every row of two tables of codes, and whether it may go on past them."""
    score = np.cumsum(np.where(a == b, 1, -MISMATCH), axis=1)
    stopped = np.maximum.accumulate(np.maximum(score, 0), axis=1) - score > GIVE_UP
    score = np.where(np.logical_or.accumulate(stopped, axis=1), 0, score)
    return np.where(score.max(axis=1) > 0, score.argmax(axis=1) + 1, 0), ~stopped.any(axis=1)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chains that can grow to ``LEAST_WORDS`` words.  Different words with equal codes only
    lengthen an extension, so no passage is lost."""
    for batch in batches:
        if not len(batch):
            continue
        before, after, other_before, other_after = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, LEAST_WORDS) for c in _SIDES)
        start, end, other_start, other_end = (
            batch.column(c).to_numpy() for c in ("start", "end", "other_start", "other_end"))
        back, more_back = _reach(before[:, ::-1], other_before[:, ::-1])
        on, more_on = _reach(after, other_after)
        size = np.minimum(end - start, other_end - other_start) + back + on
        yield (batch.select(["doc_id", "start", "end", "other_id", "other_start", "other_end"])
               .filter(pa.array((size >= LEAST_WORDS) | more_back | more_on)))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, text, offsets in text_chunks(batch):
            words, first = _word_hashes(text, offsets)
            others = ((w[f[i]:f[i + 1]]) for _, t, o in text_chunks(part, "other_text")
                      for w, f in [_word_hashes(t, o)] for i in range(len(o) - 1))
            spans = zip(*(part.column(c).to_pylist() for c in ("doc_id", "start", "end", "other_id", "other_start",
                                                               "other_end")), strict=True)
            out = []
            for i, ((doc, a0, a1, other, b0, b1), b) in enumerate(zip(spans, others, strict=True)):
                a = words[first[i]:first[i + 1]]
                back, on = _extension(a[:a0][::-1], b[:b0][::-1]), _extension(a[a1:], b[b1:])
                a0, a1, b0, b1 = a0 - back, a1 + on, b0 - back, b1 + on
                if min(a1 - a0, b1 - b0) < LEAST_WORDS:
                    continue
                matched = common_words(a[a0:a1], b[b0:b1])
                if matched >= LEAST_ALIKE * max(a1 - a0, b1 - b0):
                    out.append((doc, a0, a1, other, b0, b1, matched))
            if out:
                yield _rows(out)


def repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, start, end, other_id, other_start, other_end, matched) for every passage of
    50 words or more that a document shares with another; positions count words, the end
    exclusive, and ``matched`` is the number of words that both have in order.

    Each passage is reported against one other document that holds it, so the rows grow
    with the repeated text and not with the pairs.  Of a passage that stands in a document
    more than once, every copy is reported.  A-Z count as lower case.  Rows without
    a text or doc_id, and of repeated ids all but one, are left out."""
    root = work_path(spark, "repeated_passages")
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (documents.mapInArrow(_seeds, _SEEDS).repartitionByRange("seed", "n_words", "doc_id")
     .sortWithinPartitions("seed", "n_words", "doc_id", "place").mapInArrow(_match, _MATCHES)
     .write.parquet(f"{root}/matches"))
    matches = spark.read.parquet(f"{root}/matches")

    # seeds that reach over partitions: at most two for each partition
    whole = (matches.where("edge").groupBy("seed")
             .agg(F.min(F.struct("other_words", "other_id", "other_place")).alias("first")))
    met = (matches.join(whole, "seed", "left")
           .select("seed", "doc_id", "place", F.coalesce("first.other_id", "other_id").alias("other_id"),
                   F.coalesce("first.other_place", "other_place").alias("other_place")))
    shared = met.where("doc_id <> other_id")
    # further places in the document that the others are matched with: match them with one of those
    second = shared.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("second"))
    further = (met.where("doc_id = other_id and place <> other_place").join(second, "seed")
               .select("doc_id", "place", "second.doc_id", "second.place").toDF("doc_id", "place", "other_id", "other_place"))
    (shared.drop("seed").union(further).repartition("doc_id", "other_id")
     .sortWithinPartitions("doc_id", "other_id", "place", F.desc("other_place"))
     .mapInArrow(_chain, _CHAINS).write.parquet(f"{root}/chains"))
    documents.mapInArrow(_codes, "doc_id long, codes binary").write.parquet(f"{root}/codes")
    codes = spark.read.parquet(f"{root}/codes")
    around = _around(_around(spark.read.parquet(f"{root}/chains"), codes, "", "00"), codes, "other_", "01")
    around.mapInArrow(_promising, _CHAINS).write.parquet(f"{root}/promising")
    found = spark.read.parquet(f"{root}/promising")

    ids = found.select("doc_id").union(found.select("other_id")).distinct()
    documents.join(ids, "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    return (found.join(texts, "doc_id")
            .join(texts.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id")
            .mapInArrow(_align, f"{_CHAINS}, matched int").distinct())  # parts of a chain grow together


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the document table."""
    return repeated_passages(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
