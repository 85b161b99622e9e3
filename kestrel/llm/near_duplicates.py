"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct five-word shingles.  Each signature is cut into
several strips, and every strip gives one sorted order of all documents (a tree, read by
its leaves).  Documents with long common prefixes stand next to each other there, so the
neighbours in each order are the candidates: a sparse region is searched from a short
common prefix on, and a dense one only among the longest, which adapts the depth to the
region.  Candidates are confirmed on the full shingle sets, and confirmed links are joined
to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.arrays import mix, shingle_sets, text_chunks
from kestrel.llm.components import connected_components
from kestrel.session import work_path

TREES = 16
LEVELS = 7  # read of each strip of eight
SIZE = 128
AGAIN = 4  # of the SIZE // TREES ways to cut a signature into strips, for dense regions
RARE = 8  # documents of dense regions that hold a shingle which tells pages of a template apart
SHARE = 75  # least intersection in percent of the union
MOST_UNLIKE = 48  # of 128 two-bit marks; documents at the limit differ in 24, give or take 4.4

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (SIZE, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MARK_SHIFTS = np.arange(0, 64, 2, dtype=np.uint64)
_PREFIX = np.uint64(0x0000FFFFFFFFFFFF)  # little-endian: tree and the first two levels
_ODD_BITS = np.uint64(0x5555555555555555)
_ENTRY = 8  # 64-bit numbers: tree and levels in two, group, document, marks in four
_PAIRS = "a long, b long, unlike int"


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The scrambled minimum of the set under each of ``SIZE`` orders of all shingles."""
    least = np.full(SIZE, np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096] * _FACTORS).min(axis=1), out=least)
    return mix(least)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, text, offsets in text_chunks(batch):
            sizes, digests, levels, marks = [], [], [], []
            for shingles in shingle_sets(text, offsets):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), levels.append(None), marks.append(None)
                    continue
                signature = _signature(shingles)
                digests.append(hashlib.md5(shingles.tobytes()).digest())
                levels.append(signature.astype(np.uint16).tobytes())
                two_bits = (signature >> np.uint64(16)) & np.uint64(3)
                marks.append((two_bits.reshape(4, 32) << _MARK_SHIFTS).sum(axis=1, dtype=np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(levels, pa.binary()), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "digest", "levels", "marks"])


def _entries(batches: Iterator[pa.RecordBatch], cuts: int) -> Iterator[pa.RecordBatch]:
    """One sortable entry per document and tree, for each of so many ``cuts`` into strips."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        levels = np.frombuffer(b"".join(batch.column("levels").to_pylist()), np.uint16).reshape(n, SIZE)
        marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint64)
        for cut in range(cuts):
            out = np.zeros((n, TREES, _ENTRY), np.uint64)
            keys = out.view(np.uint16)
            keys[:, :, 0] = np.arange(TREES) + cut * TREES
            keys[:, :, 1:1 + LEVELS] = np.roll(levels, cut, axis=1).reshape(n, TREES, -1)[:, :, :LEVELS]
            for place, name in ((2, "group"), (3, "doc_id")):
                out[:, :, place] = batch.column(name).to_numpy().astype(np.int64).view(np.uint64)[:, None]
            out[:, :, 4:] = marks.reshape(n, 1, 4)
            entries = pa.Array.from_buffers(pa.binary(8 * _ENTRY), n * TREES, [None, pa.py_buffer(out.tobytes())])
            yield pa.RecordBatch.from_arrays([entries.cast(pa.binary())], ["entry"])


def _neighbours(batches: Iterator[pa.RecordBatch], reach: int, again: bool) -> Iterator[pa.RecordBatch]:
    held, step = np.zeros((0, _ENTRY), np.uint64), (1 << 19) // reach
    for batch in batches:
        fresh = np.frombuffer(b"".join(batch.column("entry").to_pylist()), np.uint64)
        rows = np.concatenate([held, fresh.reshape(-1, _ENTRY)])
        for at in range(0, len(rows) - reach, step):
            yield _pairs(rows[at:min(at + step, len(rows) - reach)], rows[at:], reach, again)
        held = rows[-reach:]
    yield _pairs(held, held, reach, again)


def _pairs(heads: np.ndarray, rows: np.ndarray, reach: int, again: bool) -> pa.RecordBatch:
    """Likely links from ``heads`` to their next ``reach`` followers of other groups.
    Where even the last follower shares the shortest prefix, the region is dense: the head
    is paired with the most similar follower alone, and with itself as a mark for a later
    search.  When searching ``again``, every head takes its most similar follower only."""
    n = len(heads)
    unlike = np.full((n, reach), 255, np.uint8)
    dense = np.zeros(n, bool)
    for gap in range(1, reach + 1):
        after = rows[gap:gap + n]
        near = (heads[:len(after), 0] ^ after[:, 0]) & _PREFIX == 0
        if gap == reach:
            dense[:len(after)] = near
        near = np.flatnonzero(near & (heads[:len(after), 2] != after[:, 2]))
        differ = heads[near, 4:] ^ after[near, 4:]
        differ = (differ | (differ >> np.uint64(1))) & _ODD_BITS
        unlike[near, gap - 1] = np.bitwise_count(differ).sum(axis=1)
    keep = unlike <= MOST_UNLIKE
    if n:
        keep &= (np.arange(reach) == unlike.argmin(axis=1)[:, None]) | ~(dense | again)[:, None]
    head, gap = np.nonzero(keep)
    a, b = heads[head, 3].view(np.int64), rows[head + gap + 1, 3].view(np.int64)
    marked = heads[dense, 3].view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(np.minimum(a, b), marked)), pa.array(np.append(np.maximum(a, b), marked)),
         pa.array(np.append(unlike[head, gap].astype(np.int32), np.zeros(len(marked), np.int32)))],
        ["a", "b", "unlike"])


def _search(signed: DataFrame, cuts: int, reach: int) -> DataFrame:
    """Likely links (a, b, unlike) between documents of different groups, from ``signed``
    (doc_id, group, levels, marks); a = b marks a document in a dense region."""
    return (signed.select("doc_id", "group", "levels", "marks")
            .mapInArrow(lambda batches: _entries(batches, cuts), "entry binary")
            .repartitionByRange("entry").sortWithinPartitions("entry")
            .mapInArrow(lambda batches: _neighbours(batches, reach, cuts > 1), _PAIRS)
            .groupBy("a", "b").agg(F.min("unlike").alias("unlike")))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets overlap enough."""
    for batch in batches:
        for part, text, offsets in text_chunks(batch, "text_a"):
            keep = []
            others = (s for _, t, o in text_chunks(part, "text_b") for s in shingle_sets(t, o))
            for x, y in zip(shingle_sets(text, offsets), others, strict=True):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= SHARE * (len(x) + len(y) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long"))


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, text, offsets in text_chunks(batch):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s.view(np.int64) for s in shingle_sets(text, offsets)],
                                                 pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _sharing_rare(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of the documents that share a shingle which at most ``RARE`` of them hold."""
    held = (texts.select("doc_id", "text").mapInArrow(_shingles, "doc_id long, shingles array<long>")
            .select("doc_id", F.explode("shingles").alias("shingle")))
    rare = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(2, RARE))
    # documents mostly share several shingles, so equal lists of holders are taken once
    holders = (held.join(rare.select("shingle"), "shingle").groupBy("shingle")
               .agg(F.array_sort(F.collect_list("doc_id")).alias("docs")).select("docs").distinct())
    return (holders.select("docs", F.posexplode("docs").alias("place", "a"))
            .select("a", F.explode(F.slice("docs", F.col("place") + 2, RARE)).alias("b")).distinct())


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are not yet in one component."""
    left = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    right = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    return (pairs.join(left, "a", "left").join(right, "b", "left")
            .where("coalesce(group_a, a) <> coalesce(group_b, b)").select(*pairs.columns))


def _joined(spark: SparkSession, groups: DataFrame, pairs: DataFrame, texts: DataFrame, path: str
            ) -> DataFrame:
    """The components after confirming the pairs."""
    links = _stored(_confirmed(pairs, texts), path)
    if links.isEmpty():
        return groups
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(spark, stars.union(links))


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id,
    text; other columns are ignored).

    Documents are linked when their shingle sets share at least 75% of the union.  The
    component is the smallest doc_id that links lead to, and that document is kept.  A
    null, empty or blank text has no shingles and is kept alone.  Rows with a null doc_id
    link with nothing and are kept, with a null component.  Repeated rows give repeated
    results.  If one doc_id stands on several texts, near copies are confirmed on the first
    of these in string order, and exact copies on each."""
    root = work_path(spark, "near_duplicates")
    documents = documents.select("doc_id", "text")
    signed = _stored(documents.mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, levels binary, marks binary"), f"{root}/signatures")

    # documents with equal sets are one class; only its first document enters the forest
    classes = (signed.where("doc_id is not null and digest is not null").groupBy("digest")
               .agg(F.min(F.struct("doc_id", "levels", "marks")).alias("first"))
               .select("digest", "first.*"))
    classes = _stored(classes, f"{root}/classes")
    candidates = _stored(_search(classes.withColumn("group", F.col("doc_id")), 1, 8), f"{root}/candidates")

    # the texts of all candidates, each once; one plan at every size, as the ids have no bound
    ids = candidates.select(F.col("a").alias("doc_id")).union(candidates.select("b")).distinct()
    texts = _stored(documents.join(ids.hint("merge"), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")),
                    f"{root}/texts")

    # first the most similar earlier partner of each document; then, of the other
    # candidates, those that would still join two components
    pairs = candidates.where("a < b")
    best = pairs.groupBy("b").agg(F.min(F.struct("unlike", "a")).alias("m")).select(F.col("m.a").alias("a"), "b")
    groups = connected_components(spark, _stored(_confirmed(best, texts), f"{root}/links"))
    others = _between_groups(pairs.join(best, ["a", "b"], "left_anti"), groups)
    groups = _joined(spark, groups, others, texts, f"{root}/more_links")

    # dense regions hid some followers.  Pages of one template resemble each other there, most of
    # them not enough.  Two of them that link have little text besides the template, and then
    # they link with the purest pages too, which are the most similar followers of many; or
    # they share something that few others have.  So these two kinds of pairs suffice, and their
    # number grows with the pages and not with the pages' pairs
    dense = _stored(classes.join(candidates.where("a = b").select(F.col("a").alias("doc_id")), "doc_id"),
                    f"{root}/dense")
    if not dense.isEmpty():
        grouped = (dense.join(groups, F.col("doc_id") == F.col("node"), "left")
                   .withColumn("group", F.coalesce("component", "doc_id")))
        closest = _search(grouped, AGAIN, 256).where("a < b")
        sharing = _sharing_rare(texts.join(dense.select("doc_id"), "doc_id")).withColumn("unlike", F.lit(0))
        left = closest.unionByName(sharing).groupBy("a", "b").agg(F.min("unlike").alias("unlike"))
        left = _stored(_between_groups(left.join(pairs.select("a", "b"), ["a", "b"], "left_anti"), groups),
                       f"{root}/dense_pairs")
        turn, nearest = 0, Window.partitionBy("a").orderBy("unlike", "b")
        while not left.isEmpty():
            turn += 1
            ranked = _stored(left.withColumn("rank", F.row_number().over(nearest)), f"{root}/dense_ranked_{turn}")
            groups = _joined(spark, groups, ranked.where(F.col("rank") <= 4 ** turn), texts, f"{root}/dense_links_{turn}")
            left = _stored(_between_groups(ranked.where(F.col("rank") > 4 ** turn).drop("rank"), groups),
                           f"{root}/dense_left_{turn}")

    of_class = (classes.select("digest", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
                .select("digest", F.coalesce("component", "doc_id").alias("of_class")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_class", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the document table."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
