"""The prefix trie of conversations: which openings are shared, and what a cache of them saves.

Conversations are sorted by their turns, so those that share their first turns stand side by
side.  How many turns each shares with the one before it is kept in a sparse table of range
minima; with it, the members of any prefix are found by two binary searches, to the left and
to the right, each prefix on its own.  Nodes in the order of their first member and depth are
in preorder, so the sums over a subtree are differences of running sums.

Every task builds the nodes of one range of the sorted conversations.  Only prefixes of its
first and last conversation can go on in other ranges; these few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_path

TURN_BYTES = 20  # a turn in a sort key: 16 bytes of its digest, 4 of its text's length
ID_BLOCK = 1 << 12  # ids of equal conversations are gathered in blocks of at most so many
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_PARTIAL = _NODE + ", last_length long, id binary, parent binary"


class RangeMinima:
    """Minima of all stretches of 1, 2, 4, ... values, by which any stretch is searched."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value of each non-empty stretch from ``start`` to before ``end``."""
        level = np.frexp((end - start).astype(float))[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << int(k))])
        return out

    def right_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place after ``start`` whose value is below ``least``, or the end."""
        at = start + 1
        for k in range(len(self.levels) - 1, -1, -1):
            table = self.levels[k]
            inside = at < len(table)
            at = at + ((inside & (table[np.where(inside, at, 0)] >= least)) << k)
        return at

    def left_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to ``start`` whose value is below ``least``, or the beginning."""
        at = start
        for k in range(len(self.levels) - 1, -1, -1):
            first = at - (1 << k) + 1
            at = at - (((first > 0) & (self.levels[k][np.maximum(first, 0)] >= least)) << k)
        return at


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, the group of each member and its number in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def trie_nodes(paths: list[bytes], members: np.ndarray, first_id: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """The nodes of different conversations in order of their ``paths``, each with its number
    of ``members``, smallest id and digest of all ids.  Nodes that may go on in other ranges
    carry an ``id`` and count only what lies below them in finished nodes."""
    sizes = np.array([len(p) // TURN_BYTES for p in paths])
    turns = np.frombuffer(b"".join(paths), np.uint32).reshape(-1, TURN_BYTES // 4)
    begins = np.cumsum(sizes) - sizes
    # turns shared with the conversation before
    common = np.minimum(sizes[1:], sizes[:-1])
    pair, turn = _ragged(common)
    differ = (turns[begins[pair] + turn] != turns[begins[pair + 1] + turn]).any(axis=1)
    shared = np.append(-1, common)
    np.minimum.at(shared, pair[differ] + 1, turn[differ])
    minima = RangeMinima(shared)

    # a prefix is a node where its first member stands
    start, depth = _ragged(sizes - shared)
    depth += shared[start] + 1
    first_node = np.append(0, np.cumsum(sizes - shared))
    end = minima.right_end(start, depth)
    up = minima.left_end(start, np.maximum(depth - 1, 0))
    parent = first_node[up] + depth - 1 - shared[up] - 1
    root = depth == 0
    parent[root] = -1
    partial = (start == 0) | (end == len(paths))

    total = np.append(0, np.cumsum(members))
    count = total[end] - total[start]
    conv = RangeMinima(first_id).minimum(start, end)
    lengths = turns[:, -1].astype(">u4").view("<u4").astype(np.int64) if len(turns) else np.zeros(1, np.int64)
    last_length = np.where(root, 0, lengths[np.minimum(begins[start] + np.maximum(depth, 1) - 1, len(lengths) - 1)])
    children = np.bincount(parent[~partial & ~root], minlength=len(start))
    own, below = np.arange(len(start)), first_node[end]

    def in_subtree(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(np.where(partial, 0, values)))
        return sums[below] - sums[own]

    leaves, saved = in_subtree(children == 0), in_subtree((count - 1) * last_length)
    closing = [ends[s] if d == n else NO_ENDS for s, d, n in zip(start, depth, sizes[start], strict=True)]

    def prefix_id(node: int) -> bytes | None:
        if node < 0 or not partial[node]:
            return None
        return hashlib.md5(paths[start[node]][:depth[node] * TURN_BYTES]).digest()

    ids = {int(n): prefix_id(n) for n in np.flatnonzero(partial)}
    known = ~root & ~partial[parent]
    return pa.RecordBatch.from_arrays(
        [pa.array(conv), pa.array(depth), pa.array(conv[parent], mask=~known), pa.array(count), pa.array(children),
         pa.array(leaves), pa.array(saved), pa.array(closing, pa.string()), pa.array(last_length),
         pa.array([ids.get(n) for n in own.tolist()], pa.binary()),
         pa.array([ids.get(n) for n in parent.tolist()], pa.binary())],
        [part.split()[0] for part in _PARTIAL.split(", ")])


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of conversations, sorted by path and block of ids."""
    paths, members, first_id, digests = [], [], [], []
    for batch in batches:
        for path, count, smallest, ids in zip(*[batch.column(c).to_pylist() for c in ("path", "n", "first", "ids")],
                                              strict=True):
            if paths and paths[-1] == path:
                members[-1] += count
                digests[-1].update(b"," + ids.encode())
                first_id[-1] = min(first_id[-1], smallest)
            else:
                paths.append(path)
                members.append(count)
                first_id.append(smallest)
                digests.append(hashlib.sha256(ids.encode()))
    if paths:
        yield trie_nodes(paths, np.array(members), np.array(first_id), [d.hexdigest() for d in digests])


def _close_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the merged nodes: add to each what lies below it in other merged nodes."""
    nodes = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: -r["depth"])
    by_id = {row["id"]: row for row in nodes}
    # per node what merged nodes in its subtree add: leaves and saved characters
    added = {i: [0, 0] for i in by_id}
    for row in nodes:
        own = added[row["id"]]
        own[0] += row["n_children"] == 0
        own[1] += (row["n_convs"] - 1) * row["last_length"]
        row["n_leaves"] += own[0]
        row["saved_tokens"] += own[1]
        if above := by_id.get(row["parent"]):
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            for k in range(2):
                added[row["parent"]][k] += own[k]
    if nodes:
        yield pa.RecordBatch.from_pylist(nodes, pa.schema(
            [(f.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]])
             for f in _PARTIAL.split(", ")]))


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (conv_id, turn, role, text; other
    columns are ignored).  A node is a distinct sequence of first turns, from the empty one at
    depth 0 on; turns are equal if role and text are.

    conv_id: the smallest id among the conversations that begin with the node's turns;
    parent_conv_id: the same of the node above (null at the top); n_convs: their number;
    n_children and n_leaves: nodes right below, and childless nodes in the subtree;
    saved_tokens: characters that needn't be read again if every node is read once, over the
    subtree; ends_sha256: digest of the ids, ascending and comma-joined, that end here.

    Turns are taken in order of ``turn``, null first, then by content; a null role or text is
    an empty one, and rows without a ``conv_id`` are left out.  ``conversations`` can name ids
    to count even if they have no turn.  Empty tables give no node.  Of each conversation 20
    bytes per turn are held at once, and of equal conversations only blocks of ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)),
                    F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct(F.col("turn").cast("long").alias("turn"), mark.alias("mark")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.lit(None).cast("struct<turn: long, mark: string>").alias("at")))
    in_order = F.transform(F.array_sort(F.collect_list("at")), lambda t: t["mark"])
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))
    blocks = (paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    out = work_path(spark, "conversation_trie")
    (blocks.repartitionByRange("path").sortWithinPartitions("path", "block")
     .mapInArrow(_range_nodes, _PARTIAL).write.parquet(out))

    nodes = spark.read.parquet(out)
    finished, result = nodes.where("id is null"), [F.col(part.split()[0]) for part in _NODE.split(", ")]
    # at most the turns of two conversations from each range, so one task closes them
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = (nodes.where("id is not null").groupBy("id")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums],
                   *[F.max(c).alias(c) for c in ("depth", "parent_conv_id", "last_length", "parent")],
                   F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))),
                              F.lit(NO_ENDS)).alias("ends_sha256"))
              .select(nodes.columns).coalesce(1).mapInArrow(_close_nodes, _PARTIAL))
    above = merged.select(F.col("id").alias("parent"), F.col("conv_id").alias("above"))
    attached = (finished.where("parent is not null").drop("parent_conv_id").join(above, "parent")
                .withColumnRenamed("above", "parent_conv_id"))
    return (finished.where("parent is null").select(result)
            .unionByName(attached.select(result)).unionByName(merged.select(result)))
