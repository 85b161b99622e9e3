"""The conversation trie against one built from plain dictionaries.  All turns are made up."""

import hashlib
import random

import pytest

from kestrel.llm.conversation_trie import conversation_trie


def plain_trie(conversations):
    """Rows of the trie of {id: [(role, text), ...]}."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
            if d:
                children.setdefault(tuple(turns[:d - 1]), set()).add(tuple(turns[:d]))

    def totals(node):
        below = [totals(c) for c in children.get(node, ())]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return max(1, sum(b[0] for b in below)), saved + sum(b[1] for b in below)

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     len(children.get(node, ())), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(result):
    return sorted((tuple(r) for r in result.collect()), key=str)


@pytest.mark.parametrize("seed", range(6))
def test_trie_equals_plain_dictionaries(spark, seed):
    rng = random.Random(seed)
    conversations = {}
    for conv_id in rng.sample(range(60_000), 400):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else []
        start = start[:rng.randint(0, len(start) + 1)]
        new = [(rng.choice(["user", "model", ""]), rng.choice(["", "hi", "é漢", "long text " * 9]))
               for _ in range(rng.randint(0, 4))]
        conversations[conv_id] = start + new
    if seed == 3:  # most conversations are equal
        conversations |= {c: [("user", "hi")] * 3 for c in list(conversations)[:300]}
    turns = [(c, i, r or None, t or None, "extra") for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    rng.shuffle(turns)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(seed % 2 == 0).lower())
    try:
        got = rows_of(conversation_trie(
            spark, spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, path string"),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long")))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == plain_trie(conversations)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "first"), (1, 2, None, None), (2, 7, "user", "first"), (None, 1, "user", "lost"),
            (3, 1, "user", "x" * 3_000_000), (3, 1, "user", "x" * 3_000_000)]
    expected = {1: [("user", "first"), ("", "")], 2: [("user", "first")], 3: [("user", "x" * 3_000_000)] * 2}
    assert rows_of(conversation_trie(spark, spark.createDataFrame(rows, schema))) == plain_trie(expected)
    empty = spark.createDataFrame([], schema)
    assert conversation_trie(spark, empty).count() == 0
    only = conversation_trie(spark, empty, spark.createDataFrame([(5,), (9,)], "conv_id long"))
    assert rows_of(only) == plain_trie({5: [], 9: []})
