"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from kestrel.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, min_words=24, min_repeats=3):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(min_words, min_repeats * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    letters, words = rng.choice([1, 2, 3, 5, 50]), []
    while len(words) < rng.choice([0, 10, 30, 100, 200]):
        block = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
        words += block * rng.choice([1, 1, 2, 3, 9])
        if rng.random() < 0.3:
            words += words[-rng.randint(1, 30):] * rng.randint(1, 3)
    return words


def test_runs_equal_a_plain_search():
    rng, total = random.Random(11), 0
    for _ in range(600):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 4))]
        marks = np.array([w for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        first = np.append(0, np.cumsum([len(t) for t in texts]))
        limits = rng.choice([(24, 3), (6, 3), (12, 4)])
        expected = [plain_runs(t, *limits) for t in texts]
        assert find_runs(marks, first, *limits) == expected
        total += sum(map(len, expected))
    assert total > 1000


def test_odd_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "loop " * 30, "loop  " * 30, "a b c " * 8, "a b c " * 7,
             " ".join(f"w{rng.randrange(40)}" for _ in range(60_000)) + " x y z" * 20_000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(4, "loop " * 30, "extra"), (None, "b " * 24, "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(periodic_runs(docs).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    assert len(got) == len(rows)
    for row in got:
        text = "b " * 24 if row["doc_id"] is None else texts[row["doc_id"]]
        words = (text or "").split(" ") if row["doc_id"] != 2 else []
        words = [w for w in words if w]
        assert row["n_words"] == len(words)
        if len(words) < 1000:
            assert [tuple(r) for r in row["runs"]] == plain_runs(words)
    last = got[-2]
    assert [tuple(r) for r in last["runs"]] == [(60_000, 60_000, 3)]
    assert last["collapsed"].endswith(" x y z") and len(last["collapsed"].split()) == 60_003
    assert got[4]["collapsed"] == "loop"
    assert periodic_runs(docs.limit(0)).count() == 0
