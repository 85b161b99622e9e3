"""Pane-based sliding windows against a brute-force window assignment, on rows made up
for the tests: a hot key, null and negative times, equal times and late rows."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.streaming.windows import Agg, sliding_aggregate


def brute_force(rows, size, slide, with_cutoff):
    out = {}
    for key, t, v, cutoff in rows:
        if t is None:
            continue
        first = (t // slide) * slide - size + slide
        for start in range(first, t + 1, slide):
            if not start <= t < start + size:
                continue
            if with_cutoff and cutoff is not None and not start + size - 1 > cutoff:
                continue
            n, s, lo = out.get((start, key), (0, 0, None))
            out[(start, key)] = (n + 1, s + v, v if lo is None else min(lo, v))
    return out


def made_up_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        t = rng.choice([None, rng.randrange(-5_000, 60_000), 1_000, 10_000])
        cutoff = rng.choice([None, rng.randrange(-10_000, 60_000)])
        rows.append((key, t, rng.randrange(0, 100), cutoff))
    return rows


@pytest.mark.parametrize("size,slide,chunks,with_cutoff", [
    (4_000, 1_000, 1, False), (4_000, 1_000, 1, True), (6_000, 2_000, 3, True),
    (2_000, 2_000, 1, False), (4_000, 2_000, 1, True),
    (20_000, 1_000, 1, False), (20_000, 1_000, 2, True), (32_000, 2_000, 48, True)])
def test_sliding_aggregate_equals_brute_force(spark, size, slide, chunks, with_cutoff):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint, cutoff bigint")
    got = sliding_aggregate(df, "t", size, slide, ["k"],
                            [Agg("n", "count"), Agg("s", "sum", F.col("v")),
                             Agg("lo", "min", F.col("v"))],
                            cutoff_col="cutoff" if with_cutoff else None,
                            chunk_windows=chunks)
    result = {(r["window_start"], r["k"]): (r["n"], r["s"], r["lo"]) for r in got.collect()}
    assert all(r["window_end"] - r["window_start"] == size for r in got.collect())
    assert result == brute_force(rows, size, slide, with_cutoff)


def test_long_windows_are_built_from_panes_not_from_copies(spark, capsys):
    """Half an hour sliding by ten seconds: no aggregation may take in 180 rows per pane."""
    df = spark.createDataFrame(made_up_rows(), "k string, t bigint, v bigint, cutoff bigint")
    sliding_aggregate(df, "t", 1_800_000, 10_000, ["k"], [Agg("n", "count")]).explain()
    above_windows = capsys.readouterr().out.split("Generate explode(sequence(")[0]
    assert "Aggregate" not in above_windows and "Exchange" not in above_windows
