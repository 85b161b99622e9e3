"""Operators that split a dominant key or group give the same result as in one piece."""

import os
import random
import statistics
from kestrel.plans.traffic import exact_medians


def test_medians_equal_a_plain_sort(spark):
    rng = random.Random(2)
    groups = {g: [rng.choice([rng.randrange(1000), 500, rng.randrange(10 ** 9)]) for _ in range(rng.randint(1, 40))]
              for g in range(60)}
    groups[99] = [7] * 500 + [8] * 500
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v long")
    got = {r["g"]: (r["n"], r["least"], r["median"]) for r in exact_medians(rows, ["g"], "v", 100).collect()}
    assert got == {g: (len(vs), min(vs), statistics.median(vs)) for g, vs in groups.items()}
