"""General operators on small example rows (made up for the tests, or the classic
examples of each operation)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.functions import columns as C
from kestrel.operators import relational as R


def test_keyed_aggregates(spark):
    pairs = spark.createDataFrame(
        [("A", 1, 0, 1), ("B", 2, 0, 2), ("B", 3, 0, 3), ("B", 4, 1, 4), ("B", 5, 1, 5),
         ("C", 1, 1, 6), ("A", 2, 1, 7)], "k string, v int, bucket int, seq int")
    assert dict(R.sum_by_key(pairs, "k", "v").collect()) == {"A": 3, "B": 14, "C": 1}
    assert dict(R.concat_by_bucket(pairs, "k", "bucket", "v", "seq").collect()) == \
        {"A": "1_$2_", "B": "2_@3$4_@5", "C": "1_"}
    assert dict(R.distinct_concat(pairs, "k", "bucket").collect()) == \
        {"A": "0||1", "B": "0||1", "C": "1"}
    other = spark.createDataFrame(
        [("a", 1, 0), ("b", 2, 0), ("b", 3, 0), ("a", 3, 1), ("b", 4, 1), ("a", 5, 1)],
        "k string, v int, bucket int")
    assert dict(R.sum_of_bucket_max(other, "k", "bucket", "v").collect()) == {"a": 6, "b": 7}
    assert dict(R.avg_by_key(spark.createDataFrame([("x", 1.0), ("x", 1.01)], "k string, v double"),
                             "k", "v").collect()) == {"x": 1.01}


def test_lookup_with_default(spark):
    dim = spark.createDataFrame([("abc", 18), ("def", 29), ("ghk", 15)], "name string, age int")
    words = spark.createDataFrame([(w,) for w in ["abc", "def", "ghk", "ztf", "abc"]], "name string")
    got = sorted(tuple(r) for r in R.lookup_with_default(words, dim, "name", "age", 0).collect())
    assert got == [("abc", 18), ("abc", 18), ("def", 29), ("ghk", 15), ("ztf", 0)]


def test_min_max_on_empty_input_gives_no_row(spark):
    empty = spark.createDataFrame([], "v double")
    assert R.global_min_max(empty, "v").count() == 0
    some = spark.createDataFrame([(1.0,), (5.0,), (None,)], "v double")
    assert tuple(R.global_min_max(some, "v").first()) == (5.0, 1.0)


def test_filters_and_tokens(spark):
    # made-up delimited lines
    lines = spark.createDataFrame([("a,b,c",), ("a,b,c,,",), ("a,b",), ("   ",), ("a,,c",)], "line string")
    assert sorted(r.line for r in R.drop_malformed(lines, ",", 3).collect()) == ["a,,c", "a,b,c", "a,b,c,,"]
    text = spark.createDataFrame([("who is there",), ("i think i  hear them",)], "line string")
    counts = dict(R.group_count(R.explode_tokens(text, "line", " ", "w"), ["w"]).collect())
    assert counts == {"who": 1, "is": 1, "there": 1, "i": 2, "think": 1, "hear": 1, "them": 1}
    assert R.exclude_values(text, "line", ["who is there"]).count() == 1


def test_observe_and_top_k(spark):
    df = spark.range(1, 14).withColumn("x", F.col("id") * 7)
    observed, obs = R.observe_count(df, F.col("id") % 3 == 0, "threes")
    assert observed.count() == 13 and obs.get["threes"] == 4
    top = R.top_k_values(df, "x", 3).collect()
    assert [(r.x, r.rnk) for r in top] == [(91, 1), (84, 2), (77, 3)]
    freq = spark.createDataFrame([(p,) for p in "aabbbc"], "p string")
    assert [(r.p, r.freq) for r in R.top_k_frequent(freq, "p", 2).collect()] == [("b", 3.0), ("a", 2.0)]


def test_except_history(spark):
    cand = spark.createDataFrame([("u", 1), ("u", 1), ("u", 2)], "sn string, item_id int")
    hist = spark.createDataFrame([("u", 2)], "sn string, item_id int")
    assert [tuple(r) for r in R.except_history(cand, hist, ["sn", "item_id"]).collect()] == [("u", 1)]


def test_page_rank_classic_graph(spark):
    from kestrel.plans.graph import page_rank
    edges = spark.createDataFrame(
        [(s, d, 1) for s, d in [("A", "B"), ("A", "C"), ("B", "A"), ("B", "C"), ("C", "A"),
                                ("C", "B"), ("C", "D"), ("D", "C")]], "src string, dst string, weight long")
    got = {r.node: round(r.rank, 6) for r in page_rank(edges, 10).collect()}
    assert got == {"A": 0.985024, "B": 0.985024, "C": 1.462103, "D": 0.567848}


def test_column_helpers(spark):
    df = spark.createDataFrame([("https://m.site.org/a/b?x=1#f", "2026-05-04 10:00:00", [3.0, 4.0])],
                               "url string, t string, v array<double>")
    r = df.select(C.url_first_label(F.col("url")).alias("s"), C.url_path(F.col("url")).alias("p"),
                  C.norm(F.col("v")).alias("n"), C.mean(F.col("v")).alias("m"),
                  C.utc_day(C.epoch_ms(C.parse_time(F.col("t")))).cast("string").alias("d"),
                  C.field(F.lit("a|~|b|~||~|c"), "|~|", 2).alias("f")).first()
    assert (r.s, r.p, r.n, r.m, r.d, r.f) == ("m", "a/b", 5.0, 3.5, "2026-05-04", "")
