"""Traffic rules on small rows built here (made up for the tests) and brute-force
checks of the arrival-order state machines."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.operators.joins import join_hot_keys, join_salted, salted_count
from kestrel.operators.ordering import global_row_number, task_count, with_prefix_max
from kestrel.plans import traffic
from kestrel.sources import tables

PASS_SCHEMA = "seq bigint, action_time bigint, monitor_id string, car string, speed double"


def passes(spark, rows):
    return spark.createDataFrame(rows, PASS_SCHEMA)


def brute_force_alerts(rows):
    by_car = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["seq"]):
        by_car[r["car"]].append(r)
    out = set()
    for car, items in by_car.items():
        anchor = None
        for p in items:
            if anchor is None:
                anchor = p
                continue
            if abs(p["action_time"] - anchor["action_time"]) // 1000 <= 10:
                first = anchor["monitor_id"] if p["action_time"] > anchor["action_time"] else p["monitor_id"]
                second = anchor["monitor_id"] if p["action_time"] < anchor["action_time"] else p["monitor_id"]
                out.add((p["seq"], car, first, second, p["action_time"]))
                anchor = None
            elif p["action_time"] > anchor["action_time"]:
                anchor = p
    return out


def test_cloned_plate_gap_boundaries(spark):
    rows = [(1, 0, "0001", "AA-00001", 50.0), (2, 10_999, "0002", "AA-00001", 50.0),
            (3, 100_000, "0003", "AA-00001", 50.0), (4, 111_000, "0004", "AA-00001", 50.0),
            (5, 111_000, "0005", "AA-00001", 50.0)]
    got = {tuple(r) for r in traffic.cloned_plate_alerts(passes(spark, rows)).collect()}
    # 10,999 ms is within "10 seconds"; 11,000 ms is not; equal times show p twice
    assert got == {(2, "AA-00001", "0001", "0002", 10_999), (5, "AA-00001", "0005", "0005", 111_000)}


def test_cloned_plates_match_brute_force(spark, data_root):
    for folder in ["sf0.001", "odd"]:
        valid = traffic.load_valid_passes(spark, os.path.join(data_root, folder))
        rows = [r.asDict() for r in valid.select("seq", "car", "action_time", "monitor_id").collect()]
        got = {tuple(r) for r in traffic.cloned_plate_alerts(valid).collect()}
        assert got == brute_force_alerts(rows)
        assert got


def test_speed_jump_of_exactly_30_is_not_flagged(spark):
    rows = [(1, 0, "0001", "AA-00001", 40.0), (2, 1, "0001", "AA-00001", 70.0),
            (3, 2, "0001", "AA-00001", 100.5), (4, 3, "0001", "AA-00001", 0.0),
            (5, 4, "0001", "AA-00001", 90.0)]
    got = {r.seq: r.flagged for r in traffic.speed_jump_flags(passes(spark, rows), 30.0, 2).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_keyed_scans_cross_chunks(spark):
    rows = [(i, i * 10, "0001", "AA-00001" if i % 3 else "BB-00002", float(i)) for i in range(1, 40)]
    df = passes(spark, rows)
    prev = traffic.speed_jump_flags(df, 30.0, chunk_width=4)
    by_car = defaultdict(list)
    for r in rows:
        by_car[r[3]].append(r)
    want = {}
    for items in by_car.values():
        last = None
        for r in items:
            want[r[0]] = last
            last = r[4]
    assert {r.seq: r.prev_speed for r in prev.collect()} == want


def test_skew_helpers_equal_plain_forms(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    valid = traffic.load_valid_passes(spark, data_dir).select("seq", "car", "monitor_id", "speed")
    monitors = spark.read.parquet(os.path.join(data_dir, "monitor_info.parquet")).select(
        "monitor_id", "road_id", "speed_limit")
    plain = sorted(valid.join(monitors, "monitor_id").collect())
    assert sorted(join_salted(valid, monitors, "monitor_id", "seq", 7).collect()) == plain
    assert sorted(join_hot_keys(valid, monitors, "monitor_id", "seq", salts=5)
                  .select(*valid.join(monitors, "monitor_id").columns).collect()) == plain
    counts = dict(valid.groupBy("monitor_id").count().collect())
    assert dict(salted_count(valid, "monitor_id", "seq", 10).collect()) == counts


def test_global_order_helpers_with_many_buckets(spark):
    rows = [(i, float(i % 7)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "seq bigint, speed double")
    want = {seq: i + 1 for i, (seq, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for coalesce in ("true", "false"):  # one range, and one per shuffle partition
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        numbered = global_row_number(df, ["speed", "seq"], "pos")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert {r.seq: r.pos for r in numbered.collect()} == want
    maxed = with_prefix_max(df.withColumn("t", (F.col("seq") * 37) % 1000), "seq", "t", "m",
                            rows_per_bucket=100)
    best, want_max = None, {}
    for seq, _ in rows:
        want_max[seq] = best
        t = (seq * 37) % 1000
        best = t if best is None else max(best, t)
    assert {r.seq: r.m for r in maxed.collect()} == want_max


def test_sampled_top_monitors_within_allowed_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    true = dict(traffic.load_valid_passes(spark, data_dir).groupBy("monitor_id").count().collect())
    ranked = sorted(true.values(), reverse=True)
    got = traffic.sampled_top_monitors(spark, data_dir).collect()
    assert len(got) == 5
    for r in got:
        assert abs(r.est_count - true[r.monitor_id]) <= 4 * (9 * true[r.monitor_id]) ** 0.5 + 10
    if ranked[0] > 2 * ranked[5]:
        assert got[0].monitor_id == max(true, key=true.get)


def test_page_rank_small_graph(spark):
    from kestrel.plans.graph import page_rank
    edges = spark.createDataFrame([("A", "B", 1), ("A", "C", 1), ("B", "C", 1), ("C", "A", 1),
                                   ("D", "C", 1)], "src string, dst string, weight bigint")
    ranks = dict(page_rank(edges, 10).collect())
    # hand iteration of the same rule
    r = {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0}
    out = {"A": ["B", "C"], "B": ["C"], "C": ["A"], "D": ["C"]}
    for _ in range(10):
        got = defaultdict(float)
        for s, ds in out.items():
            if s in r:
                for d in ds:
                    got[d] += r[s] / len(ds)
        r = {k: 0.15 + 0.85 * v for k, v in got.items()}
    assert set(ranks) == set(r)
    for k in r:
        assert abs(ranks[k] - r[k]) < 1e-9


def test_clean_stream_equals_batch(spark, data_root):
    from kestrel.streaming.jobs import clean_road_passes
    data_dir = os.path.join(data_root, "odd")
    streamed = sorted(clean_road_passes(spark, data_dir).collect())
    assert streamed == sorted(traffic.load_valid_passes(spark, data_dir).collect())


def test_plans_avoid_single_task_windows(spark, data_root):
    df = traffic.global_speed_rank(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cloned_plates_with_hot_plates_split_into_chunks(spark, data_root):
    valid = traffic.load_valid_passes(spark, os.path.join(data_root, "sf0.01")).cache()
    rows = [r.asDict() for r in valid.select("seq", "car", "action_time", "monitor_id").collect()]
    # every plate with at least 0.1% of a full sample counts as hot; chunks of 500 offsets
    got = {tuple(r) for r in traffic.cloned_plate_alerts(
        valid, chunk_width=500, hot_fraction=1.0, hot_share=0.001).collect()}
    assert got == brute_force_alerts(rows) and got


def test_second_runs_respect_earlier_tables(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    tracks = traffic.violator_tracks(spark, data_dir)
    first = tracks.limit(1).withColumn("row_key", F.lit("earlier"))  # made up: a track of an earlier run
    first.write.parquet(str(tmp_path / "tracks"))
    again = traffic.violator_tracks(spark, data_dir, str(tmp_path / "tracks"))
    assert sorted(again.collect()) == sorted(tracks.union(first).collect())

    daily = traffic.first_violation_per_day(spark, data_dir)
    kept = daily.limit(1).withColumn("seq", F.lit(-1).cast("long"))  # made up: an earlier alert of that day
    kept.write.parquet(str(tmp_path / "daily"))
    again = traffic.first_violation_per_day(spark, data_dir, str(tmp_path / "daily")).collect()
    assert len(again) == daily.count() and [r.seq for r in again].count(-1) == 1


def test_counted_passes_are_dealt_by_their_number(spark, tmp_path, monkeypatch):
    rows = [(i, i, "0001", "c", "AA-00001", 50.0, "1", "01") for i in range(40)]  # made-up passes
    raw = spark.createDataFrame(rows + rows[:5], tables.ROAD_PASSES)
    raw.coalesce(1).write.parquet(str(tmp_path / "road_passes.parquet"))
    monkeypatch.setattr(traffic, "task_count", lambda spark, rows: task_count(spark, rows, 5))
    counts = traffic.sliding_pass_count(spark, str(tmp_path))
    assert counts.rdd.getNumPartitions() == 9  # 45 rows, 5 per task
    assert {r.window_start: r.pass_count for r in counts.collect()} == {-2000: 40, 0: 40}
    assert task_count(spark, 220_000_000) == 220
