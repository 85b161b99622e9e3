"""Streams judged arrival by arrival: any division into micro-batches gives the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.plans import traffic
from kestrel.streaming import monitors
from kestrel.streaming.jobs import run_stream
from oracle import assert_same_rows


def stream_in_parts(spark, table, order_col, parts):
    """``table`` as a stream of ``parts`` successive micro-batches in ``order_col`` order; the
    last row of each part comes again in the next, as after a lost acknowledgement."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    edges = [0.0] + [i / parts for i in range(1, parts)] + [1.0]
    bounds = table.approxQuantile(order_col, edges, 0.0)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        table.where(F.col(order_col).between(low, high)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*"))


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("name", ["congestion_windows", "speed_windows", "count_windows"])
def test_windows_equal_batch_on_disordered_input(spark, data_root, name, parts):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "road_passes.parquet"))
    windows = getattr(monitors, name)(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream = monitors.pass_stream(stream_in_parts(spark, raw, "seq", parts), "monitor_id", "speed")
    run_stream(stream.writeStream.foreachBatch(windows.update), windows.folder + "/_checkpoint")
    passes = traffic.valid_passes(raw)
    expected = {"congestion_windows": lambda: traffic.rank_congested_monitors(passes),
                "speed_windows": lambda: traffic.monitor_speed_windows(passes, 5_000, 1_000, 5_000),
                "count_windows": lambda: traffic.watermarked_counts(passes)}[name]().collect()
    got = windows.results(spark)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected))
    closed = spark.read.parquet(windows.folder + "/closed")
    assert closed.select("batch_id").distinct().count() == parts
    assert 0 < closed.count() < len(expected)  # the last windows are still open
    if parts > 1 and name == "count_windows":  # a replayed batch replaces its own output
        bound = raw.approxQuantile("seq", [1 - 1 / parts], 0.0)[0]
        part = monitors.pass_stream(raw.where(F.col("seq") >= bound), "monitor_id", "speed")
        windows.update(part, parts - 1)
        assert sorted(map(tuple, windows.results(spark).collect())) == sorted(map(tuple, expected))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["top_congested_monitors", "monitor_avg_speed", "watermarked_pass_count",
                                  "route_late_passes"])
def test_live_reports_match_expected_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(monitors, name)(spark, data_dir), data_dir, getattr(traffic, name.upper() + "_SQL"))


def test_late_passes_go_to_their_own_output(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "road_passes.parquet"))
    routes = monitors.LateRoutes(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream = monitors.pass_stream(stream_in_parts(spark, raw, "seq", 3))
    run_stream(stream.writeStream.foreachBatch(routes.update), routes.folder + "/_checkpoint")
    expected = sorted(map(tuple, traffic.late_pass_routes(traffic.valid_passes(raw)).collect()))
    assert sorted(map(tuple, routes.results(spark).collect())) == expected
    counted, late = (spark.read.parquet(f"{routes.folder}/{name}") for name in ("counted", "late"))
    assert late.where("channel <> 'late'").count() == 0 < late.count()
    assert counted.count() + late.count() == len(expected)
    # a window fires on closing and once more for each update, with all its passes so far
    passes = {}
    for seq, start, channel in expected:
        if channel != "late":
            passes.setdefault(start, []).append((channel == "update", seq))
    want = set()
    for start, rows in passes.items():
        on_time = sum(not update for update, _ in rows)
        want |= {(start, None, on_time)} if on_time else set()
        want |= {(start, seq, on_time + i + 1) for i, (_, seq) in enumerate(sorted(r for r in rows if r[0]))}
    fired = [tuple(r) for r in spark.read.parquet(routes.folder + "/firings").drop("batch_id").collect()]
    assert len(fired) == len(set(fired)) and set(fired) <= want
    largest = traffic.valid_passes(raw).agg(F.max("action_time")).first()[0]
    assert {w for w in want if w[0] + 4_999 <= largest - 2_000} == set(fired)


@pytest.mark.parametrize("parts", [2, 5])
def test_totals_do_not_depend_on_the_files(spark, data_root, parts):
    from kestrel.streaming import jobs
    folder = os.path.join(data_root, "sf0.001")
    receipts = spark.read.parquet(os.path.join(folder, "till_receipts.parquet"))
    batches = jobs.field_totals(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lines = jobs.line_amounts(stream_in_parts(spark, receipts, "seq", parts))
    run_stream(lines.writeStream.foreachBatch(batches.update), batches.folder + "/_checkpoint")
    assert_same_rows(batches.results(spark), folder, jobs.MICROBATCH_FIELD_TOTAL_SQL)
