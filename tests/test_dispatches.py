"""Dispatches matched to violations from two streams, against a plain join in SQL."""

import os
import tempfile

import pytest

from kestrel.streaming import dispatches
from kestrel.streaming.jobs import run_stream
from oracle import assert_same_rows
from test_arrivals import stream_in_parts


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_outcomes_match_expected_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = dispatches.reconcile_dispatches(spark, data_dir)
    assert_same_rows(got, data_dir, dispatches.RECONCILE_DISPATCHES_SQL)


def test_outcomes_across_micro_batches(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tables = {n: spark.read.parquet(os.path.join(data_dir, n + ".parquet"))
              for n in ("road_passes", "dispatches", "monitor_info")}
    matcher = dispatches.DispatchMatcher(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    events = dispatches.violation_events(
        stream_in_parts(spark, tables["road_passes"], "seq", 4), tables["monitor_info"]).unionByName(
        dispatches.dispatch_events(stream_in_parts(spark, tables["dispatches"], "seq", 4)))
    run_stream(events.writeStream.foreachBatch(matcher.update), matcher.folder + "/_checkpoint")
    assert_same_rows(matcher.results(spark), data_dir, dispatches.RECONCILE_DISPATCHES_SQL)
    alerts = spark.read.parquet(matcher.folder + "/alerts")
    assert alerts.select("outcome").distinct().collect() == [("not_handled",)]
    assert alerts.select("batch_id").distinct().count() > 1  # alerts don't wait for the end
    waiting = spark.read.parquet(matcher.folder + "/judged/batch_id=3").where("not closed")
    assert 0 < waiting.count() < 0.5 * spark.read.parquet(matcher.folder + "/judged").where("closed").count()


def test_late_rows_and_limits(spark):
    # made-up passes and dispatches of one car; each list is a micro-batch
    hour = 3_600_000
    batches = [
        [("violation", 1, "AB-12345", 10 * hour), ("dispatch", 1, "AB-12345", 10 * hour + 300_000),
         ("dispatch", 2, None, 10 * hour)],
        [("dispatch", 3, "AB-12345", 10 * hour + 299_999), ("dispatch", 4, "AB-12345", 10 * hour - 1),
         ("violation", 2, "AB-12345", 10 * hour + 1)],
        [("violation", 9, "ZZ-99999", 30 * hour), ("dispatch", 9, "ZZ-99999", 30 * hour)],
        [("violation", 10, "AB-12345", 10 * hour)]]  # a day late: still gets an outcome
    matcher = dispatches.DispatchMatcher(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, rows in enumerate(batches):
        matcher.update(spark.createDataFrame(
            [(k, n, car, "0001", t, n) for k, n, car, t in rows],
            "kind string, id long, car string, monitor_id string, time long, offset long"), i)
    got = {(r["outcome"], r["violation_seq"], r["dispatch_id"]) for r in matcher.results(spark).collect()}
    assert got == {("handled", 1, 3), ("handled", 2, 3), ("dispatch_only", None, 2), ("dispatch_only", None, 4),
                   ("handled", 9, 9), ("not_handled", 10, None)}
