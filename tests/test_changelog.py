"""The trade changelog against its definition in SQL, whole and in micro-batches."""

import os
import tempfile

import pytest

from kestrel.streaming import changelog
from kestrel.streaming.jobs import run_stream
from oracle import assert_same_rows
from test_arrivals import stream_in_parts


@pytest.mark.parametrize("folder,parts", [("sf0.001", 1), ("sf0.01", 4), ("odd", 3)])
def test_changes_match_expected_sql(spark, data_root, folder, parts):
    data_dir = os.path.join(data_root, folder)
    ticks = spark.read.parquet(os.path.join(data_dir, "ticks.parquet"))
    join = changelog.ChangelogJoin(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream = changelog.timed_ticks(stream_in_parts(spark, ticks, "seq", parts))
    run_stream(stream.writeStream.foreachBatch(join.update), join.folder + "/_checkpoint")
    changes = spark.read.parquet(join.folder + "/changes").drop("batch_id")
    assert_same_rows(changes, data_dir, changelog.CHANGELOG_LEFT_JOIN_SQL)


def test_waiting_rows_expire(spark):
    # made-up ticks: one busy instrument for ten minutes, a minute per batch
    join = changelog.ChangelogJoin(tempfile.mkdtemp(prefix="run-", dir="/tmp"), reach_ms=1_000, wait_ms=5_000)
    waiting = []
    for minute in range(10):
        rows = [(minute * 600 + i, "trade" if i % 2 else "quote", "XX", minute * 60_000 + i * 100) for i in range(600)]
        join.update(spark.createDataFrame(rows, "seq long, feed string, code string, ms long"), minute)
        waiting.append(spark.read.parquet(f"{join.folder}/waiting/batch_id={minute}").count())
    assert len(set(waiting)) == 1 and waiting[0] < 80
    changes = spark.read.parquet(join.folder + "/changes")
    assert changes.count() == changes.distinct().count() < 6000 * 12
