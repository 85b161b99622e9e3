"""Streams that read a table which changes while they run."""

import os
import tempfile

from kestrel.plans.traffic import valid_passes
from kestrel.streaming import jobs
from test_arrivals import stream_in_parts


def test_a_changed_limit_holds_from_the_next_batch(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "road_passes.parquet"))
    root, reads = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    monitors = valid_passes(raw).select("monitor_id").distinct().collect()

    def limits():  # made-up limits: 50, then 60, ...
        reads.append(1)
        return spark.createDataFrame([(m, 40 + 10 * len(reads)) for m, in monitors if m != "0042"],
                                     "monitor_id string, speed_limit int")

    jobs.limit_lookup_stream(stream_in_parts(spark, raw, "seq", 3), limits, root + "/data", root + "/ck", "1 second")
    rows = spark.read.parquet(root + "/data")
    assert rows.drop("batch_id", "speed_limit").distinct().count() == rows.count() == valid_passes(raw).count()
    seen = {(r[0], r[1]) for r in rows.where("monitor_id <> '0042'").select("batch_id", "speed_limit").distinct().collect()}
    assert seen == {(0, 50), (1, 60), (2, 70)}
    assert rows.where("monitor_id = '0042' and speed_limit is not null").count() == 0


def test_online_recall_heeds_a_history_from_other_runs(spark):
    # made-up views, all strong; items 1 and 2 are like 11, 12 and 13
    schema = "sn string, item_id bigint, duration bigint, time string, channel string"
    actions = spark.createDataFrame([("a", 1, 90, "", "1"), ("b", 2, 90, "", "2"), ("a", 2, 90, "", "3"),
                                     ("b", 3, 90, "", "3")], schema)
    items = spark.createDataFrame([(1, 100), (2, 100), (3, 100)], "id bigint, length bigint")
    similar = spark.createDataFrame([(1, 11), (1, 12), (2, 12), (2, 13)], "item_id bigint, other_id bigint")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for run in ("first", "second"):
        for i in range(3):
            actions.where(f"channel = '{i + 1}'").coalesce(1).write.parquet(f"{root}/{run}/part{i}")
        if run == "second":  # a viewer who is new in this run
            spark.createDataFrame([("c", 1, 90, "", "")], schema).coalesce(1).write.parquet(f"{root}/{run}/part9")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{run}/*")
        jobs.online_recall_stream(spark, stream, items, similar, root + "/history", run, f"{root}/ck_{run}", "1 second")
    rows = [tuple(r) for r in spark.read.parquet(root + "/history").select("run", "batch_id", "sn", "item_id").collect()]
    assert sorted(rows) == [("first", 0, "a", 11), ("first", 0, "a", 12), ("first", 1, "b", 12), ("first", 1, "b", 13),
                            ("first", 2, "a", 13), ("second", 3, "c", 11), ("second", 3, "c", 12)]
