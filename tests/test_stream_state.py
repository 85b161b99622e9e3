"""Keyed state across micro-batches gives the batch results."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.plans import traffic
from kestrel.streaming import state
from kestrel.streaming.jobs import run_stream
from kestrel.streaming.state import cloned_plate_stream


def _split_into_files(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ascending ``order_col``, one after another, so a
    file stream reads them as successive micro-batches."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _collect_stream(spark, stream_df, root):
    run_stream(stream_df.writeStream.format("parquet").option("path", root + "/out"),
               root + "/ck")
    return spark.read.parquet(root + "/out")


def test_cloned_plates_across_micro_batches(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(data_dir, "road_passes.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(raw, "seq", root + "/in", 3)
    stream = (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
              .parquet(root + "/in/*"))
    got = sorted(_collect_stream(spark, cloned_plate_stream(stream), root).collect())
    want = sorted(traffic.cloned_plate_alerts(traffic.valid_passes(raw)).collect())
    assert got == want and got


def test_congestion_stream_equals_batch_on_ordered_input(spark, data_root):
    from kestrel.streaming.jobs import congestion_stream
    data_dir = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(data_dir, "road_passes.parquet"))
    # made-up ordered variant: offsets re-numbered in event-time order, so no pass is late
    ordered = traffic.valid_passes(raw).withColumn(
        "seq", F.row_number().over(Window.orderBy("action_time", "seq")).cast("long"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(ordered, "seq", root + "/in", 3)
    # a made-up far-future pass closes every window
    spark.createDataFrame([(10**9, 4_000_000_000_000, "9999", "0", "ZZ-99999", 1.0, "0", "0")],
                          ordered.schema).coalesce(1).write.parquet(root + "/in/part9")
    stream = (spark.readStream.schema(ordered.schema).option("maxFilesPerTrigger", 1)
              .parquet(root + "/in/*"))
    got = sorted(tuple(r) for r in _collect_stream(spark, congestion_stream(stream), root)
                 .where(F.col("window_start") < 3_000_000_000_000).collect())
    want = sorted(tuple(r) for r in traffic.rank_congested_monitors(ordered).collect())
    assert got == want and got
