"""Declared schemas of the domain tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROAD_PASSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("action_time", T.LongType()),
    T.StructField("monitor_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("car", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("area_id", T.StringType()),
])

MONITOR_INFO = T.StructType([
    T.StructField("monitor_id", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("speed_limit", T.IntegerType()),
    T.StructField("monitor_name", T.StringType()),
])

USER_ACTION = T.StructType([
    T.StructField("sn", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("channel", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

DISPATCHES = T.StructType([
    T.StructField("dispatch_id", T.LongType()),
    T.StructField("car", T.StringType()),
    T.StructField("monitor_id", T.StringType()),
    T.StructField("dispatched_at", T.LongType()),
    T.StructField("seq", T.LongType()),
])

TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "ticks": TICKS,
    "dispatches": DISPATCHES,
    "till_receipts": ACCESS_LOG,  # raw lines with the same fields
    "road_passes": ROAD_PASSES,
    "monitor_info": MONITOR_INFO,
    "user_action": USER_ACTION,
    "access_log": ACCESS_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; columns are pruned by later selects."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.  The path is a glob, so a
    table stored as one file and a table stored as a folder of files both stream, and
    files added later are picked up."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")
