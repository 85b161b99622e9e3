"""Global-order operators that stay distributed.

An unpartitioned window (``Window.orderBy`` without ``partitionBy``) runs in one
task.  The helpers here instead cut the order key into contiguous ranges
(buckets), work inside each bucket, and stitch buckets together with a prefix over the per-bucket summaries.  The
summary table has one row per bucket, so it is small and of known size and is
broadcast back.  Rows are numbered by ranges of the full sort key, so a hot value
of the first key column is still split across buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import work_path

ROWS_PER_BUCKET = 2_000_000
BUCKET = "_bucket"


MIN_ROWS_PER_BUCKET = 1_000
ROWS_PER_TASK = 1_000_000


def _bucket_count(df: DataFrame, rows: int, rows_per_bucket: int) -> int:
    """Enough buckets for ``rows_per_bucket`` rows each, and at least one per shuffle
    partition so the bucketed window runs in parallel (fewer only for tiny inputs)."""
    parallel = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(math.ceil(rows / max(1, rows_per_bucket)),
                 min(parallel, math.ceil(rows / MIN_ROWS_PER_BUCKET)))
    return max(1, wanted)


def task_count(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks take in ``rows`` rows with about ``rows_per_task`` each; at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def global_row_number(df: DataFrame, order_cols: list[str], out: str = "pos") -> DataFrame:
    """Number rows 1..n by ``order_cols`` ascending across the whole table, without gaps.

    ``order_cols`` must make a total order (end with a unique column).  Rows are range
    partitioned by the full sort key and sorted within partitions; a row's place comes from
    ``monotonically_increasing_id`` (partition in the high bits, row index in the low 33).
    The numbered rows are written once under the checkpoint folder, so the counts per
    partition and the rows come from the same partitioning."""
    path = work_path(df.sparkSession, "row_number")
    (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
     .withColumn("_id", F.monotonically_increasing_id())
     .withColumn(BUCKET, F.shiftright("_id", 33))
     .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_id")
     .write.parquet(path))
    numbered = df.sparkSession.read.parquet(path)
    sizes = numbered.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        BUCKET,
        F.coalesce(F.sum("_n").over(Window.orderBy(BUCKET)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), BUCKET)
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop(BUCKET, "_local", "_offset"))


def linear_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET
                  ) -> tuple[DataFrame, int]:
    """Add ``_bucket`` = (order - min) div width for an integer order column.  One pass
    over the column finds min, max and count; no sample reaches the driver and any
    number of buckets costs the same.  With unique order values a bucket holds at most
    ``width`` rows."""
    stats = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    low, high, rows = stats[0], stats[1], stats[2]
    if not rows:
        return df.withColumn(BUCKET, F.lit(0)), 1
    buckets = _bucket_count(df, rows, rows_per_bucket)
    width = max(1, math.ceil((high - low + 1) / buckets))
    bucket = F.floor((F.col(order_col) - F.lit(low)) / F.lit(width)).cast("long")
    return df.withColumn(BUCKET, bucket), buckets


def with_prefix_max(df: DataFrame, order_col: str, value: Column | str, out: str,
                    inclusive: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows whose ``order_col`` is smaller (or equal,
    when ``inclusive``).  ``order_col`` is an integer arrival order such as an offset.

    This is the event-time watermark a row sees when rows arrive in ``order_col`` order.
    The per-bucket summary has one row per bucket; its prefix is taken over that small
    table and broadcast back.
    """
    value = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_v", value)
    bucketed, buckets = linear_bucket(staged, order_col, rows_per_bucket)
    end = 0 if inclusive else -1
    local = F.max("_v").over(Window.partitionBy(BUCKET).orderBy(order_col)
                             .rangeBetween(Window.unboundedPreceding, end))
    summary = bucketed.groupBy(BUCKET).agg(F.max("_v").alias("_bmax"))
    before = summary.select(
        BUCKET, F.max("_bmax").over(Window.orderBy(BUCKET)
                                    .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (bucketed.repartition(buckets, BUCKET).withColumn("_local", local)
            .join(F.broadcast(before), BUCKET, "left")
            .withColumn(out, F.greatest("_before", "_local"))
            .drop("_v", "_local", "_before", BUCKET))
