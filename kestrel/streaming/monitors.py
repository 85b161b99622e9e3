"""Live reports on the pass stream, exact for every arrival order and division into batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.traffic import busiest_monitors, normalised_pass, rejection_reason, with_mean_speed
from kestrel.session import work_path
from kestrel.sources.tables import read_stream
from kestrel.streaming.arrivals import ArrivalClock, ArrivalWindows
from kestrel.streaming.jobs import run_stream
from kestrel.streaming.windows import Agg, micro_units, pane_start


def pass_stream(raw: DataFrame, *columns: str) -> DataFrame:
    """The valid passes of a raw stream, normalised; redeliveries are still in it."""
    return raw.where(rejection_reason().isNull()).select(*normalised_pass()).select("seq", "action_time", *columns)


def _speed_windows(folder: str, size_ms: int, slide_ms: int, build) -> ArrivalWindows:
    sums = [Agg("car_count", "count"), Agg("_micro_sum", "sum", micro_units(F.col("speed")))]
    return ArrivalWindows(folder, size_ms, slide_ms, 5_000, ["monitor_id"], sums, build)


def congestion_windows(folder: str) -> ArrivalWindows:
    """Every minute the three busiest monitors of the last five minutes, 5 s watermark."""
    return _speed_windows(folder, 300_000, 60_000, lambda windows: busiest_monitors(with_mean_speed(windows)))


def speed_windows(folder: str) -> ArrivalWindows:
    """Mean speed per monitor in 5 s windows sliding by 1 s, 5 s watermark."""
    return _speed_windows(folder, 5_000, 1_000, with_mean_speed)


def count_windows(folder: str) -> ArrivalWindows:
    """Passes per monitor in 10 s windows, 3 s watermark."""
    return ArrivalWindows(folder, 10_000, 10_000, 3_000, ["monitor_id"], [Agg("pass_count", "count")])


def _run(spark: SparkSession, data_dir: str, windows: ArrivalWindows, *columns: str) -> DataFrame:
    passes = pass_stream(read_stream(spark, data_dir, "road_passes"), *columns)
    run_stream(passes.writeStream.foreachBatch(windows.update), f"{windows.folder}/_checkpoint")
    return windows.results(spark)


def top_congested_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion report from the live pass stream: each five-minute window is ranked once,
    when it closes; windows still open at the end follow as they stand."""
    return _run(spark, data_dir, congestion_windows(work_path(spark, "congestion")), "monitor_id", "speed")


def monitor_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and passes per monitor from the live pass stream, each window written once."""
    return _run(spark, data_dir, speed_windows(work_path(spark, "monitor_speed")), "monitor_id", "speed")


def watermarked_pass_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes per monitor and 10 s window from the live pass stream, each window written once."""
    return _run(spark, data_dir, count_windows(work_path(spark, "pass_count")), "monitor_id")


@dataclass
class LateRoutes:
    """Tumbling windows that stay correctable for ``grace_ms`` after they close.

    A pass is ``on_time`` while its window is open, an ``update`` within the grace period and
    ``late`` after it.  ``folder`` receives ``counted`` (on-time passes and updates), ``late``
    and ``firings``: a window fires with its passes when it closes, and again, with all its
    passes so far, for each update."""
    folder: str
    size_ms: int = 5_000
    delay_ms: int = 2_000
    grace_ms: int = 3_000

    def __post_init__(self):
        self.clock = ArrivalClock(f"{self.folder}/clock")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last_offset, largest = self.clock.before(spark, batch_id)
        rows = self.clock.fresh(batch.select("seq", "action_time"), last_offset).persist()
        start = pane_start(F.col("action_time"), self.size_ms)
        end = start + self.size_ms - 1
        channel = (F.when(F.col("cutoff").isNull() | (F.col("cutoff") < end), F.lit("on_time"))
                   .when(F.col("cutoff") < end + self.grace_ms, F.lit("update")).otherwise(F.lit("late")))
        routed = (self.clock.cutoffs(rows, largest, self.delay_ms)
                  .select("seq", start.alias("window_start"), channel.alias("channel")).persist())
        routed.where("channel <> 'late'").write.mode("overwrite").parquet(f"{self.folder}/counted/batch_id={batch_id}")
        routed.where("channel = 'late'").write.mode("overwrite").parquet(f"{self.folder}/late/batch_id={batch_id}")
        now = self.clock.advance(rows, last_offset, largest, batch_id)
        self._fire(spark, routed, batch_id, largest, now)
        routed.unpersist()
        rows.unpersist()

    def _fire(self, spark: SparkSession, routed: DataFrame, batch_id: int, largest: int | None, now: int | None) -> None:
        counts = routed.groupBy("window_start").agg(
            F.count_if(F.col("channel") == "on_time").alias("on_time"),
            F.lit(0).cast("long").alias("updates_before"), F.count_if(F.col("channel") == "update").alias("updates"))
        if batch_id:
            earlier = spark.read.parquet(f"{self.folder}/open/batch_id={batch_id - 1}").select(
                "window_start", "on_time", (F.col("updates_before") + F.col("updates")).alias("updates_before"),
                F.lit(0).cast("long").alias("updates"))
            if largest is not None:  # windows past their grace period never fire again
                earlier = earlier.where(F.col("window_start") + self.size_ms - 1 + self.grace_ms
                                        > largest - self.delay_ms)
            counts = counts.unionByName(earlier).groupBy("window_start").agg(
                *[F.sum(c).alias(c) for c in ("on_time", "updates_before", "updates")])
        counts.write.mode("overwrite").parquet(f"{self.folder}/open/batch_id={batch_id}")
        counts = spark.read.parquet(f"{self.folder}/open/batch_id={batch_id}")

        def closed(largest: int | None):
            return F.lit(False) if largest is None else \
                F.col("window_start") + self.size_ms - 1 <= largest - self.delay_ms

        first = counts.where(closed(now) & ~closed(largest) & (F.col("on_time") > 0)).select(
            "window_start", F.lit(None).cast("long").alias("update_seq"), F.col("on_time").alias("pass_count"))
        nth = F.row_number().over(Window.partitionBy("window_start").orderBy("seq"))
        again = (routed.where("channel = 'update'").withColumn("nth", nth).join(counts, "window_start")
                 .select("window_start", F.col("seq").alias("update_seq"),
                         (F.col("on_time") + F.col("updates_before") + F.col("nth")).alias("pass_count")))
        first.unionByName(again).write.mode("overwrite").parquet(f"{self.folder}/firings/batch_id={batch_id}")

    def results(self, spark: SparkSession) -> DataFrame:
        """Every pass with its window and channel, from the two outputs."""
        outputs = [spark.read.parquet(f"{self.folder}/{name}").drop("batch_id") for name in ("counted", "late")]
        return outputs[0].unionByName(outputs[1])


def route_late_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the live pass stream: passes that their 5 s window still counts to one output, late
    ones to another."""
    routes = LateRoutes(work_path(spark, "late_passes"))
    passes = pass_stream(read_stream(spark, data_dir, "road_passes"))
    run_stream(passes.writeStream.foreachBatch(routes.update), f"{routes.folder}/_checkpoint")
    return routes.results(spark)
