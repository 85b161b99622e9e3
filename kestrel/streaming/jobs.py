"""Structured Streaming jobs.

Each job reads a table as a file stream, keeps its state in a checkpoint under the
shared checkpoint folder and writes through ``foreachBatch`` into one folder per
batch id, overwriting that folder on replay: a restarted query neither loses nor
duplicates rows.  Job functions run the stream until the available input is
processed and return the written table read back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_day
from kestrel.plans.traffic import DAY_MS, HOUR_MS, latest_limits, normalised_pass, rejection_reason
from kestrel.session import work_path
from kestrel.sources.files import folder_exists
from kestrel.sources.tables import read_stream, read_table
from kestrel.streaming.arrivals import ArrivalWindows
from kestrel.streaming.windows import Agg

MAX_FILE_BYTES = 256 * 1024 * 1024
# generous bytes per pass row, so that a file of this many rows stays under 256 MiB
PASS_ROW_BYTES = 128
STRONG_VIEW_SHARE = 5.0
BLACKLIST = [("u1", True), ("u2", False), ("unknown", True), ("u999999", True)]


def run_stream(writer, checkpoint: str, every: str | None = None) -> None:
    """Start a configured ``DataStreamWriter`` and run it until the available input is
    processed.  With ``every`` (an interval such as '3 seconds') its micro-batches keep that
    pace, as in a job that never ends."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime=every).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def per_batch_writer(out_dir: str, build: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing ``build(batch, id)`` to ``out_dir/batch_id=<id>``,
    replacing that folder if the batch is replayed after a failure."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch, batch_id).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


# ---------------------------------------------------------------------------
# validated pass stream

def clean_pass_stream(spark: SparkSession, raw: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Validate the raw plate-read stream: one row per offset (stateful de-duplication on
    ``seq``), valid rows normalised into ``out_dir/clean``, the rest with the first rule
    they fail into ``out_dir/quarantine``."""
    deduped = raw.dropDuplicates(["seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("reason", rejection_reason()).persist()
        staged.where(F.col("reason").isNull()).select(*normalised_pass()) \
            .write.mode("overwrite").parquet(f"{out_dir}/clean/batch_id={batch_id}")
        staged.where(F.col("reason").isNotNull()) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        staged.unpersist()

    run_stream(deduped.writeStream.foreachBatch(write), checkpoint)


def clean_road_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation stream over road_passes; return the clean pass table."""
    out = work_path(spark, "clean_passes")
    clean_pass_stream(spark, read_stream(spark, data_dir, "road_passes"), out, out + "/_checkpoint")
    return spark.read.parquet(out + "/clean").drop("batch_id")


def rolling_pass_archive(stream: DataFrame, out_dir: str, checkpoint: str,
                         max_file_bytes: int = MAX_FILE_BYTES, roll_every: str = "10 seconds") -> None:
    """Archive validated passes in folders per UTC hour bucket (``yyyy-MM-dd--HH``).  Files
    roll after ``roll_every``, and at a row count that keeps them under ``max_file_bytes``;
    the file sink's commit log makes a restarted query write each row once."""
    valid = (stream.where(rejection_reason().isNull()).select(*normalised_pass())
             .dropDuplicates(["seq"]))
    rows = valid.select("seq", "action_time", "monitor_id", "car", "speed",
                        F.concat(utc_day(F.col("action_time")).cast("string"), F.lit("--"),
                                 F.lpad(F.floor(F.pmod("action_time", F.lit(DAY_MS)) / HOUR_MS).cast("string"), 2, "0"))
                        .alias("bucket"))
    writer = (rows.writeStream.format("parquet").partitionBy("bucket")
              .option("path", out_dir).option("maxRecordsPerFile", max_file_bytes // PASS_ROW_BYTES))
    run_stream(writer, checkpoint, roll_every)


def rolling_pass_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pass stream in hourly folders; return the archived rows."""
    out = work_path(spark, "pass_archive")
    rolling_pass_archive(read_stream(spark, data_dir, "road_passes"), out + "/data",
                         out + "/_checkpoint")
    return spark.read.parquet(out + "/data").select(
        "seq", "action_time", "monitor_id", "car", "speed", "bucket")


def limit_lookup_stream(raw_passes: DataFrame, limits: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                        every: str = "5 seconds") -> None:
    """Valid passes with the speed limit of their monitor (null without one).  ``limits`` reads
    the dimension (monitor_id, speed_limit) anew for every micro-batch, so a changed limit
    holds from the next interval on."""
    passes = raw_passes.where(rejection_reason().isNull()).select(*normalised_pass()).dropDuplicates(["seq"])

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.join(limits().select("monitor_id", "speed_limit"), "monitor_id", "left").select(
            "seq", "action_time", "monitor_id", "car", "speed", "speed_limit")

    run_stream(passes.writeStream.foreachBatch(per_batch_writer(out_dir, build)), checkpoint, every)


def refreshing_limit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the pass stream with the speed limit in force, from the monitor table and its
    change log as they stand every five seconds."""
    out = work_path(spark, "limit_lookup")
    limit_lookup_stream(
        read_stream(spark, data_dir, "road_passes"),
        lambda: latest_limits(read_table(spark, data_dir, "monitor_info"), read_table(spark, data_dir, "limit_changes")),
        out + "/data", out + "/_checkpoint")
    return spark.read.parquet(out + "/data").drop("batch_id")


# ---------------------------------------------------------------------------
# log line streams

def log_tokens(lines: DataFrame, drop: list[str]) -> DataFrame:
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    return words.where((F.col("word") != "") & ~F.col("word").isin(drop))


def running_word_counts(spark: SparkSession, lines: DataFrame, store: str, checkpoint: str,
                        drop: list[str] = ("-",)) -> DataFrame:
    """Counts since the start of the stream, kept in checkpointed state; each micro-batch
    writes the counts it changed.  Returns the latest count per word."""
    counts = log_tokens(lines, list(drop)).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        per_batch_writer(store, lambda batch, _: batch))
    run_stream(writer, checkpoint)
    updates = spark.read.parquet(store)
    return (updates.groupBy("word").agg(F.max(F.struct("batch_id", "cnt")).alias("_u"))
            .select("word", F.col("_u.cnt").alias("cnt")))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the whole log stream, restartable from its checkpoint."""
    out = work_path(spark, "running_word_count")
    return running_word_counts(spark, read_stream(spark, data_dir, "access_log"),
                               out + "/updates", out + "/_checkpoint")


RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(line, ' ')) AS word FROM access_log)
WHERE word <> '' AND word <> '-' GROUP BY word
"""


def microbatch_word_count(spark: SparkSession, data_dir: str,
                          every: str = "5 seconds") -> DataFrame:
    """Word counts of each micro-batch on its own (nothing carried over), tagged with the
    batch id."""
    out = work_path(spark, "microbatch_word_count")

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return log_tokens(batch, []).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    writer = read_stream(spark, data_dir, "access_log").writeStream.foreachBatch(
        per_batch_writer(out + "/data", build))
    run_stream(writer, out + "/_checkpoint", every)
    return spark.read.parquet(out + "/data").select("batch_id", "word", "cnt")


NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def field_totals(folder: str, every_ms: int = 5_000) -> ArrivalWindows:
    """Per batch of ``every_ms`` by receive time, the number of lines with an amount and the sum
    of the amounts.  Which trigger delivers a line doesn't matter: a batch is finished once,
    by the first line received after it."""
    return ArrivalWindows(
        folder, every_ms, every_ms, 1, [], [Agg("line_count", "count"), Agg("total", "sum", F.col("amount"))],
        lambda batches: batches.select(F.timestamp_millis("window_start").alias("batch_start"), "line_count", "total"),
        time="received_ms", drop_late=False)


def line_amounts(lines: DataFrame) -> DataFrame:
    """(seq, received_ms, amount) of the lines with exactly six comma-separated fields, empty
    ones at the end not counted, whose sixth is a number."""
    fields = F.split(F.regexp_replace("line", r",+\z", ""), ",", -1)
    sixth = F.trim(F.get(fields, 5))
    return lines.where((F.size(fields) == 6) & sixth.rlike(NUMBER)).select(
        "seq", F.unix_millis("received_at").alias("received_ms"), sixth.cast("double").alias("amount"))


def microbatch_field_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts on the till lines, summed per five-second batch of the receipt stream."""
    batches = field_totals(work_path(spark, "receipt_totals"))
    lines = line_amounts(read_stream(spark, data_dir, "till_receipts"))
    run_stream(lines.writeStream.foreachBatch(batches.update), batches.folder + "/_checkpoint")
    return batches.results(spark)


MICROBATCH_FIELD_TOTAL_SQL = """
WITH f AS (SELECT received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM till_receipts),
a AS (SELECT received_at, trim(f[6], ' ') AS amount FROM f WHERE len(f) = 6)
SELECT CAST(to_timestamp(floor(epoch(received_at) / 5) * 5) AS TIMESTAMP) AS batch_start,
       count(*) AS line_count, sum(CAST(amount AS DOUBLE)) AS total
FROM a WHERE regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') GROUP BY 1
"""


# ---------------------------------------------------------------------------
# viewing action streams

def blacklist_table(spark: SparkSession, entries=BLACKLIST) -> DataFrame:
    return spark.createDataFrame(entries, "sn string, flagged boolean")


def filter_flagged_viewers(actions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop actions of viewers flagged on the blacklist (exact match); unflagged entries
    pass.  A stream-static anti join: the blacklist is broadcast when small, the stream never."""
    flagged = blacklist.where(F.col("flagged")).select("sn")
    return actions.join(flagged, "sn", "left_anti")


def blacklist_filter_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream viewing actions, dropping those of flagged blacklist viewers; return the kept rows."""
    out = work_path(spark, "blacklist_filter")
    kept = filter_flagged_viewers(read_stream(spark, data_dir, "user_action"),
                                  blacklist_table(spark))
    writer = kept.writeStream.format("parquet").option("path", out + "/data")
    run_stream(writer, out + "/_checkpoint")
    return spark.read.parquet(out + "/data").select("sn", "item_id", "duration", "time", "channel")


BLACKLIST_FILTER_ACTIONS_SQL = """
SELECT sn, item_id, duration, time, channel FROM user_action
WHERE sn NOT IN ('u1', 'unknown', 'u999999')
"""


def strong_views(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Viewing events strong enough to trigger recall: 10 * duration / length > 5."""
    lengths = items.select(F.col("id").alias("item_id"), "length")
    return (actions.join(lengths, "item_id")
            .where(F.col("duration").isNotNull() & (F.col("length") > 0)
                   & (F.lit(10.0) * F.col("duration") / F.col("length") > STRONG_VIEW_SHARE)))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per item of strong viewing events; every micro-batch writes the
    changed counts to the hot-item store, and state survives restarts."""
    out = work_path(spark, "hot_items")
    strong = strong_views(read_stream(spark, data_dir, "user_action"),
                          read_table(spark, data_dir, "item_info"))
    counts = strong.groupBy("item_id").agg(F.count(F.lit(1)).alias("hot_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        per_batch_writer(out + "/updates", lambda batch, _: batch))
    run_stream(writer, out + "/_checkpoint")
    updates = spark.read.parquet(out + "/updates")
    return (updates.groupBy("item_id").agg(F.max(F.struct("batch_id", "hot_count")).alias("_u"))
            .select("item_id", F.col("_u.hot_count").alias("hot_count")))


HOT_ITEMS_SQL = """
SELECT a.item_id, count(*) AS hot_count FROM user_action a JOIN item_info i ON a.item_id = i.id
WHERE a.duration IS NOT NULL AND i.length > 0 AND 10.0 * a.duration / i.length > 5
GROUP BY a.item_id
"""


def online_recall_stream(spark: SparkSession, actions: DataFrame, items: DataFrame, similar: DataFrame,
                         history: str, run: str, checkpoint: str, every: str = "3 seconds") -> None:
    """On each strong viewing event, recommend the item's similar items that the viewer hasn't
    been shown.  The ``history`` table outlives the stream: it holds a folder per ``run`` and
    batch id.  A batch heeds all other runs and the batches of its own run before it, and
    replaces its own folder when it is replayed."""
    events = strong_views(actions, items).select("sn", "item_id")
    schema = "sn string, item_id bigint, run string, batch_id bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        recs = (batch.join(similar.select("item_id", "other_id"), "item_id")
                .select("sn", F.col("other_id").alias("item_id")).distinct())
        if folder_exists(spark, history):
            shown = spark.read.schema(schema).parquet(history).where(
                (F.col("run") != run) | (F.col("batch_id") < batch_id))
            recs = recs.join(shown.select("sn", "item_id"), ["sn", "item_id"], "left_anti")
        recs.write.mode("overwrite").parquet(f"{history}/run={run}/batch_id={batch_id}")

    run_stream(events.writeStream.foreachBatch(write), checkpoint, every)


def online_recall(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Similar items recommended on strong viewing events of the live action stream, minus the
    history at the path ``history`` (None: start a new one), which is extended."""
    from kestrel.plans.recommend import Catalogue, similar_item_pairs, stored_item_vectors
    cat = Catalogue(spark, data_dir, materialize=True)
    out = work_path(spark, "online_recall")
    similar_item_pairs(stored_item_vectors(cat)).write.parquet(out + "/similar")
    history, run = history or out + "/history", out.rsplit("/", 1)[1]
    online_recall_stream(spark, read_stream(spark, data_dir, "user_action"), cat.items,
                         spark.read.parquet(out + "/similar"), history, run, out + "/_checkpoint")
    return spark.read.parquet(f"{history}/run={run}").select("batch_id", "sn", "item_id")


def cloned_plates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloned-plate alerts from the raw pass stream, one anchor per car carried across
    micro-batches in the state store; alerts are appended to the violation table."""
    from kestrel.streaming.state import cloned_plate_stream
    out = work_path(spark, "cloned_plate_alerts")
    alerts = cloned_plate_stream(read_stream(spark, data_dir, "road_passes"))
    run_stream(alerts.writeStream.format("parquet").option("path", out + "/data"),
               out + "/_checkpoint")
    return spark.read.parquet(out + "/data")


def congestion_stream(raw_passes: DataFrame, n: int = 3, size: str = "5 minutes",
                      slide: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """The congestion ranking as an event-time stream: validated passes, a watermark of
    ``delay``, per-(window, monitor) counts and exact mean speeds, then a second
    aggregation per window that keeps the ``n`` busiest monitors.  Each window is
    appended once, after the watermark passes its end.  The per-window list holds one
    entry per active monitor, so it is bounded by the monitor count."""
    from kestrel.streaming.windows import half_up_mean_2dp, micro_units
    passes = (raw_passes.where(rejection_reason().isNull()).select(*normalised_pass())
              .dropDuplicates(["seq"])
              .withColumn("_ts", F.timestamp_millis("action_time"))
              .withWatermark("_ts", delay))
    per_monitor = (passes.groupBy(F.window("_ts", size, slide).alias("w"), "monitor_id")
                   .agg(F.count(F.lit(1)).alias("car_count"),
                        F.sum(micro_units(F.col("speed"))).alias("_micro_sum")))
    entry = F.struct((-F.col("car_count")).alias("neg"), F.col("monitor_id"),
                     F.col("car_count"), half_up_mean_2dp("_micro_sum", "car_count").alias("avg_speed"))
    top = (per_monitor.groupBy(F.col("w"))
           .agg(F.slice(F.array_sort(F.collect_list(entry)), 1, n).alias("_top")))
    return top.select(
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        F.posexplode("_top").alias("_pos", "_e")).select(
        "window_start", "window_end", F.col("_e.monitor_id").alias("monitor_id"),
        F.col("_e.car_count").alias("car_count"), F.col("_e.avg_speed").alias("avg_speed"),
        (F.col("_pos") + 1).cast("int").alias("rnk"))


def top_congested_monitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming congestion report over road_passes and return the appended rows."""
    out = work_path(spark, "congestion_stream")
    report = congestion_stream(read_stream(spark, data_dir, "road_passes"))
    run_stream(report.writeStream.format("parquet").option("path", out + "/data"),
               out + "/_checkpoint")
    return spark.read.parquet(out + "/data")


def order_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order outcomes from order_log read as a stream with event-time timers: paid orders
    and timed-out orders go to separate outputs, each micro-batch under its batch id.
    Returns both outputs; an order whose deadline the watermark has not yet passed is
    still open and not in either."""
    from kestrel.streaming.state import order_outcome_stream
    out = work_path(spark, "order_outcomes")
    schema = "oid string, status string, pay_id string, action_time long"
    orders = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/order_log.parquet*")

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        for result in ("paid", "timeout"):
            staged.where(F.col("result") == result).write.mode("overwrite").parquet(
                f"{out}/{result}/batch_id={batch_id}")
        staged.unpersist()

    run_stream(order_outcome_stream(orders).writeStream.foreachBatch(write), out + "/_checkpoint")
    return spark.read.parquet(out + "/paid").unionByName(spark.read.parquet(out + "/timeout")) \
        .select("oid", "create_time", "pay_time", "result")
