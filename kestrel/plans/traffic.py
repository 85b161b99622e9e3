"""Road-traffic monitoring over number-plate reads.

Every job starts from the validated pass table (``valid_passes``): raw reads are
checked, redelivered offsets are dropped and keys normalised.  Jobs that follow a
stream's arrival order use ``seq`` (the ingest offset) as that order; the
event-time watermark a row saw on arrival is the running maximum of
``action_time`` over earlier offsets, computed without a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.joins import join_hot_keys, join_salted, salted_count
from kestrel.operators.keyed import (keyed_as_of, keyed_neighbour, keyed_running_sum,
                                     runs_within)
from kestrel.operators.ordering import global_row_number, task_count, with_prefix_max
from kestrel.sources.tables import read_table
from kestrel.streaming.windows import Agg, half_up_mean_2dp, micro_units, sliding_aggregate

# A monitor id is four ASCII digits; a plate is two letters, a dash and five letters or
# digits.  ``\z`` anchors at the very end of the text.
MONITOR_ID_PATTERN = r"^[0-9]{4}\z"
PLATE_PATTERN = r"^[A-Z]{2}-[0-9A-Z]{5}\z"
MAX_SPEED = 300.0
NO_LIMIT_DEFAULT = 60
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
LONG_MAX = 9223372036854775807
MARKER_MONITOR = "0001"

PASS_COLUMNS = ["seq", "action_time", "monitor_id", "camera_id", "car", "speed", "road_id",
                "area_id"]


# ---------------------------------------------------------------------------
# validation

def rejection_reason() -> Column:
    """The first validation rule a raw pass fails, or null for a valid pass."""
    missing = (F.col("action_time").isNull() | F.col("monitor_id").isNull()
               | F.col("car").isNull() | F.col("speed").isNull())
    return (F.when(missing, F.lit("missing_field"))
            .when(~F.trim("monitor_id").rlike(MONITOR_ID_PATTERN), F.lit("bad_monitor_id"))
            .when(~F.upper(F.trim("car")).rlike(PLATE_PATTERN), F.lit("bad_plate"))
            .when(~F.col("speed").between(0.0, MAX_SPEED), F.lit("speed_out_of_range")))


def normalised_pass() -> list[Column]:
    return [F.col("seq"), F.col("action_time"), F.trim("monitor_id").alias("monitor_id"),
            F.col("camera_id"), F.upper(F.trim("car")).alias("car"), F.col("speed"),
            F.col("road_id"), F.col("area_id")]


def valid_passes(raw: DataFrame) -> DataFrame:
    """One normalised row per valid distinct ``seq``.  Rows sharing a ``seq`` are identical
    copies of one delivery, so a whole-row ``distinct`` removes exactly the redeliveries
    (as a hash aggregate, partially applied before the shuffle), and rows are validated
    first so that only valid rows are shuffled."""
    return raw.where(rejection_reason().isNull()).select(*normalised_pass()).distinct()


def quarantined_passes(raw: DataFrame) -> DataFrame:
    """One row per invalid distinct ``seq`` with the first rule it fails."""
    return (raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
            .distinct())


def load_valid_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_passes(read_table(spark, data_dir, "road_passes"))


def load_pass_times(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(seq, action_time, monitor_id) of the valid passes, and the number of tasks in which so
    many passes are counted with little memory.  Passes are dealt out before redeliveries are
    removed, so no task has to hold the rows of a whole file split."""
    raw = read_table(spark, data_dir, "road_passes")
    tasks = task_count(spark, raw.count())
    times = raw.where(rejection_reason().isNull()).select(*normalised_pass()).select("seq", "action_time", "monitor_id")
    return times.repartition(tasks, "seq").distinct(), tasks


def posted_limits(monitors: DataFrame) -> DataFrame:
    """Monitors with an enforced limit; the filter reaches the scan as a pushed predicate."""
    return monitors.where(F.col("speed_limit") > 0).select("monitor_id", "speed_limit")


CLEAN_ROAD_PASSES_SQL = """
SELECT seq, action_time, trim(monitor_id) AS monitor_id, camera_id, upper(trim(car)) AS car,
       speed, road_id, area_id
FROM (SELECT * FROM road_passes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
WHERE action_time IS NOT NULL AND monitor_id IS NOT NULL AND car IS NOT NULL
  AND speed IS NOT NULL
  AND regexp_full_match(trim(monitor_id), '[0-9]{4}')
  AND regexp_full_match(upper(trim(car)), '[A-Z]{2}-[0-9A-Z]{5}')
  AND speed BETWEEN 0 AND 300
"""

PASSES_CTE = f"passes AS ({CLEAN_ROAD_PASSES_SQL})"

# the watermark a pass saw on arrival: largest earlier event time
ARRIVAL_MAX_SQL = ("max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
                   "AND 1 PRECEDING)")


def with_arrival_cutoff(passes: DataFrame, delay_ms: int, out: str = "cutoff") -> DataFrame:
    """``out`` = largest ``action_time`` among passes with a smaller ``seq``, minus
    ``delay_ms``: the bounded-disorder watermark the pass met on arrival."""
    return (with_prefix_max(passes, "seq", "action_time", "_max_before")
            .withColumn(out, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before"))


# ---------------------------------------------------------------------------
# windowed monitor statistics

def monitor_speed_windows(passes: DataFrame, size_ms: int, slide_ms: int,
                          delay_ms: int | None) -> DataFrame:
    """Per (window, monitor): passes counted and their mean speed rounded half up to 2
    places, dropping rows that arrive after their window closed."""
    staged = passes.select("seq", "action_time", "monitor_id", "speed")
    cutoff = None
    if delay_ms is not None:
        staged = with_arrival_cutoff(staged, delay_ms)
        cutoff = "cutoff"
    staged = staged.withColumn("_micro", micro_units(F.col("speed")))
    windows = sliding_aggregate(staged, "action_time", size_ms, slide_ms, ["monitor_id"],
                                [Agg("car_count", "count"), Agg("_micro_sum", "sum", F.col("_micro"))],
                                cutoff_col=cutoff)
    return with_mean_speed(windows)


def with_mean_speed(windows: DataFrame) -> DataFrame:
    """Windows with ``car_count`` passes and their summed speed in millionths, as a mean."""
    return windows.withColumn("avg_speed", half_up_mean_2dp("_micro_sum", "car_count")).select(
        "window_start", "window_end", "monitor_id", "avg_speed", "car_count")


def busiest_monitors(windows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` monitors with most passes of each window, ranked."""
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.desc("car_count"), "monitor_id"))
    return (windows.withColumn("rnk", rank).where(F.col("rnk") <= n)
            .select("window_start", "window_end", "monitor_id", "car_count", "avg_speed", "rnk"))


def rank_congested_monitors(passes: DataFrame, n: int = 3, size_ms: int = 300_000,
                            slide_ms: int = 60_000, delay_ms: int = 5_000) -> DataFrame:
    """Per sliding window, the ``n`` monitors with most passes, with their mean speed."""
    return busiest_monitors(monitor_speed_windows(passes, size_ms, slide_ms, delay_ms), n)


def top_congested_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion report: every 5-minute window sliding by a minute, its three
    busiest monitors, with late passes (5 s watermark) left out."""
    return rank_congested_monitors(load_valid_passes(spark, data_dir))


def _speed_window_sql(size_ms: int, slide_ms: int, delay_ms: int) -> str:
    panes = size_ms // slide_ms
    return f"""
WITH {PASSES_CTE},
c AS (SELECT *, {ARRIVAL_MAX_SQL} - {delay_ms} AS cutoff,
             CAST(CAST(CAST(speed AS VARCHAR) AS DECIMAL(24,6)) * 1000000 AS HUGEINT) AS micro
      FROM passes),
x AS (SELECT (action_time // {slide_ms} - i) * {slide_ms} AS window_start, monitor_id, micro, cutoff
      FROM c, range({panes}) r(i)),
w AS (SELECT window_start, window_start + {size_ms} AS window_end, monitor_id,
             count(*) AS car_count,
             CAST((sum(micro) + count(*) * 5000) // (count(*) * 10000) AS DOUBLE) / 100 AS avg_speed
      FROM x WHERE cutoff IS NULL OR window_start + {size_ms} - 1 > cutoff
      GROUP BY window_start, monitor_id)
"""


TOP_CONGESTED_MONITORS_SQL = _speed_window_sql(300_000, 60_000, 5_000) + """
SELECT window_start, window_end, monitor_id, car_count, avg_speed,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY car_count DESC, monitor_id) AS INTEGER) AS rnk
FROM w QUALIFY rnk <= 3
"""


def monitor_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and pass count per monitor in 5 s windows sliding by 1 s, 5 s watermark."""
    return monitor_speed_windows(load_valid_passes(spark, data_dir), 5_000, 1_000, 5_000)


MONITOR_AVG_SPEED_SQL = _speed_window_sql(5_000, 1_000, 5_000) + """
SELECT window_start, window_end, monitor_id, avg_speed, car_count FROM w
"""


# ---------------------------------------------------------------------------
# speeding

def speeding_passes(passes: DataFrame, monitors: DataFrame, factor: float = 1.1) -> DataFrame:
    """Passes faster than ``factor`` times their monitor's posted limit."""
    limits = posted_limits(monitors)
    return (passes.join(limits, "monitor_id")
            .where(F.col("speed_limit").cast("double") * F.lit(factor) < F.col("speed"))
            .select("seq", "car", "monitor_id", "road_id", "speed", "speed_limit", "action_time"))


def speeding_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid passes faster than 1.1 times their monitor's posted limit, appended to the
    speeding table; returns the table."""
    from kestrel.session import work_path
    rows = speeding_passes(load_valid_passes(spark, data_dir),
                           read_table(spark, data_dir, "monitor_info"))
    table = work_path(spark, "speeding")
    rows.write.mode("append").parquet(table)
    return spark.read.parquet(table)


SPEEDING_VIOLATIONS_SQL = f"""
WITH {PASSES_CTE}
SELECT p.seq, p.car, p.monitor_id, p.road_id, p.speed, m.speed_limit, p.action_time
FROM passes p JOIN monitor_info m ON p.monitor_id = m.monitor_id
WHERE m.speed_limit > 0 AND CAST(m.speed_limit AS DOUBLE) * 1.1 < p.speed
"""


def area_daily_report(passes: DataFrame, monitors: DataFrame, factor: float = 1.1) -> DataFrame:
    """Per area and UTC day: passes, distinct cars, mean speed and speeding passes."""
    limits = posted_limits(monitors)
    flagged = (passes.join(limits, "monitor_id", "left")
               .withColumn("_speeding", F.coalesce(
                   F.col("speed_limit").cast("double") * F.lit(factor) < F.col("speed"), F.lit(False)))
               .withColumn("day", F.date_from_unix_date(
                   F.floor(F.col("action_time") / DAY_MS).cast("int"))))
    return flagged.groupBy("area_id", "day").agg(
        F.count(F.lit(1)).alias("passes"),
        F.countDistinct("car").alias("distinct_cars"),
        F.avg("speed").alias("avg_speed"),
        F.count(F.when(F.col("_speeding"), F.lit(1))).alias("speeding"))


def area_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report per area: passes, distinct cars, mean speed and speeding passes."""
    return area_daily_report(load_valid_passes(spark, data_dir),
                             read_table(spark, data_dir, "monitor_info"))


AREA_DAILY_TRAFFIC_SQL = f"""
WITH {PASSES_CTE}
SELECT p.area_id, DATE '1970-01-01' + CAST(p.action_time // 86400000 AS INTEGER) AS day, count(*) AS passes,
       count(DISTINCT p.car) AS distinct_cars, avg(p.speed) AS avg_speed,
       count(*) FILTER (WHERE m.speed_limit > 0 AND CAST(m.speed_limit AS DOUBLE) * 1.1 < p.speed) AS speeding
FROM passes p LEFT JOIN monitor_info m ON p.monitor_id = m.monitor_id
GROUP BY 1, 2
"""


def limits_as_of(passes: DataFrame, monitors: DataFrame, changes: DataFrame) -> DataFrame:
    """Each pass with ``limit_in_force``: the latest change of its monitor at or before the
    pass (ties to the larger change id), else the monitor table's limit."""
    joined = keyed_as_of(passes, changes, "monitor_id", "action_time", "changed_at",
                         "change_id", ["speed_limit"], "_change")
    base = monitors.select("monitor_id", F.col("speed_limit").alias("_base"))
    return (joined.join(base, "monitor_id", "left")
            .withColumn("limit_in_force", F.when(F.col("_change").isNotNull(),
                                                 F.col("_change.speed_limit"))
                        .otherwise(F.col("_base")))
            .drop("_change", "_base"))


def speeding_as_of_limit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding judged against the limit in force at each pass's event time."""
    passes = load_valid_passes(spark, data_dir).select("seq", "car", "monitor_id", "speed",
                                                         "action_time")
    judged = limits_as_of(passes, read_table(spark, data_dir, "monitor_info"),
                          read_table(spark, data_dir, "limit_changes"))
    return (judged.where((F.col("limit_in_force") > 0)
                         & (F.col("limit_in_force").cast("double") * 1.1 < F.col("speed")))
            .select("seq", "car", "monitor_id", "speed",
                    F.col("limit_in_force").alias("speed_limit"), "action_time"))


SPEEDING_AS_OF_LIMIT_CHANGES_SQL = f"""
WITH {PASSES_CTE},
ch AS (SELECT DISTINCT change_id, monitor_id, speed_limit, changed_at FROM limit_changes),
hit AS (
  SELECT p.seq, (SELECT {{'limit': c.speed_limit}} FROM ch c
                 WHERE c.monitor_id = p.monitor_id AND c.changed_at <= p.action_time
                 ORDER BY c.changed_at DESC, c.change_id DESC LIMIT 1) AS chg
  FROM passes p),
j AS (SELECT p.*, CASE WHEN h.chg IS NOT NULL THEN h.chg['limit'] ELSE m.speed_limit END AS lim
      FROM passes p JOIN hit h ON p.seq = h.seq LEFT JOIN monitor_info m ON p.monitor_id = m.monitor_id)
SELECT seq, car, monitor_id, speed, lim AS speed_limit, action_time
FROM j WHERE lim > 0 AND CAST(lim AS DOUBLE) * 1.1 < speed
"""


def latest_limits(monitors: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change stream into the monitor table: the last write per monitor wins."""
    winner = changes.groupBy("monitor_id").agg(F.max(F.struct(
        "changed_at", "change_id", "speed_limit", "source")).alias("_w"))
    base = monitors.select("monitor_id", "road_id", "area_id", F.col("speed_limit").alias("_base"))
    return (base.join(winner, "monitor_id", "full").select(
        "monitor_id", "road_id", "area_id",
        F.when(F.col("_w").isNotNull(), F.col("_w.speed_limit")).otherwise(F.col("_base"))
        .alias("speed_limit"),
        F.col("_w.changed_at").alias("version_time"), F.col("_w.source").alias("source")))


def latest_limit_per_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new monitor snapshot with the latest limits, then return it."""
    from kestrel.session import work_path
    snapshot = latest_limits(read_table(spark, data_dir, "monitor_info"),
                             read_table(spark, data_dir, "limit_changes"))
    path = work_path(spark, "monitor_snapshot")
    snapshot.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


LATEST_LIMIT_PER_MONITOR_SQL = """
WITH w AS (SELECT monitor_id, arg_max({'t': changed_at, 'id': change_id, 'lim': speed_limit, 'src': source},
                                     {'t': changed_at, 'id': change_id}) AS w
           FROM limit_changes GROUP BY monitor_id)
SELECT coalesce(m.monitor_id, w.monitor_id) AS monitor_id, m.road_id, m.area_id,
       CASE WHEN w.w IS NOT NULL THEN w.w['lim'] ELSE m.speed_limit END AS speed_limit,
       w.w['t'] AS version_time, w.w['src'] AS source
FROM monitor_info m FULL JOIN w ON m.monitor_id = w.monitor_id
"""


# ---------------------------------------------------------------------------
# per-car state

def _anchor_chunks(batches):
    """The per-car anchor rule over partitions sorted by (car, chunk, seq): hold one
    anchor pass; a pass within 10 whole seconds of it raises an alert and clears it,
    otherwise a newer pass replaces it.  Each (car, chunk) starts from the incoming
    anchor carried on its rows and ends with one ``state`` row holding its final anchor.
    Memory stays constant however many passes a car has."""
    import pandas as pd
    columns = ["kind", "car", "_chunk", "seq", "first_monitor", "second_monitor",
               "alert_time", "end_time", "end_monitor"]
    group, anchor_t, anchor_m = None, None, None
    for pdf in batches:
        out = []
        for c, k, seq, t, m, in_t, in_m in zip(
                pdf["car"].tolist(), pdf["_chunk"].tolist(), pdf["seq"].tolist(),
                pdf["action_time"].tolist(), pdf["monitor_id"].tolist(),
                pdf["_in_t"].tolist(), pdf["_in_m"].tolist()):
            if (c, k) != group:
                if group is not None:
                    out.append(("state", group[0], group[1], None, None, None, None,
                                anchor_t, anchor_m))
                group = (c, k)
                anchor_t = None if pd.isna(in_t) else int(in_t)
                anchor_m = in_m if anchor_t is not None else None
            if anchor_t is None:
                anchor_t, anchor_m = t, m
            elif abs(t - anchor_t) // 1000 <= 10:
                out.append(("alert", c, k, seq, anchor_m if t > anchor_t else m,
                            anchor_m if t < anchor_t else m, t, None, None))
                anchor_t, anchor_m = None, None
            elif t > anchor_t:
                anchor_t, anchor_m = t, m
        yield pd.DataFrame(out, columns=columns)
    if group is not None:
        yield pd.DataFrame([("state", group[0], group[1], None, None, None, None, anchor_t,
                             anchor_m)], columns=columns)


ANCHOR_ROWS_SCHEMA = ("kind string, car string, _chunk long, seq long, first_monitor string, "
                      "second_monitor string, alert_time long, end_time long, end_monitor string")

ALERT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("car", T.StringType()),
    T.StructField("first_monitor", T.StringType()), T.StructField("second_monitor", T.StringType()),
    T.StructField("alert_time", T.LongType()),
])


def _anchor_round(rows: DataFrame) -> DataFrame:
    return (rows.repartition("car", "_chunk").sortWithinPartitions("car", "_chunk", "seq")
            .mapInPandas(_anchor_chunks, ANCHOR_ROWS_SCHEMA))


def cloned_plate_alerts(passes: DataFrame, chunk_width: int = 1 << 20, max_rounds: int = 64,
                        hot_fraction: float = 0.1, hot_share: float = 0.01) -> DataFrame:
    """Suspected cloned plates by the per-car anchor rule, in arrival (seq) order.

    Ordinary plates are processed whole, one sorted stream per car.  Plates found hot by
    sampling are cut into seq-range chunks processed in parallel; a chunk's incoming
    anchor is the previous chunk's final anchor, which is resolved by rounds: each round
    re-runs the hot chunks from the previous round's end states, until no end state
    changes (then every chunk saw its true incoming anchor, so the result is exact).
    Each round's output is written under the checkpoint folder and read back."""
    from kestrel.operators.joins import hot_keys
    from kestrel.session import work_path
    spark = passes.sparkSession
    hot = [r[0] for r in hot_keys(passes, "car", hot_fraction, hot_share).collect()]
    is_hot = F.col("car").isin(hot) if hot else F.lit(False)
    base = (passes.select("seq", "car", "action_time", "monitor_id")
            .withColumn("_chunk", F.when(is_hot, F.floor(F.col("seq") / chunk_width))
                        .otherwise(F.lit(0)).cast("long")))
    no_anchor = [F.lit(None).cast("long").alias("_in_t"), F.lit(None).cast("string").alias("_in_m")]
    root = work_path(spark, "anchor_rounds")

    def run(rows: DataFrame, name: str) -> DataFrame:
        _anchor_round(rows).write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def alerts(out: DataFrame) -> DataFrame:
        return out.where(F.col("kind") == "alert").select(*[f.name for f in ALERT_SCHEMA.fields])

    if not hot:
        return alerts(_anchor_round(base.select("*", *no_anchor)))
    first = run(base.select("*", *no_anchor), "round0")
    cold_alerts = alerts(first).where(~is_hot)
    # the hot plates' passes, written once so later rounds do not recompute validation
    base.where(is_hot).write.parquet(f"{root}/hot_rows")
    hot_rows = spark.read.parquet(f"{root}/hot_rows")
    states = first.where((F.col("kind") == "state") & is_hot).select(
        "car", "_chunk", "end_time", "end_monitor")
    out = first
    for i in range(1, max_rounds):
        w = Window.partitionBy("car").orderBy("_chunk")
        incoming = states.select("car", "_chunk",
                                 F.lag("end_time").over(w).alias("_in_t"),
                                 F.lag("end_monitor").over(w).alias("_in_m"))
        out = run(hot_rows.join(incoming, ["car", "_chunk"], "left"), f"round{i}")
        new_states = out.where(F.col("kind") == "state").select(
            "car", "_chunk", F.col("end_time").alias("_t"), F.col("end_monitor").alias("_m"))
        changed = new_states.join(states, ["car", "_chunk"], "full").where(
            ~F.col("_t").eqNullSafe(F.col("end_time")) | ~F.col("_m").eqNullSafe(F.col("end_monitor"))
        ).count()
        states = new_states.withColumnRenamed("_t", "end_time").withColumnRenamed("_m", "end_monitor")
        if changed == 0:
            break
    else:
        raise RuntimeError("anchor states did not settle; raise max_rounds or chunk_width")
    return cold_alerts.unionByName(alerts(out))


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected cloned plates: a plate read twice within ten whole seconds, per-car anchor
    rule in arrival order."""
    return cloned_plate_alerts(load_valid_passes(spark, data_dir))


def first_alert_per_day(alerts: DataFrame) -> DataFrame:
    """At most one alert per car and UTC day: the earliest, ties to the smaller seq."""
    day = F.date_from_unix_date(F.floor(F.col("alert_time") / DAY_MS).cast("int"))
    return (alerts.withColumn("day", day).groupBy("car", "day")
            .agg(F.min(F.struct("alert_time", "seq", "first_monitor", "second_monitor")).alias("_a"))
            .select("car", "day", "_a.seq", "_a.first_monitor", "_a.second_monitor",
                    "_a.alert_time"))


def first_violation_per_day(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The earliest cloned-plate alert per car and UTC day, inserted into the daily
    violation table only where the car has no row for that day; returns the table.
    ``table`` is the path of an earlier run's table (None: a new one)."""
    from kestrel.session import work_path
    from kestrel.sources.files import insert_new_keys
    exists = table is not None
    table = table or work_path(spark, "daily_violations")
    insert_new_keys(spark, first_alert_per_day(cloned_plates(spark, data_dir)), ["car", "day"],
                    table, exists)
    return spark.read.parquet(table)


def dangerous_runs(passes: DataFrame, monitors: DataFrame, factor: float = 1.2,
                   default_limit: int = NO_LIMIT_DEFAULT, min_count: int = 3,
                   within_ms: int = 120_000) -> DataFrame:
    """Every run of ``min_count`` or more passes of a car above ``factor`` times the limit
    within ``within_ms``; an unlisted or unlimited monitor has ``default_limit``."""
    limits = monitors.select("monitor_id", "speed_limit")
    limit = F.when(F.col("speed_limit") > 0, F.col("speed_limit")).otherwise(F.lit(default_limit))
    fast = (passes.join(limits, "monitor_id", "left")
            .where(limit.cast("double") * F.lit(factor) < F.col("speed")))
    runs = runs_within(fast, "car", "action_time", "seq", within_ms, min_count,
                       ["monitor_id", "speed"])
    last = F.element_at("run", -1)
    return runs.select(
        "car", F.col("run")[0]["tie"].alias("first_seq"), last["tie"].alias("last_seq"),
        F.col("run")[0]["t"].alias("start_time"), last["t"].alias("end_time"),
        F.size("run").alias("pass_count"),
        F.transform("run", lambda x: x["monitor_id"]).alias("monitors"),
        (F.aggregate("run", F.lit(0.0), lambda acc, x: acc + x["speed"]) / F.size("run"))
        .alias("avg_speed"))


def dangerous_driving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of three or more passes of a car above 1.2 times the limit within two minutes."""
    return dangerous_runs(load_valid_passes(spark, data_dir),
                          read_table(spark, data_dir, "monitor_info"))


DANGEROUS_DRIVING_SQL = f"""
WITH {PASSES_CTE},
q AS (SELECT p.*, row_number() OVER (PARTITION BY p.car ORDER BY p.action_time, p.seq) AS pos
      FROM passes p LEFT JOIN monitor_info m ON p.monitor_id = m.monitor_id
      WHERE CAST(CASE WHEN m.speed_limit > 0 THEN m.speed_limit ELSE 60 END AS DOUBLE) * 1.2 < p.speed)
SELECT a.car, a.seq AS first_seq, b.seq AS last_seq, a.action_time AS start_time,
       b.action_time AS end_time, CAST(b.pos - a.pos + 1 AS INTEGER) AS pass_count,
       (SELECT list(c.monitor_id ORDER BY c.pos) FROM q c WHERE c.car = a.car AND c.pos BETWEEN a.pos AND b.pos) AS monitors,
       (SELECT avg(c.speed) FROM q c WHERE c.car = a.car AND c.pos BETWEEN a.pos AND b.pos) AS avg_speed
FROM q a JOIN q b ON a.car = b.car AND b.pos >= a.pos + 2 AND b.action_time - a.action_time < 120000
"""


def watch_list_tracks(passes: DataFrame, violations: DataFrame) -> DataFrame:
    """Passes of watch-listed cars keyed ``car_<Long.MAX - time>`` so that the newest pass
    of a car sorts first; one row per key, the larger seq winning."""
    listed = violations.select(F.trim("car").alias("car")).distinct()
    tracked = passes.join(listed, "car", "left_semi")
    key = F.concat(F.col("car"), F.lit("_"),
                   (F.lit(LONG_MAX) - F.col("action_time")).cast("string"))
    return (tracked.withColumn("row_key", key).groupBy("row_key")
            .agg(F.max(F.struct("seq", "car", "monitor_id", "camera_id", "speed",
                                "action_time")).alias("_t"))
            .select("row_key", "_t.*"))


def violator_tracks(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    """Upsert the tracks of watch-listed cars into the track table at ``current`` (None: an
    empty one); return the new snapshot."""
    from kestrel.session import work_path
    from kestrel.sources.files import upsert_keyed
    tracks = watch_list_tracks(load_valid_passes(spark, data_dir),
                               read_table(spark, data_dir, "violation_list"))
    store = work_path(spark, "track_store")
    return upsert_keyed(spark, current, tracks, ["row_key"], "seq", store)


VIOLATOR_TRACKS_SQL = f"""
WITH {PASSES_CTE},
t AS (SELECT p.*, p.car || '_' || CAST(9223372036854775807 - p.action_time AS VARCHAR) AS row_key
      FROM passes p WHERE p.car IN (SELECT trim(car) FROM violation_list))
SELECT row_key, seq, car, monitor_id, camera_id, speed, action_time FROM t
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) = 1
"""


def car_trajectory_text(passes: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Per car, all monitors passed in event-time order, each followed by a tab.
    Built per (car, hour) first, so no single sort holds a hot car's whole history."""
    item = F.struct("action_time", "seq", "monitor_id")
    parts = (passes.withColumn("_h", F.floor(F.col("action_time") / chunk_ms))
             .groupBy("car", "_h")
             .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list(item)).alias("_p"))
             .select("car", "_h", "_n", F.concat_ws("", F.transform(
                 "_p", lambda x: F.concat(x["monitor_id"], F.lit("\t")))).alias("_text")))
    return parts.groupBy("car").agg(
        F.sum("_n").alias("pass_count"),
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("_h", "_text"))),
                                    lambda x: x["_text"])).alias("trajectory"))


def car_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's full route: its monitors in event-time order, each followed by a tab."""
    return car_trajectory_text(load_valid_passes(spark, data_dir))


CAR_TRAJECTORIES_SQL = f"""
WITH {PASSES_CTE}
SELECT car, count(*) AS pass_count, string_agg(monitor_id || chr(9), '' ORDER BY action_time, seq) AS trajectory
FROM passes GROUP BY car
"""


def car_monitor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, its distinct monitors sorted and joined by '||'.  Pairs are de-duplicated
    first, so a car's list is bounded by the number of monitors."""
    pairs = load_valid_passes(spark, data_dir).select("car", "monitor_id").distinct()
    return pairs.groupBy("car").agg(
        F.array_join(F.array_sort(F.collect_list("monitor_id")), "||").alias("monitors"),
        F.count(F.lit(1)).alias("monitor_count"))


CAR_MONITOR_LIST_SQL = f"""
WITH {PASSES_CTE}
SELECT car, string_agg(DISTINCT monitor_id, '||' ORDER BY monitor_id) AS monitors,
       count(DISTINCT monitor_id) AS monitor_count
FROM passes GROUP BY car
"""


def car_violation_report(passes: DataFrame, monitors: DataFrame, violations: DataFrame) -> DataFrame:
    counts = passes.groupBy("car").agg(F.count(F.lit(1)).alias("passes"))
    speeding = speeding_passes(passes, monitors).groupBy("car").agg(
        F.count(F.lit(1)).alias("speeding"))
    cloned = cloned_plate_alerts(passes).groupBy("car").agg(F.count(F.lit(1)).alias("cloned_alerts"))
    runs = dangerous_runs(passes, monitors).groupBy("car").agg(
        F.count(F.lit(1)).alias("dangerous_runs"))
    listed = violations.select(F.trim("car").alias("car")).distinct().withColumn(
        "_listed", F.lit(True))
    return (counts.join(speeding, "car", "left").join(cloned, "car", "left")
            .join(runs, "car", "left").join(listed, "car", "left")
            .select("car", "passes",
                    F.coalesce("speeding", F.lit(0)).cast("long").alias("speeding"),
                    F.coalesce("cloned_alerts", F.lit(0)).cast("long").alias("cloned_alerts"),
                    F.coalesce("dangerous_runs", F.lit(0)).cast("long").alias("dangerous_runs"),
                    F.coalesce("_listed", F.lit(False)).alias("watch_listed")))


def car_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: passes, speeding passes, cloned-plate alerts, dangerous runs and watch-list
    membership."""
    return car_violation_report(load_valid_passes(spark, data_dir),
                                read_table(spark, data_dir, "monitor_info"),
                                read_table(spark, data_dir, "violation_list"))


# ---------------------------------------------------------------------------
# arrival-order scans

def speed_jump_flags(passes: DataFrame, threshold: float = 30.0,
                     chunk_width: int = 1_000_000) -> DataFrame:
    chunk = F.floor(F.col("seq") / F.lit(chunk_width))
    prev = keyed_neighbour(passes.select("seq", "car", "speed"), "car", ["seq"], "speed",
                           "prev_speed", chunk, -1)
    flagged = (F.col("prev_speed").isNotNull() & (F.col("prev_speed") != 0)
               & (F.col("speed") > F.col("prev_speed") + F.lit(threshold)))
    return prev.select("seq", "car", "speed", "prev_speed",
                       F.coalesce(flagged, F.lit(False)).alias("flagged"))


def speed_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, flagged when it is more than 30 km/h above the car's previous reading in
    arrival order."""
    return speed_jump_flags(load_valid_passes(spark, data_dir))


SPEED_JUMPS_SQL = f"""
WITH {PASSES_CTE},
l AS (SELECT seq, car, speed, lag(speed) OVER (PARTITION BY car ORDER BY seq) AS prev_speed FROM passes)
SELECT seq, car, speed, prev_speed,
       coalesce(prev_speed IS NOT NULL AND prev_speed <> 0 AND speed > prev_speed + 30, false) AS flagged
FROM l
"""


def running_speed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of speed per car in arrival order, one row per reading."""
    passes = load_valid_passes(spark, data_dir).select("seq", "car", "speed")
    return keyed_running_sum(passes, "car", "seq", "speed", "running_sum").select(
        "seq", "car", "speed", "running_sum")


RUNNING_SPEED_SUM_SQL = f"""
WITH {PASSES_CTE}
SELECT seq, car, speed, sum(speed) OVER (PARTITION BY car ORDER BY seq) AS running_sum FROM passes
"""


# ---------------------------------------------------------------------------
# plain windows

def tumbling_pass_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes per monitor in 5-second tumbling event-time windows."""
    passes, tasks = load_pass_times(spark, data_dir)
    return sliding_aggregate(passes, "action_time", 5_000, 5_000, ["monitor_id"], [Agg("pass_count", "count")],
                             tasks=tasks)


def sliding_pass_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes per monitor in 4-second windows sliding every 2 seconds."""
    passes, tasks = load_pass_times(spark, data_dir)
    return sliding_aggregate(passes, "action_time", 4_000, 2_000, ["monitor_id"], [Agg("pass_count", "count")],
                             tasks=tasks)


def _count_window_sql(size_ms: int, slide_ms: int) -> str:
    return f"""
WITH {PASSES_CTE},
x AS (SELECT (action_time // {slide_ms} - i) * {slide_ms} AS window_start, monitor_id
      FROM passes, range({size_ms // slide_ms}) r(i))
SELECT window_start, window_start + {size_ms} AS window_end, monitor_id, count(*) AS pass_count
FROM x GROUP BY 1, 3
"""


TUMBLING_PASS_COUNT_SQL = _count_window_sql(5_000, 5_000)
SLIDING_PASS_COUNT_SQL = _count_window_sql(4_000, 2_000)


def sliding_car_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's mean speed over 30-minute windows sliding every 10 seconds."""
    windows = sliding_aggregate(load_valid_passes(spark, data_dir), "action_time", 1_800_000,
                                10_000, ["car"],
                                [Agg("pass_count", "count"), Agg("_sum", "sum", F.col("speed"))])
    return windows.select("window_start", "window_end", "car", "pass_count",
                          (F.col("_sum") / F.col("pass_count")).alias("avg_speed"))


SLIDING_CAR_AVG_SPEED_SQL = f"""
WITH {PASSES_CTE},
x AS (SELECT (action_time // 10000 - i) * 10000 AS window_start, car, speed
      FROM passes, range(180) r(i))
SELECT window_start, window_start + 1800000 AS window_end, car, count(*) AS pass_count,
       avg(speed) AS avg_speed
FROM x GROUP BY 1, 3
"""


def window_speed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across all monitors, the slowest and fastest pass of each 30-minute window sliding
    every 5 seconds (ties to the smaller seq)."""
    passes = load_valid_passes(spark, data_dir)
    slow = F.struct(F.col("speed").alias("s"), F.col("seq").alias("q"), F.col("car").alias("c"))
    fast = F.struct(F.col("speed").alias("s"), (-F.col("seq")).alias("q"), F.col("car").alias("c"))
    windows = sliding_aggregate(passes, "action_time", 1_800_000, 5_000, [],
                                [Agg("pass_count", "count"), Agg("_slow", "min", slow),
                                 Agg("_fast", "max", fast)])
    return windows.select("window_start", "window_end", "pass_count",
                          F.col("_slow.q").alias("slowest_seq"), F.col("_slow.c").alias("slowest_car"),
                          F.col("_slow.s").alias("slowest_speed"),
                          (-F.col("_fast.q")).alias("fastest_seq"), F.col("_fast.c").alias("fastest_car"),
                          F.col("_fast.s").alias("fastest_speed"))


WINDOW_SPEED_EXTREMES_SQL = f"""
WITH {PASSES_CTE},
x AS (SELECT (action_time // 5000 - i) * 5000 AS window_start, seq, car, speed
      FROM passes, range(360) r(i))
SELECT window_start, window_start + 1800000 AS window_end, count(*) AS pass_count,
       arg_min(seq, (speed, seq)) AS slowest_seq, arg_min(car, (speed, seq)) AS slowest_car,
       min(speed) AS slowest_speed,
       arg_max(seq, (speed, -seq)) AS fastest_seq, arg_max(car, (speed, -seq)) AS fastest_car,
       max(speed) AS fastest_speed
FROM x GROUP BY 1
"""


def count_windows(passes: DataFrame, n: int = 5) -> DataFrame:
    """Every ``n`` consecutive arrivals (by seq) as one window; a short final window
    never fires."""
    numbered = global_row_number(passes.select("seq", "car"), ["seq"], "_pos")
    grouped = (numbered.withColumn("window_no", F.floor((F.col("_pos") - 1) / n).cast("long"))
               .groupBy("window_no")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"),
                    F.max("seq").alias("last_seq"),
                    F.array_sort(F.collect_list(F.struct("seq", "car"))).alias("_cars")))
    return grouped.where(F.col("_n") == n).select(
        "window_no", "first_seq", "last_seq",
        F.array_join(F.transform("_cars", lambda x: x["car"]), ",").alias("cars"),
        F.col("_n").cast("int").alias("pass_count"))


def count_window_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five consecutive arrivals as one window of comma-joined plates; a short last
    window never fires."""
    return count_windows(load_valid_passes(spark, data_dir))


COUNT_WINDOW_CARS_SQL = f"""
WITH {PASSES_CTE},
n AS (SELECT seq, car, (row_number() OVER (ORDER BY seq) - 1) // 5 AS window_no FROM passes)
SELECT window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       string_agg(car, ',' ORDER BY seq) AS cars, CAST(count(*) AS INTEGER) AS pass_count
FROM n GROUP BY window_no HAVING count(*) = 5
"""


# ---------------------------------------------------------------------------
# watermarks and late data

def watermarked_pass_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s tumbling counts per monitor; a pass behind the 3 s bounded-disorder watermark
    for its window is dropped."""
    return watermarked_counts(load_valid_passes(spark, data_dir))


def watermarked_counts(passes: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000) -> DataFrame:
    """Passes per monitor and tumbling window, without those that came after it had closed."""
    return sliding_aggregate(with_arrival_cutoff(passes, delay_ms), "action_time", size_ms, size_ms,
                             ["monitor_id"], [Agg("pass_count", "count")], cutoff_col="cutoff")


WATERMARKED_PASS_COUNT_SQL = f"""
WITH {PASSES_CTE},
c AS (SELECT *, {ARRIVAL_MAX_SQL} - 3000 AS cutoff, action_time // 10000 * 10000 AS window_start FROM passes)
SELECT window_start, window_start + 10000 AS window_end, monitor_id, count(*) AS pass_count
FROM c WHERE cutoff IS NULL OR window_start + 10000 - 1 > cutoff GROUP BY 1, 3
"""


def marker_closed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s counts where only marker-monitor reads move the watermark, to the largest
    event time of all rows so far minus 3 s."""
    passes, tasks = load_pass_times(spark, data_dir)
    seen = with_prefix_max(passes, "seq", "action_time", "_max_all", inclusive=True)
    marks = F.when(F.col("monitor_id") == MARKER_MONITOR, F.col("_max_all") - 3_000)
    staged = with_prefix_max(seen, "seq", marks, "cutoff")
    return sliding_aggregate(staged, "action_time", 10_000, 10_000, ["monitor_id"],
                             [Agg("pass_count", "count")], cutoff_col="cutoff", tasks=tasks)


MARKER_CLOSED_COUNT_SQL = f"""
WITH {PASSES_CTE},
a AS (SELECT *, max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_all FROM passes),
c AS (SELECT *, max(CASE WHEN monitor_id = '0001' THEN max_all - 3000 END)
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cutoff,
             action_time // 10000 * 10000 AS window_start FROM a)
SELECT window_start, window_start + 10000 AS window_end, monitor_id, count(*) AS pass_count
FROM c WHERE cutoff IS NULL OR window_start + 10000 - 1 > cutoff GROUP BY 1, 3
"""


def marker_closed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s reduce per monitor where the watermark follows marker-monitor rows only."""
    passes, tasks = load_pass_times(spark, data_dir)
    marks = F.when(F.col("monitor_id") == MARKER_MONITOR, F.col("action_time"))
    staged = with_prefix_max(passes, "seq", marks, "_marker_max").withColumn(
        "cutoff", F.col("_marker_max") - 3_000)
    windows = sliding_aggregate(staged, "action_time", 5_000, 5_000, ["monitor_id"],
                                [Agg("_n", "count"), Agg("time_sum", "sum", F.col("action_time"))],
                                cutoff_col="cutoff", tasks=tasks)
    # every counted row of the group carries the group's monitor id
    return windows.select("window_start", "window_end", "monitor_id",
                          F.array_join(F.array_repeat("monitor_id", F.col("_n").cast("int")), ",")
                          .alias("keys"), "time_sum")


MARKER_CLOSED_REDUCE_SQL = f"""
WITH {PASSES_CTE},
c AS (SELECT *, max(CASE WHEN monitor_id = '0001' THEN action_time END)
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS cutoff,
             action_time // 5000 * 5000 AS window_start FROM passes)
SELECT window_start, window_start + 5000 AS window_end, monitor_id,
       string_agg(monitor_id, ',') AS keys, sum(action_time) AS time_sum
FROM c WHERE cutoff IS NULL OR window_start + 5000 - 1 > cutoff GROUP BY 1, 3
"""


def late_pass_routes(passes: DataFrame, size_ms: int = 5_000, delay_ms: int = 2_000,
                     grace_ms: int = 3_000) -> DataFrame:
    """Route each pass to ``on_time``, ``update`` (its window fires again) or ``late``."""
    staged = with_arrival_cutoff(passes.select("seq", "action_time"), delay_ms, "_wm")
    start = F.col("action_time") - F.pmod(F.col("action_time"), F.lit(size_ms))
    last_ms = start + size_ms - 1
    channel = (F.when(F.col("_wm").isNull() | (F.col("_wm") < last_ms), F.lit("on_time"))
               .when(F.col("_wm") < last_ms + grace_ms, F.lit("update"))
               .otherwise(F.lit("late")))
    return staged.select("seq", start.alias("window_start"), channel.alias("channel"))


def route_late_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pass routed to on-time, window-update or late output (5 s windows, 2 s watermark, 3
    s lateness)."""
    return late_pass_routes(load_valid_passes(spark, data_dir))


ROUTE_LATE_PASSES_SQL = f"""
WITH {PASSES_CTE},
c AS (SELECT seq, action_time // 5000 * 5000 AS window_start, {ARRIVAL_MAX_SQL} - 2000 AS wm FROM passes)
SELECT seq, window_start,
       CASE WHEN wm IS NULL OR wm < window_start + 4999 THEN 'on_time'
            WHEN wm < window_start + 4999 + 3000 THEN 'update' ELSE 'late' END AS channel
FROM c
"""


# ---------------------------------------------------------------------------
# top-k, ranks and counts

def top_fastest_passes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five fastest valid passes, ranked (ties by seq)."""
    order = [F.desc("speed"), F.asc("seq")]
    top = load_valid_passes(spark, data_dir).select("seq", "car", "monitor_id", "speed") \
        .orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rnk"),
                      "seq", "car", "monitor_id", "speed")


TOP_FASTEST_PASSES_SQL = f"""
WITH {PASSES_CTE}
SELECT CAST(row_number() OVER (ORDER BY speed DESC, seq) AS INTEGER) AS rnk, seq, car, monitor_id, speed
FROM passes QUALIFY rnk <= 5
"""


def top_frequent_cars(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five plates with most passes, ranked (ties by plate)."""
    counts = load_valid_passes(spark, data_dir).groupBy("car").agg(
        F.count(F.lit(1)).alias("pass_count"))
    order = [F.desc("pass_count"), F.asc("car")]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rnk"), "car", "pass_count")


TOP_FREQUENT_CARS_SQL = f"""
WITH {PASSES_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, car) AS INTEGER) AS rnk, car, count(*) AS pass_count
FROM passes GROUP BY car QUALIFY rnk <= 5
"""


def sampled_top_monitors(spark: SparkSession, data_dir: str, k: int = 5,
                         fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Estimate the busiest monitors from a Bernoulli sample, counts scaled up."""
    sample = load_valid_passes(spark, data_dir).select("monitor_id").sample(False, fraction, seed)
    counts = sample.groupBy("monitor_id").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("est_count"))
    order = [F.desc("est_count"), F.asc("monitor_id")]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rnk"), "monitor_id", "est_count")


def global_speed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every valid pass by ascending speed (ties by seq) across the whole table."""
    passes = load_valid_passes(spark, data_dir).select("seq", "speed")
    return global_row_number(passes, ["speed", "seq"], "pos").select("seq", "speed", "pos")


GLOBAL_SPEED_RANK_SQL = f"""
WITH {PASSES_CTE}
SELECT seq, speed, row_number() OVER (ORDER BY speed, seq) AS pos FROM passes
"""


def skewed_monitor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes per monitor, counted in two stages over ten salts so a hot monitor is spread."""
    return salted_count(load_valid_passes(spark, data_dir), "monitor_id", "seq", 10, "pass_count")


SKEWED_MONITOR_COUNT_SQL = f"""
WITH {PASSES_CTE}
SELECT monitor_id, count(*) AS pass_count FROM passes GROUP BY monitor_id
"""


def _pass_monitor_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    passes = load_valid_passes(spark, data_dir).select("seq", "car", "monitor_id", "speed")
    monitors = read_table(spark, data_dir, "monitor_info").select(
        "monitor_id", "road_id", "area_id", "speed_limit")
    return passes, monitors


JOIN_COLUMNS = ["seq", "car", "monitor_id", "speed", "road_id", "area_id", "speed_limit"]


def hot_key_join_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes joined to their monitors, with hot monitors found by sampling and salted."""
    passes, monitors = _pass_monitor_sides(spark, data_dir)
    return join_hot_keys(passes, monitors, "monitor_id", "seq").select(*JOIN_COLUMNS)


def salted_join_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes joined to their monitors with 100 salts on the pass side and the monitor side
    replicated."""
    passes, monitors = _pass_monitor_sides(spark, data_dir)
    return join_salted(passes, monitors, "monitor_id", "seq", 100).select(*JOIN_COLUMNS)


PASS_MONITOR_JOIN_SQL = f"""
WITH {PASSES_CTE}
SELECT p.seq, p.car, p.monitor_id, p.speed, m.road_id, m.area_id, m.speed_limit
FROM passes p JOIN monitor_info m ON p.monitor_id = m.monitor_id
"""


def speed_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall fastest and slowest valid speed; no row for empty input."""
    return (load_valid_passes(spark, data_dir)
            .agg(F.max("speed").alias("max_speed"), F.min("speed").alias("min_speed"))
            .where(F.col("max_speed").isNotNull()))


SPEED_MIN_MAX_SQL = f"""
WITH {PASSES_CTE}
SELECT max(speed) AS max_speed, min(speed) AS min_speed FROM passes HAVING count(*) > 0
"""


# ---------------------------------------------------------------------------
# graph

def monitor_moves(passes: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Weighted edges (src, dst, weight) of consecutive moves of each car between
    monitors, in event-time order; repeated moves add weight."""
    chunk = F.floor(F.col("action_time") / F.lit(chunk_ms))
    nxt = keyed_neighbour(passes.select("car", "action_time", "seq", "monitor_id"), "car",
                          ["action_time", "seq"], "monitor_id", "dst", chunk, +1)
    return (nxt.where(F.col("dst").isNotNull())
            .groupBy(F.col("monitor_id").alias("src"), "dst")
            .agg(F.count(F.lit(1)).alias("weight")))


def monitor_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of monitors over cars' consecutive moves between monitors, ten rounds."""
    from kestrel.plans.graph import page_rank
    ranks = page_rank(monitor_moves(load_valid_passes(spark, data_dir)), iterations=10)
    return ranks.select(F.col("node").alias("monitor_id"), "rank")


MONITOR_TRANSITION_RANK_SQL = f"""
WITH RECURSIVE {PASSES_CTE},
e AS (SELECT src, dst, count(*) AS w FROM (
        SELECT monitor_id AS src, lead(monitor_id) OVER (PARTITION BY car ORDER BY action_time, seq) AS dst
        FROM passes) WHERE dst IS NOT NULL GROUP BY 1, 2),
d AS (SELECT src, sum(w) AS outdeg FROM e GROUP BY src),
r(it, node, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM d
  UNION ALL
  SELECT r.it + 1, e.dst, 0.15 + 0.85 * sum(r.rank * e.w / d.outdeg)
  FROM r JOIN e ON r.node = e.src JOIN d ON d.src = e.src
  WHERE r.it < 10 GROUP BY r.it, e.dst)
SELECT node AS monitor_id, rank FROM r WHERE it = 10
"""


# ---------------------------------------------------------------------------
# travel times

MINUTE_MS = 60_000


def exact_medians(values: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """Per group of ``keys`` the number of rows (``n``), smallest value and exact median of an
    integer column.  Equal values are counted first; running counts over buckets of ``width``
    tell which bucket holds the middle, and only its at most ``width`` different values are put
    in order.  So no task sorts the rows of a group, however many it has."""
    bucket = F.floor(F.col(value) / width)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_bucket", bucket)
    whole = Window.partitionBy(*keys)
    sums = (counts.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_size"), F.min(value).alias("_low"))
            .withColumn("n", F.sum("_size").over(whole)).withColumn("least", F.min("_low").over(whole))
            .withColumn("_before", F.sum("_size").over(whole.orderBy("_bucket")) - F.col("_size")))
    # ranks of the two middle rows, from 0; equal for an odd number
    lower, upper = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = sums.where((F.col("_before") <= upper) & (F.col("_before") + F.col("_size") > lower))
    placed = (counts.join(middle, [*keys, "_bucket"])
              .withColumn("_end", F.col("_before") + F.sum("_c").over(
                  Window.partitionBy(*keys, "_bucket").orderBy(value)))
              .withColumn("_start", F.col("_end") - F.col("_c")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") <= rank) & (F.col("_end") > rank), F.col(value)))

    return placed.groupBy(*keys).agg(F.max("n").alias("n"), F.max("least").alias("least"),
                                     ((at(lower) + at(upper)) / 2).alias("median"))


def car_moves(passes: DataFrame) -> DataFrame:
    """Each pass followed by one of the same car at another monitor, with the time between."""
    here = passes.select("car", "action_time", "seq", "monitor_id",
                         F.struct("monitor_id", "action_time").alias("_here"))
    moves = keyed_neighbour(here, "car", ["action_time", "seq"], "_here", "_next",
                            F.floor(F.col("action_time") / HOUR_MS), +1)
    return moves.where(F.col("_next.monitor_id") != F.col("monitor_id")).select(
        F.col("monitor_id").alias("from_monitor"), F.col("_next.monitor_id").alias("to_monitor"),
        F.floor(F.pmod("action_time", F.lit(DAY_MS)) / HOUR_MS).cast("int").alias("hour"),
        (F.col("_next.action_time") - F.col("action_time")).alias("duration"))


def section_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between monitors by hour of day: their number, shortest and median duration."""
    keys = ["from_monitor", "to_monitor", "hour"]
    times = exact_medians(car_moves(load_valid_passes(spark, data_dir)), keys, "duration", MINUTE_MS)
    return times.select(*keys, F.col("n").alias("moves"), F.col("least").alias("min_ms"),
                        F.col("median").alias("median_ms"))


SECTION_TRAVEL_TIMES_SQL = f"""
WITH {PASSES_CTE},
m AS (SELECT monitor_id AS from_monitor, lead(monitor_id) OVER w AS to_monitor, action_time,
             lead(action_time) OVER w - action_time AS duration
      FROM passes WINDOW w AS (PARTITION BY car ORDER BY action_time, seq))
SELECT from_monitor, to_monitor, CAST(action_time // 3600000 % 24 AS INTEGER) AS hour, count(*) AS moves,
       min(duration) AS min_ms, CAST(median(duration) AS DOUBLE) AS median_ms
FROM m WHERE to_monitor <> from_monitor GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# trips

TRIP_PAUSE_MS = 1_800_000


def car_trips(passes: DataFrame, pause_ms: int = TRIP_PAUSE_MS) -> DataFrame:
    """One row per trip (car, start, end, origin, destination): a car's passes in event-time
    order, cut wherever ``pause_ms`` or more lie between two.

    Only the first and last pass of a trip are needed.  Among these alone, a first pass is
    followed by its own last one, so no trip is gathered and a busy car is split by hour."""
    order, hour = ["action_time", "seq"], F.floor(F.col("action_time") / HOUR_MS)
    rows = passes.select("car", "action_time", "seq", "area_id")
    rows = keyed_neighbour(rows, "car", order, "action_time", "_before", hour, -1)
    rows = keyed_neighbour(rows, "car", order, "action_time", "_after", hour, +1)
    first = F.coalesce(F.col("action_time") - F.col("_before") >= pause_ms, F.lit(True))
    last = F.coalesce(F.col("_after") - F.col("action_time") >= pause_ms, F.lit(True))
    ends = (rows.withColumn("_first", first).withColumn("_last", last).where("_first or _last")
            .withColumn("_here", F.struct("action_time", "area_id")))
    ends = keyed_neighbour(ends, "car", order, "_here", "_next", hour, +1).where("_first")
    end = F.when(F.col("_last"), F.col("_here")).otherwise(F.col("_next"))
    return ends.select("car", F.col("action_time").alias("start"), end["action_time"].alias("end"),
                       F.col("area_id").alias("origin"), end["area_id"].alias("destination"))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between areas by hour of day, with the cars that made them and their mean time."""
    hour = F.floor(F.pmod("start", F.lit(DAY_MS)) / HOUR_MS).cast("int")
    return car_trips(load_valid_passes(spark, data_dir)).groupBy("origin", "destination", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("car").alias("cars"),
        (F.avg(F.col("end") - F.col("start")) / MINUTE_MS).alias("avg_minutes"))


TRIP_FLOWS_SQL = f"""
WITH {PASSES_CTE},
g AS (SELECT *, coalesce(action_time - lag(action_time) OVER w >= 1800000, true) AS starts
      FROM passes WINDOW w AS (PARTITION BY car ORDER BY action_time, seq)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY car ORDER BY action_time, seq) AS trip FROM g),
t AS (SELECT car, min(action_time) AS a, max(action_time) AS b, list(area_id ORDER BY action_time, seq) AS areas
      FROM n GROUP BY car, trip)
SELECT areas[1] AS origin, areas[-1] AS destination, CAST(a // 3600000 % 24 AS INTEGER) AS hour, count(*) AS trips,
       count(DISTINCT car) AS cars, avg(b - a) / 60000 AS avg_minutes
FROM t GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# data quality and lookups

def monitor_report(raw: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per monitor, listed or seen: its reads, those rejected by validation, its last valid
    pass and the longest time between two."""
    reads = (raw.where("monitor_id is not null").distinct()
             .select(F.trim("monitor_id").alias("monitor_id"), "seq", "action_time",
                     rejection_reason().isNotNull().alias("_bad")))
    counts = reads.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("reads"), F.count_if("_bad").alias("rejected"))
    timed = keyed_neighbour(reads.where("not _bad").select("monitor_id", "seq", "action_time"), "monitor_id",
                            ["action_time", "seq"], "action_time", "_before",
                            F.floor(F.col("action_time") / HOUR_MS), -1)
    times = timed.groupBy("monitor_id").agg(
        F.max("action_time").alias("last_pass"), F.max(F.col("action_time") - F.col("_before")).alias("longest_silence_ms"))
    listed = monitors.select("monitor_id", F.lit(True).alias("listed")).distinct()
    return (counts.join(times, "monitor_id", "left").join(listed, "monitor_id", "full")
            .select("monitor_id", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("reads", F.lit(0)).alias("reads"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
                    "last_pass", "longest_silence_ms"))


def monitor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which monitors need a visit: silent, misreading or unlisted ones."""
    return monitor_report(read_table(spark, data_dir, "road_passes"), read_table(spark, data_dir, "monitor_info"))


MONITOR_HEALTH_SQL = f"""
WITH {PASSES_CTE},
r AS (SELECT trim(monitor_id) AS monitor_id, count(DISTINCT seq) AS reads FROM road_passes
      WHERE monitor_id IS NOT NULL GROUP BY 1),
g AS (SELECT monitor_id, action_time, action_time - lag(action_time) OVER (PARTITION BY monitor_id ORDER BY action_time) AS gap
      FROM passes),
v AS (SELECT monitor_id, count(*) AS n, max(action_time) AS last_pass, max(gap) AS longest FROM g GROUP BY 1)
SELECT coalesce(r.monitor_id, m.monitor_id) AS monitor_id, m.monitor_id IS NOT NULL AS listed, coalesce(reads, 0) AS reads,
       coalesce(reads, 0) - coalesce(n, 0) AS rejected, last_pass, longest AS longest_silence_ms
FROM r FULL JOIN monitor_info m ON r.monitor_id = m.monitor_id LEFT JOIN v ON v.monitor_id = r.monitor_id
"""


def quarantined_road_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected side of validation: one row per invalid distinct offset with the
    first rule it fails, for the data-quality report."""
    return quarantined_passes(read_table(spark, data_dir, "road_passes")).select(
        "seq", "reason", *[c for c in PASS_COLUMNS if c != "seq"])


QUARANTINED_ROAD_PASSES_SQL = """
WITH d AS (SELECT * FROM road_passes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
r AS (SELECT *, CASE
        WHEN action_time IS NULL OR monitor_id IS NULL OR car IS NULL OR speed IS NULL THEN 'missing_field'
        WHEN NOT regexp_full_match(trim(monitor_id), '[0-9]{4}') THEN 'bad_monitor_id'
        WHEN NOT regexp_full_match(upper(trim(car)), '[A-Z]{2}-[0-9A-Z]{5}') THEN 'bad_plate'
        WHEN NOT (speed BETWEEN 0 AND 300) OR isnan(speed) THEN 'speed_out_of_range' END AS reason FROM d)
SELECT seq, reason, action_time, monitor_id, camera_id, car, speed, road_id, area_id
FROM r WHERE reason IS NOT NULL
"""


def monitor_limit_lookup(spark: SparkSession, data_dir: str,
                         default_limit: int = NO_LIMIT_DEFAULT) -> DataFrame:
    """Every valid pass with the limit that applies to it: the monitor's posted limit,
    or ``default_limit`` for unlisted or unlimited monitors."""
    from kestrel.operators.relational import lookup_with_default
    passes = load_valid_passes(spark, data_dir).select("seq", "car", "monitor_id", "speed")
    limits = posted_limits(read_table(spark, data_dir, "monitor_info"))
    return lookup_with_default(passes, limits, "monitor_id", "speed_limit", default_limit) \
        .select("seq", "car", "monitor_id", "speed", F.col("speed_limit").cast("int"))


MONITOR_LIMIT_LOOKUP_SQL = f"""
WITH {PASSES_CTE}
SELECT p.seq, p.car, p.monitor_id, p.speed,
       CAST(coalesce(CASE WHEN m.speed_limit > 0 THEN m.speed_limit END, 60) AS INTEGER) AS speed_limit
FROM passes p LEFT JOIN monitor_info m ON p.monitor_id = m.monitor_id
"""
