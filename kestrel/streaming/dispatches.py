"""Speeding violations and police dispatches, matched from two live streams.

A dispatch answers a violation of the same car if it was sent within five minutes after it.
Both streams arrive late and out of order, so rows wait in a table per batch id until the
slower stream is ``wait_ms`` past their deadline; then their outcome is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.traffic import PASSES_CTE, SPEEDING_VIOLATIONS_SQL, normalised_pass, rejection_reason, speeding_passes
from kestrel.session import work_path
from kestrel.sources.tables import read_stream, read_table
from kestrel.streaming.arrivals import ArrivalClock
from kestrel.streaming.jobs import run_stream

WITHIN_MS = 300_000
WAIT_MS = 3_600_000  # passes come up to an hour late


def violation_events(raw_passes: DataFrame, monitors: DataFrame) -> DataFrame:
    """Speeding passes as events (kind, id, car, monitor_id, time, offset)."""
    valid = raw_passes.where(rejection_reason().isNull()).select(*normalised_pass())
    return speeding_passes(valid, monitors).select(
        F.lit("violation").alias("kind"), F.col("seq").alias("id"), "car", "monitor_id",
        F.col("action_time").alias("time"), F.col("seq").alias("offset"))


def dispatch_events(dispatches: DataFrame) -> DataFrame:
    """Dispatches as events of the same shape, with the car as passes write it."""
    return dispatches.select(
        F.lit("dispatch").alias("kind"), F.col("dispatch_id").alias("id"), F.upper(F.trim("car")).alias("car"),
        "monitor_id", F.col("dispatched_at").alias("time"), F.col("seq").alias("offset"))


def answers(violations: DataFrame, dispatches: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """(violation, dispatch, sent) for each dispatch that answers a violation.  Both sides meet by
    car and a time bucket of ``within_ms``, each dispatch also in the bucket before its own, so a
    pair meets once and a busy car is spread over its buckets."""
    bucket = F.floor(F.col("time") / within_ms)
    v = violations.select(F.col("id").alias("violation"), "car", F.col("time").alias("seen"), bucket.alias("bucket"))
    d = dispatches.select(F.col("id").alias("dispatch"), "car", F.col("time").alias("sent"),
                          F.explode(F.array(bucket, bucket - 1)).alias("bucket"))
    return (v.join(d, ["car", "bucket"])
            .where((F.col("sent") >= F.col("seen")) & (F.col("sent") - F.col("seen") < within_ms))
            .select("violation", "dispatch", "sent"))


@dataclass
class DispatchMatcher:
    """``folder`` receives ``handled``, ``alerts`` (violations without a dispatch in time) and
    ``unprompted`` (dispatches without a violation), each row once.  Rows that arrive more than
    ``wait_ms`` after their deadline still get an outcome, but meet only rows that wait then."""
    folder: str
    within_ms: int = WITHIN_MS
    wait_ms: int = WAIT_MS

    def __post_init__(self):
        self.clocks = {kind: ArrivalClock(f"{self.folder}/clock_{kind}", "offset", "time")
                       for kind in ("violation", "dispatch")}

    def _waiting(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/judged/batch_id={batch_id}").where("not closed")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Match one micro-batch of both streams with the rows that wait."""
        spark, latest, fresh = batch.sparkSession, [], None
        batch.persist()
        for kind, clock in self.clocks.items():
            last_offset, largest = clock.before(spark, batch_id)
            rows = clock.fresh(batch.where(F.col("kind") == kind), last_offset)
            latest.append(clock.advance(rows, last_offset, largest, batch_id))
            fresh = rows if fresh is None else fresh.unionByName(rows)
        rows = fresh.drop("offset").withColumn("answered", F.lit(False))
        if batch_id:
            rows = rows.unionByName(self._waiting(spark, batch_id - 1).select(rows.columns))
        judged = self._judge(rows)
        # the slower stream tells what can still come
        if None in latest:
            closed = F.lit(False)
        else:
            settled = min(latest) - self.wait_ms
            missing = (F.col("kind") == "dispatch") & ~F.col("answered")
            closed = F.col("time") + F.when(missing, 0).otherwise(self.within_ms) <= settled
        judged.withColumn("closed", closed).write.mode("overwrite").parquet(f"{self.folder}/judged/batch_id={batch_id}")
        batch.unpersist()
        done = spark.read.parquet(f"{self.folder}/judged/batch_id={batch_id}").where("closed")
        for name, rows in self._outcomes(done).items():
            rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def _judge(self, rows: DataFrame) -> DataFrame:
        """All rows with ``answered`` brought up to date and a violation's earliest dispatch."""
        violations, dispatches = rows.where("kind = 'violation'"), rows.where("kind = 'dispatch'")
        pairs = answers(violations, dispatches, self.within_ms)
        first = pairs.groupBy(F.col("violation").alias("id")).agg(
            F.min(F.struct("sent", "dispatch"))["dispatch"].alias("dispatch_id"))
        used = pairs.select(F.col("dispatch").alias("id"), F.lit(True).alias("used")).distinct()
        return (violations.join(first, "id", "left").withColumn("answered", F.col("dispatch_id").isNotNull())
                .unionByName(dispatches.join(used, "id", "left")
                             .withColumn("answered", F.col("answered") | F.coalesce("used", F.lit(False)))
                             .drop("used"), allowMissingColumns=True))

    def _outcomes(self, judged: DataFrame) -> dict[str, DataFrame]:
        def rows(outcome: str, kind: str, answered: bool) -> DataFrame:
            violation = kind == "violation"
            return judged.where((F.col("kind") == kind) & (F.col("answered") == answered)).select(
                F.lit(outcome).alias("outcome"),
                (F.col("id") if violation else F.lit(None).cast("long")).alias("violation_seq"),
                F.col("dispatch_id" if violation else "id").alias("dispatch_id"),
                "car", "monitor_id", F.col("time").alias("event_time"))
        return {"handled": rows("handled", "violation", True), "alerts": rows("not_handled", "violation", False),
                "unprompted": rows("dispatch_only", "dispatch", False)}

    def results(self, spark: SparkSession) -> DataFrame:
        """All outcomes: those written, and for rows that still wait the outcome so far."""
        last = spark.read.parquet(self.clocks["violation"].folder).agg(F.max("batch_id")).first()[0]
        result = None
        for name, so_far in self._outcomes(self._waiting(spark, last)).items():
            rows = spark.read.parquet(f"{self.folder}/{name}").drop("batch_id").unionByName(so_far)
            result = rows if result is None else result.unionByName(rows)
        return result


def reconcile_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations handled in time, not handled, and dispatches without a violation, from the
    live passes and dispatches; unhandled violations also go to an alert table."""
    matcher = DispatchMatcher(work_path(spark, "dispatch_outcomes"))
    events = violation_events(read_stream(spark, data_dir, "road_passes"),
                              read_table(spark, data_dir, "monitor_info")).unionByName(
        dispatch_events(read_stream(spark, data_dir, "dispatches")))
    run_stream(events.writeStream.foreachBatch(matcher.update), matcher.folder + "/_checkpoint")
    return matcher.results(spark)


RECONCILE_DISPATCHES_SQL = f"""
WITH {PASSES_CTE},
v AS ({SPEEDING_VIOLATIONS_SQL.split(PASSES_CTE)[1]}),
d AS (SELECT DISTINCT dispatch_id, upper(trim(car)) AS car, monitor_id, dispatched_at FROM dispatches),
p AS (SELECT v.seq, d.dispatch_id, d.dispatched_at FROM v JOIN d ON v.car = d.car
       AND d.dispatched_at - v.action_time BETWEEN 0 AND 299999),
f AS (SELECT seq, arg_min(dispatch_id, (dispatched_at, dispatch_id)) AS dispatch_id FROM p GROUP BY seq)
SELECT CASE WHEN f.seq IS NULL THEN 'not_handled' ELSE 'handled' END AS outcome, v.seq AS violation_seq,
       f.dispatch_id, v.car, v.monitor_id, v.action_time AS event_time
FROM v LEFT JOIN f ON v.seq = f.seq
UNION ALL
SELECT 'dispatch_only', NULL, dispatch_id, car, monitor_id, dispatched_at FROM d
WHERE dispatch_id NOT IN (SELECT dispatch_id FROM p)
"""
