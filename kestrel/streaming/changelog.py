"""A left join of two live feeds as a changelog: results go out at once and are taken back when
a later row corrects them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_timestamp
from kestrel.plans.events import TICK_TIME_PATTERN, TICKS_CTE
from kestrel.session import work_path
from kestrel.sources.tables import read_stream
from kestrel.streaming.arrivals import ArrivalClock
from kestrel.streaming.jobs import run_stream

REACH_MS = 3_000
WAIT_MS = 60_000


@dataclass
class ChangelogJoin:
    """Trades left-joined to quotes of the same instrument at most ``reach_ms`` apart.

    A trade without an earlier quote goes out alone; its first quote takes that row back
    (``op`` '-'), and every pair goes out when its later side arrives.  Rows wait for partners
    until the feed is ``wait_ms`` past their reach, then expire, so neither the waiting rows nor
    the partners of a trade grow with the length of the feed.  Busy instruments are spread over
    time buckets.  ``folder`` receives ``changes`` and the waiting rows, per batch id."""
    folder: str
    reach_ms: int = REACH_MS
    wait_ms: int = WAIT_MS

    def __post_init__(self):
        self.clock = ArrivalClock(f"{self.folder}/clock", "seq", "ms")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Join one micro-batch of (seq, feed, code, ms) with itself and the waiting rows."""
        spark = batch.sparkSession
        last_offset, largest = self.clock.before(spark, batch_id)
        fresh = self.clock.fresh(batch, last_offset).persist()
        now = self.clock.advance(fresh, last_offset, largest, batch_id)
        rows = fresh.withColumn("fresh", F.lit(True)).withColumn("alone", F.lit(True))
        if batch_id:
            rows = rows.unionByName(spark.read.parquet(f"{self.folder}/waiting/batch_id={batch_id - 1}")
                                    .withColumn("fresh", F.lit(False)))
        trades, quotes = rows.where("feed = 'trade'"), rows.where("feed = 'quote'")
        pairs = self._pairs(trades, quotes).persist()
        first = pairs.groupBy(F.col("trade_seq").alias("seq")).agg(F.min("quote_seq").alias("first_quote"))
        matched = trades.join(first, "seq", "left")

        def change(op: str, at: str, source: DataFrame) -> DataFrame:
            return source.select(F.lit(op).alias("op"), F.col(at).alias("emitted_at"), F.col("seq").alias("trade_seq"),
                                 F.lit(None).cast("long").alias("quote_seq"), "code")

        # a fresh trade goes out alone unless a quote was there before it
        sent_alone = F.col("alone") & (~F.col("fresh") | F.col("first_quote").isNull()
                                       | (F.col("first_quote") > F.col("seq")))
        lonely = matched.where(sent_alone)
        changes = (change("+", "seq", lonely.where("fresh"))
                   .unionByName(change("-", "first_quote", lonely.where("first_quote is not null")))
                   .unionByName(pairs.select(F.lit("+").alias("op"), F.greatest("trade_seq", "quote_seq").alias(
                       "emitted_at"), "trade_seq", "quote_seq", "code")))
        changes.write.mode("overwrite").parquet(f"{self.folder}/changes/batch_id={batch_id}")
        kept = (matched.withColumn("alone", F.col("alone") & F.col("first_quote").isNull())
                .unionByName(quotes, allowMissingColumns=True).select("seq", "feed", "code", "ms", "alone"))
        if now is not None:
            kept = kept.where(F.col("ms") + self.reach_ms + self.wait_ms >= now)
        kept.write.mode("overwrite").parquet(f"{self.folder}/waiting/batch_id={batch_id}")
        pairs.unpersist()
        fresh.unpersist()

    def _pairs(self, trades: DataFrame, quotes: DataFrame) -> DataFrame:
        """Pairs within reach that no earlier batch has joined."""
        bucket = F.floor(F.col("ms") / self.reach_ms)
        near = F.explode(F.array(bucket - 1, bucket, bucket + 1))
        t = trades.select("code", F.col("seq").alias("trade_seq"), F.col("ms").alias("t"), F.col("fresh").alias("a"),
                          bucket.alias("bucket"))
        q = quotes.select("code", F.col("seq").alias("quote_seq"), F.col("ms").alias("q"), F.col("fresh").alias("b"),
                          near.alias("bucket"))
        return (t.join(q, ["code", "bucket"])
                .where((F.abs(F.col("t") - F.col("q")) <= self.reach_ms) & (F.col("a") | F.col("b")))
                .select("code", "trade_seq", "quote_seq"))


def timed_ticks(ticks: DataFrame) -> DataFrame:
    """(seq, feed, code, ms) of the ticks whose time can be read."""
    ms = F.unix_millis(utc_timestamp(F.col("time"), TICK_TIME_PATTERN))
    return ticks.select("seq", "feed", "code", ms.alias("ms")).where("ms is not null")


def changelog_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live trades with the quotes of their instrument within three seconds, as a changelog."""
    join = ChangelogJoin(work_path(spark, "trade_changes"))
    ticks = timed_ticks(read_stream(spark, data_dir, "ticks"))
    run_stream(ticks.writeStream.foreachBatch(join.update), join.folder + "/_checkpoint")
    return spark.read.parquet(join.folder + "/changes").drop("batch_id")


CHANGELOG_LEFT_JOIN_SQL = f"""
WITH {TICKS_CTE},
p AS (SELECT a.seq AS trade_seq, b.seq AS quote_seq, a.code FROM t a JOIN t b
      ON a.code = b.code AND a.feed = 'trade' AND b.feed = 'quote' AND abs(a.ms - b.ms) <= 3000),
f AS (SELECT a.seq, a.code, min(p.quote_seq) AS first_quote FROM t a LEFT JOIN p ON p.trade_seq = a.seq
      WHERE a.feed = 'trade' GROUP BY 1, 2),
alone AS (SELECT * FROM f WHERE first_quote IS NULL OR first_quote > seq)
SELECT '+' AS op, seq AS emitted_at, seq AS trade_seq, CAST(NULL AS BIGINT) AS quote_seq, code FROM alone
UNION ALL SELECT '-', first_quote, seq, NULL, code FROM alone WHERE first_quote IS NOT NULL
UNION ALL SELECT '+', greatest(trade_seq, quote_seq), trade_seq, quote_seq, code FROM p
"""
