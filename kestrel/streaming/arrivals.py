"""Event-time streams judged arrival by arrival.

Spark's own watermark moves once per micro-batch, so the late rows that it drops depend on
where batches are cut.  The operators here judge each row by the largest event time among the
rows before it, so any division of a stream into micro-batches gives the same windows.

They run in ``foreachBatch``.  What one batch hands to the next is kept in tables with one
folder per batch id: the clock (the last offset and the largest event time so far) and the
rows or partial windows that are still open.  A batch that is replayed after a failure reads
the folders of the batch before it and replaces its own, so nothing is lost or counted twice.

Batches follow one another in order of their offsets, as those of a topic do; a row whose
offset an earlier batch has reached is a redelivery and is left out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import task_count, with_prefix_max
from kestrel.streaming.windows import Agg, merge_panes, partial_panes


@dataclass
class ArrivalClock:
    """The last offset and the largest event time of a stream, kept per batch id."""
    folder: str
    order: str = "seq"
    time: str = "action_time"

    def before(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        """Last offset and largest event time when the batch began."""
        if batch_id == 0:
            return None, None
        row = spark.read.parquet(f"{self.folder}/batch_id={batch_id - 1}").first()
        return row["last_offset"], row["largest_time"]

    def fresh(self, batch: DataFrame, last_offset: int | None) -> DataFrame:
        """The rows of a batch that no earlier one has seen, each once.  A batch can be a whole
        backlog; its rows are dealt out first, so that no task looks for copies among too many."""
        rows = batch if last_offset is None else batch.where(F.col(self.order) > last_offset)
        return rows.repartition(task_count(rows.sparkSession, rows.count()), self.order).distinct()

    def cutoffs(self, rows: DataFrame, largest: int | None, delay_ms: int) -> DataFrame:
        """``cutoff`` = the largest event time of all earlier arrivals minus ``delay_ms``."""
        seen = with_prefix_max(rows, self.order, self.time, "_seen")
        before = F.greatest("_seen", F.lit(largest).cast("long"))
        return seen.withColumn("cutoff", before - F.lit(delay_ms)).drop("_seen")

    def advance(self, rows: DataFrame, last_offset: int | None, largest: int | None, batch_id: int) -> int | None:
        """Write the clock after the batch; returns the largest event time so far."""
        (rows.agg(F.greatest(F.max(self.order), F.lit(last_offset).cast("long")).alias("last_offset"),
                  F.greatest(F.max(self.time), F.lit(largest).cast("long")).alias("largest_time"))
         .write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}"))
        return self.before(rows.sparkSession, batch_id + 1)[1]


@dataclass
class ArrivalWindows:
    """Sliding event-time windows over a stream, each finished once.

    A row counts in a window if the window was still open on its arrival: its last
    millisecond lies after the largest earlier event time minus ``delay_ms``.  With
    ``drop_late=False`` every row counts.  ``build`` turns the merged windows
    (``window_start``, ``window_end``, the keys, one column per ``Agg``) into result rows; it
    sees all keys of a window at once.  ``folder`` receives the tables ``clock``, ``open``
    (partial windows) and ``closed`` (result rows)."""
    folder: str
    size_ms: int
    slide_ms: int
    delay_ms: int
    keys: list[str]
    aggs: list[Agg]
    build: Callable[[DataFrame], DataFrame] = field(default=lambda windows: windows)
    order: str = "seq"
    time: str = "action_time"
    drop_late: bool = True

    def __post_init__(self):
        self.clock = ArrivalClock(f"{self.folder}/clock", self.order, self.time)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and write the windows that it closes."""
        spark = batch.sparkSession
        last_offset, largest = self.clock.before(spark, batch_id)
        rows = self.clock.fresh(batch, last_offset).persist()
        staged, cutoff = rows, None
        if self.drop_late:
            staged, cutoff = self.clock.cutoffs(rows, largest, self.delay_ms), "cutoff"
        panes = partial_panes(staged, self.time, self.size_ms, self.slide_ms, self.keys, self.aggs, cutoff)
        if batch_id:
            waiting = self._waiting(spark, batch_id - 1, largest)
            panes = (panes.unionByName(waiting).groupBy(*self.keys, "_pane", "_skip")
                     .agg(*[a.merge() for a in self.aggs]))
        panes.write.mode("overwrite").parquet(f"{self.folder}/open/batch_id={batch_id}")
        now = self.clock.advance(rows, last_offset, largest, batch_id)
        rows.unpersist()
        closed = self._windows(spark.read.parquet(f"{self.folder}/open/batch_id={batch_id}"), largest)
        closed = closed.where(~self._is_open(F.col("window_end"), now))
        self.build(closed).write.mode("overwrite").parquet(f"{self.folder}/closed/batch_id={batch_id}")

    def _is_open(self, end, largest: int | None):
        """Whether a window ending at ``end`` can still take rows after ``largest``."""
        return F.lit(True) if largest is None else end - 1 > largest - self.delay_ms

    def _waiting(self, spark: SparkSession, batch_id: int, largest: int | None) -> DataFrame:
        """The panes after a batch that an open window still needs."""
        panes = spark.read.parquet(f"{self.folder}/open/batch_id={batch_id}")
        return panes.where(self._is_open(F.col("_pane") + self.size_ms, largest))

    def _windows(self, panes: DataFrame, largest: int | None) -> DataFrame:
        windows = merge_panes(panes, self.size_ms, self.slide_ms, self.keys, self.aggs)
        return windows.where(self._is_open(F.col("window_end"), largest))

    def results(self, spark: SparkSession) -> DataFrame:
        """All finished windows, and those still open as they stand after the last batch."""
        last = spark.read.parquet(self.clock.folder).agg(F.max("batch_id")).first()[0]
        largest = self.clock.before(spark, last + 1)[1]
        still_open = self.build(self._windows(self._waiting(spark, last, largest), largest))
        return spark.read.parquet(f"{self.folder}/closed").drop("batch_id").unionByName(still_open)
