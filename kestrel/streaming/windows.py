"""Event-time windows over integer epoch-millisecond times.

Sliding windows copy each row ``size / slide`` times when expressed with
``F.window``; at 30 minutes sliding every 5 seconds that is 360 copies.  The
batch forms here first aggregate rows into slide-sized panes (one partial row per
key and pane), then expand panes into the windows that contain them and merge.
The expansion is bounded by the number of panes, which is bounded by the time
span rather than by the row count, so hot keys do not blow it up.

A row may carry a lateness ``cutoff`` (the watermark it saw on arrival); it then
counts only in windows with ``window_end - 1 > cutoff``, exactly as an
event-time stream drops rows for windows that already closed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Agg:
    """A mergeable aggregate: kind is count, sum, min or max; ``expr`` feeds it."""
    name: str
    kind: str
    expr: Column | None = None

    def partial(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1) if self.expr is None else self.expr).alias(self.name)
        return getattr(F, self.kind)(self.expr).alias(self.name)

    def merge(self) -> Column:
        kind = "sum" if self.kind == "count" else self.kind
        return getattr(F, kind)(F.col(self.name)).alias(self.name)

    def merge_list(self, panes: Column, dtype) -> Column:
        """``merge`` for panes that lie in an array."""
        values = F.transform(panes, lambda pane: pane[self.name])
        if self.kind in ("min", "max"):
            return getattr(F, f"array_{self.kind}")(values).alias(self.name)
        return F.aggregate(values, F.lit(None).cast(dtype), lambda total, x: F.coalesce(
            (total + x).cast(dtype), total, x)).alias(self.name)


def pane_start(time_col: Column, slide_ms: int) -> Column:
    return time_col - F.pmod(time_col, F.lit(slide_ms))


def partial_panes(df: DataFrame, time_col: str, size_ms: int, slide_ms: int, keys: list[str],
                  aggs: list[Agg], cutoff_col: str | None = None, tasks: int | None = None) -> DataFrame:
    """Rows aggregated per slide-sized pane: the keys, ``_pane`` (its start), ``_skip`` (how
    many of the first windows that hold the pane were closed on arrival) and one partial
    value per ``Agg``.  ``tasks`` fixes the number of tasks that aggregate."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    panes_per_window = size_ms // slide_ms
    t = F.col(time_col)
    pane = pane_start(t, slide_ms)
    staged = df.where(t.isNotNull()).withColumn("_pane", pane)
    if cutoff_col is None:
        staged = staged.withColumn("_skip", F.lit(0))
    else:
        # windows holding the pane start at pane - (P-1-j)*slide, j = 0..P-1; skip the
        # first d of them, those with window_start < cutoff - size + 2
        first = F.col("_pane") - (panes_per_window - 1) * slide_ms
        gap = F.col(cutoff_col) - size_ms + 2 - first
        skip = F.when(F.col(cutoff_col).isNull() | (gap <= 0), F.lit(0)).otherwise(
            F.least(F.lit(panes_per_window), F.ceil(gap / F.lit(slide_ms)).cast("int")))
        staged = staged.withColumn("_skip", skip.cast("int"))
    staged = staged.where(F.col("_skip") < panes_per_window)
    if tasks:
        staged = staged.repartition(tasks, *keys, "_pane")
    return (staged.groupBy(*keys, "_pane", "_skip").agg(*[a.partial() for a in aggs]))


MANY_WINDOWS = 16  # windows per pane from which a pane is no longer copied into each


def _sweep_panes(panes: DataFrame, size_ms: int, slide_ms: int, keys: list[str], aggs: list[Agg],
                 chunk_ms: int) -> DataFrame:
    """The windows of each (keys, ``_chunk``), for panes that count in windows ``_first`` to
    ``_last`` of the chunk.

    Neighbouring windows mostly hold the same panes.  So each pane answers for the windows in
    which it is the last one, these are cut where an earlier pane comes or goes, and every
    stretch is merged once.  Only panes are sorted; finished windows are never held."""
    group = Window.partitionBy(*keys, "_chunk")
    entry = F.struct("_first", "_last", *[a.name for a in aggs])
    lo = F.greatest(F.col("_pane") - (size_ms - slide_ms), F.col("_chunk") * chunk_ms)
    hi = F.least("_last", F.lead("_pane").over(group.orderBy("_pane", "_skip")) - size_ms)
    held = F.collect_list(entry).over(group.orderBy("_pane").rangeBetween(slide_ms - size_ms, 0))
    ranges = panes.withColumn("_hi", hi).withColumn("_held", held).withColumn("_lo", lo).where("_lo <= _hi")
    cuts = F.concat(F.transform("_held", lambda p: p["_first"]), F.transform("_held", lambda p: p["_last"] + slide_ms))
    cuts = F.filter(cuts, lambda w: (w > F.col("_lo")) & (w <= F.col("_hi")))
    ranges = ranges.withColumn("_cuts", F.array_sort(F.array_distinct(F.concat(F.array("_lo"), cuts))))
    stretch = F.transform("_cuts", lambda w, i: F.struct(
        w.alias("_from"), F.coalesce(F.get("_cuts", i + 1) - slide_ms, F.col("_hi")).alias("_to"),
        F.filter("_held", lambda p: (p["_first"] <= w) & (p["_last"] >= w)).alias("_held")))
    return (ranges.select(*keys, F.explode(stretch).alias("_s")).where(F.size("_s._held") > 0)
            .select(*keys, "_s._from", "_s._to", *[a.merge_list(F.col("_s._held"), panes.schema[a.name].dataType) for a in aggs])
            .withColumn("window_start", F.explode(F.sequence("_from", "_to", F.lit(slide_ms).cast("long")))))


def merge_panes(panes: DataFrame, size_ms: int, slide_ms: int, keys: list[str], aggs: list[Agg],
                chunk_windows: int = 48, tasks: int | None = None) -> DataFrame:
    """The windows that hold the panes, as ``sliding_aggregate`` returns them."""
    panes_per_window = size_ms // slide_ms
    groups = ["window_start", *keys]
    if panes_per_window == 1:
        windows = panes.withColumn("window_start", F.col("_pane"))
    elif keys and panes_per_window > 2:
        # co-locate the panes of a (key, time chunk): the expanded rows are then merged
        # where they are produced (hash partitioning on key and chunk satisfies the final
        # grouping), so only panes are shuffled, never the size/slide-fold expansion.
        # Chunking by time spreads a hot key over many tasks.  A window belongs to the
        # chunk holding its start; a pane also feeds the previous chunk when one of its
        # windows starts there (chunks are at least a window long, so never further).
        chunk_ms = size_ms * chunk_windows
        first = F.col("_pane") - (panes_per_window - 1 - F.col("_skip")) * slide_ms
        own = F.floor(F.col("_pane") / F.lit(chunk_ms))
        chunks = F.sequence(F.floor(first / F.lit(chunk_ms)), own)
        chunk_lo = F.col("_chunk") * chunk_ms
        placed = (panes.withColumn("_chunk", F.explode(chunks)).repartition(*keys, "_chunk")
                  .withColumn("_first", F.greatest(first, chunk_lo))
                  .withColumn("_last", F.least(F.col("_pane"), chunk_lo + (chunk_ms - slide_ms))))
        if panes_per_window >= MANY_WINDOWS:
            return (_sweep_panes(placed, size_ms, slide_ms, keys, aggs, chunk_ms)
                    .withColumn("window_end", F.col("window_start") + size_ms)
                    .select("window_start", "window_end", *keys, *[a.name for a in aggs]))
        windows = placed.withColumn("window_start", F.explode(
            F.sequence("_first", "_last", F.lit(slide_ms).cast("long"))))
        groups.append("_chunk")
    else:
        offsets = F.sequence(F.col("_skip"), F.lit(panes_per_window - 1))
        windows = panes.withColumn("_j", F.explode(offsets)).withColumn(
            "window_start", F.col("_pane") - (panes_per_window - 1 - F.col("_j")) * slide_ms)
        if tasks:
            windows = windows.repartition(tasks, *groups)
    return (windows.groupBy(*groups).agg(*[a.merge() for a in aggs])
            .withColumn("window_end", F.col("window_start") + size_ms)
            .select("window_start", "window_end", *keys, *[a.name for a in aggs]))


def sliding_aggregate(df: DataFrame, time_col: str, size_ms: int, slide_ms: int,
                      keys: list[str], aggs: list[Agg], cutoff_col: str | None = None,
                      chunk_windows: int = 48, tasks: int | None = None) -> DataFrame:
    """Aggregate per (window, keys) for epoch-aligned, half-open sliding windows.

    Output: ``window_start``, ``window_end``, the keys and one column per ``Agg``.
    Tumbling windows are the case ``size_ms == slide_ms``.  With keys, a key's windows
    are built in time chunks of ``chunk_windows`` window lengths, one task per chunk.
    ``tasks`` fixes the number of tasks for tables whose windows would be merged in too few.
    """
    panes = partial_panes(df, time_col, size_ms, slide_ms, keys, aggs, cutoff_col, tasks)
    return merge_panes(panes, size_ms, slide_ms, keys, aggs, chunk_windows, tasks)


def half_up_mean_2dp(micro_sum: str, n: str) -> Column:
    """Mean of non-negative values given as a sum of micro-units (column ``micro_sum``)
    over ``n`` rows, rounded half up to 2 places in exact integer arithmetic."""
    return F.expr(f"CAST(({micro_sum} + {n} * 5000) div ({n} * 10000) AS DOUBLE) / 100")


def micro_units(value: Column) -> Column:
    """A double as its shortest decimal text, in exact millionths, as a long.  Sums stay
    exact and fast (long arithmetic, which fails loudly on overflow in ANSI mode)."""
    return (value.cast("string").cast("decimal(24,6)") * 1_000_000).cast("long")
