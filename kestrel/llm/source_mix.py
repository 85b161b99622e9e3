"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal word counts.  Slot i takes the fractional part of i times
the golden ratio and looks it up among the sources' cumulative shares, so that every source
appears evenly spaced in any stretch of the mix.  The n-th slot of a source takes the n-th
block of its words, in an order of documents shuffled by hash; a source that is taken more
than once starts over.  A source with a target of few slots could fall between the points of
the schedule: it gives exactly its target, in blocks at even distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import work_path

WEIGHTS = (5, 2, 1)  # by order of the source's name, repeating
MOST_REPEATS = 3
SLOTS = 100_000  # at least, but for blocks of under one word
MOST_SLOT_WORDS = 1_000_000
FEW_SLOTS = 100  # sources with a smaller target are placed apart from the schedule
GOLDEN = 0.6180339887498949
RUN_ROWS = 20_000  # rows that one running sum holds together
WORDS = r"[^\x20\x09-\x0D]+"


def running_totals(table: DataFrame, amount: str, spread: Column, order: list[str], rows: int) -> DataFrame:
    """``table`` with ``place`` (rows before) and ``before`` (their ``amount``) within each
    source (``key``), in the order of ``spread`` (0 to 1) and then ``order``.  The sources of
    a table of ``rows`` rows are cut along ``spread`` into parts, which are summed apart and
    then shifted, so that a large source is no single task's work."""
    parts = table.withColumn("spread", spread).withColumn("part", F.floor(F.col("spread") * (rows // RUN_ROWS + 1)))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (parts.groupBy("key", "part").agg(F.count("*").alias("n"), F.sum(amount).alias("sum"))
              .select("key", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift_place"),
                      F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("shift_before")))
    within = (Window.partitionBy("key", "part").orderBy("spread", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("place", F.count(F.lit(1)).over(within))
            .withColumn("before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(shifts, ["key", "part"])
            .withColumn("place", F.col("place") + F.col("shift_place"))
            .withColumn("before", F.col("before") + F.col("shift_before"))
            .drop("spread", "part", "shift_place", "shift_before"))


def source_targets(sized: DataFrame) -> DataFrame:
    """(key, source_size, target, upto) for every source of ``sized`` (key, source, size).

    The sources share the sum of all sizes by weight, but none gets more than three times
    its size; the others share what that leaves.  With the sources in order of the level at
    which they reach their limit, the common level is the largest one that any start of
    that order leaves for the rest.  ``upto`` is the running share of the mix, by key."""
    sources = sized.groupBy("key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int"))
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "key")
    filled = (F.col("total") - F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    by_key = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    return (sources.withColumn("weight", weight).withColumn("most", F.lit(MOST_REPEATS) * F.col("source_size"))
            .withColumn("total", F.sum("source_size").over(whole))
            .withColumn("level", filled).withColumn("level", F.max("level").over(whole))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .withColumn("upto", F.sum("target").over(by_key) / F.greatest(F.col("total"), F.lit(1)))
            .select("key", "source_size", "target", "upto"))


def mix_sources(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The mix of ``documents`` (doc_id, text, source; other columns are ignored), one row
    per document: doc_id, size (words), source_size, target (words that the mix should take
    of its source), taken (words that it takes of the document, repeats counted) and
    first_slot (where the document first appears; null if it does not).

    Null and blank texts have size 0 and are never taken.  A null source is a source like
    others, the last in order.  Repeated rows count as documents of their own.  The result
    depends on the rows alone, so a second run agrees."""
    root = work_path(spark, "source_mix")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null apart from every name
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", key.alias("key"),
                      F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(f"{root}/sizes"))
    sized = spark.read.parquet(f"{root}/sizes")
    source_targets(sized).write.parquet(f"{root}/targets")
    targets = spark.read.parquet(f"{root}/targets")

    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(1, min(words // SLOTS, MOST_SLOT_WORDS))
    slots = -(-words // block)
    shares = targets.where("target > 0").orderBy("key").select("key", "upto").collect()  # one row per source
    chosen = F.element_at(F.lit([r.key for r in shares] or [""]), F.least(
        F.size(F.filter(F.lit([r.upto for r in shares] or [1.0]), lambda upto: upto <= F.col("point"))) + 1,
        F.lit(max(1, len(shares)))))
    schedule = (spark.range(slots).withColumn("point", (F.col("id") + 0.5) * GOLDEN % 1.0)
                .select(F.col("id").alias("slot"), chosen.alias("key"), F.lit(1).alias("one")))
    schedule = (running_totals(schedule, "one", F.col("slot") / max(1, slots), ["slot"], slots)
                .select("key", "slot", F.col("place").alias("block")))
    few = F.col("target") < FEW_SLOTS * block
    small = targets.where(few & (F.col("target") > 0)).withColumn("blocks", F.ceil(F.col("target") / block))
    shift = F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53)
    placed = (small.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("key", F.least(F.floor((F.col("block") + shift) / F.col("blocks") * slots), F.lit(slots - 1))
                      .alias("slot"), "block"))
    schedule = schedule.join(small.select("key"), "key", "left_anti").unionByName(placed)

    # each source's words in shuffled order, up to three times over, cut into blocks
    shuffled = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) / float(1 << 53)
    line = running_totals(sized.drop("source"), "size", shuffled, ["doc_id", "size"], rows).join(targets, "key")
    start = F.col("before") + F.col("turn") * F.col("source_size")
    pieces = (line.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
              .withColumn("start", start).withColumn("end", start + F.col("size"))
              .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
                  F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))))
    upto = F.least("end", (F.col("block") + 1) * block, F.when(few, F.ceil("target")))  # least() skips nulls
    within = F.greatest(upto - F.greatest("start", F.col("block") * block), F.lit(0))
    return (pieces.join(schedule, ["key", "block"], "left")
            .groupBy("key", "place", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), within)), F.lit(0)).cast("long").alias("taken"),
                 F.min(F.when(within > 0, F.col("slot"))).alias("first_slot"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the document table."""
    return mix_sources(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
