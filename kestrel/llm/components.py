"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_path


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (``a``, ``b``: longs); the component
    is the smallest node that can be reached.

    Every pass first points the larger neighbours of each node to its smallest one, then
    the smaller ones likewise, until the links are stars around the smallest nodes.  Only
    minima are gathered per node, so a node with very many links is no burden, and each
    pass is written to the shared work folder, which keeps the plan short and survives
    lost executors."""
    root = work_path(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    seen = None
    step = 0
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest).distinct())
        small.write.parquet(f"{root}/{step}")
        links = spark.read.parquet(f"{root}/{step}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen, step = now, step + 1
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
