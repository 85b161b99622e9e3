"""Link analysis over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
              checkpoint_every: int = 5) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight); a weight counts repeated edges.

    Every source starts at 1.0.  Each round a node sends ``rank / outdegree`` along each
    edge and a node's new rank is ``(1 - damping) + damping * received``; nodes that
    receive nothing drop out and dangling mass is lost.  Output: (node, rank).  The
    rank table is checkpointed every few rounds to cut the growing lineage.
    """
    links = (edges.join(edges.groupBy("src").agg(F.sum("weight").alias("_out")), "src")
             .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share")))
    ranks = edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(iterations):
        received = (links.join(ranks, links["src"] == ranks["node"])
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in")))
        ranks = received.select("node", (F.lit(1.0 - damping) + F.lit(damping) * F.col("_in"))
                                .alias("rank"))
        if (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = ranks.checkpoint()
    return ranks
