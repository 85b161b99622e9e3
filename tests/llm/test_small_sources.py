"""Sources that are far smaller than a slot of the mix."""
from pyspark.sql import functions as F

from kestrel.llm import source_mix


def test_small_sources_get_their_target(spark):
    large = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 50_000).alias("text"),
                                    F.lit("large").alias("source"))
    small = spark.range(100, 140).select("id", F.lit("a b c d e"), F.concat(F.lit("small"), F.col("id").cast("string")))
    rows = source_mix.mix_sources(spark, large.union(small)).where("doc_id >= 100").collect()
    assert len(rows) == 40 and all(r.taken == r.target == 15 and r.first_slot is not None for r in rows)
