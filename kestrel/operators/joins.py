"""Join and grouping operators for skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salt_of(row_id: Column, salts: int) -> Column:
    """A stable salt in [0, salts) from a row identifier."""
    return F.pmod(F.xxhash64(row_id), F.lit(salts)).cast("int")


def salted_count(df: DataFrame, key: str, row_id: str, salts: int = 10,
                 out: str = "count") -> DataFrame:
    """Rows per key in two stages: per (key, salt), then per key.  A hot key is spread
    over ``salts`` tasks in the first stage."""
    return (df.groupBy(key, salt_of(F.col(row_id), salts).alias("_salt"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(key).agg(F.sum("_n").alias(out)))


def join_salted(left: DataFrame, right: DataFrame, key: str, row_id: str,
                salts: int = 100, how: str = "inner") -> DataFrame:
    """Equi-join where each ``left`` row gets a salt from its id and ``right`` is replicated
    once per salt, so a hot key's left rows spread over ``salts`` partitions."""
    salted_left = left.withColumn("_salt", salt_of(F.col(row_id), salts))
    replicated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(replicated, [key, "_salt"], how).drop("_salt")


def hot_keys(df: DataFrame, key: str, fraction: float = 0.1, min_share: float = 0.01,
             seed: int = 7) -> DataFrame:
    """Keys holding at least ``min_share`` of a ``fraction`` sample.  At most
    ``1 / min_share`` keys can qualify, so the result is small by construction.  One
    query: the ``1 / min_share`` largest per-key counts of the sample and the sample's
    total come from the same grouped sample (its shuffle is reused)."""
    sample = df.select(key).sample(False, fraction, seed).where(F.col(key).isNotNull())
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = max(1, int(1 / min_share))
    top = (counts.orderBy(F.desc("_n")).limit(limit)
           .select(key, "_n", F.lit(False).alias("_total")))
    total = counts.agg(F.sum("_n").alias("_n")).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), "_n", F.lit(True).alias("_total"))
    rows = top.unionByName(total).collect()
    sample_size = sum(r["_n"] or 0 for r in rows if r["_total"])
    threshold = max(sample_size * min_share, 1.0)
    keys = [(r[key],) for r in rows if not r["_total"] and r["_n"] >= threshold]
    return df.sparkSession.createDataFrame(keys, df.select(key).schema)


def join_hot_keys(left: DataFrame, right: DataFrame, key: str, row_id: str,
                  fraction: float = 0.1, min_share: float = 0.01, salts: int = 100) -> DataFrame:
    """Inner equi-join that finds hot keys by sampling ``left`` and salts only those: a hot
    key's left rows spread over ``salts`` partitions and its right rows are replicated
    once per salt; every other key joins as usual under salt 0.  One scan of each side,
    one join, and the result equals the plain join."""
    # the (at most 1 / min_share) hot keys, materialised once so both sides agree
    keys = [r[0] for r in hot_keys(left, key, fraction, min_share).collect()]
    if not keys:
        return left.join(right, key)
    is_hot = F.col(key).isin(keys)
    salted_left = left.withColumn(
        "_salt", F.when(is_hot, salt_of(F.col(row_id), salts)).otherwise(F.lit(0)))
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(spread))
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")
