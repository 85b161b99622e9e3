"""General relational operators: filters, token explosion, keyed aggregates, top-k,
set operations and grouped Python functions, all as DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import global_row_number


# ---------------------------------------------------------------------------
# row filters and reshaping

def drop_malformed(lines: DataFrame, sep: str, n_fields: int, col: str = "line") -> DataFrame:
    """Keep non-blank lines with exactly ``n_fields`` fields; trailing empty fields do not
    count (they are stripped before counting)."""
    stripped = F.regexp_replace(F.col(col), "(" + _regex_quote(sep) + ")+$", "")
    fields = F.split(stripped, _regex_quote(sep), -1)
    return lines.where(F.col(col).rlike(r"\S") & (F.size(fields) == n_fields))


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in text)


def exclude_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Remove rows whose ``col`` equals one of ``values`` (nulls are kept)."""
    return df.where(~F.col(col).isin(values) | F.col(col).isNull())


def explode_tokens(df: DataFrame, col: str, pattern: str = " ", out: str = "token",
                   lower: bool = False, keep_empty: bool = False) -> DataFrame:
    """One row per token of ``col`` split on the regular expression ``pattern``."""
    text = F.lower(F.col(col)) if lower else F.col(col)
    tokens = df.withColumn(out, F.explode(F.split(text, pattern)))
    return tokens if keep_empty else tokens.where(F.col(out) != "")


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool = False,
                seed: int = 1) -> DataFrame:
    """A random sample, with or without replacement."""
    return df.sample(with_replacement, fraction, seed)


# ---------------------------------------------------------------------------
# lookups

def lookup_with_default(df: DataFrame, dim: DataFrame, key: str, value: str, default,
                        out: str | None = None) -> DataFrame:
    """Decode ``key`` against a dimension (one value per key); a miss gets ``default``."""
    one = dim.groupBy(key).agg(F.first(value).alias("_value"))
    return (df.join(one, key, "left")
            .withColumn(out or value, F.coalesce("_value", F.lit(default))).drop("_value"))


def keep_listed(df: DataFrame, watch_list: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is on the list (a semi join; list duplicates add nothing)."""
    return df.join(watch_list.select(key).distinct(), key, "left_semi")


# ---------------------------------------------------------------------------
# keyed aggregates

def group_count(df: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(out))


def avg_by_key(df: DataFrame, key: str, value: str, scale: int = 2, out: str = "avg") -> DataFrame:
    """Mean per key rounded half up to ``scale`` places (on the exact decimal mean)."""
    mean = F.avg(F.col(value).cast("decimal(38,10)"))
    return df.groupBy(key).agg(F.round(mean, scale).cast("double").alias(out))


def global_min_max(df: DataFrame, col: str) -> DataFrame:
    """One row (max, min) over all rows; no row at all for empty input."""
    return (df.agg(F.max(col).alias("max"), F.min(col).alias("min"), F.count(col).alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def sum_of_bucket_max(df: DataFrame, key: str, bucket: str, value: str,
                      out: str = "total") -> DataFrame:
    """Per key, the sum over buckets of each bucket's maximum (floored at 0)."""
    per_bucket = df.groupBy(key, bucket).agg(F.greatest(F.max(value), F.lit(0)).alias("_m"))
    return per_bucket.groupBy(key).agg(F.sum("_m").alias(out))


def collect_by_key(df: DataFrame, key: str, value: str, distinct: bool = False,
                   out: str = "values") -> DataFrame:
    """Sorted list (or set) of values per key; with ``distinct`` each (key, value) pair is
    reduced first, so a hot key's list is bounded by its distinct values."""
    if distinct:
        df = df.select(key, value).distinct()
    return df.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(out))


def concat_by_bucket(df: DataFrame, key: str, bucket: str, value: str, seq: str,
                     out: str = "text") -> DataFrame:
    """Within a bucket, values in ``seq`` order as ``v1_@v2@v3``; buckets in order joined
    with ``$``."""
    per_bucket = (df.groupBy(key, bucket)
                  .agg(F.array_sort(F.collect_list(F.struct(seq, F.col(value).cast("string")
                                                            .alias("v")))).alias("_vs")))
    text = F.concat(F.col("_vs")[0]["v"], F.lit("_"),
                    F.array_join(F.transform(F.slice("_vs", 2, F.size("_vs")),
                                             lambda x: F.concat(F.lit("@"), x["v"])), ""))
    return (per_bucket.select(key, bucket, text.alias("_t")).groupBy(key)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(bucket, "_t"))),
                                          lambda x: x["_t"]), "$").alias(out)))


def distinct_concat(df: DataFrame, key: str, value: str, sep: str = "||",
                    out: str = "values") -> DataFrame:
    """The distinct values of each key, sorted and joined by ``sep``."""
    pairs = df.select(key, F.col(value).cast("string").alias("_v")).distinct()
    return pairs.groupBy(key).agg(F.array_join(F.array_sort(F.collect_list("_v")), sep).alias(out))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def observe_count(df: DataFrame, predicate: Column, name: str = "matching"
                  ) -> tuple[DataFrame, Observation]:
    """Count rows matching ``predicate`` in the same pass as later actions on ``df``;
    read ``observation.get[name]`` after an action."""
    observation = Observation(name)
    return df.observe(observation, F.count_if(predicate).alias(name)), observation


# ---------------------------------------------------------------------------
# order, ranks and top-k

def order_by(df: DataFrame, cols: list, descending: bool = False) -> DataFrame:
    return df.orderBy(*[F.desc(c) if descending else F.asc(c) for c in cols])


def top_k_values(df: DataFrame, col: str, k: int = 5, tie: str | None = None) -> DataFrame:
    """The ``k`` largest values of ``col`` with a 1-based rank; planned as a bounded
    top-k (take-ordered), not a full sort."""
    order = [F.desc(col)] + ([F.asc(tie)] if tie else [])
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rnk", F.row_number().over(Window.orderBy(*order)))


def top_k_frequent(df: DataFrame, col: str, k: int = 5, fraction: float | None = None,
                   seed: int = 1) -> DataFrame:
    """The ``k`` most frequent values (ties by value), on all rows or on a sample with
    counts scaled up."""
    source = df if fraction is None else df.sample(False, fraction, seed)
    scale = 1.0 if fraction is None else 1.0 / fraction
    counts = source.groupBy(col).agg((F.count(F.lit(1)) * F.lit(scale)).alias("freq"))
    order = [F.desc("freq"), F.asc(col)]
    return counts.orderBy(*order).limit(k).withColumn(
        "rnk", F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, cols: list[str], out: str = "pos") -> DataFrame:
    """1..n over the whole table by ``cols`` (which must end in a unique column)."""
    return global_row_number(df, cols, out)


def rank_within(df: DataFrame, keys: list[str], order: list[Column], n: int | None = None,
                out: str = "rnk") -> DataFrame:
    """Row number per group; with ``n`` only the first ``n`` rows of each group are kept
    (planned as a per-partition group limit before the shuffle)."""
    ranked = df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked if n is None else ranked.where(F.col(out) <= n)


# ---------------------------------------------------------------------------
# set operations

def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def except_history(candidates: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct candidate keys that are not in the history."""
    return candidates.select(*keys).distinct().join(history.select(*keys), keys, "left_anti")


# ---------------------------------------------------------------------------
# grouped and per-partition Python functions (Arrow batches)

def apply_groups(df: DataFrame, keys: list[str], fn: Callable, schema: str,
                 other: DataFrame | None = None) -> DataFrame:
    """Run ``fn`` on each group as a pandas DataFrame (or on two co-grouped inputs)."""
    if other is None:
        return df.groupBy(*keys).applyInPandas(fn, schema)
    return df.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInPandas(fn, schema)


def flat_map_partitions(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """Any number of rows out per input batch, ``fn`` mapping pandas batches to batches."""
    return df.mapInPandas(fn, schema)
