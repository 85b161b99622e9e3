"""Training-corpus preparation: from raw documents to a mixed, clean corpus.

Each stage takes the documents that the one before has kept and is written as Parquet under
the shared work folder before the next begins, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import benchmark_matches
from kestrel.llm.language_id import UNKNOWN, identify_languages, learn_prototypes
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.secrets import find_secrets
from kestrel.llm.source_mix import mix_sources
from kestrel.session import work_path


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns as one ``row``, so that no name clashes with a result."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row"), "text")


def _unpacked(table: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    return table.select(*[changed.get(c, F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c)
                          for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); a missing ``lang`` is
    filled with the predicted one."""
    found = identify_languages(_packed(docs), learn_prototypes(docs)).where(F.col("lang_pred") != UNKNOWN)
    return _unpacked(found, docs, lang=F.coalesce("row.lang", "lang_pred"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and repeated rows once.  Documents
    without an id stay.  If one id stands on several texts, they all stay unless each is a duplicate."""
    dropped = near_duplicates(spark, docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or slightly edited."""
    found = benchmark_matches(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(found.where(F.size("leaks") == 0), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with marks in place of the secrets in its text."""
    return _unpacked(find_secrets(_packed(docs)), docs, text=F.col("clean_text"),
                     n_chars=F.length("clean_text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words taken of each (repeats counted) and
    the slot in which it first appears.  Documents without an id are told apart by their text."""
    key = F.coalesce(docs["doc_id"], -1 - F.shiftrightunsigned(F.xxhash64(docs["text"]), 1))
    mix = (mix_sources(spark, docs.select(key.alias("doc_id"), "text", "source")).where("taken > 0")
           .groupBy("doc_id").agg(F.sum("taken").alias("mix_taken"), F.min("first_slot").alias("mix_slot")))
    columns = [c for c in docs.columns if c not in ("mix_taken", "mix_slot")]
    return (docs.select(key.alias("doc_id"), F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"))
            .join(mix, "doc_id").select(*[F.col(f"row.`{c}`").alias(c) for c in columns], "mix_taken", "mix_slot"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table under ``sf_dir``."""
    root = work_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
