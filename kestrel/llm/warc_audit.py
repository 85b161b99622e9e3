"""Fixity audit of WARC archive replicas with Merkle trees.

The bytes of an archive are cut into ranges by offset.  Records hash into the lowest range
that they start in, ranges into wider ones, up to one root for each archive.  Two replicas
with equal roots are equal; where the roots differ, the audit follows only the ranges whose
hashes differ, down to the damaged records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import work_path

RANGE_BYTES = 1 << 16  # of archive under one lowest node
FAN_OUT = 16  # nodes under one node of the next level
ARCHIVE_RECORDS = 1_000  # about, in an archive that ``pack_archives`` makes
_LINE = "\r\n"


def pack_archives(pages: DataFrame, archive_records: int = ARCHIVE_RECORDS) -> DataFrame:
    """Web pages (page_id, url, html) as WARC resource records laid out in archives:
    (archive, offset, record), where the record is the text of header and content.  Null
    urls and pages give records with an empty address or content."""
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    header = F.concat(F.lit(f"WARC/1.1{_LINE}WARC-Type: resource{_LINE}WARC-Record-ID: <urn:page:"),
                      F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">{_LINE}WARC-Target-URI: "), url,
                      F.lit(f"{_LINE}Content-Type: text/html{_LINE}Content-Length: "),
                      F.octet_length(html).cast("string"), F.lit(_LINE * 2))
    archives = max(1, -(-pages.count() // archive_records))
    records = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)).alias("archive"), "page_id",
                           F.concat(header, html, F.lit(_LINE * 2)).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"),
                          "record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files under ``path``: (archive, offset, record),
    the archive being the file's name.  A record ends where its Content-Length says, so its
    content may hold anything; bytes that do not begin a record run to the next one."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at, offsets, records = 0, [], []
                while at < len(data):
                    body = data.find(b"\r\n\r\n", at)
                    sizes = [h.split(b":", 1)[1] for h in data[at:max(body, at)].split(b"\r\n")
                             if h.lower().startswith(b"content-length:")]
                    if data.startswith(b"WARC/", at) and sizes and sizes[0].strip().isdigit():
                        end = min(len(data), body + 8 + int(sizes[0]))
                    else:
                        end = data.find(b"WARC/", at + 1) if data.find(b"WARC/", at + 1) > 0 else len(data)
                    offsets.append(at)
                    records.append(data[at:end])
                    at = end
                yield pa.RecordBatch.from_pydict(
                    {"archive": [name] * len(offsets), "offset": pa.array(offsets, pa.int64()),
                     "record": pa.array(records, pa.binary())})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("_metadata.file_name"), "content").mapInArrow(
        split, "archive string, offset long, record binary")


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, length, hash) of every record."""
    record = F.col("record").cast("binary")
    return records.select("archive", F.col("offset").cast("long").alias("offset"),
                          F.octet_length(record).alias("length"), F.sha2(record, 256).alias("hash"))


def _joined_hash(order: str) -> Column:
    """One hash over the hashes of a node's children, in order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "hash"))),
                                           lambda child: F.concat_ws(":", child[order], child["hash"])), ","), 256)


def merkle_levels(spark: SparkSession, hashes: DataFrame, path: str) -> list[DataFrame]:
    """The tree over ``hashes`` (archive, offset, length, hash), lowest level first, each as
    (archive, node, hash).  A node covers ``FAN_OUT`` nodes below it; the last level has one
    node for each archive.  Levels are written under ``path``."""
    level = (hashes.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).withColumn("order", F.col("offset"))
             .groupBy("archive", "node").agg(_joined_hash("order").alias("hash")))
    levels: list[DataFrame] = []
    while True:
        level.write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        if not levels[-1].where("node > 0").head(1):
            return levels
        level = (levels[-1].withColumn("order", F.col("node")).withColumn("node", F.floor(F.col("node") / FAN_OUT))
                 .groupBy("archive", "node").agg(_joined_hash("order").alias("hash")))


def audit_replicas(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    """Differences between two replicas (archive, offset, record): one row for each damaged
    record with archive, offset, status (``changed``, or ``missing`` or ``extra`` on the
    right), and the length and hash on both sides.

    Equal replicas and two empty tables give no row.  A null record hashes to null and
    differs from any other.  Rows that are repeated in one replica only show as changed."""
    root = work_path(spark, "warc_audit")
    sides, trees = [], []
    for name, records in (("left", left), ("right", right)):
        record_hashes(records).write.parquet(f"{root}/{name}/records")
        sides.append(spark.read.parquet(f"{root}/{name}/records"))
        trees.append(merkle_levels(spark, sides[-1], f"{root}/{name}/levels"))

    def differing(level: int, under: DataFrame | None) -> DataFrame:
        """Nodes of a level whose hashes differ, among the children of ``under``."""
        a, b = (tree[level].select("archive", "node", F.col("hash").alias(name)) for tree, name
                in zip(trees, ("a", "b"), strict=True))
        if under is not None:
            above = under.select("archive", F.col("node").alias("above"))
            a, b = (side.withColumn("above", F.floor(F.col("node") / FAN_OUT))
                    .join(above, ["archive", "above"], "left_semi").drop("above") for side in (a, b))
        return a.join(b, ["archive", "node"], "full").where("not a <=> b").select("archive", "node")

    # the replicas may differ in height: begin where both have a level
    nodes = None
    for level in reversed(range(min(map(len, trees)))):
        nodes = differing(level, nodes)
    nodes.write.parquet(f"{root}/nodes")
    nodes = spark.read.parquet(f"{root}/nodes")

    def inside(side: DataFrame, name: str) -> DataFrame:
        """The records under differing nodes; repeated offsets are joined to one."""
        return (side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
                .join(nodes, ["archive", "node"], "left_semi").groupBy("archive", "offset")
                .agg(F.sum("length").alias(f"{name}_length"),
                     F.array_join(F.array_sort(F.collect_list(F.coalesce("hash", F.lit("")))), ",").alias(f"{name}_hash")))

    status = (F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "extra")
              .otherwise("changed"))
    return (inside(sides[0], "left").join(inside(sides[1], "right"), ["archive", "offset"], "full")
            .where("not left_hash <=> right_hash")
            .select("archive", "offset", status.alias("status"), "left_length", "right_length", "left_hash", "right_hash"))
