"""Dealing documents to shards of near-equal bytes, equal texts together.

Longest-processing-time scheduling: groups sorted by size go, largest first,
to the shard with the least so far.  Only groups that hold a noticeable part
of all bytes are placed one by one; the others are first thrown together by
hash into a fixed number of bundles, so the schedule on the driver has at most
``2 * bundles`` entries for a corpus of any size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.session import checkpoint_root

BUNDLES = 4096
ROWS_PER_RUN = 50_000


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its end; null has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def longest_first(sizes: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Give each sized item, largest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda entry: (-entry[1], entry[0])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def shard_lookup(texts: DataFrame, shards: int, bundles: int = BUNDLES) -> tuple[DataFrame, DataFrame]:
    """Schedule the groups of ``texts`` (digest, size).

    Returns two tables small enough to broadcast: shards of large groups by
    digest, and shards of bundles by number.
    """
    checkpoint_root(texts.sparkSession)
    groups = texts.groupBy("digest").agg(F.sum("size").alias("size")).checkpoint()
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles > total
    bundle = F.pmod(F.xxhash64("digest"), F.lit(bundles)).alias("bundle")
    items = [(("group", bytes(row.digest)), row.size) for row in groups.where(large).collect()]
    items += [(("bundle", row.bundle), row.size)
              for row in groups.where(~large).groupBy(bundle).agg(F.sum("size").alias("size")).collect()]
    placed = longest_first(items, shards)
    spark = texts.sparkSession
    by_digest = [(bytearray(key), shard) for (kind, key), shard in placed.items() if kind == "group"]
    by_bundle = [(key, shard) for (kind, key), shard in placed.items() if kind == "bundle"]
    return (
        spark.createDataFrame(by_digest, "digest binary, group_shard int"),
        spark.createDataFrame(by_bundle, "bundle long, bundle_shard int"),
    )


def shard_documents(docs: DataFrame, shards: int = 8, text_column: str = "text", bundles: int = BUNDLES) -> DataFrame:
    """Add ``shard``, 0 to ``shards - 1``, to every row.

    All rows of a text go to one shard; null and empty texts count as one
    text.  Sums of ``document_bytes`` differ between shards by little more
    than the smallest scheduled entry, unless one text outweighs a shard.
    Existing columns stay as they are; one named ``shard`` is replaced.
    """
    named = docs.drop("shard")
    text = named[text_column]
    groups, loose = shard_lookup(named.select(_digest(text).alias("digest"), document_bytes(text).alias("size")), shards, bundles)
    row = F.struct(*[named[c] for c in named.columns]).alias("row")
    return (
        named.select(row, _digest(text).alias("digest"))
        .withColumn("bundle", F.pmod(F.xxhash64("digest"), F.lit(bundles)))
        .join(F.broadcast(groups), "digest", "left")
        .join(F.broadcast(loose), "bundle", "left")
        .select("row.*", F.coalesce("group_shard", "bundle_shard").alias("shard"))
    )


def numbered(rows: DataFrame, group: str, id_column: str, into: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are dealt by the hash of their id to runs of bounded size; a run
    starts where the runs before it end, so no task holds a whole group.
    """
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(id_column), F.lit(runs)))
    sizes = rows.groupBy(group, "run").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(group, "run", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "run").orderBy(id_column))
    return rows.withColumn("place", place).join(starts, [group, "run"]).withColumn(
        into, F.col("start") + F.col("place") - 1
    ).drop("run", "place", "start")


def document_shards(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Every document's shard by bytes, and its slot in the shard."""
    docs = read_corpus_table(spark, tables, "documents")
    placed = shard_documents(docs.select("doc_id", "text"), shards).select(
        "doc_id",
        document_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return numbered(placed.checkpoint(), "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
