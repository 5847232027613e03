"""From raw documents to shards ready for training.

Each stage takes the session, the documents that the stage before it left, and
the folder of the tables, and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.decontaminate import without_leaks
from rollframe.llm.mixing import mix_sources
from rollframe.llm.near_duplicates import without_near_duplicates
from rollframe.llm.quality import THRESHOLD, fitted_on_labels, score_quality
from rollframe.llm.sharding import shard_documents
from rollframe.session import scratch_path

SHARDS = 8


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, fitted_on_labels(spark, docs, tables))
    return scored.where(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return without_leaks(docs, read_corpus_table(spark, tables, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring sources to their target weights, in the order of the mix.

    Every document stays; those of sources below their weight come again.
    """
    mixed = mix_sources(docs)
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal documents to shards of equal size.

    ``mix_position`` ascends in the order of the mix, which the files that the
    stage before wrote hold in their names and rows.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.withColumn("mix_position", F.shiftleft(file, 40) + F.col("_metadata.row_index"))
    return shard_documents(placed, SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents; each writes a table for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
