"""Exact copies of documents, found without gathering a group in one task.

Texts are equal when they are identical after lower-casing A to Z.  Copies are
merged three times, each time comparing whole texts: within each input
partition, within a salt of the digest, and over all salts.  A text that a
third of all rows repeat therefore reaches the last step as a few rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case; null counts as empty.

    ``lower`` would also change letters beyond ASCII, so it serves only texts
    without any.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16) -> DataFrame:
    """Name the row that stays for every document.

    Returns one row per input row: the id, ``keep_id`` (largest id of the
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Null and empty texts equal each other.  Rows repeated
    with the same id are all kept; a null id is kept only where no row of its
    group has an id.  Other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = rows.groupBy("digest", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "content").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = (
        salted.groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content")
    )
    return rows.select("id", "digest").join(groups, "digest").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_corpus_table(spark, tables, "documents"))


# The same result from one grouping by whole text.
DOCUMENT_COPIES_SQL = f"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY content)
"""
