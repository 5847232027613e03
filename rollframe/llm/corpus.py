"""Reading the tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollframe.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))
