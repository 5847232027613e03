"""Streaming reads of the landing feeds with redelivered lines removed.

A redelivered line is a whole copy of an earlier row (same ``line_id``).  The
ids of all lines seen so far are kept in Spark's state store, spread over its
partitions, so a copy is recognised however late it lands and no first delivery
is lost, whatever the order in which files arrive.  The state grows by one id
per line; for long-running streams choose the RocksDB state store, which keeps
it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollframe.session import require_path
from rollframe.sources.tables import read_table_stream


def drop_redelivered(stream: DataFrame) -> DataFrame:
    """Keep the first delivery of every ``line_id``."""
    return stream.dropDuplicates(["line_id"])


def feed_stream(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed ``name`` below ``source`` as a stream of first deliveries."""
    return drop_redelivered(read_table_stream(spark, require_path(source, "input path"), name, max_files_per_trigger))
