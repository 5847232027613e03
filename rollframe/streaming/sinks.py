"""Running streaming queries to the end of the available input.

Every query keeps its progress in a checkpoint folder; started again with the
same checkpoint it continues where it stopped, with no lost or repeated rows.
Default sink and checkpoint folders are fresh folders below the shared
checkpoint folder of the session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollframe.session import scratch_path


def run_available(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``df`` over all input available now into a file sink, and wait for it."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    return query


def run_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``df`` over all input available now, handing each micro-batch to ``handle``."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def default_paths(spark: SparkSession, purpose: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    return sink or scratch_path(spark, f"{purpose}-out"), checkpoint or scratch_path(spark, f"{purpose}-checkpoint")


def newest_epoch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The last completely written ``<folder>/epoch=<n>`` (older than ``before`` when given), or None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/epoch=*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    epochs = [int(f.getPath().getParent().getName().removeprefix("epoch=")) for f in files]
    return max((e for e in epochs if before is None or e < before), default=None)


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling run wrote itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def print_stream(df: DataFrame, checkpoint: str, truncate: bool = False) -> StreamingQuery:
    """Print each row of a stream as it is produced (the console sink), until stopped.

    Render rows first with :func:`rollframe.functions.render.printed_tuple`
    to get the ``(a,b,c)`` layout.  Meant for watching a feed by hand; it
    prints on the driver and so suits small outputs only.
    """
    return (
        df.writeStream.format("console")
        .option("truncate", str(truncate).lower())
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
