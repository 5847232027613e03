"""Text folders: writing lines in order and reading them back in the same order.

A text folder holds one record per line, separated by ``\\n`` only, so a
carriage return inside a line survives the round trip.  Spark rows carry no
order, so reading recovers it from where each line sits: the part file's
name, the offset of the file split, and the line's place inside its split.
Positions are then numbered from per-split line counts, a table with one row
per split, so no single task ever sees all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.session import require_path

LINE_SEPARATOR = "\n"


def write_lines(df: DataFrame, path: str, line: str | Column, order_by: list[str | Column]) -> None:
    """Write ``line`` as text, ordered by ``order_by`` across part files; refuses an existing path.

    The global sort range-partitions the rows, so part ``i`` holds only lines
    that come before those of part ``i + 1``.
    """
    c = F.col(line) if isinstance(line, str) else line
    ordered = df.orderBy(*order_by).select(c.alias("value"))
    ordered.write.mode("errorifexists").option("lineSep", LINE_SEPARATOR).text(require_path(path, "output path"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of ``(position, line)`` in file order, position 0-based."""
    raw = (
        spark.read.option("lineSep", LINE_SEPARATOR).text(require_path(path, "input path"))
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # Rows of one split are consecutive inside one scan task, so their ids
    # are consecutive too; the first id of a split anchors its lines.
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # Part numbers outgrow their five digits, so names alone do not order them.
    part = F.expr(r"try_cast(nullif(regexp_extract(_file, '^part-(\\d+)', 1), '') AS BIGINT)")
    before = Window.orderBy(part, "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    located = raw.join(offsets, ["_file", "_block"])
    return located.select(
        (F.col("_offset") + F.col("_row") - F.col("_first")).alias("position"), "line"
    )


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the text files landing in ``folder``, as a stream of ``value``.

    Run with an ``availableNow`` trigger it reads the files present and
    stops, which is the bounded form; run with a processing-time trigger it
    keeps picking up new files.  Files are taken oldest first, and the
    checkpoint of the query that reads the stream records which were read.
    """
    reader = spark.readStream.option("lineSep", LINE_SEPARATOR).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(require_path(folder, "input folder"))


def sequence(spark: SparkSession, start: int, end: int, column: str = "value") -> DataFrame:
    """The integers from ``start`` to ``end``, both included, as BIGINT ``column``."""
    return spark.range(start, end + 1).withColumnRenamed("id", column)
