"""Reading the landing tables with explicit schemas, as tables or as streams.

Each table lives in a folder as ``<name>.parquet``.  Schemas are declared here
and never inferred, so a changed file fails loudly instead of silently
re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollframe.session import require_path

_ts = T.TimestampNTZType()

# Landing tables of raw text lines, exactly as the feeds deliver them.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "sales_feed": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", _ts),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "trip_feed": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", _ts),
        T.StructField("line", T.StringType()),
    ]),
    "word_feed": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", _ts),
        T.StructField("channel", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "number_feed": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", _ts),
        T.StructField("line", T.StringType()),
    ]),
    "person_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "place_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

# Warehouse tables that some analyses reshape into the sales, trip or text forms.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", _ts),
    ]),
    "part": T.StructType([
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", _ts),
        T.StructField("o_orderpriority", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", _ts),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}

SCHEMAS: dict[str, T.StructType] = {**FEED_SCHEMAS, **WAREHOUSE_SCHEMAS}


def table_path(tables: str, name: str) -> str:
    return f"{require_path(tables, 'tables folder').rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``tables`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


# Files per micro-batch when the caller does not say: a backlog is worked
# off in several bounded micro-batches rather than one unbounded one.
DEFAULT_MAX_FILES_PER_TRIGGER = 32


def read_table_stream(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files of table ``name`` as a stream.

    ``source`` is a folder holding ``<name>.parquet`` either as one file or
    as a folder of part files (new parts are picked up as they land).  Files
    are taken oldest first, which is the landing order of a feed, at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER))
    root = require_path(source, "stream source folder").rstrip("/")
    path = f"{root}/{name}.parquet"
    # A stream source reads folders; a single landed file is read through
    # its parent folder with a name filter.  Spark's own listing tells the
    # two apart on any file system.
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
