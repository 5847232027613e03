"""Typed sales rows from the point-of-sale feed.

A sales line is ``dd-MM-yyyy,Month,category,product,quantity``.  The split
keeps at most five fields, the fifth holding any further commas.  Two
readings of the quantity exist, and each job states which one it uses:

* the *integer* reading accepts an optional sign and ASCII digits within INT
  range and nothing else;
* the *decimal* reading first strips characters at or below U+0020 from both
  ends and then accepts a decimal number (sign, digits, optional fraction and
  exponent) as a DOUBLE.

A line delivered twice carries the same ``line_id`` and counts once.  Arrival
order is ascending ``(received_at, line_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.functions.parse import decimal_double, field, split_fields, strict_int
from rollframe.sources.tables import read_table

ARRIVAL_ORDER = ["received_at", "line_id"]
SALES_FIELDS = ["sale_date", "month", "category", "product"]


def sales_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sales_feed")


def with_sales_fields(feed: DataFrame) -> DataFrame:
    """Add the five fields, the field count and both quantity readings.

    Lines with fewer than five fields get null fields; null lines get a
    field count of null.
    """
    parts = split_fields("line", 5)
    return (
        feed.withColumn("_fields", parts)
        .select(
            *feed.columns,
            F.size("_fields").alias("n_fields"),
            *[F.when(F.size("_fields") == 5, field(F.col("_fields"), i)).alias(n)
              for i, n in enumerate(SALES_FIELDS)],
            F.when(F.size("_fields") == 5, field(F.col("_fields"), 4)).alias("quantity_text"),
        )
        .withColumn("quantity_int", strict_int("quantity_text"))
        .withColumn("quantity_double", decimal_double("quantity_text"))
    )


def valid_sales(feed: DataFrame, reading: str) -> DataFrame:
    """Sales rows whose quantity passes ``reading`` ("int" or "double") as ``quantity``.

    Copies are not removed here: the keyed jobs drop them inside the
    shuffle they need anyway.
    """
    parsed = with_sales_fields(feed)
    q = "quantity_int" if reading == "int" else "quantity_double"
    return parsed.where(F.col(q).isNotNull()).select(
        "line_id", "received_at", *(["source"] if "source" in feed.columns else []),
        *SALES_FIELDS, F.col(q).alias("quantity"),
    )


def parse_sales_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct sales line with five fields, typed by both quantity readings."""
    parsed = with_sales_fields(sales_feed(spark, tables).dropDuplicates(["line_id"]))
    return parsed.where(F.col("n_fields") == 5).select(
        "line_id", "received_at", *SALES_FIELDS, "quantity_int", "quantity_double"
    )


# DuckDB SQL shared by the reference queries of the sales jobs: distinct
# deliveries, the five fields and both readings of the quantity.
SALES_FIELDS_SQL = r"""
sales_raw AS (SELECT DISTINCT * FROM sales_feed WHERE line IS NOT NULL),
sales_split AS (
  SELECT line_id, received_at, source,
         regexp_full_match(line, '(?s)[^,]*,[^,]*,[^,]*,[^,]*,.*') AS five,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$',
                        ['sale_date', 'month', 'category', 'product', 'q']) AS p
  FROM sales_raw),
sales_typed AS (
  SELECT line_id, received_at, source, p.sale_date, p.month, p.category, p.product, p.q,
         CASE WHEN regexp_full_match(p.q, '[+-]?[0-9]+') THEN TRY_CAST(p.q AS INTEGER) END AS quantity_int,
         CASE WHEN regexp_full_match(regexp_replace(p.q, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                     '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(p.q, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END
           AS quantity_double
  FROM sales_split WHERE five)
"""

PARSE_SALES_LINES_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT line_id, received_at, sale_date, month, category, product, quantity_int, quantity_double
FROM sales_typed
"""
