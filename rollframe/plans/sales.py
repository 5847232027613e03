"""Running and final sales analyses over the point-of-sale feed.

Every job reads the raw feed, keeps the lines valid under its quantity
reading, counts a redelivered line once and processes lines in arrival order
``(received_at, line_id)``.  The running jobs emit one row per valid line;
the ``*_final`` jobs emit each key's last running value, computed as a plain
grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.functions.render import double_text
from rollframe.operators.rolling import (
    FEW_KEYS_ROWS_PER_BUCKET,
    first_value,
    order_buckets,
    rolling,
    rolling_final,
    running_avg,
    running_count,
    running_max,
    running_max_by,
    running_min,
    running_min_by,
    running_sum,
)
from rollframe.plans.sales_lines import ARRIVAL_ORDER, SALES_FIELDS_SQL, sales_feed, valid_sales
from rollframe.session import require_path

DELIVERY = ["line_id"]


def _running(
    spark: SparkSession, tables: str, reading: str, keys: list[str], aggs, rows_per_bucket: int
) -> DataFrame:
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    rows = valid_sales(feed, reading)
    bucket = order_buckets(feed, "received_at", rows_per_bucket)
    return rolling(rows, keys, ARRIVAL_ORDER, aggs, bucket=bucket, distinct_on=DELIVERY)


def sales_running_avg_by_product(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """Running mean quantity per product, labelled with the product's first month and category.

    The average is keyed by product alone; every row carries the month and
    category of the product's first line, the way a reducer that keeps its
    accumulator's labels would report them.
    """
    out = _running(spark, tables, "double", ["product"], {
        "first_month": first_value("month"),
        "first_category": first_value("category"),
        "avg_quantity": running_avg("quantity"),
    }, rows_per_bucket)
    return out.select(
        "line_id", "product", F.col("first_month").alias("month"),
        F.col("first_category").alias("category"), "avg_quantity",
    )


def sales_avg_by_month_category(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """Running mean quantity per (month, category), for every valid line."""
    out = _running(spark, tables, "double", ["month", "category"],
                   {"avg_quantity": running_avg("quantity")}, rows_per_bucket)
    return out.select("line_id", "month", "category", "avg_quantity")


def sales_running_avg_by_month_category_product(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """Running line count and mean quantity per (month, category, product)."""
    out = _running(spark, tables, "double", ["month", "category", "product"], {
        "rows": running_count(),
        "avg_quantity": running_avg("quantity"),
    }, rows_per_bucket)
    return out.select("line_id", "month", "category", "product", "rows", "avg_quantity")


def _month_aggs() -> dict:
    return {
        "sum_quantity": running_sum("quantity"),
        "min_quantity": running_min("quantity"),
        "max_quantity": running_max("quantity"),
        "first_category": first_value("category"),
        "min_by": running_min_by("_row", "quantity"),
        "max_by": running_max_by("_row", "quantity"),
    }


def _month_result() -> list:
    return [
        "sum_quantity", "min_quantity", "max_quantity", "first_category",
        F.col("min_by.line_id").alias("min_by_line_id"), F.col("min_by.category").alias("min_by_category"),
        F.col("max_by.line_id").alias("max_by_line_id"), F.col("max_by.category").alias("max_by_category"),
    ]


def sales_month_rolling_aggregates(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """Per month, running sum, min and max of the quantity and the rows holding min and max.

    ``sum``, ``min`` and ``max`` update one field and carry the category of
    the month's first line; ``min_by`` and ``max_by`` return the earliest
    line holding the extreme.  All five come from one window over one
    shuffle of the feed.
    """
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    rows = valid_sales(feed, "int").withColumn("_row", F.struct("line_id", "category"))
    bucket = order_buckets(feed, "received_at", rows_per_bucket)
    out = rolling(rows, ["month"], ARRIVAL_ORDER, _month_aggs(), bucket=bucket, distinct_on=DELIVERY)
    return out.select("line_id", "month", "quantity", *_month_result())


def sales_month_summary_final(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, the final values of the running month aggregates and the line count."""
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    rows = valid_sales(feed, "int").withColumn("_row", F.struct("line_id", "category"))
    out = rolling_final(rows, ["month"], ARRIVAL_ORDER, {"rows": running_count(), **_month_aggs()},
                        distinct_on=DELIVERY)
    return out.select("month", "rows", *_month_result())


def product_avg_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final mean quantity per product with the month and category of its first line."""
    rows = valid_sales(sales_feed(spark, require_path(tables, "tables folder")), "double")
    out = rolling_final(rows, ["product"], ARRIVAL_ORDER, {
        "month": first_value("month"),
        "category": first_value("category"),
        "rows": running_count(),
        "avg_quantity": running_avg("quantity"),
    }, distinct_on=DELIVERY)
    return out.select("product", "month", "category", "rows", "avg_quantity")


def sales_month_category_avg_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final mean quantity per (month, category) over the whole feed."""
    rows = valid_sales(sales_feed(spark, require_path(tables, "tables folder")), "double")
    out = rolling_final(rows, ["month", "category"], ARRIVAL_ORDER, {
        "rows": running_count(),
        "avg_quantity": running_avg("quantity"),
    }, distinct_on=DELIVERY)
    return out.select("month", "category", "rows", "avg_quantity")


def sales_running_count_by_source(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """Running count and total quantity of valid lines per landed file (null source is one key)."""
    out = _running(spark, tables, "int", ["source"], {
        "row_count": running_count(),
        "total_quantity": running_sum("quantity"),
    }, rows_per_bucket)
    return out.select("line_id", "source", "row_count", "total_quantity")


def sales_avg_printed_lines(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """The running product averages printed as ``(month,category,average)`` lines."""
    avg = sales_running_avg_by_product(spark, tables, rows_per_bucket)
    printed = F.concat(
        F.lit("("), F.coalesce(F.col("month"), F.lit("null")), F.lit(","),
        F.coalesce(F.col("category"), F.lit("null")), F.lit(","),
        F.coalesce(double_text("avg_quantity"), F.lit("null")), F.lit(")"),
    )
    return avg.select("line_id", printed.alias("printed"))


def sales_product_category_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Products whose valid lines name more than one category, with the line count per category.

    A product normally belongs to one category; the rows here show where the
    feed disagrees with itself.  One row per (product, category) of such a
    product: its lines, and whether the category is the one of the
    product's first line.
    """
    rows = valid_sales(sales_feed(spark, require_path(tables, "tables folder")), "int").dropDuplicates(DELIVERY)
    per_category = rows.groupBy("product", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct(*ARRIVAL_ORDER)).alias("_first")
    )
    per_product = per_category.groupBy("product").agg(
        F.count(F.lit(1)).alias("_categories"),
        F.min(F.struct(F.col("_first").alias("o"), F.col("category").alias("c"))).alias("_first_category"),
    )
    both = per_category.join(per_product.where(F.col("_categories") > 1), "product")
    return both.select(
        "product", "category", "lines",
        (F.col("category") == F.col("_first_category.c")).alias("first_category"),
    )


def write_printed_lines(printed: DataFrame, path: str) -> None:
    """Write the printed lines as a text folder; refuses an existing path."""
    printed.select("printed").write.mode("errorifexists").text(require_path(path, "output path"))


_W = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Reference SQL (DuckDB) for the running product average.
SALES_RUNNING_AVG_BY_PRODUCT_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT line_id, product,
       first_value(month) OVER w AS month,
       first_value(category) OVER w AS category,
       sum(quantity_double) OVER w / count(*) OVER w AS avg_quantity
FROM sales_typed WHERE quantity_double IS NOT NULL
WINDOW w AS (PARTITION BY product ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB) for the running (month, category) average.
SALES_AVG_BY_MONTH_CATEGORY_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT line_id, month, category, sum(quantity_double) OVER w / count(*) OVER w AS avg_quantity
FROM sales_typed WHERE quantity_double IS NOT NULL
WINDOW w AS (PARTITION BY month, category ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB) for the running (month, category, product) count and average.
SALES_RUNNING_AVG_BY_MONTH_CATEGORY_PRODUCT_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT line_id, month, category, product, count(*) OVER w AS rows,
       sum(quantity_double) OVER w / count(*) OVER w AS avg_quantity
FROM sales_typed WHERE quantity_double IS NOT NULL
WINDOW w AS (PARTITION BY month, category, product ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB) for the per-month running sum, min, max and min/max rows.
SALES_MONTH_ROLLING_AGGREGATES_SQL = f"""
WITH {SALES_FIELDS_SQL},
v AS (SELECT * FROM sales_typed WHERE quantity_int IS NOT NULL)
SELECT line_id, month, quantity_int AS quantity,
       CAST(sum(quantity_int) OVER w AS BIGINT) AS sum_quantity,
       min(quantity_int) OVER w AS min_quantity,
       max(quantity_int) OVER w AS max_quantity,
       first_value(category) OVER w AS first_category,
       arg_min(line_id, (quantity_int, received_at, line_id)) OVER w AS min_by_line_id,
       arg_min(category, (quantity_int, received_at, line_id)) OVER w AS min_by_category,
       arg_max(line_id, (quantity_int, -epoch_us(received_at), -line_id)) OVER w AS max_by_line_id,
       arg_max(category, (quantity_int, -epoch_us(received_at), -line_id)) OVER w AS max_by_category
FROM v
WINDOW w AS (PARTITION BY month ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB) for the final per-month summary.
SALES_MONTH_SUMMARY_FINAL_SQL = f"""
WITH {SALES_FIELDS_SQL},
v AS (SELECT * FROM sales_typed WHERE quantity_int IS NOT NULL)
SELECT month, count(*) AS rows, CAST(sum(quantity_int) AS BIGINT) AS sum_quantity,
       min(quantity_int) AS min_quantity, max(quantity_int) AS max_quantity,
       arg_min(category, (received_at, line_id)) AS first_category,
       arg_min(line_id, (quantity_int, received_at, line_id)) AS min_by_line_id,
       arg_min(category, (quantity_int, received_at, line_id)) AS min_by_category,
       arg_max(line_id, (quantity_int, -epoch_us(received_at), -line_id)) AS max_by_line_id,
       arg_max(category, (quantity_int, -epoch_us(received_at), -line_id)) AS max_by_category
FROM v GROUP BY month
"""

# Reference SQL (DuckDB) for the final product average with first labels.
PRODUCT_AVG_FINAL_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT product, arg_min(month, (received_at, line_id)) AS month,
       arg_min(category, (received_at, line_id)) AS category,
       count(*) AS rows, sum(quantity_double) / count(*) AS avg_quantity
FROM sales_typed WHERE quantity_double IS NOT NULL GROUP BY product
"""

# Reference SQL (DuckDB) for the final (month, category) average.
SALES_MONTH_CATEGORY_AVG_FINAL_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT month, category, count(*) AS rows, sum(quantity_double) / count(*) AS avg_quantity
FROM sales_typed WHERE quantity_double IS NOT NULL GROUP BY month, category
"""

# Reference SQL (DuckDB) for the running count and quantity per landed file.
SALES_RUNNING_COUNT_BY_SOURCE_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT line_id, source, count(*) OVER w AS row_count,
       CAST(sum(quantity_int) OVER w AS BIGINT) AS total_quantity
FROM sales_typed WHERE quantity_int IS NOT NULL
WINDOW w AS (PARTITION BY source ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB): products whose lines name several categories.
SALES_PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
WITH {SALES_FIELDS_SQL},
v AS (SELECT * FROM sales_typed WHERE quantity_int IS NOT NULL),
pc AS (SELECT product, category, count(*) AS lines FROM v GROUP BY product, category),
firsts AS (SELECT product, arg_min(category, (received_at, line_id)) AS first_cat FROM v GROUP BY product),
multi AS (SELECT product FROM pc GROUP BY product HAVING count(*) > 1)
SELECT pc.product, pc.category, pc.lines, pc.category = firsts.first_cat AS first_category
FROM pc JOIN multi USING (product) JOIN firsts USING (product)
"""
