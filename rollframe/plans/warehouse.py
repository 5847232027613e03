"""The rolling and join jobs applied to warehouse tables.

Line items joined to parts take the shape of sales lines (product, category,
month, quantity); events give per-user running values; customers and orders
give an outer join whose sides both have unmatched rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.operators.joins import join_filled
from rollframe.operators.rolling import (
    DEFAULT_ROWS_PER_BUCKET,
    first_value,
    order_buckets,
    rolling,
    running_avg,
    running_count,
    running_max,
    running_max_by,
    running_min,
    running_min_by,
    running_sum,
)
from rollframe.session import require_path
from rollframe.sources.tables import SCHEMAS, read_table

LINEITEM_ORDER = ["l_shipdate", "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"]
EVENT_ORDER = ["event_id", "ts", "value"]


def lineitem_as_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Line items joined to their parts, shaped as sales: product, category, month, quantity."""
    tables = require_path(tables, "tables folder")
    items = read_table(spark, tables, "lineitem")
    parts = read_table(spark, tables, "part").select("p_partkey", "p_name", "p_type")
    joined = items.join(parts, items["l_partkey"] == parts["p_partkey"], "inner")
    return joined.select(
        *items.columns,
        F.col("p_name").alias("product"),
        F.col("p_type").alias("category_value"),
        F.date_format("l_shipdate", "MMMM").alias("month_value"),
    )


def lineitem_running_avg_by_part(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running mean quantity per part name, labelled with the first row's month and part type.

    Rows are ordered by ship date and the line keys, then by the remaining
    columns, so the order is total up to rows that are equal in every column.
    """
    sales = lineitem_as_sales(spark, tables)
    order = LINEITEM_ORDER + [c for c in SCHEMAS["lineitem"].fieldNames() if c not in LINEITEM_ORDER]
    # Sized on the line items alone: the join only drops rows.
    items = read_table(spark, require_path(tables, "tables folder"), "lineitem")
    bucket = order_buckets(items, "l_shipdate", rows_per_bucket)
    out = rolling(sales, ["product"], order, {
        "month": first_value("month_value"),
        "category": first_value("category_value"),
        "avg_quantity": running_avg("l_quantity"),
    }, bucket=bucket)
    return out.select(*LINEITEM_ORDER, "product", "month", "category", "avg_quantity")


def event_cents(value: str = "value") -> Column:
    """The value in cents, rounded half away from zero; null when not a finite BIGINT."""
    v = F.col(value)
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(finite, F.round(v * 100, 0).try_cast("bigint"))


def events_rolling_value_by_user(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per user and for every event: running sum, min and max of the value in cents and
    the earliest events holding the minimum and maximum.

    Events are ordered by id; an id that repeats with different rows is
    ordered by the event time and then the value, so the order is total up
    to rows that are equal in every column.
    """
    events = read_table(spark, require_path(tables, "tables folder"), "events")
    rows = events.select("event_id", "ts", "value", "user_id", "event_type", event_cents().alias("cents"))
    bucket = order_buckets(rows, "event_id", rows_per_bucket)
    out = rolling(rows, ["user_id"], EVENT_ORDER, {
        "first_event_type": first_value("event_type"),
        "sum_cents": running_sum("cents"),
        "min_cents": running_min("cents"),
        "max_cents": running_max("cents"),
        "value_count": running_count("cents"),
        "min_by_event_id": running_min_by("event_id", "cents"),
        "max_by_event_id": running_max_by("event_id", "cents"),
    }, bucket=bucket)
    return out.select("event_id", "user_id", "first_event_type", "sum_cents", "min_cents", "max_cents",
                      "value_count", "min_by_event_id", "max_by_event_id")


def _customer_order_sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    tables = require_path(tables, "tables folder")
    customers = read_table(spark, tables, "customer").where(F.col("c_mktsegment") == "BUILDING")
    orders = read_table(spark, tables, "orders").where(F.col("o_totalprice") > 450000)
    left = customers.select(F.col("c_custkey").alias("custkey"), "c_custkey", "c_name")
    right = orders.select(F.col("o_custkey").alias("custkey"), "o_orderkey", "o_orderstatus")
    return left, right


def customer_orders_left_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Building-segment customers with each large order, or the text NULL as status when none."""
    left, right = _customer_order_sides(spark, tables)
    joined = join_filled(left, right, ["custkey"], "left", fill_second={"o_orderstatus": "NULL"})
    return joined.select("c_custkey", "c_name", "o_orderkey", "o_orderstatus")


def customer_orders_full_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Building-segment customers and large orders, both sides kept, NULL text fills."""
    left, right = _customer_order_sides(spark, tables)
    joined = join_filled(left, right, ["custkey"], "full",
                         fill_first={"c_name": "NULL"}, fill_second={"o_orderstatus": "NULL"})
    return joined.select("custkey", "c_custkey", "c_name", "o_orderkey", "o_orderstatus")


_W = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Reference SQL (DuckDB): running part average over line items shaped as sales.
LINEITEM_RUNNING_AVG_BY_PART_SQL = f"""
WITH s AS (
  SELECT l.*, p.p_name AS product, p.p_type AS category, monthname(l.l_shipdate) AS month
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey)
SELECT l_shipdate, l_orderkey, l_linenumber, l_partkey, l_suppkey, product,
       first_value(month) OVER w AS month, first_value(category) OVER w AS category,
       sum(l_quantity) OVER w / count(l_quantity) OVER w AS avg_quantity
FROM s
WINDOW w AS (PARTITION BY product ORDER BY l_shipdate NULLS FIRST, l_orderkey NULLS FIRST,
             l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
             l_quantity NULLS FIRST, l_extendedprice NULLS FIRST, l_discount NULLS FIRST, l_tax NULLS FIRST,
             l_returnflag NULLS FIRST, l_linestatus NULLS FIRST {_W})
"""

# Reference SQL (DuckDB): per-user running values in cents.
EVENTS_ROLLING_VALUE_BY_USER_SQL = f"""
WITH e AS (
  SELECT event_id, ts, value, user_id, event_type,
         CASE WHEN isfinite(value) THEN TRY_CAST(round(value * 100) AS BIGINT) END AS cents
  FROM events)
SELECT event_id, user_id, first_value(event_type) OVER w AS first_event_type,
       CAST(sum(cents) OVER w AS BIGINT) AS sum_cents, min(cents) OVER w AS min_cents,
       max(cents) OVER w AS max_cents, count(cents) OVER w AS value_count,
       arg_min(event_id, (cents, event_id)) FILTER (WHERE cents IS NOT NULL) OVER w AS min_by_event_id,
       arg_max(event_id, (cents, -event_id)) FILTER (WHERE cents IS NOT NULL) OVER w AS max_by_event_id
FROM e
WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts NULLS FIRST, value NULLS FIRST {_W})
"""

_CO_SQL = """
c AS (SELECT c_custkey, c_name FROM customer WHERE c_mktsegment = 'BUILDING'),
o AS (SELECT o_custkey, o_orderkey, o_orderstatus FROM orders WHERE o_totalprice > 450000)
"""

# Reference SQL (DuckDB): customers left-joined to large orders.
CUSTOMER_ORDERS_LEFT_FILL_SQL = f"""
WITH {_CO_SQL}
SELECT c_custkey, c_name, o_orderkey,
       CASE WHEN o.o_orderkey IS NULL THEN 'NULL' ELSE o_orderstatus END AS o_orderstatus
FROM c LEFT JOIN o ON c.c_custkey = o.o_custkey
"""

# Reference SQL (DuckDB): customers full-joined to large orders.
CUSTOMER_ORDERS_FULL_FILL_SQL = f"""
WITH {_CO_SQL}
SELECT coalesce(c_custkey, o_custkey) AS custkey, c_custkey,
       CASE WHEN c.c_custkey IS NULL THEN 'NULL' ELSE c_name END AS c_name, o_orderkey,
       CASE WHEN o.o_orderkey IS NULL THEN 'NULL' ELSE o_orderstatus END AS o_orderstatus
FROM c FULL JOIN o ON c.c_custkey = o.o_custkey
"""
