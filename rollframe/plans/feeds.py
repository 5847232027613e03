"""Checks across all landing tables: unparseable lines, redeliveries, text round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.functions.parse import count_or_zero, field, split_fields, strict_int
from rollframe.session import require_path, scratch_path
from rollframe.sources.tables import FEED_SCHEMAS, read_table
from rollframe.sources.text import read_lines, write_lines


def _reason(line: Column, enough_fields: Column, number_ok: Column) -> Column:
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(~enough_fields, F.lit("field_count"))
        .when(~F.coalesce(number_ok, F.lit(False)), F.lit("bad_number"))
    )


def _failing(df: DataFrame, feed: str, reason: Column) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), "line_id", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def feed_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed line that its job cannot parse, with the table name and the reason.

    Reasons: ``null_line``, ``field_count`` (too few fields) and
    ``bad_number`` (the number field is unreadable).  Only failing lines are
    shuffled to drop redelivered copies.
    """
    tables = require_path(tables, "tables folder")
    line = F.col("line")
    sales = read_table(spark, tables, "sales_feed")
    s = split_fields(line, 5)
    trips = read_table(spark, tables, "trip_feed")
    t = split_fields(line, 8)
    numbers = read_table(spark, tables, "number_feed")
    parts = [
        _failing(sales, "sales_feed", _reason(line, F.size(s) == 5, strict_int(field(s, 4)).isNotNull())),
        _failing(trips, "trip_feed", _reason(line, F.size(t) == 8, count_or_zero(field(t, 7)).isNotNull())),
        _failing(numbers, "number_feed", _reason(line, F.lit(True), strict_int(line).isNotNull())),
    ]
    for name in ("person_lines", "place_lines"):
        p = split_fields(line, 2)
        df = read_table(spark, tables, name)
        parts.append(_failing(df, name, _reason(line, F.size(p) == 2, strict_int(field(p, 0)).isNotNull())))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["feed", "line_id"])


def redelivered_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines delivered more than once, per table: copies and whether all copies are identical.

    One grouped pass per table counts the rows of every line_id and compares
    hashes of the whole rows (which columns are null included), so only ids
    and hashes cross the network.
    """
    tables = require_path(tables, "tables folder")
    reports = []
    for name in FEED_SCHEMAS:
        df = read_table(spark, tables, name)
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        grouped = df.groupBy("line_id").agg(
            F.count(F.lit(1)).alias("copies"), (F.min(row) == F.max(row)).alias("identical")
        )
        reports.append(grouped.where(F.col("copies") >= 2).select(
            F.lit(name).alias("feed"), "line_id", "copies", "identical"
        ))
    return reduce(DataFrame.unionByName, reports)


def text_lines_roundtrip(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the distinct, non-null sales lines in arrival order as text and read them back.

    ``path`` is the text folder to create; by default a fresh folder below
    the shared checkpoint folder.  The result numbers the lines read back
    from 0 in file order.
    """
    feed = read_table(spark, require_path(tables, "tables folder"), "sales_feed")
    lines = feed.dropDuplicates(["line_id"]).where(F.col("line").isNotNull())
    target = path or scratch_path(spark, "sales-lines-text")
    write_lines(lines, target, "line", ["received_at", "line_id"])
    return read_lines(spark, target)


_FAIL_SQL = """
sales AS (SELECT DISTINCT line_id, line FROM sales_feed),
trips AS (SELECT DISTINCT line_id, line FROM trip_feed),
nums AS (SELECT DISTINCT line_id, line FROM number_feed),
ppl AS (SELECT DISTINCT line_id, line FROM person_lines),
plc AS (SELECT DISTINCT line_id, line FROM place_lines),
checks AS (
  SELECT 'sales_feed' AS feed, line_id, line,
         regexp_full_match(line, '(?s)[^,]*,[^,]*,[^,]*,[^,]*,.*') AS enough,
         regexp_full_match(regexp_extract(line, '(?s)^(?:[^,]*,){4}(.*)$', 1), '[+-]?[0-9]+')
           AND TRY_CAST(regexp_extract(line, '(?s)^(?:[^,]*,){4}(.*)$', 1) AS INTEGER) IS NOT NULL AS number_ok
  FROM sales
  UNION ALL
  SELECT 'trip_feed', line_id, line,
         regexp_full_match(line, '(?s)[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,.*'),
         regexp_extract(line, '(?s)^(?:[^,]*,){7}(.*)$', 1) IN ('null', '''null''', '')
           OR (regexp_full_match(regexp_extract(line, '(?s)^(?:[^,]*,){7}(.*)$', 1), '[+-]?[0-9]+')
               AND TRY_CAST(regexp_extract(line, '(?s)^(?:[^,]*,){7}(.*)$', 1) AS BIGINT) IS NOT NULL)
  FROM trips
  UNION ALL
  SELECT 'number_feed', line_id, line, true,
         regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
  FROM nums
  UNION ALL
  SELECT 'person_lines', line_id, line, strpos(line, ',') > 0,
         regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
           AND TRY_CAST(split_part(line, ',', 1) AS INTEGER) IS NOT NULL
  FROM ppl
  UNION ALL
  SELECT 'place_lines', line_id, line, strpos(line, ',') > 0,
         regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
           AND TRY_CAST(split_part(line, ',', 1) AS INTEGER) IS NOT NULL
  FROM plc)
"""

# Reference SQL (DuckDB): every unparseable line with its reason.
FEED_LINE_QUARANTINE_SQL = f"""
WITH {_FAIL_SQL}
SELECT feed, line_id, line,
       CASE WHEN line IS NULL THEN 'null_line' WHEN NOT enough THEN 'field_count' ELSE 'bad_number' END AS reason
FROM checks WHERE line IS NULL OR NOT enough OR NOT coalesce(number_ok, false)
"""

# Reference SQL (DuckDB): line ids delivered more than once.
REDELIVERED_LINE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, line_id, count(*) AS copies, count(DISTINCT ({', '.join(FEED_SCHEMAS[t].fieldNames())})) = 1 AS identical
FROM {t} GROUP BY line_id HAVING count(*) >= 2"""
    for t in FEED_SCHEMAS
)

# Reference SQL (DuckDB): distinct non-null sales lines numbered in arrival order.
TEXT_LINES_ROUNDTRIP_SQL = """
SELECT row_number() OVER (ORDER BY received_at, line_id) - 1 AS position, line
FROM (SELECT DISTINCT * FROM sales_feed) WHERE line IS NOT NULL
"""
