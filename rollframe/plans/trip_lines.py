"""Typed cab trips from the trip feed.

A trip line is ``cab_id,plate,cab_type,driver,ongoing,pickup,destination,passengers``.
The split keeps at most eight fields; the eighth holds any further commas.
Fields are kept exactly as written (no trimming, case kept).  The passenger
field reads as a count: the text ``null``, the text ``'null'`` or an empty
field mean "not recorded" and count as 0; otherwise it must be an optional
sign and ASCII digits within BIGINT range.  A trip is valid when it has eight
fields and a readable passenger count.  A trip is ongoing when its ``ongoing``
field, trimmed and lower-cased, is ``yes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.functions.parse import count_or_zero, field, is_missing_token, split_fields, trim_control
from rollframe.sources.tables import read_table

ARRIVAL_ORDER = ["received_at", "line_id"]
TRIP_FIELDS = ["cab_id", "plate", "cab_type", "driver", "ongoing", "pickup", "destination", "passengers"]


def trip_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_feed")


def with_trip_fields(feed: DataFrame) -> DataFrame:
    """Add the eight text fields (null when the line has fewer) and ``n_fields``."""
    parts = split_fields("line", 8)
    return feed.withColumn("_fields", parts).select(
        *feed.columns,
        F.size("_fields").alias("n_fields"),
        *[F.when(F.size("_fields") == 8, field(F.col("_fields"), i)).alias(n) for i, n in enumerate(TRIP_FIELDS)],
    )


def is_ongoing(ongoing: str | Column = "ongoing") -> Column:
    c = F.col(ongoing) if isinstance(ongoing, str) else ongoing
    return F.lower(trim_control(c)) == "yes"


def valid_trips(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid trips: line_id, received_at, the eight text fields, ``passenger_count`` and ``extra``."""
    parsed = with_trip_fields(feed).withColumn("passenger_count", count_or_zero("passengers"))
    return parsed.where((F.col("n_fields") == 8) & F.col("passenger_count").isNotNull()).select(
        "line_id", "received_at", *TRIP_FIELDS, "passenger_count", *extra
    )


def parse_trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct trip line with eight fields, as eight untouched text fields."""
    parsed = with_trip_fields(trip_feed(spark, tables).dropDuplicates(["line_id"]))
    return parsed.where(F.col("n_fields") == 8).select("line_id", *TRIP_FIELDS)


def trip_passenger_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """The passenger field of every eight-field trip read as a count.

    The missing forms give 0 with ``missing`` true; unreadable text gives a
    null count with ``missing`` false.
    """
    parsed = with_trip_fields(trip_feed(spark, tables).dropDuplicates(["line_id"]))
    return parsed.where(F.col("n_fields") == 8).select(
        "line_id",
        F.col("passengers").alias("raw"),
        count_or_zero("passengers").alias("passengers"),
        is_missing_token("passengers").alias("missing"),
    )


def ongoing_trip_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ongoing trips with the passenger count read as a number."""
    trips = valid_trips(trip_feed(spark, tables).dropDuplicates(["line_id"]))
    return trips.where(is_ongoing()).select(
        "line_id", "cab_id", "driver", "pickup", "destination",
        F.col("passenger_count").alias("passengers"),
    )


# DuckDB SQL shared by the reference queries of the trip jobs.
TRIP_FIELDS_SQL = r"""
trip_raw AS (SELECT DISTINCT * FROM trip_feed WHERE line IS NOT NULL),
trip_split AS (
  SELECT line_id, received_at,
         regexp_full_match(line, '(?s)[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,.*') AS eight,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),(.*)$',
           ['cab_id', 'plate', 'cab_type', 'driver', 'ongoing', 'pickup', 'destination', 'passengers']) AS p
  FROM trip_raw),
trip_fields AS (
  SELECT line_id, received_at, p.cab_id, p.plate, p.cab_type, p.driver, p.ongoing, p.pickup,
         p.destination, p.passengers,
         CASE WHEN p.passengers IN ('null', '''null''', '') THEN CAST(0 AS BIGINT)
              WHEN regexp_full_match(p.passengers, '[+-]?[0-9]+') THEN TRY_CAST(p.passengers AS BIGINT)
         END AS passenger_count,
         lower(regexp_replace(p.ongoing, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'yes' AS is_ongoing
  FROM trip_split WHERE eight),
trips AS (SELECT * FROM trip_fields WHERE passenger_count IS NOT NULL)
"""

PARSE_TRIP_LINES_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, cab_id, plate, cab_type, driver, ongoing, pickup, destination, passengers FROM trip_fields
"""

TRIP_PASSENGER_DEFAULTS_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, passengers AS raw, passenger_count AS passengers,
       passengers IN ('null', '''null''', '') AS missing
FROM trip_fields
"""

ONGOING_TRIP_ROWS_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, cab_id, driver, pickup, destination, passenger_count AS passengers
FROM trips WHERE is_ongoing
"""
