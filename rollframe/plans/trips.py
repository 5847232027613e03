"""Cab-trip analyses: running and final results per destination, pickup, cab and driver.

For every trip three running results are kept, each keyed differently: the
first trip seen for the trip's destination, the running passengers per trip
at its pickup, and the running number of trips of its cab.  The most popular
destination and the passengers per trip of each driver, both over ongoing
trips only, are jobs of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.operators.rolling import (
    DEFAULT_ROWS_PER_BUCKET,
    first_value,
    order_buckets,
    rolling,
    rolling_final,
    running_avg,
    running_count,
    running_max_by,
    running_sum,
)
from rollframe.functions.parse import trim_control
from rollframe.operators.routing import route, write_routes
from rollframe.plans.trip_lines import (
    ARRIVAL_ORDER,
    TRIP_FIELDS,
    TRIP_FIELDS_SQL,
    is_ongoing,
    trip_feed,
    valid_trips,
)
from rollframe.session import checkpoint_root, require_new_paths, require_path

DELIVERY = ["line_id"]


def _trips(spark: SparkSession, tables: str, rows_per_bucket: int):
    feed = trip_feed(spark, require_path(tables, "tables folder"))
    return feed, valid_trips(feed), order_buckets(feed, "received_at", rows_per_bucket)


def _per_trip_avg() -> dict:
    return {
        "trips": running_count(),
        "passengers": running_sum("passenger_count"),
        "avg_passengers": running_avg("passenger_count"),
    }


def trips_first_per_destination(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """For every trip, the earliest valid trip with the same destination, as written."""
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    trips = trips.withColumn("_trip", F.struct(F.col("line_id").alias("first_line_id"), *TRIP_FIELDS))
    out = rolling(trips, ["destination"], ARRIVAL_ORDER, {"_first": first_value("_trip")},
                  bucket=bucket, distinct_on=DELIVERY)
    return out.select("line_id", *[F.col(f"_first.{c}").alias(c) for c in ["first_line_id", *TRIP_FIELDS]])


def trips_avg_passengers_by_pickup(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running trips, passengers and passengers per trip at each pickup, for every trip."""
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    out = rolling(trips, ["pickup"], ARRIVAL_ORDER, _per_trip_avg(), bucket=bucket, distinct_on=DELIVERY)
    return out.select("line_id", "pickup", "trips", "passengers", "avg_passengers")


def trips_count_by_cab(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running number of trips of each cab, for every trip."""
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    out = rolling(trips, ["cab_id"], ARRIVAL_ORDER, {"trips": running_count()},
                  bucket=bucket, distinct_on=DELIVERY)
    return out.select("line_id", "cab_id", "trips")


def trips_avg_passengers_by_driver(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running passengers per trip for each driver over ongoing trips only."""
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    out = rolling(trips.where(is_ongoing()), ["driver"], ARRIVAL_ORDER, _per_trip_avg(),
                  bucket=bucket, distinct_on=DELIVERY)
    return out.select("line_id", "driver", "trips", "passengers", "avg_passengers")


def cab_trip_running_stats(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The three per-trip running results side by side, from one parse of the feed.

    The three rolling aggregates run one after the other over the same rows,
    each with its own key; each one shuffles the rows once by its key, and no
    join is needed to put the results side by side.  Totals of buckets come
    from the parsed feed, not from the step before.
    """
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    trips = trips.select("line_id", "received_at", "destination", "pickup", "cab_id", "passenger_count")
    by_destination = rolling(trips, ["destination"], ARRIVAL_ORDER,
                             {"first_line_id": first_value("line_id")}, bucket=bucket, distinct_on=DELIVERY)
    once = trips.dropDuplicates(DELIVERY)
    by_pickup = rolling(by_destination, ["pickup"], ARRIVAL_ORDER,
                        {"pickup_avg_passengers": running_avg("passenger_count")}, bucket=bucket, totals_from=once)
    by_cab = rolling(by_pickup, ["cab_id"], ARRIVAL_ORDER, {"cab_trips": running_count()}, bucket=bucket, totals_from=once)
    return by_cab.select("line_id", "destination", "first_line_id", "pickup", "pickup_avg_passengers",
                         "cab_id", "cab_trips")


def trips_likely_destination(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """For every trip, the destination that most earlier trips from its pickup went to.

    Each trip first gets its number among those from its pickup to its
    destination.  The earlier trip with the highest number then names the most
    frequent destination, and the first one to reach it on a tie.
    """
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    trips = trips.select("line_id", "received_at", "pickup", "destination")
    numbered = rolling(trips, ["pickup", "destination"], ARRIVAL_ORDER, {"_number": running_count()},
                       bucket=bucket, distinct_on=DELIVERY)
    numbered = numbered.withColumn("_likely", F.struct("destination", "_number"))
    out = rolling(numbered, ["pickup"], ARRIVAL_ORDER, {"_likely": running_max_by("_likely", "_number")},
                  bucket=bucket, before=True)
    return out.select("line_id", "pickup", "destination", F.col("_likely.destination").alias("likely_destination"),
                      F.coalesce("_likely._number", F.lit(0)).alias("likely_trips"))


# The columns of each running trip result.
TRIP_RESULTS = {
    "first_per_destination": ["line_id", "destination", "first_line_id"],
    "avg_passengers_by_pickup": ["line_id", "pickup", "pickup_avg_passengers"],
    "count_by_cab": ["line_id", "cab_id", "cab_trips"],
}


def write_trip_results(spark: SparkSession, tables: str, path: str) -> None:
    """Write the three running trip results below ``path``, one row per trip each.

    The feed is read and parsed once; its results are kept in a checkpoint
    while the three folders are written.
    """
    outputs = {name: f"{require_path(path, 'output path')}/{name}" for name in TRIP_RESULTS}
    require_new_paths(spark, *outputs.values())
    checkpoint_root(spark)
    results = cab_trip_running_stats(spark, tables).checkpoint()
    for name, columns in TRIP_RESULTS.items():
        results.select(*columns).write.parquet(outputs[name])


def trips_running_passengers_by_destination(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running passengers and trips per destination over ongoing trips, for every ongoing trip.

    The per-row form of the popular-destination question: the last row of a
    destination holds its total, and the busiest destination is split over
    arrival-order buckets when the feed is large.
    """
    _, trips, bucket = _trips(spark, tables, rows_per_bucket)
    out = rolling(trips.where(is_ongoing()), ["destination"], ARRIVAL_ORDER, {
        "passengers": running_sum("passenger_count"),
        "trips": running_count(),
    }, bucket=bucket, distinct_on=DELIVERY)
    return out.select("line_id", "destination", "passengers", "trips")


def cab_trip_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Final number of valid trips per cab."""
    trips = valid_trips(trip_feed(spark, require_path(tables, "tables folder")))
    return rolling_final(trips, ["cab_id"], ARRIVAL_ORDER, {"trips": running_count()}, distinct_on=DELIVERY)


def pickup_avg_passengers_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final trips, passengers and passengers per trip for each pickup."""
    trips = valid_trips(trip_feed(spark, require_path(tables, "tables folder")))
    out = rolling_final(trips, ["pickup"], ARRIVAL_ORDER, _per_trip_avg(), distinct_on=DELIVERY)
    return out.select("pickup", "trips", "passengers", "avg_passengers")


def driver_avg_passengers_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final trips, passengers and passengers per trip for each driver over ongoing trips."""
    trips = valid_trips(trip_feed(spark, require_path(tables, "tables folder")))
    out = rolling_final(trips.where(is_ongoing()), ["driver"], ARRIVAL_ORDER, _per_trip_avg(),
                        distinct_on=DELIVERY)
    return out.select("driver", "trips", "passengers", "avg_passengers")


def destination_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Passengers and trips per destination over valid ongoing trips.

    A grouped aggregation: each task pre-aggregates its destinations before
    the shuffle, so the busiest destination costs one partial row per task.
    """
    trips = valid_trips(trip_feed(spark, require_path(tables, "tables folder")).dropDuplicates(DELIVERY))
    return trips.where(is_ongoing()).groupBy("destination").agg(
        F.sum("passenger_count").alias("passengers"), F.count(F.lit(1)).alias("trips")
    )


def trips_popular_destination(spark: SparkSession, tables: str) -> DataFrame:
    """The destination most passengers reach over ongoing trips; ties go to the smaller name."""
    totals = destination_totals(spark, tables)
    return totals.orderBy(F.col("passengers").desc(), F.col("destination").asc()).limit(1).select(
        "destination", "passengers", "trips"
    )


def popular_destinations_approx(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` destinations reached by the most passengers on ongoing trips.

    Totals are exact (a pre-aggregated grouped sum, bounded memory per task)
    and so within any allowed error; the top ``k`` is a bounded per-task
    selection merged on the driver.
    """
    totals = destination_totals(spark, tables)
    return totals.orderBy(F.col("passengers").desc(), F.col("destination").asc()).limit(k).select(
        "destination", F.col("passengers").alias("est_passengers")
    )


def _routed_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Valid trips (one per delivery) with their original line and their outputs."""
    feed = trip_feed(spark, require_path(tables, "tables folder")).dropDuplicates(DELIVERY)
    trips = valid_trips(feed, extra=("line",))
    status = F.lower(trim_control("ongoing"))
    return route(trips.withColumn("_status", status), {
        "ongoing": F.col("_status") == "yes",
        "finished": F.col("_status") == "no",
        "unknown_status": ~F.col("_status").isin("yes", "no"),
        "no_passengers": F.col("passengers").isin("null", "'null'", ""),
    })


def trip_status_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid trip with its outputs: its status route, then ``no_passengers`` when unrecorded."""
    return _routed_trips(spark, tables).select("line_id", "routes")


def write_trip_status_routes(spark: SparkSession, tables: str, path: str) -> None:
    """Write each route's trips, as their original lines, to ``path/route=<name>/``."""
    write_routes(_routed_trips(spark, tables), path, "line")


_W = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_AVG = "count(*) OVER w AS trips, CAST(sum(passenger_count) OVER w AS BIGINT) AS passengers, " \
       "CAST(sum(passenger_count) OVER w AS DOUBLE) / count(*) OVER w AS avg_passengers"

# Reference SQL (DuckDB): first trip per destination, for every trip.
TRIPS_FIRST_PER_DESTINATION_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, first_value(line_id) OVER w AS first_line_id,
       {', '.join(f'first_value({c}) OVER w AS {c}' for c in TRIP_FIELDS)}
FROM trips WINDOW w AS (PARTITION BY destination ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB): running passengers per trip by pickup.
TRIPS_AVG_PASSENGERS_BY_PICKUP_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, pickup, {_AVG}
FROM trips WINDOW w AS (PARTITION BY pickup ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB): running trips per cab.
TRIPS_COUNT_BY_CAB_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, cab_id, count(*) OVER w AS trips
FROM trips WINDOW w AS (PARTITION BY cab_id ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB): running passengers per trip by driver, ongoing trips.
TRIPS_AVG_PASSENGERS_BY_DRIVER_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, driver, {_AVG}
FROM trips WHERE is_ongoing WINDOW w AS (PARTITION BY driver ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB): the three per-trip results side by side.
CAB_TRIP_RUNNING_STATS_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, destination,
       first_value(line_id) OVER (PARTITION BY destination ORDER BY received_at, line_id {_W}) AS first_line_id,
       pickup,
       CAST(sum(passenger_count) OVER (PARTITION BY pickup ORDER BY received_at, line_id {_W}) AS DOUBLE)
         / count(*) OVER (PARTITION BY pickup ORDER BY received_at, line_id {_W}) AS pickup_avg_passengers,
       cab_id,
       count(*) OVER (PARTITION BY cab_id ORDER BY received_at, line_id {_W}) AS cab_trips
FROM trips
"""

# Reference SQL (DuckDB): final trips per cab.
CAB_TRIP_TOTALS_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT cab_id, count(*) AS trips FROM trips GROUP BY cab_id
"""

_FINAL_AVG = "count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers, " \
             "CAST(sum(passenger_count) AS DOUBLE) / count(*) AS avg_passengers"

# Reference SQL (DuckDB): final passengers per trip by pickup.
PICKUP_AVG_PASSENGERS_FINAL_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT pickup, {_FINAL_AVG} FROM trips GROUP BY pickup
"""

# Reference SQL (DuckDB): final passengers per trip by driver, ongoing trips.
DRIVER_AVG_PASSENGERS_FINAL_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT driver, {_FINAL_AVG} FROM trips WHERE is_ongoing GROUP BY driver
"""

# Reference SQL (DuckDB): the destination with the most passengers on ongoing trips.
TRIPS_POPULAR_DESTINATION_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT destination, CAST(sum(passenger_count) AS BIGINT) AS passengers, count(*) AS trips
FROM trips WHERE is_ongoing GROUP BY destination
ORDER BY passengers DESC, destination ASC LIMIT 1
"""

# Reference SQL (DuckDB): status and missing-passenger routes of every valid trip.
TRIP_STATUS_ROUTES_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id,
       list_filter([CASE lower(regexp_replace(ongoing, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
                      WHEN 'yes' THEN 'ongoing' WHEN 'no' THEN 'finished' ELSE 'unknown_status' END,
                    CASE WHEN passengers IN ('null', '''null''', '') THEN 'no_passengers' END],
                   lambda x: x IS NOT NULL) AS routes
FROM trips
"""

# Reference SQL (DuckDB): running passengers per destination over ongoing trips.
TRIPS_RUNNING_PASSENGERS_BY_DESTINATION_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, destination, CAST(sum(passenger_count) OVER w AS BIGINT) AS passengers, count(*) OVER w AS trips
FROM trips WHERE is_ongoing WINDOW w AS (PARTITION BY destination ORDER BY received_at, line_id {_W})
"""

# Reference SQL (DuckDB): the most frequent destination among a pickup's earlier trips.
TRIPS_LIKELY_DESTINATION_SQL = f"""
WITH {TRIP_FIELDS_SQL},
placed AS (SELECT line_id, pickup, destination, row_number() OVER (ORDER BY received_at, line_id) AS place FROM trips),
counted AS (
  SELECT later.line_id, earlier.destination, count(*) AS trips, max(earlier.place) AS reached
  FROM placed later JOIN placed earlier ON earlier.pickup = later.pickup AND earlier.place < later.place
  GROUP BY later.line_id, earlier.destination),
likely AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY trips DESC, reached) = 1)
SELECT line_id, pickup, placed.destination, likely.destination AS likely_destination, coalesce(trips, 0) AS likely_trips
FROM placed LEFT JOIN likely USING (line_id)
"""
