"""Planning cabs and drivers: the shifts that were driven and the trips to expect."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.plans.trip_lines import TRIP_FIELDS_SQL, trip_feed, valid_trips
from rollframe.session import checkpoint_root, require_path

# A longer break than this between two trips starts a new shift.
BREAK_HOURS = 8

# Days of history before the first forecast.
HISTORY_DAYS = 28


def _after_break(previous: Column, current: str) -> Column:
    """1 where a trip is the first or follows a long break, else 0."""
    return F.when(F.col(current) - previous <= F.expr(f"interval '{BREAK_HOURS}' hour"), 0).otherwise(1)


def driver_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Every driver's shifts: start, end, trips, passengers and cabs.

    Trips are first put together within a day, where the breaks leave at most
    three pieces; only these are then put in order per driver.  So a name that
    a third of all trips carry is spread over as many groups as there are days.
    """
    trips = valid_trips(trip_feed(spark, require_path(tables, "tables folder"))).where("driver <> ''")
    trips = trips.select("driver", F.to_date("received_at").alias("day"), "received_at", "line_id", "cab_id", "passenger_count")
    # Copies share driver and day, so they meet in the shuffle that the window needs anyway.
    trips = trips.repartition("driver", "day").dropDuplicates(["driver", "day", "received_at", "line_id"])
    in_day = Window.partitionBy("driver", "day").orderBy("received_at", "line_id")
    trips = trips.withColumn("starts", _after_break(F.lag("received_at").over(in_day), "received_at"))
    by_cab = trips.withColumn("piece", F.sum("starts").over(in_day)).groupBy("driver", "day", "piece", "cab_id").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"),
        F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"),
    )
    # Used twice below; written once, the feed is read and shuffled once.
    checkpoint_root(spark)
    by_cab = by_cab.checkpoint()
    pieces = by_cab.groupBy("driver", "day", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("driver").orderBy("first")
    pieces = pieces.withColumn("starts", _after_break(F.lag("last").over(in_order), "first"))
    started = F.last(F.when(F.col("starts") == 1, F.col("first")), ignorenulls=True).over(in_order)
    shifts = pieces.select("driver", "day", "piece", started.alias("shift_start"))
    return by_cab.join(shifts, ["driver", "day", "piece"]).groupBy("driver", "shift_start").agg(
        F.max("last").alias("shift_end"), F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"),
        F.count_distinct("cab_id").alias("cabs"),
    ).withColumn("avg_passengers", F.col("passengers").cast("double") / F.col("trips"))


def trip_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per pickup location and day beside the number that the days before let expect.

    The forecast is the mean of two: that of the same weekday over four weeks, and that
    of all days over four weeks.  The row of the day after the last trip has no trips yet.
    """
    trips = valid_trips(trip_feed(spark, require_path(tables, "tables folder")).dropDuplicates(["line_id"]))
    counts = trips.groupBy("pickup", F.to_date("received_at").alias("day")).agg(F.count("*").alias("trips"))
    known = counts.groupBy("pickup").agg(F.min("day").alias("since"), F.max("day").alias("until"))
    span = known.agg(F.min("since").alias("first_day"), F.max("until").alias("last_day"))
    # One row of limits goes to every task; a feed without trips has none.
    days = known.crossJoin(F.broadcast(span)).select(
        "pickup", "since", "first_day", "last_day",
        F.explode(F.sequence("since", F.date_add("last_day", 1))).alias("day"),
    )
    filled = days.join(counts, ["pickup", "day"], "left").withColumn(
        "trips", F.when(F.col("day") <= F.col("last_day"), F.coalesce("trips", F.lit(0).cast("bigint")))
    )
    in_order = Window.partitionBy("pickup").orderBy("day")
    weeks = [F.coalesce(F.lag("trips", week).over(in_order), F.lit(0)) for week in range(7, HISTORY_DAYS + 1, 7)]
    recent = F.sum("trips").over(in_order.rowsBetween(-HISTORY_DAYS, -1)) / HISTORY_DAYS
    return (
        filled.withColumn("forecast", (reduce(add, weeks) / len(weeks) + recent) / 2)
        .where(F.col("day") >= F.date_add("first_day", HISTORY_DAYS))
        .where(F.col("day") > F.col("since"))
        .select("day", "pickup", "trips", "forecast")
    )


# Reference SQL (DuckDB): shifts from the breaks between a driver's trips in order.
DRIVER_SHIFTS_SQL = f"""
WITH {TRIP_FIELDS_SQL},
breaks AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL {BREAK_HOURS} HOUR, true) AS starts
  FROM trips WHERE driver <> '' WINDOW w AS (PARTITION BY driver ORDER BY received_at, line_id)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY driver ORDER BY received_at, line_id) AS shift FROM breaks)
SELECT driver, min(received_at) AS shift_start, max(received_at) AS shift_end, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, count(DISTINCT cab_id) AS cabs,
       sum(passenger_count) / count(*) AS avg_passengers
FROM numbered GROUP BY driver, shift
"""
