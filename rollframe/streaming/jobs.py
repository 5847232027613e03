"""Streaming forms of the feed jobs.

Each job reads its feed as a stream (``<source>/<feed>.parquet``, one file or
a folder of part files that keeps growing), drops redelivered lines,
and writes its results to a sink with a checkpoint.  Started again
with the same ``checkpoint`` a job continues where it stopped.  The functions
run all input available now and return the results read back as a table.

* Running jobs append one row per input row; their rows equal those of the
  table jobs in :mod:`rollframe.plans` when the feed arrives in order.
* Upsert jobs keep a keyed table current: every micro-batch appends the keys that
  it changes (see :mod:`rollframe.streaming.keyed_tables`).
* Ingest jobs split each micro-batch into typed rows and quarantined lines.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollframe.functions.words import tokenize
from rollframe.operators.iterate import add_one_until_ten
from rollframe.operators.rolling import (
    DEFAULT_ROWS_PER_BUCKET,
    FEW_KEYS_ROWS_PER_BUCKET,
    first_value,
    rolling_final,
    running_avg,
    running_count,
    running_max,
    running_max_by,
    running_min,
    running_min_by,
    running_sum,
)
from rollframe.operators.routing import parity_route
from rollframe.plans.sales_lines import ARRIVAL_ORDER, SALES_FIELDS, SALES_FIELDS_SQL, valid_sales, with_sales_fields
from rollframe.plans.words import CHARS_PER_WORD
from rollframe.plans.trip_lines import TRIP_FIELDS, TRIP_FIELDS_SQL, is_ongoing, valid_trips, with_trip_fields
from rollframe.functions.parse import count_or_zero, strict_int
from rollframe.session import checkpoint_root, require_path
from rollframe.sources.tables import read_table_stream
from rollframe.streaming.feeds import feed_stream
from rollframe.streaming.keyed_tables import KeyedTable, newest_by
from rollframe.streaming.sinks import default_paths, newest_epoch, run_available, run_batches
from rollframe.streaming.rolling import stream_rolling

# Two trips of one driver in different cabs within this time raise an alert.
ALERT_MINUTES = 10
# What an alert says of each of its two trips.
TRIP_CALL = ["line_id", "cab_id", "received_at"]


def _read_sink(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(sink).select(*columns)


def sales_running_avg_stream(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running mean quantity per product, one row per arriving valid sales line."""
    rows = valid_sales(feed_stream(spark, source, "sales_feed", max_files_per_trigger), "double")
    sink, checkpoint = default_paths(spark, "sales-running-avg", sink, checkpoint)
    return stream_rolling(rows, {"product": {
        "month": first_value("month"),
        "category": first_value("category"),
        "avg_quantity": running_avg("quantity"),
    }}, ARRIVAL_ORDER, ["line_id", "product"], sink, checkpoint)


def sales_month_rolling_stream(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per month, running sum, min, max and the earliest lines holding min and max, per arriving line."""
    rows = valid_sales(feed_stream(spark, source, "sales_feed", max_files_per_trigger), "int")
    sink, checkpoint = default_paths(spark, "sales-month-rolling", sink, checkpoint)
    return stream_rolling(rows, {"month": {
        "sum_quantity": running_sum("quantity"),
        "min_quantity": running_min("quantity"),
        "max_quantity": running_max("quantity"),
        "first_category": first_value("category"),
        "min_by_line_id": running_min_by("line_id", "quantity"),
        "min_by_category": running_min_by("category", "quantity"),
        "max_by_line_id": running_max_by("line_id", "quantity"),
        "max_by_category": running_max_by("category", "quantity"),
    }}, ARRIVAL_ORDER, ["line_id", "month", "quantity"], sink, checkpoint, FEW_KEYS_ROWS_PER_BUCKET)


def cab_trip_stream(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The three per-trip running results side by side, from one pass over the arriving trips."""
    trips = valid_trips(feed_stream(spark, source, "trip_feed", max_files_per_trigger))
    sink, checkpoint = default_paths(spark, "cab-trips", sink, checkpoint)
    results = stream_rolling(trips, {
        "destination": {"first_line_id": first_value("line_id")},
        "pickup": {"pickup_avg_passengers": running_avg("passenger_count")},
        "cab_id": {"cab_trips": running_count()},
    }, ARRIVAL_ORDER, ["line_id", "destination", "pickup", "cab_id"], sink, checkpoint)
    return results.select("line_id", "destination", "first_line_id", "pickup", "pickup_avg_passengers", "cab_id", "cab_trips")


def word_count_live(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """For each word occurrence of the live text feed, the occurrences of that word so far."""
    lines = feed_stream(spark, source, "word_feed", max_files_per_trigger).select("line_id", "received_at", "line")
    sink, checkpoint = default_paths(spark, "word-count-live", sink, checkpoint)

    def words(lines: DataFrame) -> DataFrame:
        return tokenize(lines, "line", [c for c in lines.columns if c != "line"])

    return stream_rolling(lines, {"word": {"count": running_count()}}, ["received_at", "line_id", "position"],
                          ["line_id", "position", "word"], sink, checkpoint, DEFAULT_ROWS_PER_BUCKET,
                          derive=words, weight=F.length("line") / CHARS_PER_WORD)


def driver_in_two_cabs_alerts(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pairs of trips of one driver in two cabs at most ten minutes apart, as the trips arrive.

    Every micro-batch adds its trips to those kept below ``checkpoint`` and reads back the
    ones from its own time, ten minutes more at both ends, so a trip may land however late.
    They are joined by driver and ten-minute slot, so a name that many trips carry is
    spread over the slots.  A pair is raised by the micro-batch that brings its second
    trip; a redelivered trip belongs to the micro-batch that brought it first.
    """
    trips = valid_trips(read_table_stream(spark, require_path(source, "input path"), "trip_feed", max_files_per_trigger))
    trips = trips.where("driver <> ''").select("driver", "line_id", "cab_id", "received_at")
    sink, checkpoint = default_paths(spark, "driver-alerts", sink, checkpoint)
    kept = f"{checkpoint}/trips"
    kept_schema = StructType([*trips.schema.fields, StructField("epoch", LongType())])

    def pairs(near: DataFrame) -> DataFrame:
        minute = (F.unix_date(F.to_date("received_at")).cast("bigint") * 24 + F.hour("received_at")) * 60 + F.minute("received_at")
        near = near.withColumn("slot", F.floor(minute / ALERT_MINUTES)).repartition("driver", "slot")
        once = near.groupBy("driver", "slot", *TRIP_CALL).agg(F.min("epoch").alias("epoch"))
        first = once.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
        second = once.select("driver", "slot", *[F.col(c).alias(f"second_{c}") for c in (*TRIP_CALL, "epoch")])
        return first.join(second, ["driver", "slot"]).where(
            "cab_id <> second_cab_id and (received_at, line_id) < (second_received_at, second_line_id)"
            f" and second_received_at <= received_at + interval {ALERT_MINUTES} minutes"
        ).select("driver", *TRIP_CALL, *[f"second_{c}" for c in TRIP_CALL], F.greatest("epoch", "second_epoch").alias("epoch"))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{kept}/epoch={epoch}")
        start, end = spark.read.schema(trips.schema).parquet(f"{kept}/epoch={epoch}").agg(
            F.min("received_at"), F.max("received_at")).first()
        if start is None:
            return
        margin = timedelta(minutes=ALERT_MINUTES)
        near = spark.read.schema(kept_schema).parquet(kept).where(
            (F.col("epoch") <= epoch) & F.col("received_at").between(F.lit(start - margin).cast("timestamp_ntz"), F.lit(end + margin).cast("timestamp_ntz")))
        pairs(near).where(F.col("epoch") == epoch).drop("epoch").write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    run_batches(trips, handle, f"{checkpoint}/stream")
    alerts = pairs(spark.createDataFrame([], kept_schema)).drop("epoch")
    if newest_epoch(spark, sink) is None:
        return alerts
    return spark.read.schema(alerts.schema).parquet(sink).select(*alerts.columns)


def number_parity_split_stream(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append valid numbers to ``<sink>/text/route=even`` or ``route=odd`` as text lines.

    A second result stream keeps the typed rows in ``<sink>/rows``; both are
    exactly-once file sinks, each with its own checkpoint below ``checkpoint``.
    """
    sink, checkpoint = default_paths(spark, "number-parity", sink, checkpoint)

    def routed() -> DataFrame:
        lines = feed_stream(spark, source, "number_feed", max_files_per_trigger)
        numbers = lines.select("line_id", strict_int("line").alias("n")).where(F.col("n").isNotNull())
        return numbers.withColumn("route", parity_route("n"))

    run_available(routed(), f"{sink}/rows", f"{checkpoint}/rows", partition_by=["route"])
    text = routed().select(F.col("n").cast("string").alias("value"), "route")
    run_available(text, f"{sink}/text", f"{checkpoint}/text", fmt="text", partition_by=["route"])
    return _read_sink(spark, f"{sink}/rows", ["line_id", "n", "route"])


def iterate_to_ten_stream(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, max_iterations: int = 100,
) -> DataFrame:
    """The add-one-until-ten loop run to the end on each micro-batch of seeds from the number feed."""
    checkpoint_root(spark)
    sink, checkpoint = default_paths(spark, "iterate-to-ten", sink, checkpoint)
    lines = feed_stream(spark, source, "number_feed", max_files_per_trigger)
    seeds = lines.select("line_id", strict_int("line").alias("n")).where(F.col("n").isNotNull()).select(
        "line_id",
        F.pmod("n", F.lit(10)).alias("seed"),
        F.pmod("n", F.lit(10)).cast("bigint").alias("value"),
        F.lit(1).cast("bigint").alias("count"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                done = add_one_until_ten(batch, max_iterations)
                done.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")
        finally:
            batch.unpersist()

    run_batches(seeds, handle, checkpoint)
    return _read_sink(spark, sink, ["line_id", "seed", "value", "count"])


def _upsert_job(
    spark: SparkSession, totals: DataFrame, keys: list[str], columns: list[str],
    purpose: str, sink: str | None, checkpoint: str | None,
) -> DataFrame:
    sink, checkpoint = default_paths(spark, purpose, sink, checkpoint)
    keyed = KeyedTable(spark, sink, newest_by(keys))
    run_batches(totals, keyed.append, checkpoint, output_mode="update")
    table = keyed.read()
    if table is None:
        return spark.createDataFrame([], totals.select(*columns).schema)
    return table.select(*columns)


def word_totals_upsert(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A per-word total table, merged after every micro-batch of the text feed."""
    lines = feed_stream(spark, source, "word_feed", max_files_per_trigger)
    words = tokenize(lines, "line", ["line_id"])
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _upsert_job(spark, totals, ["word"], ["word", "count"], "word-totals", sink, checkpoint)


def sales_month_totals_upsert(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A per-month summary table (rows, sum, min, max, first category, min/max lines), merged per micro-batch."""
    rows = valid_sales(feed_stream(spark, source, "sales_feed", max_files_per_trigger), "int")
    rows = rows.withColumn("_row", F.struct("line_id", "category"))
    totals = rolling_final(rows, ["month"], ARRIVAL_ORDER, {
        "rows": running_count(),
        "sum_quantity": running_sum("quantity"),
        "min_quantity": running_min("quantity"),
        "max_quantity": running_max("quantity"),
        "first_category": first_value("category"),
        "min_by": running_min_by("_row", "quantity"),
        "max_by": running_max_by("_row", "quantity"),
    }).select(
        "month", "rows", "sum_quantity", "min_quantity", "max_quantity", "first_category",
        F.col("min_by.line_id").alias("min_by_line_id"), F.col("min_by.category").alias("min_by_category"),
        F.col("max_by.line_id").alias("max_by_line_id"), F.col("max_by.category").alias("max_by_category"),
    )
    return _upsert_job(spark, totals, ["month"], totals.columns, "sales-month-totals", sink, checkpoint)


def cab_trip_count_upsert(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A per-cab trip count table, merged after every micro-batch of the trip feed."""
    trips = valid_trips(feed_stream(spark, source, "trip_feed", max_files_per_trigger))
    totals = rolling_final(trips, ["cab_id"], ARRIVAL_ORDER, {"trips": running_count()})
    return _upsert_job(spark, totals, ["cab_id"], ["cab_id", "trips"], "cab-trip-counts", sink, checkpoint)


def pickup_avg_passengers_upsert(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A per-pickup table of trips, passengers and passengers per trip, merged per micro-batch."""
    trips = valid_trips(feed_stream(spark, source, "trip_feed", max_files_per_trigger))
    totals = rolling_final(trips, ["pickup"], ARRIVAL_ORDER, {
        "trips": running_count(),
        "passengers": running_sum("passenger_count"),
        "avg_passengers": running_avg("passenger_count"),
    })
    columns = ["pickup", "trips", "passengers", "avg_passengers"]
    return _upsert_job(spark, totals, ["pickup"], columns, "pickup-averages", sink, checkpoint)


def trips_popular_destination_stream(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep totals for every destination and, after each micro-batch, the current leader.

    ``<sink>/totals`` is the keyed totals table and ``<sink>/leader`` holds
    one row per micro-batch: the destination with the most
    passengers so far, ties to the smaller name.
    """
    sink, checkpoint = default_paths(spark, "popular-destination", sink, checkpoint)
    trips = valid_trips(feed_stream(spark, source, "trip_feed", max_files_per_trigger))
    totals = trips.where(is_ongoing()).groupBy("destination").agg(
        F.sum("passenger_count").alias("passengers"), F.count(F.lit(1)).alias("trips")
    )

    keyed = KeyedTable(spark, f"{sink}/totals", newest_by(["destination"]))

    def handle(batch: DataFrame, epoch: int) -> None:
        keyed.append(batch, epoch)
        leader = keyed.read(before=epoch + 1).orderBy(F.col("passengers").desc(), F.col("destination").asc()).limit(1)
        leader.write.mode("overwrite").parquet(f"{sink}/leader/epoch={epoch}")

    run_batches(totals, handle, checkpoint, output_mode="update")
    newest = newest_epoch(spark, f"{sink}/leader")
    columns = ["destination", "passengers", "trips"]
    if newest is None:
        return spark.createDataFrame([], totals.select(*columns).schema)
    return spark.read.parquet(f"{sink}/leader/epoch={newest}").select(*columns)


def _ingest(
    spark: SparkSession, parsed: DataFrame, valid, typed_columns: list[str], purpose: str,
    sink: str | None, checkpoint: str | None,
) -> DataFrame:
    sink, checkpoint = default_paths(spark, purpose, sink, checkpoint)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            batch.where(valid).select(*typed_columns).write.mode("overwrite").parquet(
                f"{sink}/typed/epoch={epoch}")
            batch.where(~valid).select("line_id", "line").write.mode("overwrite").parquet(
                f"{sink}/quarantine/epoch={epoch}")
        finally:
            batch.unpersist()

    run_batches(parsed, handle, checkpoint)
    return spark.read.parquet(f"{sink}/typed").select(*typed_columns)


SALES_TYPED = ["line_id", "received_at", "source", *SALES_FIELDS, "quantity"]


def sales_feed_ingest(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed, deduplicated sales rows in ``<sink>/typed``; unparseable lines in ``<sink>/quarantine``."""
    lines = feed_stream(spark, source, "sales_feed", max_files_per_trigger)
    parsed = with_sales_fields(lines).withColumn("quantity", F.col("quantity_int"))
    valid = F.coalesce(F.col("quantity").isNotNull(), F.lit(False))
    return _ingest(spark, parsed, valid, SALES_TYPED, "sales-ingest", sink, checkpoint)


TRIP_TYPED = ["line_id", "received_at", *TRIP_FIELDS[:-1], "passengers"]


def trip_feed_ingest(
    spark: SparkSession, source: str, sink: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed, deduplicated trips in ``<sink>/typed``; unparseable lines in ``<sink>/quarantine``."""
    lines = feed_stream(spark, source, "trip_feed", max_files_per_trigger)
    parsed = with_trip_fields(lines).withColumn("passenger_count", count_or_zero("passengers"))
    parsed = parsed.withColumn("passengers", F.col("passenger_count"))
    valid = F.coalesce((F.col("n_fields") == 8) & F.col("passenger_count").isNotNull(), F.lit(False))
    return _ingest(spark, parsed, valid, TRIP_TYPED, "trip-ingest", sink, checkpoint)


# Reference SQL (DuckDB): the typed sales table after ingesting the whole feed.
SALES_FEED_INGEST_SQL = f"""
WITH {SALES_FIELDS_SQL}
SELECT line_id, received_at, source, sale_date, month, category, product, quantity_int AS quantity
FROM sales_typed WHERE quantity_int IS NOT NULL
"""

# Reference SQL (DuckDB): the typed trip table after ingesting the whole feed.
TRIP_FEED_INGEST_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT line_id, received_at, cab_id, plate, cab_type, driver, ongoing, pickup, destination,
       passenger_count AS passengers
FROM trips
"""

# Reference SQL (DuckDB): trips of one driver in two cabs within ten minutes.
DRIVER_IN_TWO_CABS_ALERTS_SQL = f"""
WITH {TRIP_FIELDS_SQL}
SELECT a.driver, a.line_id, a.cab_id, a.received_at, b.line_id AS second_line_id, b.cab_id AS second_cab_id,
       b.received_at AS second_received_at
FROM trips a JOIN trips b ON a.driver = b.driver AND a.driver <> '' AND a.cab_id <> b.cab_id
  AND (a.received_at, a.line_id) < (b.received_at, b.line_id)
  AND b.received_at <= a.received_at + INTERVAL {ALERT_MINUTES} MINUTE
"""
