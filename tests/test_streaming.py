"""Streaming jobs equal their table forms, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from feeds_on_disk import stage_parts
from oracle import duck, rows_of
from rollframe.plans import sales, trips, words
from rollframe.operators.rolling import running_count, running_max, running_max_by, running_sum
from rollframe.streaming import jobs
from rollframe.streaming import rolling as rolling_streams
from rollframe.streaming.keyed_tables import KeyedTable, newest_by
from rollframe.streaming.rolling import stream_rolling


# Running values depend on the order in which lines land; the other jobs do not.
RUNNING = {"sales_running_avg_stream", "sales_month_rolling_stream", "cab_trip_stream", "word_count_live"}


def test_alerts_do_not_depend_on_landing_order_or_restarts(spark, odd, scratch):
    source, sink, checkpoint = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    stage_parts(odd, "trip_feed", source, 3, upto=2, arrival_sorted=False)
    early = jobs.driver_in_two_cabs_alerts(spark, source, sink, checkpoint, max_files_per_trigger=1).count()
    stage_parts(odd, "trip_feed", source, 3, arrival_sorted=False)
    got = jobs.driver_in_two_cabs_alerts(spark, source, sink, checkpoint, max_files_per_trigger=1).toPandas()
    assert rows_of(got) == rows_of(duck(jobs.DRIVER_IN_TWO_CABS_ALERTS_SQL, odd))
    assert 0 < early < len(got)


def test_parity_stream_writes_each_number_to_one_folder(spark, sf0001, scratch):
    source, sink = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    stage_parts(sf0001, "number_feed", source, 3, arrival_sorted=False)
    rows = jobs.number_parity_split_stream(spark, source, sink=sink, max_files_per_trigger=1)
    even = spark.read.text(os.path.join(sink, "text", "route=even")).count()
    odd_count = spark.read.text(os.path.join(sink, "text", "route=odd")).count()
    assert even + odd_count == rows.count()
    assert even == rows.where("route = 'even'").count()


@pytest.mark.parametrize("name", ["sales_feed_ingest", "trip_feed_ingest"])
def test_ingest_splits_typed_rows_and_quarantine(spark, odd, scratch, name):
    from oracle import assert_same_rows
    from rollframe.plans import feeds

    feed = "sales_feed" if name.startswith("sales") else "trip_feed"
    source, sink, checkpoint = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    stage_parts(odd, feed, source, 3, upto=1, arrival_sorted=False)
    getattr(jobs, name)(spark, source, sink=sink, checkpoint=checkpoint, max_files_per_trigger=1)
    stage_parts(odd, feed, source, 3, arrival_sorted=False)
    typed = getattr(jobs, name)(spark, source, sink=sink, checkpoint=checkpoint, max_files_per_trigger=1)
    assert_same_rows(typed, getattr(jobs, f"{name.upper()}_SQL"), odd)
    quarantined = spark.read.parquet(os.path.join(sink, "quarantine")).select("line_id")
    expected = feeds.feed_line_quarantine(spark, odd).where(f"feed = '{feed}'").select("line_id")
    assert sorted(quarantined.collect()) == sorted(expected.collect())


def test_keyed_tables_append_changes_and_drop_what_is_merged(spark, scratch):
    path = os.path.join(scratch, "totals")
    table = KeyedTable(spark, path, newest_by(["k"]), changes_per_merge=3)

    def folders(kind):
        return {int(name.split("=")[1]) for name in os.listdir(f"{path}/{kind}")}

    expected = {None: 0, **{f"k{i}": i for i in range(50)}}
    table.append(spark.createDataFrame(list(expected.items()), "k string, v long"), 0)
    for epoch in range(1, 12):
        before = dict(expected)
        changes = {None: epoch, f"k{epoch}": -epoch, f"new{epoch}": epoch}
        expected.update(changes)
        for _ in range(2):  # the second time as after a failure
            assert dict(map(tuple, table.read(before=epoch).collect())) == before
            table.append(spark.createDataFrame(list(changes.items()), "k string, v long"), epoch)
            assert dict(map(tuple, table.read().collect())) == expected
        assert spark.read.parquet(f"{path}/changes/epoch={epoch}").count() == 3
    assert folders("merged") == {8, 11} and folders("changes") == {9, 10, 11}
    # Another run leaves alone what this one wrote.
    later = KeyedTable(spark, path, newest_by(["k"]), changes_per_merge=1)
    later.append(spark.createDataFrame([("k1", 1)], "k string, v long"), 12)
    assert folders("changes") == {9, 10, 11, 12} and later.read().where("k = 'k1'").first().v == 1


def _arrivals(spark, scratch, batches):
    """A stream with one micro-batch for each table."""
    source = os.path.join(scratch, "numbers")
    for number, rows in enumerate(batches):
        rows.coalesce(1).write.mode("append").parquet(source)
        for name in os.listdir(source):
            if os.path.getmtime(os.path.join(source, name)) > 1_700_000_100:
                os.utime(os.path.join(source, name), (1_700_000_000 + number,) * 2)
    return spark.readStream.schema(batches[0].schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_running_values_of_whole_numbers_beyond_double_precision(spark, scratch):
    numbers = [2**53 + 1, 2**53 + 3, 2**53, 2**53 + 4]
    tables = [spark.createDataFrame([(k, "k", n)], "seq long, key string, n long") for k, n in enumerate(numbers)]
    steps = {"key": {"top": running_max("n"), "at": running_max_by("seq", "n")}}
    rows = stream_rolling(_arrivals(spark, scratch, tables), steps, ["seq"], ["seq"], f"{scratch}/out", f"{scratch}/ck")
    assert sorted(map(tuple, rows.collect())) == [(0, 2**53 + 1, 0), (1, 2**53 + 3, 1), (2, 2**53 + 3, 1), (3, 2**53 + 4, 3)]


def test_a_busy_key_is_spread_over_buckets_of_a_micro_batch(spark, scratch):
    rows = spark.range(0, 3000).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 < 9, "busy").alias("key")
    )
    steps = {"key": {"n": running_count(), "total": running_sum("seq")}}
    stream = _arrivals(spark, scratch, [rows.where("seq < 1000"), rows.where("seq >= 1000")])
    found = stream_rolling(stream, steps, ["seq"], ["seq", "key"], f"{scratch}/out", f"{scratch}/ck", rows_per_bucket=100)
    totals, expected = {}, []
    for row in rows.orderBy("seq").collect():
        n, total = totals.get(row.key, (0, 0))
        totals[row.key] = (n + 1, total + row.seq)
        expected.append((row.seq, row.key, *totals[row.key]))
    assert sorted(map(tuple, found.collect())) == expected


def test_a_stream_without_rows_has_no_results(spark, scratch):
    rows = stream_rolling(
        _arrivals(spark, scratch, [spark.createDataFrame([], "seq long, key string")]),
        {"key": {"n": running_count()}}, ["seq"], ["seq"], f"{scratch}/out", f"{scratch}/ck",
    )
    assert rows.columns == ["seq", "n"] and rows.count() == 0


def test_alerts_keep_no_trips_in_a_state_store(spark, odd, scratch):
    jobs.driver_in_two_cabs_alerts(spark, odd, f"{scratch}/out", f"{scratch}/ck")
    assert not [folder for folder, _, _ in os.walk(f"{scratch}/ck") if os.path.basename(folder) == "state"]


def test_rows_derived_from_a_stream_are_not_stored(spark, odd, scratch, monkeypatch):
    """Lines are written once per micro-batch, not their words, and removed again."""
    written = []
    monkeypatch.setattr(rolling_streams, "remove_written", lambda spark, folder: written.append(spark.read.parquet(folder).columns))
    jobs.word_count_live(spark, odd, f"{scratch}/out", f"{scratch}/ck")
    assert written and all("line" in columns and "word" not in columns for columns in written)


def test_a_month_of_a_stream_is_cut_into_small_parts(spark, odd, scratch, monkeypatch):
    sizes = []
    cut = rolling_streams.order_buckets
    monkeypatch.setattr(rolling_streams, "order_buckets", lambda df, column, rows, *rest: sizes.append(rows) or cut(df, column, rows, *rest))
    jobs.sales_month_rolling_stream(spark, odd, f"{scratch}/out", f"{scratch}/ck")
    assert sizes and max(sizes) <= 500_000
