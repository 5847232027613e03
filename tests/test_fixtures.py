"""The analyses on small hand-made feeds whose results are known line by line."""

import datetime as dt
import os

import pytest

from rollframe.plans import sales, trips, words
from rollframe.sources.tables import FEED_SCHEMAS

# Made-up trip lines: two missing-passenger forms, an empty count and a repeated cab.
TRIP_LINES = [
    "c1,P1,sedan,d1,yes,North,Port,2",
    "c2,P2,van,d2,yes,North,Zoo,6",
    "c1,P1,sedan,d1,no,North,Port,'null'",
    "c3,P3,mini,d1,yes,South,Port,3",
    "c2,P2,van,d2,no,South,Zoo,null",
    "c3,P3,mini,d3,yes,South,Port,",
]


def feed_folder(spark, scratch, name, lines, extra=None):
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i, line in enumerate(lines, start=1):
        row = {"line_id": i, "received_at": start + dt.timedelta(minutes=i), "line": line}
        row.update((extra or {}).get(i, {}))
        rows.append(tuple(row.get(f) for f in FEED_SCHEMAS[name].fieldNames()))
    # A redelivered copy of the second line, landing after the last one.
    rows.append(rows[1])
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def by_line(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("line_id").collect()]


@pytest.fixture()
def trip_tables(spark, scratch):
    return feed_folder(spark, scratch, "trip_feed", TRIP_LINES)


def test_first_trip_per_destination(spark, trip_tables):
    out = trips.trips_first_per_destination(spark, trip_tables)
    assert by_line(out, "first_line_id") == [(1,), (2,), (1,), (1,), (2,), (1,)]


def test_passengers_per_trip_by_pickup(spark, trip_tables):
    out = by_line(trips.trips_avg_passengers_by_pickup(spark, trip_tables), "pickup", "avg_passengers")
    assert [p for p, _ in out] == ["North", "North", "North", "South", "South", "South"]
    assert [a for _, a in out] == pytest.approx([2.0, 4.0, 8 / 3, 3.0, 1.5, 1.0])


def test_trips_per_cab(spark, trip_tables):
    out = by_line(trips.trips_count_by_cab(spark, trip_tables), "cab_id", "trips")
    assert out == [("c1", 1), ("c2", 1), ("c1", 2), ("c3", 1), ("c2", 2), ("c3", 2)]


def test_popular_destination_counts_passengers_not_trips(spark, trip_tables):
    row = trips.trips_popular_destination(spark, trip_tables).collect()
    assert [(r.destination, r.passengers, r.trips) for r in row] == [("Zoo", 6, 1)]


def test_driver_averages_over_ongoing_trips(spark, trip_tables):
    final = {r.driver: r.avg_passengers for r in trips.driver_avg_passengers_final(spark, trip_tables).collect()}
    assert final == {"d1": 2.5, "d2": 6.0, "d3": 0.0}
    running = by_line(trips.trips_avg_passengers_by_driver(spark, trip_tables), "driver", "trips", "passengers")
    assert running == [("d1", 1, 2), ("d2", 1, 6), ("d1", 2, 5), ("d3", 1, 0)]


def test_running_word_count(spark, scratch):
    lines = ["Red red, blue", "...RED!", "", "Café_1 don't"]
    tables = feed_folder(spark, scratch, "word_feed", lines, extra={i: {"channel": "term-01"} for i in range(1, 5)})
    out = words.word_count_running(spark, tables)
    got = [(r.word, r["count"]) for r in out.orderBy("line_id", "position").collect()]
    assert got == [("red", 1), ("red", 2), ("blue", 1), ("red", 3), ("caf", 1), ("_1", 1), ("don", 1), ("t", 1)]


def test_sales_month_aggregates_carry_first_row_and_return_winning_rows(spark, scratch):
    # Made-up sales lines: ties on the minimum and maximum, a bad quantity and a short line.
    lines = [
        "01-06-2025,June,Cat5,Bat,10",
        "02-06-2025,June,Cat4,Ball,10",
        "03-06-2025,June,Cat1,Bat,50",
        "03-06-2025,June,Cat2,Net, 7",
        "04-06-2025,June,Cat3,Net",
        "05-06-2025,June,Cat3,Glove,50",
        "01-07-2025,July,Cat1,Bat,20",
    ]
    tables = feed_folder(spark, scratch, "sales_feed", lines, extra={i: {"source": "s1"} for i in range(1, 8)})
    out = by_line(sales.sales_month_rolling_aggregates(spark, tables), "line_id", "sum_quantity", "min_quantity",
                  "max_quantity", "first_category", "min_by_line_id", "max_by_category")
    assert out == [
        (1, 10, 10, 10, "Cat5", 1, "Cat5"),
        (2, 20, 10, 10, "Cat5", 1, "Cat5"),
        (3, 70, 10, 50, "Cat5", 1, "Cat1"),
        (6, 120, 10, 50, "Cat5", 1, "Cat1"),
        (7, 20, 20, 20, "Cat1", 7, "Cat1"),
    ]
    avg = by_line(sales.sales_running_avg_by_product(spark, tables), "line_id", "product", "month", "avg_quantity")
    assert avg == [
        (1, "Bat", "June", 10.0), (2, "Ball", "June", 10.0), (3, "Bat", "June", 30.0),
        (4, "Net", "June", 7.0), (6, "Glove", "June", 50.0), (7, "Bat", "June", 80 / 3),
    ]
