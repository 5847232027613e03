"""Jobs that write folders: routes, parity outputs, printed lines."""

import os

import pytest

from rollframe.plans import people, sales, trips


def test_trip_routes_write_original_lines_to_each_route(spark, odd, scratch):
    out = os.path.join(scratch, "routes")
    trips.write_trip_status_routes(spark, odd, out)
    routes = trips.trip_status_routes(spark, odd)
    for name in ("ongoing", "finished", "unknown_status", "no_passengers"):
        expected = routes.where(f"array_contains(routes, '{name}')").count()
        folder = os.path.join(out, f"route={name}")
        assert (spark.read.text(folder).count() if os.path.exists(folder) else 0) == expected
    two = routes.where("size(routes) = 2").count()
    total = sum(spark.read.text(os.path.join(out, d)).count() for d in os.listdir(out) if d.startswith("route="))
    assert total == routes.count() + two


def test_printed_lines_are_written_as_text(spark, sf0001, scratch):
    printed = people.person_location_join_printed(spark, sf0001)
    path = os.path.join(scratch, "printed")
    people.write_printed(printed, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(r.printed for r in printed.collect())
    avg = sales.sales_avg_printed_lines(spark, sf0001)
    sales.write_printed_lines(avg, os.path.join(scratch, "avg"))
    assert spark.read.text(os.path.join(scratch, "avg")).count() == avg.count()


def test_trip_results_go_to_three_folders_with_a_row_per_trip(spark, sf0001, scratch):
    trips.write_trip_results(spark, sf0001, scratch)
    together = trips.cab_trip_running_stats(spark, sf0001)
    for name, columns in trips.TRIP_RESULTS.items():
        written = spark.read.parquet(os.path.join(scratch, name))
        assert sorted(written.collect()) == sorted(together.select(*columns).collect())
