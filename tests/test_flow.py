import os

import pytest
from pyspark.sql import functions as F
from rollframe.operators.routing import parity_route, route, select_route, write_routes
from rollframe.sources.text import read_lines, write_lines


def test_parity_routes_treat_negative_odd_numbers_as_odd(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([4, -3, 0, 7, 4])], "i long, n int")
    got = {r.i: r.route for r in df.select("i", parity_route("n").alias("route")).collect()}
    assert got == {0: "even", 1: "odd", 2: "even", 3: "odd", 4: "even"}


def test_a_row_may_have_two_routes_or_none(spark, scratch):
    df = spark.createDataFrame([(1, 4), (2, -3), (3, 12), (4, 5)], "i long, n int")
    routed = route(df, {"even": F.col("n") % 2 == 0, "big": F.col("n") > 10, "odd": F.col("n") % 2 != 0})
    got = {r.i: r.routes for r in routed.collect()}
    assert got == {1: ["even"], 2: ["odd"], 3: ["even", "big"], 4: ["odd"]}
    assert sorted(r.i for r in select_route(routed, "even").collect()) == [1, 3]
    none = route(df, {"huge": F.col("n") > 100})
    assert all(r.routes == [] for r in none.collect())
    out = os.path.join(scratch, "routes")
    write_routes(routed, out, "n")
    even = sorted(r.value for r in spark.read.text(os.path.join(out, "route=even")).collect())
    assert even == ["12", "4"]
    assert sorted(r.value for r in spark.read.text(os.path.join(out, "route=big")).collect()) == ["12"]
    with pytest.raises(Exception):
        write_routes(routed, out, "n")


def test_text_round_trip_keeps_order_across_splits(spark, scratch):
    # Made-up lines with commas, empty lines, carriage returns and a long line.
    lines = [f"line {i},x" for i in range(2000)]
    lines[5] = ""
    lines[7] = "carriage\rreturn"
    lines[9] = "y" * 50_000
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "k long, line string")
    path = os.path.join(scratch, "text")
    write_lines(df.repartition(4), path, "line", ["k"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = sorted((r.position, r.line) for r in read_lines(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert back == list(enumerate(lines))


def test_join_from_text_files(spark, scratch):
    from rollframe.plans.people import person_location_join_from_text

    # Small made-up files in the layout of the person and place line files.
    person = os.path.join(scratch, "person.txt")
    place = os.path.join(scratch, "location.txt")
    with open(person, "w") as f:
        f.write("1,P1\n2,P2\n3,P3\n4,P4\n5,P5\n")
    with open(place, "w") as f:
        f.write("1,L1\n2,L2\n4,L4\n6,L6\n7,L7\n8,L8\n")
    inner = sorted((r.id, r.name, r.location) for r in person_location_join_from_text(spark, person, place).collect())
    assert inner == [(1, "P1", "L1"), (2, "P2", "L2"), (4, "P4", "L4")]
    left = person_location_join_from_text(spark, person, place, "left", strategy="broadcast_second")
    assert sorted(r.location for r in left.collect()) == ["L1", "L2", "L4", "NULL", "NULL"]
    with pytest.raises(ValueError):
        person_location_join_from_text(spark, None, place)


def test_sequence_includes_both_ends(spark):
    from rollframe.sources.text import sequence

    assert [r.value for r in sequence(spark, 0, 5).collect()] == [0, 1, 2, 3, 4, 5]


def test_text_stream_reads_landed_files_once(spark, scratch):
    from rollframe.sources.text import stream_lines
    from rollframe.streaming.sinks import run_available

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("1\n2\n")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_available(stream_lines(spark, folder), out, ck)
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("3\n")
    run_available(stream_lines(spark, folder), out, ck)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["1", "2", "3"]


def test_print_stream_prints_rendered_rows(spark, scratch):
    from rollframe.functions.render import printed_tuple
    from rollframe.sources.text import stream_lines
    from rollframe.streaming.sinks import print_stream

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("x\ny\n")
    rendered = stream_lines(spark, folder).select(printed_tuple("value", F.length("value")).alias("row"))
    query = print_stream(rendered, os.path.join(scratch, "ck"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
    batch = spark.read.text(folder).select(printed_tuple("value", F.length("value")).alias("row"))
    assert sorted(r.row for r in batch.collect()) == ["(x,1)", "(y,1)"]
