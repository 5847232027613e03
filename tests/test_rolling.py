import pytest
from pyspark.sql import functions as F

from rollframe.operators.rolling import (
    first_value,
    merged_totals,
    order_buckets,
    rolling,
    rolling_final,
    rolling_totals,
    running_avg,
    running_collect,
    running_count,
    running_max,
    running_max_by,
    running_min,
    running_min_by,
    running_sum,
)

AGGS = {
    "sum": running_sum("value"),
    "min": running_min("value"),
    "min_by": running_min_by("label", "value"),
    "max": running_max("value"),
    "max_by": running_max_by("label", "value"),
    "avg": running_avg("value"),
    "first": first_value("label"),
    "n": running_count("value"),
}


def one_key(spark):
    rows = [(1, "a", 6), (2, "b", 3), (3, "c", 9), (4, "d", 3), (5, "e", 9)]
    return spark.createDataFrame([("k", s, lab, v) for s, lab, v in rows], "key string, seq long, label string, value int")


def collect(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("bucketed", [False, True])
def test_one_key_carries_first_row_and_breaks_ties_early(spark, bucketed):
    df = one_key(spark)
    bucket = F.floor(F.col("seq") / 2) if bucketed else None
    out = rolling(df, ["key"], ["seq"], AGGS, bucket=bucket)
    got = collect(out, ["seq", "sum", "min", "min_by", "max", "max_by", "avg", "first", "n"])
    assert got == [
        (1, 6, 6, "a", 6, "a", 6.0, "a", 1),
        (2, 9, 3, "b", 6, "a", 4.5, "a", 2),
        (3, 18, 3, "b", 9, "c", 6.0, "a", 3),
        (4, 21, 3, "b", 9, "c", 5.25, "a", 4),
        (5, 30, 3, "b", 9, "c", 6.0, "a", 5),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_nulls_are_skipped_and_null_key_is_one_group(spark, bucketed):
    rows = [(None, 1, "a", None), (None, 2, "b", 5), ("x", 3, "c", None), (None, 4, "d", 2), ("x", 5, "e", 7)]
    df = spark.createDataFrame(rows, "key string, seq long, label string, value int")
    bucket = F.col("seq") if bucketed else None
    out = rolling(df, ["key"], ["seq"], AGGS, bucket=bucket)
    got = collect(out, ["seq", "sum", "min", "min_by", "max_by", "avg", "first", "n"])
    assert got == [
        (1, None, None, None, None, None, "a", 0),
        (2, 5, 5, "b", "b", 5.0, "a", 1),
        (3, None, None, None, None, None, "c", 0),
        (4, 7, 2, "d", "b", 3.5, "a", 2),
        (5, 7, 7, "e", "e", 7.0, "c", 1),
    ]


def test_bucketed_form_equals_plain_form_on_many_keys(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 7).alias("key"), F.col("id").alias("seq"),
        ((F.col("id") * 37) % 101).cast("int").alias("value"), F.col("id").cast("string").alias("label"),
    )
    plain = rolling(df, ["key"], ["seq"], AGGS)
    split = rolling(df, ["key"], ["seq"], AGGS, bucket=order_buckets(df, "seq", rows_per_bucket=250))
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    assert split.count() == 3000


def test_copies_are_dropped_inside_the_shuffle(spark):
    rows = [("k", 1, "a", 6), ("k", 2, "b", 3), ("k", 1, "a", 6), ("k", 3, "c", 1)]
    df = spark.createDataFrame(rows, "key string, seq long, label string, value int")
    out = rolling(df, ["key"], ["seq"], {"sum": running_sum("value")}, distinct_on=["seq"])
    assert collect(out, ["seq", "sum"]) == [(1, 6), (2, 9), (3, 10)]


def test_final_form_equals_last_running_row(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 5).alias("key"), F.col("id").alias("seq"),
        ((F.col("id") * 13) % 17).cast("int").alias("value"), F.col("id").cast("string").alias("label"),
    )
    running = rolling(df, ["key"], ["seq"], AGGS)
    last = running.groupBy("key").agg(F.max("seq").alias("seq")).join(running, ["key", "seq"]).drop("seq")
    final = rolling_final(df, ["key"], ["seq"], AGGS)
    cols = ["key", *AGGS]
    assert sorted(last.select(cols).collect()) == sorted(final.select(cols).collect())


@pytest.mark.parametrize("bucketed", [False, True])
def test_running_collect_keeps_order(spark, bucketed):
    rows = [("k", i, v) for i, v in enumerate(["x", None, "y", None, "z"])]
    df = spark.createDataFrame(rows, "key string, seq long, v string")
    out = rolling(df, ["key"], ["seq"], {"seen": running_collect("v")}, bucket=F.col("seq") if bucketed else None)
    assert collect(out, ["seen"]) == [(["x"],), (["x"],), (["x", "y"],), (["x", "y"],), (["x", "y", "z"],)]


def test_plain_rolling_plan_is_one_exchange_without_python(spark):
    df = one_key(spark)
    out = rolling(df, ["key"], ["seq"], AGGS, distinct_on=["seq"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_max_by_handles_extreme_order_values(spark):
    rows = [("k", -9223372036854775808, 5), ("k", 0, 5), ("k", 9223372036854775807, 1)]
    df = spark.createDataFrame(rows, "key string, seq long, value int")
    out = rolling(df, ["key"], ["seq"], {"best": running_max_by("seq", "value")})
    assert [r.best for r in out.orderBy("seq").collect()] == [-9223372036854775808] * 3


@pytest.mark.parametrize("bucketed", [False, True])
def test_input_partitioning_changes_nothing(spark, bucketed):
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("key"), F.col("id").alias("seq"),
        ((F.col("id") * 31) % 97).cast("int").alias("value"), F.col("id").cast("string").alias("label"),
    )
    bucket = F.floor(F.col("seq") / 150) if bucketed else None
    base = rolling(df, ["key"], ["seq"], AGGS, bucket=bucket)
    shuffled = rolling(df.repartition(7).sortWithinPartitions(F.rand(3)), ["key"], ["seq"], AGGS, bucket=bucket)
    assert base.count() == df.count() == shuffled.count()
    assert base.exceptAll(shuffled).count() == 0


def test_min_max_states_with_copies_in_buckets(spark):
    rows = [("k", 1, "a", 6), ("k", 2, "b", 3), ("k", 1, "a", 6), ("k", 3, "c", 9), ("k", 2, "b", 3), ("k", 4, "d", 1)]
    df = spark.createDataFrame(rows, "key string, seq long, label string, value int")
    aggs = {"first": first_value("label"), "low": running_min_by("label", "value"), "high": running_max("value")}
    out = rolling(df, ["key"], ["seq"], aggs, bucket=F.floor(F.col("seq") / 2), distinct_on=["seq"])
    assert collect(out, ["seq", "first", "low", "high"]) == [
        (1, "a", "a", 6), (2, "a", "b", 6), (3, "a", "b", 9), (4, "a", "d", 9)
    ]


def brute_force(rows):
    """Every aggregate of AGGS computed by walking each key's rows in order."""
    out = {}
    by_key = {}
    for key, seq, label, value in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(key, []).append((seq, label, value))
        seen = by_key[key]
        values = [v for _, _, v in seen if v is not None]
        lows = [(v, s, lab) for s, lab, v in seen if v is not None]
        out[seq] = (
            sum(values) if values else None,
            min(values) if values else None,
            min(lows)[2] if lows else None,
            max(values) if values else None,
            min(lows, key=lambda t: (-t[0], t[1]))[2] if lows else None,
            sum(values) / len(values) if values else None,
            seen[0][1],
            len(values),
        )
    return out


def test_rolling_matches_brute_force_on_random_rows(spark):
    import random

    rng = random.Random(7)
    for trial in range(4):
        rows = []
        for seq in rng.sample(range(1000), 120):
            key = rng.choice([None, "a", "b", "c"])
            value = rng.choice([None, 0, 1, 1, 2, 5, -3, 2147483647])
            rows.append((key, seq, f"l{seq}", value))
        df = spark.createDataFrame(rows, "key string, seq long, label string, value int")
        want = brute_force(rows)
        for bucket in (None, F.floor(F.col("seq") / rng.choice([7, 50, 400]))):
            out = rolling(df, ["key"], ["seq"], AGGS, bucket=bucket)
            got = {r.seq: (r["sum"], r["min"], r["min_by"], r["max"], r["max_by"], r["avg"], r["first"], r["n"])
                   for r in out.collect()}
            assert got.keys() == want.keys()
            for seq, expected in want.items():
                g = got[seq]
                assert g[:5] == expected[:5] and g[6:] == expected[6:], (trial, seq, g, expected)
                assert (g[5] is None and expected[5] is None) or abs(g[5] - expected[5]) < 1e-9


def test_order_buckets_sizes_ranges_and_puts_nulls_first(spark):
    df = spark.range(0, 1000).select(F.when(F.col("id") % 100 == 0, None).otherwise(F.col("id")).alias("t"))
    assert order_buckets(df, "t", rows_per_bucket=5000) is None
    bucket = order_buckets(df, "t", rows_per_bucket=100)
    rows = df.select("t", bucket.alias("b")).collect()
    assert all(r.b is None for r in rows if r.t is None)
    ranges = {}
    for r in rows:
        if r.t is not None:
            ranges.setdefault(r.b, []).append(r.t)
    bounds = sorted((min(v), max(v)) for v in ranges.values())
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
    assert 8 <= len(ranges) <= 11 and max(len(v) for v in ranges.values()) <= 110
    out = rolling(df.withColumn("k", F.lit(1)), ["k"], ["t"], {"n": running_count()},
                  bucket=bucket, distinct_on=None)
    assert sorted(r.n for r in out.collect()) == list(range(1, 1001))


def test_far_off_order_values_do_not_undo_the_split(spark):
    far = spark.createDataFrame([(2**63 - 1,), (-(2**63),)], "t long")
    df = spark.range(0, 10_000).toDF("t").union(far)
    bucket = order_buckets(df, "t", rows_per_bucket=1000)
    sizes = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 1100
    out = rolling(df.withColumn("k", F.lit(1)), ["k"], ["t"], {"n": running_count()}, bucket=bucket)
    assert [r.n for r in out.orderBy("t").collect()] == list(range(1, 10_003))


def test_final_min_max_ignores_copies_without_dropping_them(spark):
    rows = [("k", 1, "a", 6), ("k", 2, "b", 3), ("k", 2, "b", 3), ("j", 3, "c", 1)]
    df = spark.createDataFrame(rows, "key string, seq long, label string, value int")
    aggs = {"first": first_value("label"), "low": running_min_by("label", "value"), "high": running_max("value")}
    final = rolling_final(df, ["key"], ["seq"], aggs, distinct_on=["seq"])
    plan = final._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in final.collect()) == [("j", "c", "c", 1), ("k", "a", "b", 6)]
    counted = rolling_final(df, ["key"], ["seq"], {"n": running_count()}, distinct_on=["seq"])
    assert sorted(tuple(r) for r in counted.collect()) == [("j", 1), ("k", 2)]


def test_of_equal_maxima_the_row_without_an_order_value_comes_first(spark):
    rows = spark.createDataFrame([("k", None, 5, "first"), ("k", 1, 5, "second")], "key string, at long, v long, name string")
    out = rolling(rows, ["key"], ["at"], {"best": running_max_by("name", "v")})
    assert {r["name"]: r.best for r in out.collect()} == {"first": "first", "second": "first"}


@pytest.mark.parametrize("rows_per_bucket", [1000, 50])
def test_a_crowded_day_is_cut_into_even_buckets(spark, rows_per_bucket):
    # Nine of ten rows fall into one of two hundred days.
    df = spark.range(0, 20_000).selectExpr("if(id % 10 = 0, id * 1000, 86400000 + id) as t")
    bucket = order_buckets(df, "t", rows_per_bucket=rows_per_bucket)
    rows = df.groupBy(bucket.alias("b")).agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high")).orderBy("b").collect()
    # Cuts lie between 64 ranges, or at equal widths within them, where a gap can leave a range whole.
    assert len(rows) > 10_000 / rows_per_bucket and max(r.n for r in rows) <= rows_per_bucket + 20_000 / 64
    assert all(one.high < other.low for one, other in zip(rows, rows[1:]))


def test_sums_of_fractions_do_not_depend_on_order_or_split(spark):
    values = [k / 10 for k in range(1, 400)] + [1e300, 2.5e17, 1 / 3, -1e300]
    df = spark.createDataFrame([(k, value) for k, value in enumerate(values)], "seq long, value double")
    df = df.withColumn("key", F.lit("k"))
    aggs = {"total": running_sum("value"), "mean": running_avg("value")}
    small = df.where("seq < 399").withColumn("back", -F.col("seq"))
    whole = {r.seq: (r.total, r.mean) for r in rolling(small, ["key"], ["seq"], aggs).collect()}
    assert whole[2] == (0.6, 0.6 / 3) and whole[398] == (7980.0, 20.0)
    for size in (7, 100):
        split = rolling(small, ["key"], ["seq"], aggs, bucket=F.floor(F.col("seq") / size))
        assert {r.seq: (r.total, r.mean) for r in split.collect()} == whole
    assert rolling(small, ["key"], ["back"], aggs).where("seq = 0").first().total == 7980.0
    assert rolling_final(df, ["key"], ["seq"], aggs).first().total == pytest.approx(2.5e17 + 7980 + 1 / 3, abs=1e300 * 1e-15)


def test_values_before_the_row_and_after_carried_totals(spark):
    df = spark.range(0, 60).selectExpr("id as seq", "id % 3 as key", "id % 7 as value")
    aggs = {"n": running_count(), "best": running_max_by("seq", "value"), "total": running_sum("value")}
    whole = {r.seq: tuple(r) for r in rolling(df, ["key"], ["seq"], aggs).collect()}
    early, late = df.where("seq < 30"), df.where("seq >= 30")
    carried = merged_totals(
        rolling_totals(early.where("seq < 9"), ["key"], ["seq"], aggs).union(
            rolling_totals(early.where("seq >= 9"), ["key"], ["seq"], aggs)
        ), df, ["seq"], aggs,
    )
    for bucket in (None, F.floor(F.col("seq") / 4)):
        rest = rolling(late, ["key"], ["seq"], aggs, bucket=bucket, carried=carried).collect()
        assert {r.seq: tuple(r) for r in rest} == {seq: row for seq, row in whole.items() if seq >= 30}
        shifted = rolling(df, ["key"], ["seq"], aggs, bucket=bucket, before=True).collect()
        assert all((r.n, r.best) == ((0, None) if r.seq < 3 else whole[r.seq - 3][3:5]) for r in shifted)


def _split_plan(spark):
    df = spark.range(1000).selectExpr("id % 7 AS key", "id AS seq", "id % 11 AS value", "cast(id AS string) AS name")
    aggs = {"least": running_min_by("name", "value"), "most": running_max_by("name", "value"), "total": running_sum("value")}
    out = rolling(df, ["key"], ["seq"], aggs, bucket=order_buckets(df, "seq", 100), distinct_on=["seq"])
    return out._jdf.queryExecution().executedPlan().toString()


def test_rows_are_shuffled_before_they_are_widened(spark):
    lines = _split_plan(spark).splitlines()
    shuffled = [lines[i + 1] for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    assert shuffled and not any("struct(k, " in line for line in shuffled)


def test_totals_of_buckets_do_not_pass_through_the_driver(spark):
    assert "Broadcast" not in _split_plan(spark)
