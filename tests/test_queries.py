"""Every table job against its reference SQL, on the smallest scale and on the odd tables."""

import inspect

import pytest
from pyspark.sql import types as T

from oracle import duck, rows_of
from rollframe.plans import feeds, sales, sales_folds, sales_lines, trip_lines, trips, words
from rollframe.sources.tables import FEED_SCHEMAS


def test_top_words_are_the_most_frequent(spark, odd):
    got = words.top_words_approx(spark, odd).toPandas()
    totals = duck(words.WORD_COUNT_TOTALS_SQL, odd).sort_values(["count", "word"], ascending=[False, True])
    assert len(got) == 100 and got["word"].is_unique
    assert list(got["word"]) == list(totals["word"][:100])
    assert list(got["est_count"]) == list(totals["count"][:100])


def test_distinct_words_per_channel_within_five_percent(spark, odd):
    got = {r.channel: r.est_distinct for r in words.distinct_words_approx(spark, odd).collect()}
    exact = duck(f"WITH {words._WORDS_SQL} SELECT channel, count(DISTINCT word) AS n FROM occ GROUP BY channel", odd)
    assert set(got) == set(exact["channel"])
    for channel, n in zip(exact["channel"], exact["n"]):
        assert abs(got[channel] - n) <= 0.05 * n


def test_popular_destinations_are_the_top_ten(spark, odd):
    got = popular = trips.popular_destinations_approx(spark, odd).toPandas()
    sql = f"""WITH {trip_lines.TRIP_FIELDS_SQL}
      SELECT destination, CAST(sum(passenger_count) AS BIGINT) AS p FROM trips WHERE is_ongoing
      GROUP BY destination ORDER BY p DESC, destination LIMIT 10"""
    want = duck(sql, odd)
    assert list(popular["destination"]) == list(want["destination"])
    assert list(got["est_passengers"]) == list(want["p"])


def test_printed_averages_follow_the_running_averages(spark, odd):
    from rollframe.functions.render import shortest_double_text

    got = {r.line_id: r.printed for r in sales.sales_avg_printed_lines(spark, odd).collect()}
    want = duck(sales.SALES_RUNNING_AVG_BY_PRODUCT_SQL, odd)
    assert len(got) == len(want)
    for r in want.itertuples(index=False):
        assert got[r.line_id] == f"({r.month},{r.category},{shortest_double_text(r.avg_quantity)})"


def test_builtin_category_fold_equals_python_fold(spark, odd):
    builtin = rows_of(sales_folds.sales_fold_by_category(spark, odd).toPandas())
    split = rows_of(sales_folds.sales_fold_by_category(spark, odd, rows_per_bucket=500).toPandas())
    python = rows_of(sales_folds.user_fold_rolling(spark, odd).toPandas())
    assert builtin == python == split


def test_ema_equals_sequential_loop(spark, odd):
    got = rows_of(sales_folds.sales_quantity_ema_by_product(spark, odd).toPandas())
    ordered = duck(f"""WITH {sales_lines.SALES_FIELDS_SQL}
        SELECT line_id, product, quantity_int AS quantity FROM sales_typed
        WHERE quantity_int IS NOT NULL ORDER BY received_at, line_id""", odd)
    state, want = {}, []
    for r in ordered.itertuples(index=False):
        q = float(r.quantity)
        state[r.product] = q if r.product not in state else 0.5 * state[r.product] + 0.5 * q
        want.append((r.line_id, r.product, r.quantity, state[r.product]))
    import pandas as pd

    assert got == rows_of(pd.DataFrame(want, columns=["line_id", "product", "quantity", "ema"]))


def test_rising_streak_reducer_equals_sequential_loop(spark, sf0001):
    got = rows_of(sales_folds.user_reducer_rolling(spark, sf0001).toPandas())
    ordered = duck(f"""WITH {sales_lines.SALES_FIELDS_SQL}
        SELECT line_id, source, quantity_int AS quantity FROM sales_typed
        WHERE quantity_int IS NOT NULL ORDER BY received_at, line_id""", sf0001)
    state, want = {}, []
    for r in ordered.itertuples(index=False):
        key = r.source
        last, streak, longest = state.get(key, (None, 0, 0))
        streak = streak + 1 if last is not None and r.quantity >= last else 1
        state[key] = (r.quantity, streak, max(longest, streak))
        want.append((r.line_id, r.source, r.quantity, streak, max(longest, streak)))
    import pandas as pd

    assert got == rows_of(pd.DataFrame(want, columns=["line_id", "source", "quantity", "streak", "longest"]))


def test_missing_tables_folder_fails_clearly(spark):
    with pytest.raises(ValueError, match="missing"):
        sales.sales_running_avg_by_product(spark, None)


@pytest.mark.parametrize("rows_per_bucket", [400, 5000])
def test_split_user_functions_equal_sequential_walks(spark, odd, rows_per_bucket):
    from rollframe.plans.sales_folds import category_fold, rising_streak

    def walk(fold):
        return sales_folds.user_fold_rolling(spark, odd, fold=lambda acc, row: fold(acc, row))

    split_fold = rows_of(sales_folds.user_fold_rolling(spark, odd, rows_per_bucket=rows_per_bucket).toPandas())
    assert split_fold == rows_of(walk(category_fold).toPandas())
    split_streak = rows_of(sales_folds.user_reducer_rolling(spark, odd, rows_per_bucket=rows_per_bucket).toPandas())
    sequential = sales_folds.user_reducer_rolling(spark, odd, reducer=lambda acc, row: rising_streak(acc, row))
    assert split_streak == rows_of(sequential.toPandas())


@pytest.mark.parametrize("rows_per_bucket", [150, 3000])
def test_split_ema_equals_sequential_value_for_value(spark, odd, rows_per_bucket):
    split = rows_of(sales_folds.sales_quantity_ema_by_product(spark, odd, rows_per_bucket=rows_per_bucket).toPandas())
    whole = rows_of(sales_folds.sales_quantity_ema_by_product(spark, odd).toPandas())
    assert split == whole
    raw = sales_folds.sales_quantity_ema_by_product(spark, odd, rows_per_bucket=rows_per_bucket).toPandas()
    plain = sales_folds.sales_quantity_ema_by_product(spark, odd).toPandas()
    merged = raw.merge(plain, on="line_id")
    assert (merged["ema_x"].to_numpy() == merged["ema_y"].to_numpy()).all()


def test_likely_destinations_equal_a_walk_over_the_trips(spark, odd):
    ordered = duck(f"""WITH {trip_lines.TRIP_FIELDS_SQL}
        SELECT line_id, pickup, destination FROM trips ORDER BY received_at, line_id""", odd)
    seen, likely, expected = {}, {}, {}
    for line_id, pickup, destination in ordered.itertuples(index=False):
        best = likely.get(pickup, (None, 0))
        expected[line_id] = best
        seen[pickup, destination] = seen.get((pickup, destination), 0) + 1
        if seen[pickup, destination] > best[1]:
            likely[pickup] = (destination, seen[pickup, destination])
    for rows_per_bucket in (300, 10**6):
        found = trips.trips_likely_destination(spark, odd, rows_per_bucket).collect()
        assert {row.line_id: (row.likely_destination, row.likely_trips) for row in found} == expected


def test_copies_that_differ_are_reported(spark, scratch):
    rows = {
        "place_lines": [(1, "5,a"), (1, "5,a"), (2, "6,b"), (2, "6,c"), (3, "7,d"), (4, None), (4, "")],
    }
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r.line_id, r.copies, r.identical) for r in feeds.redelivered_line_report(spark, scratch).collect()}
    assert got == {(1, 2, True), (2, 2, False), (4, 2, False)}


def test_callers_bring_their_own_fold_and_reducer(spark, sf0001):
    longest = sales_folds.user_fold_rolling(
        spark, sf0001, fold=lambda acc, row: max(acc, row["product"], key=len), initial=lambda: "",
        result=T.StructType([T.StructField("longest_product", T.StringType())]), emit=lambda acc: (acc,),
    )
    assert longest.columns == ["line_id", "category", "longest_product"]
    parity = sales_folds.user_reducer_rolling(
        spark, sf0001, reducer=lambda acc, row: acc ^ (int(row["quantity"]) % 2 == 1), seed=lambda: False,
        result=T.StructType([T.StructField("odd_total", T.BooleanType())]), emit=lambda acc: (acc,),
    )
    lines = duck(sales.SALES_RUNNING_COUNT_BY_SOURCE_SQL, sf0001)
    assert longest.count() == parity.count() == len(lines)


def test_a_category_of_many_lines_is_folded_in_parts(spark, tmp_path):
    # Sales lines made up for this test, all of one category and month.
    spark.range(600_000).selectExpr(
        "id AS line_id", "timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS received_at",
        "'s' AS source", "'01-03-2025,March,tea,green,1' AS line",
    ).write.parquet(f"{tmp_path}/sales_feed.parquet")
    out = sales_folds.sales_fold_by_category(spark, str(tmp_path))
    assert "_rf_bucket" in out._jdf.queryExecution().executedPlan().toString()
    last = out.orderBy("line_id", ascending=False).first()
    assert (last.row_count, last.total_quantity, last.months_seen) == (600_000, 600_000, ["March"])
