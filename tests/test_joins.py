import warnings

import pytest
from rollframe.operators.joins import STRATEGIES, JoinStrategyWarning, join_filled

PEOPLE = [(1, "P1"), (2, "P2"), (3, "P3"), (4, "P4"), (5, "P5")]
PLACES = [(1, "L1"), (2, "L2"), (4, "L4"), (6, "L6"), (7, "L7"), (8, "L8")]


def sides(spark, people=PEOPLE, places=PLACES):
    a = spark.createDataFrame(people, "id int, name string")
    b = spark.createDataFrame(places, "id int, location string")
    return a, b


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_four_join_types_fill_the_missing_side(spark):
    a, b = sides(spark)
    fill = dict(fill_first={"name": "NULL"}, fill_second={"location": "NULL"})
    assert [r[0] for r in rows(join_filled(a, b, ["id"], "inner", **fill))] == [1, 2, 4]
    left = rows(join_filled(a, b, ["id"], "left", **fill))
    assert left == [(1, "P1", "L1"), (2, "P2", "L2"), (3, "P3", "NULL"), (4, "P4", "L4"), (5, "P5", "NULL")]
    right = rows(join_filled(a, b, ["id"], "right", **fill))
    assert [r for r in right if r[1] == "NULL"] == [(6, "NULL", "L6"), (7, "NULL", "L7"), (8, "NULL", "L8")]
    full = rows(join_filled(a, b, ["id"], "full", **fill))
    assert [r[0] for r in full] == [1, 2, 3, 4, 5, 6, 7, 8]


def test_matched_null_stays_null_and_commas_survive(spark):
    a, b = sides(spark, [(1, None), (2, "Last, First")], [(1, "x"), (3, "y")])
    out = rows(join_filled(a, b, ["id"], "full", fill_first={"name": "NULL"}, fill_second={"location": "NULL"}))
    assert out == [(1, None, "x"), (2, "Last, First", "NULL"), (3, "NULL", "y")]


def test_repeated_keys_give_every_pair_and_empty_side(spark):
    a, b = sides(spark, [(1, "a"), (1, "b")], [(1, "x"), (1, "y"), (1, "z")])
    assert len(rows(join_filled(a, b, ["id"], "inner"))) == 6
    empty = spark.createDataFrame([], "id int, location string")
    out = rows(join_filled(a, empty, ["id"], "left", fill_second={"location": "NULL"}))
    assert out == [(1, "a", "NULL"), (1, "b", "NULL")]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_every_strategy_returns_the_same_rows(spark, how):
    a, b = sides(spark)
    expected = rows(join_filled(a, b, ["id"], how))
    for strategy in STRATEGIES:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", JoinStrategyWarning)
            assert rows(join_filled(a, b, ["id"], how, strategy=strategy)) == expected


def test_impossible_broadcast_is_reported(spark):
    a, b = sides(spark)
    with pytest.warns(JoinStrategyWarning):
        join_filled(a, b, ["id"], "left", strategy="broadcast_first")
    with pytest.warns(JoinStrategyWarning):
        join_filled(a, b, ["id"], "inner", strategy="broadcast_second", broadcast_limit=1)


def test_broadcast_is_planned_only_under_the_limit(spark):
    a, b = sides(spark)
    plan = join_filled(a, b, ["id"], "inner", strategy="broadcast_second")._jdf.queryExecution().executedPlan()
    assert "BroadcastHashJoin" in plan.toString()
    with pytest.raises(ValueError):
        join_filled(a, b, ["id"], "inner", strategy="no_such_strategy")
