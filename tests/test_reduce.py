"""User reducers and folds: split forms equal an in-order walk of each key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollframe.operators.reduce import rolling_fold, rolling_monotone_reduce, rolling_reduce, rolling_scan

RESULT = T.StructType([T.StructField("value", T.DoubleType())])
LONG = T.StructType([T.StructField("value", T.LongType())])


def hot_key_rows(spark, n=4000):
    # Three quarters of the rows belong to key 0.
    return spark.range(0, n).select(
        F.when(F.col("id") % 4 == 3, F.col("id") % 7 + 1).otherwise(0).alias("key"),
        F.col("id").alias("seq"),
        ((F.col("id") * 7919) % 1000 - 500).cast("int").alias("q"),
    )


def walk(rows, step, start):
    state, out = {}, {}
    for r in sorted(rows, key=lambda r: r.seq):
        state[r.key] = step(state.get(r.key, start), r)
        out[r.seq] = state[r.key]
    return out


def collected(df, column="value"):
    return {r.seq: r[column] for r in df.collect()}


@pytest.mark.parametrize("width", [7, 300])
def test_monotone_split_equals_sequential_value_for_value(spark, width):
    df = hot_key_rows(spark)

    def smooth(acc, row):
        return 0.25 * acc + 0.75 * float(row["q"])

    split = rolling_monotone_reduce(
        df, ["key"], ["seq"], seed=lambda r: float(r["q"]), reduce=smooth, lower=-1e4, upper=1e4,
        result=RESULT, emit=lambda a: (a,), keep=["seq"], bucket=F.floor(F.col("seq") / width),
    )
    whole = rolling_reduce(df, ["key"], ["seq"], seed=lambda r: float(r["q"]), reduce=smooth,
                           result=RESULT, emit=lambda a: (a,), keep=["seq"])
    assert collected(split) == collected(whole)
    expected = walk(df.collect(), lambda acc, r: float(r.q) if acc is None else 0.25 * acc + 0.75 * r.q, None)
    assert collected(whole) == expected


@pytest.mark.parametrize("width", [5, 500])
def test_associative_scan_split_equals_fold(spark, width):
    df = hot_key_rows(spark)
    split = rolling_scan(df, ["key"], ["seq"], lift=lambda r: int(r["q"]), combine=lambda a, b: a + b,
                         result=LONG, emit=lambda a: (a,), keep=["seq"], bucket=F.floor(F.col("seq") / width))
    fold = rolling_fold(df, ["key"], ["seq"], lambda: 0, lambda acc, r: acc + int(r["q"]), LONG,
                        emit=lambda a: (a,), keep=["seq"])
    assert collected(split) == collected(fold) == walk(df.collect(), lambda acc, r: acc + r.q, 0)


def test_null_keys_form_one_group(spark):
    rows = [(None, 1, 2), (None, 2, 3), ("a", 3, 4), (None, 4, 5)]
    df = spark.createDataFrame(rows, "key string, seq long, q int")
    split = rolling_scan(df, ["key"], ["seq"], lift=lambda r: int(r["q"]), combine=lambda a, b: a + b,
                         result=LONG, emit=lambda a: (a,), keep=["seq"], bucket=F.col("seq"))
    assert collected(split) == {1: 2, 2: 5, 3: 4, 4: 10}


def test_split_reduce_shuffles_rows_once_and_keeps_null_keys_apart(spark):
    keys = [None, "", "a"]
    # Every row comes twice.
    rows = [(keys[i % 3], i, float(i * 7 % 10)) for i in range(600)] * 2
    df = spark.createDataFrame(rows, "key string, seq long, value double")
    out = rolling_monotone_reduce(
        df, ["key"], ["seq"], lambda r: r["value"], lambda acc, r: 0.5 * acc + 0.5 * r["value"], -100.0, 100.0,
        T.StructType([T.StructField("smooth", T.DoubleType())]), lambda acc: (acc,), keep=["key", "seq"],
        bucket=F.floor(F.col("seq") / 200), distinct_on=["seq"],
    )
    expected, last = [], {}
    for key, seq, value in rows[:600]:
        last[key] = 0.5 * last[key] + 0.5 * value if key in last else value
        expected.append((seq, key, last[key]))
    assert sorted((r.seq, r.key, r.smooth) for r in out.collect()) == expected
    assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()
