"""Order-dependent running values over the sales feed: folds and user reducers.

``sales_fold_by_category`` is built from associative pieces (a running count
and sum, and the months marked where they first appear per category), so it
splits hot categories like every other rolling job.  The other jobs run
Python functions through :mod:`rollframe.operators.reduce`: in an
associative form or as a monotone reducer they are split over arrival-order
buckets; a caller's own function is walked through each key's rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollframe.operators.reduce import rolling_fold, rolling_monotone_reduce, rolling_scan
from rollframe.operators.rolling import (
    DEFAULT_ROWS_PER_BUCKET,
    FEW_KEYS_ROWS_PER_BUCKET,
    first_value,
    order_buckets,
    rolling,
    running_collect,
    running_count,
    running_sum,
)
from rollframe.plans.sales_lines import ARRIVAL_ORDER, sales_feed, valid_sales
from rollframe.session import require_path

DELIVERY = ["line_id"]

CATEGORY_FOLD = T.StructType([
    T.StructField("row_count", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("months_seen", T.ArrayType(T.StringType())),
])


def sales_fold_by_category(
    spark: SparkSession, tables: str, rows_per_bucket: int = FEW_KEYS_ROWS_PER_BUCKET
) -> DataFrame:
    """Per category and for every valid line: rows, total quantity and the months seen so far.

    Months are listed in the order they first appear within the category.
    A month is marked on the line where it first appears for its category
    (one rolling ``first`` keyed by category and month), and the running
    list collects only those marks, so it stays as short as the list of
    distinct months.
    """
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    rows = valid_sales(feed, "int")
    bucket = order_buckets(feed, "received_at", rows_per_bucket)
    marked = rolling(rows, ["category", "month"], ARRIVAL_ORDER, {"_first_line": first_value("line_id")},
                     bucket=bucket, distinct_on=DELIVERY)
    marked = marked.withColumn("_new_month", F.when(F.col("line_id") == F.col("_first_line"), F.col("month")))
    out = rolling(marked, ["category"], ARRIVAL_ORDER, {
        "row_count": running_count(),
        "total_quantity": running_sum("quantity"),
        "months_seen": running_collect("_new_month"),
    }, bucket=bucket)
    return out.select("line_id", "category", "row_count", "total_quantity", "months_seen")


def category_fold(acc: tuple, row: dict) -> tuple:
    """One step of the category fold: count the line, add its quantity, note a new month."""
    rows, total, months = acc
    month = row["month"]
    return rows + 1, total + int(row["quantity"]), months if month in months else months + [month]


def category_record(row: dict) -> tuple:
    """The category record of a single line."""
    return 1, int(row["quantity"]), [row["month"]]


def merge_category_records(a: tuple, b: tuple) -> tuple:
    """The record of two consecutive runs of lines (associative)."""
    return a[0] + b[0], a[1] + b[1], a[2] + [m for m in b[2] if m not in a[2]]


def category_values(acc: tuple) -> tuple:
    return acc[0], acc[1], list(acc[2])


def user_fold_rolling(
    spark: SparkSession, tables: str, fold=category_fold, initial=None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    result: T.StructType = CATEGORY_FOLD, emit=category_values,
) -> DataFrame:
    """A caller-given fold over each category's valid sales lines, emitted after every line.

    By default the fold builds the record of rows, total quantity and months
    seen from the initial ``(0, 0, [])``, i.e. the same values as
    :func:`sales_fold_by_category`.  That fold can also be written as a
    record per line plus an associative merge, so by default it runs split:
    each arrival-order bucket of a category is folded in its own task.  A
    caller-given ``fold`` is walked through each category's lines in order.
    It starts from what ``initial()`` returns, and ``emit`` turns its value
    into the columns of ``result``.
    """
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    rows = valid_sales(feed, "int")
    if fold is category_fold and initial is None and emit is category_values:
        bucket = order_buckets(feed, "received_at", rows_per_bucket)
        return rolling_scan(
            rows, ["category"], ARRIVAL_ORDER, category_record, merge_category_records, CATEGORY_FOLD,
            emit=emit, keep=["line_id", "category"], bucket=bucket, distinct_on=DELIVERY,
        )
    start = initial or (lambda: (0, 0, []))
    return rolling_fold(
        rows, ["category"], ARRIVAL_ORDER, start, fold, result,
        emit=emit, keep=["line_id", "category"], distinct_on=DELIVERY,
    )


EMA = T.StructType([T.StructField("ema", T.DoubleType())])


# Every smoothed quantity lies between the smallest and largest INT quantity;
# these bounds hold with room to spare for rounding.
EMA_BOUNDS = (-(2.0 ** 32), 2.0 ** 32)


def sales_quantity_ema_by_product(
    spark: SparkSession, tables: str, weight: float = 0.5, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per product, the exponentially smoothed quantity after every valid line.

    Seeds with the product's first quantity; each later line gives
    ``(1 - weight) * previous + weight * quantity``, evaluated in arrival
    order exactly as a sequential walk would.  The step is monotone in the
    previous value and forgets it geometrically, so a busy product is split
    over arrival-order buckets without changing a single value (see
    :func:`rollframe.operators.reduce.rolling_monotone_reduce`).
    """
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    # A Python step is given every column there is, so only those it needs are left, and
    # the month: with some text beside the numbers, Spark drops copies by sorting the rows
    # and not in a hash table, which takes more memory.
    rows = valid_sales(feed, "int").select(*ARRIVAL_ORDER, "month", "product", "quantity")
    bucket = order_buckets(feed, "received_at", rows_per_bucket)
    return rolling_monotone_reduce(
        rows, ["product"], ARRIVAL_ORDER,
        seed=lambda r: float(r["quantity"]),
        reduce=lambda acc, r: (1.0 - weight) * acc + weight * float(r["quantity"]),
        lower=EMA_BOUNDS[0], upper=EMA_BOUNDS[1],
        result=EMA, emit=lambda acc: (acc,), keep=["line_id", "product", "quantity"],
        bucket=bucket, distinct_on=DELIVERY,
    )


STREAK = T.StructType([
    T.StructField("streak", T.LongType()),
    T.StructField("longest_streak", T.LongType()),
])


def rising_streak(acc: tuple, row: dict) -> tuple:
    """Length of the current run of non-decreasing quantities, and the longest run so far."""
    last, streak, longest = acc
    q = int(row["quantity"])
    streak = streak + 1 if last is not None and q >= last else 1
    return q, streak, max(longest, streak)


def streak_of_line(row: dict) -> tuple:
    """Run summary of one line: (first, last, leading run, trailing run, longest run, all rising)."""
    q = int(row["quantity"])
    return q, q, 1, 1, 1, True


def merge_streaks(a: tuple, b: tuple) -> tuple:
    """Run summary of two consecutive runs of lines (associative).

    The trailing run is the streak ending at the last line; the longest run
    is the longest streak so far.
    """
    joins = a[1] <= b[0]
    lead = a[2] + b[2] if a[5] and joins else a[2]
    trail = b[3] + a[3] if b[5] and joins else b[3]
    longest = max(a[4], b[4], a[3] + b[2] if joins else 0)
    return a[0], b[1], lead, trail, longest, a[5] and b[5] and joins


def no_streak() -> tuple:
    return None, 0, 0


def streak_values(acc: tuple) -> tuple:
    return acc[1], acc[2]


def user_reducer_rolling(
    spark: SparkSession, tables: str, reducer=rising_streak, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seed=no_streak, result: T.StructType = STREAK, emit=streak_values,
) -> DataFrame:
    """A caller-given, order-dependent reducer per landed file, emitted after every valid line.

    By default it tracks how many lines in a row a file's quantities have
    not decreased, and the longest such run so far.  That reducer also has
    an associative form (a run summary per line and a merge of consecutive
    summaries), so by default it runs split over arrival-order buckets; a
    caller-given ``reducer`` is walked through each file's lines in order.
    It starts from what ``seed()`` returns, and ``emit`` turns its value into
    the columns of ``result``.
    """
    feed = sales_feed(spark, require_path(tables, "tables folder"))
    rows = valid_sales(feed, "int")
    keep = ["line_id", "source", "quantity"]
    if reducer is rising_streak and seed is no_streak and emit is streak_values:
        bucket = order_buckets(feed, "received_at", rows_per_bucket)
        return rolling_scan(rows, ["source"], ARRIVAL_ORDER, streak_of_line, merge_streaks, STREAK,
                            emit=lambda acc: (acc[3], acc[4]), keep=keep, bucket=bucket, distinct_on=DELIVERY)
    return rolling_fold(
        rows, ["source"], ARRIVAL_ORDER, seed, reducer, result, emit=emit, keep=keep, distinct_on=DELIVERY,
    )
