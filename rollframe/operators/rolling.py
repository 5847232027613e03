"""Keyed rolling aggregates: n rows in, n rows out.

A rolling aggregate keeps one accumulator per key and emits, for every input
row, the key's value so far (that row included), in a given order.  On tables
this is a cumulative window; on streams see :mod:`rollframe.streaming.rolling`.

Every aggregate here is a running *sum* or a running *min/max* of a per-row
contribution:

* ``sum``, ``count`` and ``avg`` add up values and counts; fractions are added
  as decimals, so their sum does not depend on the order or on how rows are split;
* ``min`` and ``max`` take the extreme value;
* ``first`` takes the smallest ``(order, value)`` pair, i.e. the key's first row;
* ``min_by`` / ``max_by`` take the extreme ``(value, order, returned)`` struct, so
  ties go to the earlier row and the whole winning row is returned.

Because every state combines associatively, a key does not have to sit in one
task.  When ``bucket`` is given (a column that never decreases along the
order, see :func:`order_buckets`), rows are split into ``(key, bucket)``
groups: each group's totals are pre-aggregated, an exclusive prefix over the
buckets of a key gives each group its carry-in, and the window then runs per
``(key, bucket)``.  A key holding a third of all rows is spread over as many
tasks as it has buckets, while the full rows cross the network only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per arrival-order bucket.  Below this many rows a table is not split:
# even a key holding a third of all rows then gives a window task of under
# three million rows, which one task sorts comfortably, while splitting would
# cost a second pass over the input for the bucket totals.
DEFAULT_ROWS_PER_BUCKET = 8_000_000

# The same for keys that are few or follow the order, as months do: one of them
# can hold every row of a bucket, and a window keeps all of them in its task.
FEW_KEYS_ROWS_PER_BUCKET = 500_000

# Ranges of the order column between its quantiles; each can be cut further.
ORDER_RANGES = 64

# Fractions below the limit are summed to nine places as decimals, what is left as doubles.
_DECIMAL, _DECIMAL_SUM, _DECIMAL_LIMIT = "decimal(24, 9)", "decimal(36, 9)", 1e15

_KEY = "_rf_key"
_BUCKET = "_rf_bucket"


@dataclass(frozen=True)
class Running:
    """One rolling aggregate.

    ``kind`` is one of sum, count, avg, min, max, first, min_by, max_by.
    ``value`` is the aggregated column (the returned column for the ``_by``
    kinds); ``by`` is the compared column of ``min_by`` and ``max_by``.
    """

    kind: str
    value: str | None = None
    by: str | None = None


def running_sum(value: str) -> Running:
    return Running("sum", value)


def running_count(value: str | None = None) -> Running:
    """Rows so far, or non-null values of ``value`` so far."""
    return Running("count", value)


def running_avg(value: str) -> Running:
    """Sum of non-null values over their count, as a double; null while none."""
    return Running("avg", value)


def running_min(value: str) -> Running:
    return Running("min", value)


def running_max(value: str) -> Running:
    return Running("max", value)


def first_value(value: str) -> Running:
    """The value of the key's first row in order (what sum, min and max carry)."""
    return Running("first", value)


def running_min_by(value: str, by: str) -> Running:
    """``value`` of the earliest row holding the smallest ``by`` so far."""
    return Running("min_by", value, by)


def running_max_by(value: str, by: str) -> Running:
    """``value`` of the earliest row holding the largest ``by`` so far."""
    return Running("max_by", value, by)


def running_collect(value: str) -> Running:
    """The non-null values of ``value`` so far, in order.

    The list grows with every non-null value, so this is meant for sparse
    columns, such as a value marked only where something first appears.
    """
    return Running("collect", value)


def _is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _order_number(c: Column, dt: T.DataType) -> Column:
    """A number that orders like ``c`` (used to reverse an order)."""
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'" if isinstance(dt, T.TimestampNTZType) else (
            "TIMESTAMP'1970-01-01 00:00:00+00:00'"
        )
        return F.timestamp_diff("MICROSECOND", F.expr(epoch), c)
    if isinstance(dt, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date"))
    if isinstance(dt, T.NumericType):
        return c
    raise TypeError(f"order column of type {dt.simpleString()} cannot be reversed")


def _reversed(name: str, dt: T.DataType) -> Column:
    """A column that orders opposite to ``name``, so nulls come last.

    Whole numbers (and timestamps as microseconds) are bit-inverted, which
    reverses their order without the overflow that negating the smallest
    BIGINT would raise; fractional numbers are negated.
    """
    n = _order_number(F.col(name), dt)
    opposite = -n if isinstance(dt, T.FractionalType) else F.bitwise_not(n.cast("bigint"))
    return F.struct(n.isNull().alias("missing"), opposite.alias("opposite"))


class _Plan:
    """Contributions, combiners and finishers of a set of rolling aggregates."""

    def __init__(self, df: DataFrame, order_by: Sequence[str], aggs: dict[str, Running]):
        self.aggs = aggs
        types = {f.name: f.dataType for f in df.schema.fields}
        self.types = types
        self.order = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)])
        self._order_by = list(order_by)

    def reversed_order(self) -> Column:
        return F.struct(*[_reversed(c, self.types[c]).alias(f"o{i}") for i, c in enumerate(self._order_by)])

    def states(self) -> list[tuple[str, str, Column]]:
        """(state column, combine kind, per-row contribution) for every aggregate."""
        out: list[tuple[str, str, Column]] = []
        for name, a in self.aggs.items():
            v = F.col(a.value) if a.value else None
            if a.kind in ("sum", "avg"):
                if _is_integral(self.types[a.value]):
                    out.append((f"_rf_{name}_s", "sum", v.cast("bigint")))
                else:
                    v = v.cast("double")
                    exact = F.when(F.abs(v) < _DECIMAL_LIMIT, v).when(v.isNotNull(), 0.0).cast(_DECIMAL)
                    out.append((f"_rf_{name}_s", "exact sum", exact))
                    out.append((f"_rf_{name}_r", "sum", v - exact.cast("double")))
            if a.kind in ("count", "avg"):
                present = F.lit(1) if v is None else F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))
                out.append((f"_rf_{name}_c", "sum", present.cast("bigint")))
            if a.kind == "min":
                out.append((f"_rf_{name}_m", "min", v))
            if a.kind == "max":
                out.append((f"_rf_{name}_m", "max", v))
            if a.kind == "first":
                out.append((f"_rf_{name}_f", "min", F.struct(self.order.alias("o"), v.alias("v"))))
            if a.kind == "min_by":
                by = F.col(a.by)
                s = F.struct(by.alias("k"), self.order.alias("o"), v.alias("v"))
                out.append((f"_rf_{name}_b", "min", F.when(by.isNotNull(), s)))
            if a.kind == "max_by":
                by = F.col(a.by)
                s = F.struct(by.alias("k"), self.reversed_order().alias("o"), v.alias("v"))
                out.append((f"_rf_{name}_b", "max", F.when(by.isNotNull(), s)))
            if a.kind == "collect":
                s = F.struct(self.order.alias("o"), v.alias("v"))
                out.append((f"_rf_{name}_l", "collect", F.when(v.isNotNull(), s)))
        return out

    def _sum(self, name: str, value: str) -> Column:
        total = F.col(f"_rf_{name}_s")
        return total if _is_integral(self.types[value]) else total.cast("double") + F.col(f"_rf_{name}_r")

    def finish(self) -> list[Column]:
        """Result columns from the state columns."""
        cols = []
        for name, a in self.aggs.items():
            if a.kind == "sum":
                cols.append(self._sum(name, a.value).alias(name))
            elif a.kind == "count":
                cols.append(F.coalesce(F.col(f"_rf_{name}_c"), F.lit(0).cast("bigint")).alias(name))
            elif a.kind == "avg":
                s, c = self._sum(name, a.value), F.col(f"_rf_{name}_c")
                cols.append(F.when(c > 0, s.cast("double") / c.cast("double")).alias(name))
            elif a.kind in ("min", "max"):
                cols.append(F.col(f"_rf_{name}_m").alias(name))
            elif a.kind == "first":
                cols.append(F.col(f"_rf_{name}_f")["v"].alias(name))
            elif a.kind in ("min_by", "max_by"):
                cols.append(F.col(f"_rf_{name}_b")["v"].alias(name))
            elif a.kind == "collect":
                cols.append(F.col(f"_rf_{name}_l").alias(name))
            else:
                raise ValueError(f"unknown rolling aggregate kind {a.kind!r}")
        return cols


_COMBINE: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "exact sum": lambda c: F.sum(c).cast(_DECIMAL_SUM),
    "min": F.min,
    "max": F.max,
}


def _agg(kind: str, c: Column) -> Column:
    """Grouped aggregate of a state (a collected list is put in order)."""
    if kind == "collect":
        return F.array_sort(F.collect_list(c))
    return _COMBINE[kind](c)


def _over(kind: str, c: Column, window: WindowSpec) -> Column:
    """Running aggregate of per-row contributions over an ordered window."""
    if kind == "collect":
        # The window is in order already, so its lists hold the values alone.
        return F.collect_list(c["v"]).over(window)
    if kind == "exact sum":
        return F.sum(c).over(window).cast(_DECIMAL_SUM)
    return _COMBINE[kind](c).over(window)


def _carry(kind: str, c: Column, window: WindowSpec) -> Column:
    """Combination of the states of earlier buckets."""
    if kind == "collect":
        return F.flatten(F.collect_list(c).over(window))
    return _over(kind, c, window)


def _merge(kind: str, carried: Column, local: Column) -> Column:
    if kind == "collect":
        return F.concat(F.coalesce(F.transform(carried, lambda x: x["v"]), F.array()), local)
    if kind in ("sum", "exact sum"):
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(carried + local)
    if kind == "min":
        return F.least(carried, local)
    return F.greatest(carried, local)


def _with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A struct of the keys is never null and compares nested nulls as equal,
    # so a null key is one group in grouping, partitioning and joins alike.
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Running],
    *,
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
    before: bool = False,
    totals_from: DataFrame | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate holding the key's running value at each row.

    ``order_by`` must be unique within a key.  ``distinct_on`` names columns
    that identify a delivery: rows equal in them are copies of one row (and
    so share the key) and are kept once.  ``bucket`` splits each key into
    arrival-order ranges as described in the module docstring.

    With ``before`` the row itself does not count yet.  ``totals_from`` holds
    the same rows, each once, where those of ``df`` cost more to compute a
    second time for the totals of buckets.  ``carried`` has the totals of rows that came before
    all of these, as :func:`rolling_totals` returns them.
    """
    plan = _Plan(df, order_by, aggs)
    states = plan.states()
    # An aggregate replaces an input column of the same name.
    base_cols = [c for c in df.columns if c not in aggs]
    for k in keys:
        if k in aggs:
            raise ValueError(f"aggregate {k!r} would replace a key column")
    split = bucket is not None or carried is not None
    place = F.lit(-1) if bucket is None else F.coalesce(bucket.cast("bigint"), F.lit(-1))
    part = [_KEY, _BUCKET] if split else list(keys)

    def placed(table: DataFrame) -> DataFrame:
        # Window partitioning and grouping already treat a null key as one group.
        return _with_key(table, keys).withColumn(_BUCKET, place.cast("bigint")) if split else table

    # Rows are shuffled and sorted as they are; what they contribute to each
    # aggregate is several times as wide and made behind that.
    undeduplicated = placed(df)
    rows = undeduplicated.repartition(*part)
    if distinct_on:
        # Copies share their key and bucket, so they meet in one partition
        # of the shuffle the window needs anyway: no extra shuffle of the rows.
        # Copies agree on every column, so grouping them by the window's own
        # partition and order columns first leaves the rows sorted the way
        # the window needs them: one sort serves both.
        rows = rows.dropDuplicates(list(dict.fromkeys([*part, *order_by, *distinct_on])))
    else:
        rows = rows.sortWithinPartitions(*part, *order_by)

    window = (
        Window.partitionBy(*part)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    )
    # Keys of split rows travel once, inside the grouping column.  The totals of
    # buckets then mostly read the same columns, so Spark shares the shuffle.
    # With copies to drop they travel apart, which has the grouping above sort
    # its rows rather than hold them all in a hash table.
    once = split and not distinct_on
    shown = [F.col(_KEY)[c].alias(c) if once and c in keys else F.col(c) for c in base_cols]
    extra = [p for p in part if split]
    running = rows.select(*shown, *extra, *[_over(k, c, window).alias(n) for n, k, c in states])
    if not split:
        return running.select(*base_cols, *plan.finish())

    # Bucket totals: each task pre-aggregates its rows before the shuffle, so
    # only one small row per (key, bucket, task) crosses the network; the
    # rows themselves are shuffled once, for the window.  Copies change only
    # states that add up, so when every state is a minimum or maximum the
    # totals are taken before copies are dropped; else they come from the
    # window's own shuffle.
    idempotent = all(k in ("min", "max") for _, k, _ in states)
    source = undeduplicated if idempotent else rows
    if totals_from is not None:
        source = placed(totals_from)
    totals = source.groupBy(*part).agg(*[_agg(k, c).alias(n) for n, k, c in states])
    if carried is not None:
        first = F.lit(-2).cast("bigint").alias(_BUCKET)
        totals = totals.union(carried.select(_KEY, first, *[n for n, _, _ in states]))
    earlier = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part, *[_carry(k, F.col(n), earlier).alias(f"{n}_in") for n, k, _ in states]
    )
    # The window leaves its rows grouped and sorted for a merge join, which
    # sends no totals through the driver.
    joined = running.join(carry.hint("merge"), on=part, how="inner")
    merged = joined.select(*base_cols, *[_merge(k, F.col(f"{n}_in"), F.col(n)).alias(n) for n, k, _ in states])
    return merged.select(*base_cols, *plan.finish())


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of ``df`` in the form that tables of totals have them."""
    return _with_key(df, keys).select(_KEY).distinct()


def rolling_totals(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggs: dict[str, Running]) -> DataFrame:
    """What all rows of a key add up to, in a form that can be merged and carried on."""
    states = _Plan(df, order_by, aggs).states()
    return _with_key(df, keys).groupBy(_KEY).agg(*[_agg(k, c).alias(n) for n, k, c in states])


def merged_totals(totals: DataFrame, df: DataFrame, order_by: Sequence[str], aggs: dict[str, Running]) -> DataFrame:
    """One row per key from several tables of totals of rows like those of ``df``."""
    states = _Plan(df, order_by, aggs).states()
    if any(kind == "collect" for _, kind, _ in states):
        raise ValueError("collected lists cannot be merged")
    return totals.groupBy(_KEY).agg(*[_agg(k, F.col(n)).alias(n) for n, k, _ in states])


def rolling_final(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Running],
    *,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key with the value the rolling form reaches at the key's last row.

    This is a plain grouped aggregation with map-side partial aggregation,
    so a hot key is pre-aggregated in every task before the shuffle.
    """
    plan = _Plan(df, order_by, aggs)
    # Copies change only states that add up; minimum and maximum states
    # need no shuffle to drop them.
    additive = any(k not in ("min", "max") for _, k, _ in plan.states())
    rows = df.dropDuplicates(list(distinct_on)) if distinct_on and additive else df
    return rolling_totals(rows, keys, order_by, aggs).select(*[F.col(_KEY)[k].alias(k) for k in keys], *plan.finish())


def _below(number: Column, limits: Sequence[float], values: Sequence[Column]) -> Column:
    """The value of the range that holds ``number``, found by halving the sorted limits."""
    if not limits:
        return values[0]
    half = len(limits) // 2
    return F.when(number < limits[half], _below(number, limits[:half], values[: half + 1])).otherwise(
        _below(number, limits[half + 1 :], values[half + 1 :])
    )


def order_buckets(
    df: DataFrame,
    column: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    weight: Column | None = None,
) -> Column | None:
    """A bucket column of ranges of ``column`` with about equally many rows (non-decreasing in it).

    Runs one small aggregate (row count and quantiles) and sizes the ranges so
    that about ``rows_per_bucket`` rows fall into each, however unevenly the
    values are spread.  Between two of the ``ORDER_RANGES`` quantiles, ranges are equally wide; the
    outermost thousandths of the rows join the first and last range, so a few
    far-off values do not widen them.  ``weight``
    estimates how many rows each input row will become (for instance the
    words of a text), when the rows to be bucketed are derived from ``df``.
    Returns None when the whole table fits in one bucket.  Null values of
    ``column`` get bucket -1, ahead of every range, as nulls sort first.
    """
    dt = df.schema[column].dataType
    num = _order_number(F.col(column), dt)
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    shares = [0.001, *[i / ORDER_RANGES for i in range(1, ORDER_RANGES)], 0.999]
    n, quantiles = df.agg(rows, F.percentile_approx(num, shares)).first()
    if not n or n <= rows_per_bucket or not quantiles or quantiles[0] == quantiles[-1]:
        return None
    count = math.ceil(n / rows_per_bucket)
    ranges = min(count, ORDER_RANGES)
    limits = sorted({quantiles[i * ORDER_RANGES // ranges] for i in range(ranges)})
    parts = math.ceil(count / ranges)
    places = []
    for i, (low, high) in enumerate(zip(limits, [*limits[1:], quantiles[-1]])):
        place = F.lit(i * parts).cast("bigint")
        if parts > 1 and low < high:
            inside = F.greatest(F.lit(low), F.least(F.lit(high), num)) - F.lit(low)
            width = math.ceil((high - low + 1) / parts)
            place += F.least(F.lit(parts - 1), F.floor(inside / F.lit(width)))
        places.append(place)
    return F.when(num.isNotNull(), _below(num, limits[1:], places))
