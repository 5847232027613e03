"""Rolling reduce and fold with user functions.

Some running values depend on the order of the rows in a way no built-in
aggregate expresses (an exponentially smoothed value, a streak length).  For
those the caller supplies plain Python functions:

* :func:`rolling_reduce` seeds the accumulator from the key's first row and
  combines it with every later row;
* :func:`rolling_fold` starts from a caller-given initial value, and the
  accumulator may have any shape.

The rows are hash-partitioned by key and sorted by key and order inside each
partition; one pass of ``mapInPandas`` then walks the Arrow batches in order
and holds only the current key's accumulator, so memory stays flat however
many rows a key has.  An order-dependent function must see a key's rows one
after the other, so a key is processed by one task; associative aggregates
should use :mod:`rollframe.operators.rolling`, which splits hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

_NO_KEY = object()


def _ordered_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], distinct_on: Sequence[str] | None
) -> DataFrame:
    rows = df.repartition(*keys)
    if distinct_on:
        # Copies share their key, so they meet in the same partition.
        rows = rows.dropDuplicates([*keys, *distinct_on])
    return rows.sortWithinPartitions(*keys, *order_by)


def _records(pdf: pd.DataFrame) -> Iterator[dict[str, Any]]:
    clean = pdf.astype(object).where(pd.notna(pdf), None)
    cols = list(clean.columns)
    for values in clean.itertuples(index=False, name=None):
        yield dict(zip(cols, values))


def rolling_fold(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    initial: Callable[[], Any],
    fold: Callable[[Any, dict[str, Any]], Any],
    result: T.StructType,
    emit: Callable[[Any], Sequence[Any]] | None = None,
    keep: Sequence[str] = (),
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Fold each key's rows in order from ``initial()``; emit after every row.

    ``fold(acc, row)`` returns the new accumulator (``row`` is a dict of the
    input columns).  ``emit(acc)`` gives the values of the ``result`` fields
    (default: the accumulator itself).  Output columns: ``keep``, then the
    ``result`` fields.
    """
    emit = emit or (lambda acc: acc)
    inputs = df.schema
    out_schema = T.StructType([inputs[c] for c in keep] + list(result.fields))
    key_names = list(keys)
    keep_names = list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Any = _NO_KEY
        acc: Any = None
        for pdf in batches:
            out = []
            for row in _records(pdf):
                k = tuple(row[c] for c in key_names)
                if k != current:
                    current, acc = k, initial()
                acc = fold(acc, row)
                out.append([row[c] for c in keep_names] + list(emit(acc)))
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return _ordered_by_key(df, keys, order_by, distinct_on).mapInPandas(run, out_schema)


def rolling_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    seed: Callable[[dict[str, Any]], Any],
    reduce: Callable[[Any, dict[str, Any]], Any],
    result: T.StructType,
    emit: Callable[[Any], Sequence[Any]] | None = None,
    keep: Sequence[str] = (),
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Reduce each key's rows in order: ``seed(first row)``, then ``reduce(acc, row)``."""
    first = object()

    def fold(acc: Any, row: dict[str, Any]) -> Any:
        return seed(row) if acc is first else reduce(acc, row)

    return rolling_fold(df, keys, order_by, lambda: first, fold, result, emit, keep, distinct_on)


_KEY = "_rf_key"
_BUCKET = "_rf_bucket"
_TOTAL = "_rf_total"


def rolling_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lift: Callable[[dict[str, Any]], Any],
    combine: Callable[[Any, Any], Any],
    result: T.StructType,
    emit: Callable[[Any], Sequence[Any]],
    keep: Sequence[str] = (),
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Running value of an associative user function, with hot keys split into buckets.

    ``lift(row)`` turns a row into a value and ``combine(a, b)`` merges the
    values of two consecutive runs of rows; it must be associative, so that
    any grouping of a key's rows gives the same result.  The value after a
    row is the combination of the lifts of the key's rows so far.

    With ``bucket`` (a column that never decreases along the order, see
    :func:`rollframe.operators.rolling.order_buckets`) every ``(key, bucket)``
    segment is folded in its own task: a first pass computes each segment's
    total, a small per-key pass turns the totals into carry-ins, and a second
    pass folds each segment again from its carry-in.  Both passes read the
    same shuffle of the rows.
    """
    import pickle

    from pyspark.sql import functions as F

    if bucket is None:
        def fold(acc: Any, row: dict[str, Any]) -> Any:
            lifted = lift(row)
            return lifted if acc is _NO_KEY else combine(acc, lifted)

        return rolling_fold(df, keys, order_by, lambda: _NO_KEY, fold, result, emit, keep, distinct_on)

    inputs = df.schema
    key_names, order, keep_names = list(keys), list(order_by), list(keep)
    # The key travels as the JSON text of its fields: one plain string per
    # row for pandas, equal exactly when the keys are equal (nulls included).
    rows = df.withColumn(_KEY, F.to_json(F.struct(*[F.col(k) for k in key_names]))).withColumn(
        _BUCKET, F.coalesce(bucket.cast("bigint"), F.lit(-1).cast("bigint"))
    )
    rows = rows.repartition(_KEY, _BUCKET)
    if distinct_on:
        rows = rows.dropDuplicates(list(dict.fromkeys([_KEY, _BUCKET, *order, *distinct_on])))
    columns = rows.columns
    totals_schema = T.StructType([
        T.StructField(_KEY, T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField(_TOTAL, T.BinaryType()),
    ])

    def segment_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Any = _NO_KEY
        acc: Any = _NO_KEY
        done = []
        for pdf in batches:
            for row in _records(pdf[columns]):
                seg = (row[_KEY], row[_BUCKET])
                if seg != current:
                    if current is not _NO_KEY:
                        done.append((current[0], current[1], pickle.dumps(acc)))
                    current, acc = seg, _NO_KEY
                lifted = lift(row)
                acc = lifted if acc is _NO_KEY else combine(acc, lifted)
            if done:
                yield pd.DataFrame(done, columns=totals_schema.fieldNames())
                done = []
        if current is not _NO_KEY:
            yield pd.DataFrame([(current[0], current[1], pickle.dumps(acc))], columns=totals_schema.fieldNames())

    ordered = rows.sortWithinPartitions(_KEY, _BUCKET, *order)
    totals = ordered.mapInPandas(segment_totals, totals_schema)

    carry_schema = T.StructType([
        T.StructField(_KEY, T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField("_rf_carry", T.BinaryType()),
    ])

    def carry_ins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Totals arrive sorted by key and bucket; each key's carry restarts.
        current: Any = _NO_KEY
        acc: Any = _NO_KEY
        for pdf in batches:
            carried = []
            for key, blob in zip(pdf[_KEY], pdf[_TOTAL]):
                if key != current:
                    current, acc = key, _NO_KEY
                carried.append(None if acc is _NO_KEY else pickle.dumps(acc))
                total = pickle.loads(blob)
                acc = total if acc is _NO_KEY else combine(acc, total)
            yield pd.DataFrame({_KEY: pdf[_KEY].values, _BUCKET: pdf[_BUCKET].values, "_rf_carry": carried})

    carry = totals.repartition(_KEY).sortWithinPartitions(_KEY, _BUCKET).mapInPandas(carry_ins, carry_schema)
    out_schema = T.StructType([inputs[c] for c in keep_names] + list(result.fields))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Any = _NO_KEY
        acc: Any = _NO_KEY
        for pdf in batches:
            out = []
            for row in _records(pdf):
                seg = (row[_KEY], row[_BUCKET])
                if seg != current:
                    current = seg
                    acc = _NO_KEY if row["_rf_carry"] is None else pickle.loads(row["_rf_carry"])
                lifted = lift(row)
                acc = lifted if acc is _NO_KEY else combine(acc, lifted)
                out.append([row[c] for c in keep_names] + list(emit(acc)))
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    # The carry-ins are the build side, so the rows stream through the join
    # and keep their (key, bucket) partitioning: a hot key stays split.
    joined = rows.join(carry.hint("shuffle_hash"), [_KEY, _BUCKET], "inner")
    joined = joined.sortWithinPartitions(_KEY, _BUCKET, *order)
    return joined.mapInPandas(finish, out_schema)


def rolling_monotone_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    seed: Callable[[dict[str, Any]], Any],
    reduce: Callable[[Any, dict[str, Any]], Any],
    lower: Any,
    upper: Any,
    result: T.StructType,
    emit: Callable[[Any], Sequence[Any]],
    keep: Sequence[str] = (),
    bucket: Column | None = None,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """:func:`rolling_reduce` for a reducer that is monotone in its accumulator, split exactly.

    Requires ``reduce(a, row) <= reduce(b, row)`` whenever ``a <= b`` (as
    computed, rounding included) and every accumulator of the key to lie in
    ``[lower, upper]``.  An exponentially smoothed value is such a reducer.

    With ``bucket``, each ``(key, bucket)`` segment is reduced in its own
    task from both ``lower`` and ``upper``.  Once the two runs meet, every
    possible incoming accumulator leads to that same value, so the segment's
    end value is known exactly without its predecessor; the rows before the
    meeting point are kept only while the runs differ.  A small per-key pass
    then chains the segments, replaying the few kept rows of any segment
    whose runs never met, and a second pass reduces each segment again from
    its exact incoming accumulator.  The result equals a sequential walk of
    each key, value for value.
    """
    import pickle

    from pyspark.sql import functions as F

    if bucket is None:
        return rolling_reduce(df, keys, order_by, seed, reduce, result, emit, keep, distinct_on)

    inputs = df.schema
    key_names, order, keep_names = list(keys), list(order_by), list(keep)
    # Both passes read one shuffle of the rows.  A key that Spark took for nullable
    # would be filtered ahead of the join alone, and the rows be shuffled twice.
    key = F.coalesce(F.to_json(F.struct(*[F.col(k) for k in key_names])), F.lit(""))
    rows = df.withColumn(_KEY, key).withColumn(
        _BUCKET, F.coalesce(bucket.cast("bigint"), F.lit(-1).cast("bigint"))
    )
    rows = rows.repartition(_KEY, _BUCKET)
    if distinct_on:
        rows = rows.dropDuplicates(list(dict.fromkeys([_KEY, _BUCKET, *order, *distinct_on])))
    columns = rows.columns
    summary_schema = T.StructType([
        T.StructField(_KEY, T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField(_TOTAL, T.BinaryType()),
    ])

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment: Any = _NO_KEY
        seeded = low = high = None
        pending: list = []
        done = []

        def close() -> None:
            met = low == high
            done.append((segment[0], segment[1], pickle.dumps((seeded, met, high if met else None, pending))))

        for pdf in batches:
            for row in _records(pdf[columns]):
                seg = (row[_KEY], row[_BUCKET])
                if seg != segment:
                    if segment is not _NO_KEY:
                        close()
                    segment, seeded, low, high, pending = seg, None, lower, upper, []
                seeded = seed(row) if seeded is None else reduce(seeded, row)
                if low != high:
                    pending.append({c: row[c] for c in columns if c not in (_KEY, _BUCKET)})
                    low, high = reduce(low, row), reduce(high, row)
                    if low == high:
                        pending = []
                else:
                    # The runs have met: one run carries on to the segment's end.
                    low = high = reduce(high, row)
            if done:
                yield pd.DataFrame(done, columns=summary_schema.fieldNames())
                done = []
        if segment is not _NO_KEY:
            close()
            yield pd.DataFrame(done, columns=summary_schema.fieldNames())

    ordered = rows.sortWithinPartitions(_KEY, _BUCKET, *order)
    totals = ordered.mapInPandas(summaries, summary_schema)
    carry_schema = T.StructType([
        T.StructField(_KEY, T.StringType()),
        T.StructField(_BUCKET, T.LongType()),
        T.StructField("_rf_carry", T.BinaryType()),
    ])

    def carry_ins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Any = _NO_KEY
        acc: Any = None
        for pdf in batches:
            carried = []
            for key, blob in zip(pdf[_KEY], pdf[_TOTAL]):
                seeded, met, end, pending = pickle.loads(blob)
                if key != current:
                    current = key
                    carried.append(None)
                    acc = seeded
                    continue
                carried.append(pickle.dumps(acc))
                if met:
                    acc = end
                else:
                    for row in pending:
                        acc = reduce(acc, row)
            yield pd.DataFrame({_KEY: pdf[_KEY].values, _BUCKET: pdf[_BUCKET].values, "_rf_carry": carried})

    carry = totals.repartition(_KEY).sortWithinPartitions(_KEY, _BUCKET).mapInPandas(carry_ins, carry_schema)
    out_schema = T.StructType([inputs[c] for c in keep_names] + list(result.fields))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment: Any = _NO_KEY
        acc: Any = None
        for pdf in batches:
            out = []
            for row in _records(pdf):
                seg = (row[_KEY], row[_BUCKET])
                if seg != segment:
                    segment = seg
                    acc = None if row["_rf_carry"] is None else pickle.loads(row["_rf_carry"])
                    first_of_key = row["_rf_carry"] is None
                else:
                    first_of_key = False
                acc = seed(row) if first_of_key else reduce(acc, row)
                out.append([row[c] for c in keep_names] + list(emit(acc)))
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    joined = rows.join(carry.hint("shuffle_hash"), [_KEY, _BUCKET], "inner")
    return joined.sortWithinPartitions(_KEY, _BUCKET, *order).mapInPandas(finish, out_schema)
