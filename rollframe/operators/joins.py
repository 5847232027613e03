"""Equi-joins that fill the missing side with a value, under a chosen strategy.

A side is missing only when no row of it matched, never because one of its
values is null: the miss is detected with a marker column carried by each
side, so a matched row keeps its own nulls.

The strategy names follow the six hints a batch user can give: let the
optimizer choose, broadcast the first or the second input, hash-partition
on the first or second input, or sort-merge.  A strategy that cannot apply to
the join type (broadcasting a side whose rows must all be kept) is reported
with a warning and the join runs with the optimizer's choice; the rows are
the same either way.  A broadcast is only planned after the side's size has
been measured below ``broadcast_limit`` bytes; a larger side is joined by
shuffled hash instead.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGIES = (
    "optimizer_chooses",
    "broadcast_first",
    "broadcast_second",
    "repartition_hash_first",
    "repartition_hash_second",
    "repartition_sort_merge",
)

# The join types that must keep every row of the first / second input.
_KEEPS_FIRST = {"left", "left_outer", "full", "full_outer", "outer"}
_KEEPS_SECOND = {"right", "right_outer", "full", "full_outer", "outer"}

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


class JoinStrategyWarning(UserWarning):
    """A requested join strategy could not be used; the join result is unchanged."""


def measured_bytes(df: DataFrame) -> int:
    """An upper estimate of the in-memory size of ``df``: the text length of all its rows.

    Runs one aggregation over the side; only its single number reaches the
    driver.
    """
    size = df.select(F.length(F.to_json(F.struct(*df.columns))).alias("n")).agg(F.sum("n")).first()[0]
    return int(size or 0)


def apply_strategy(
    first: DataFrame,
    second: DataFrame,
    how: str,
    strategy: str | None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Attach the join hint of ``strategy`` to the input it names."""
    strategy = strategy or "optimizer_chooses"
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")
    how = how.lower()
    if strategy == "optimizer_chooses":
        return first, second
    if strategy.startswith("broadcast"):
        is_first = strategy == "broadcast_first"
        if (is_first and how in _KEEPS_FIRST) or (not is_first and how in _KEEPS_SECOND):
            warnings.warn(
                f"{strategy} cannot be used for a {how} join, which keeps every row of that input; "
                "the optimizer chooses instead",
                JoinStrategyWarning,
                stacklevel=3,
            )
            return first, second
        side = first if is_first else second
        size = measured_bytes(side)
        if size > broadcast_limit:
            warnings.warn(
                f"{strategy}: the input measures {size} bytes, above the broadcast limit of "
                f"{broadcast_limit}; joining by shuffled hash instead",
                JoinStrategyWarning,
                stacklevel=3,
            )
            side = side.hint("shuffle_hash")
        else:
            side = F.broadcast(side)
        return (side, second) if is_first else (first, side)
    if strategy == "repartition_hash_first":
        return first.hint("shuffle_hash"), second
    if strategy == "repartition_hash_second":
        return first, second.hint("shuffle_hash")
    return first.hint("merge"), second


def join_filled(
    first: DataFrame,
    second: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fill_first: dict[str, object] | None = None,
    fill_second: dict[str, object] | None = None,
    strategy: str | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join on equal ``on`` columns (null keys never match) and fill missing sides.

    ``fill_first`` maps columns of the first input to the value they take on
    rows where the first input is missing; ``fill_second`` likewise.  Output
    columns: the ``on`` columns (from whichever side exists), then the other
    columns of the first and of the second input.
    """
    on = list(on)
    a = first.withColumn("_rf_has_first", F.lit(True))
    b = second.withColumn("_rf_has_second", F.lit(True))
    a, b = apply_strategy(a, b, how, strategy, broadcast_limit)
    joined = a.join(b, on=on, how=how)
    out = []
    for c in first.columns:
        if c in on:
            continue
        v = F.col(c)
        if fill_first and c in fill_first:
            v = F.when(F.col("_rf_has_first").isNull(), F.lit(fill_first[c])).otherwise(v)
        out.append(v.alias(c))
    for c in second.columns:
        if c in on:
            continue
        v = F.col(c)
        if fill_second and c in fill_second:
            v = F.when(F.col("_rf_has_second").isNull(), F.lit(fill_second[c])).otherwise(v)
        out.append(v.alias(c))
    return joined.select(*on, *out)
