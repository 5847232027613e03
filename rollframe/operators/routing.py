"""Routing rows to named outputs.

A row is tagged with the list of outputs it goes to (possibly none, possibly
several); selecting an output keeps the rows tagged with it.  Writing all
outputs takes one pass: the rows are exploded per route and written with the
route as the folder partition, so each output lands in its own folder and a
row with two routes lands in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollframe.session import require_path


def route(df: DataFrame, routes: dict[str, Column], column: str = "routes") -> DataFrame:
    """Add ``column``: the names whose condition holds, in the order given."""
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()])
    return df.withColumn(column, F.array_compact(tags))


def select_route(df: DataFrame, name: str, column: str = "routes") -> DataFrame:
    """Rows tagged with ``name``."""
    return df.where(F.array_contains(column, name))


def write_routes(df: DataFrame, path: str, value: str | Column, column: str = "routes") -> None:
    """Write ``value`` as text lines to ``path/route=<name>/`` for every tag of every row.

    Refuses to write into an existing path.
    """
    v = F.col(value) if isinstance(value, str) else value
    exploded = df.select(v.cast("string").alias("value"), F.explode(column).alias("route"))
    exploded.write.mode("errorifexists").partitionBy("route").text(require_path(path, "output path"))


def parity_route(n: str | Column) -> Column:
    """``even`` when ``n`` is divisible by 2, otherwise ``odd`` (so -3 is odd)."""
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
