"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "sales_feed", "trip_feed", "word_feed", "number_feed", "person_lines", "place_lines",
    "lineitem", "part", "customer", "orders", "events", "documents",
]


def duck(sql: str, tables: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(df, sql: str, tables: str) -> None:
    got = df.toPandas()
    want = duck(sql, tables)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
