"""Comparison of a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb

from feedlens.schemas import TABLES


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    na = sorted((tuple(_norm(x) for x in r) for r in a), key=key)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=key)
    return na == nb
