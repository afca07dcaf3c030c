"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("mem_export", "thread_export", "cpu_export", "request_export")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) - (v.utcoffset() or v - v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df, digits: int = 9):
    cols = df.columns
    return [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()], cols


def rows_of_duck(con, sql: str, cols, digits: int = 9):
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, digits: int = 9) -> int:
    got, cols = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, cols, digits)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
    return len(got)
