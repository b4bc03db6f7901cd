"""Helpers that compare a Spark result with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "scan_imports",
    "run_files",
    "peak_lists",
    "trace_imports",
    "scan_picks",
    "mass_picks",
    "zoom_windows",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(_norm(tuple(r)) for r in cur.fetchall())


def diff(df, tables_dir: str, sql: str, show: int = 3) -> str | None:
    """None when both sides hold the same rows and column names, else a short description."""
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    actual = spark_rows(df)
    if actual == expected:
        return None
    extra = list((actual - expected).elements())[:show]
    missing = list((expected - actual).elements())[:show]
    return (
        f"{sum(actual.values())} spark rows vs {sum(expected.values())} sql rows; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
