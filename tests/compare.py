"""Helpers comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["business", "checkin", "tip", "review", "reviewer", "elite", "review_arrival"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six sources of ``folder`` as views."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(normalise(v) for v in row) for row in rel.fetchall())


def difference(df, con, sql: str, limit: int = 5) -> str | None:
    """None when ``df`` and ``sql`` return the same columns and rows, else a description."""
    names, expected = duckdb_rows(con, sql)
    if list(df.columns) != names:
        return f"columns {list(df.columns)} != {names}"
    actual = spark_rows(df)
    if actual == expected:
        return None
    extra = list((actual - expected).elements())[:limit]
    missing = list((expected - actual).elements())[:limit]
    return (
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"unexpected {extra}; missing {missing}"
    )
