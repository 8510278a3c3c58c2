"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starkit.sources.specs import SOURCE_NAMES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def compare_rows(spark_rows, oracle_rows, ordered: bool = False) -> list[str]:
    """Differences between two row lists as multisets (or in order); empty when equal."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in oracle_rows]
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    if not ordered:
        left = sorted(left, key=lambda r: _key(_rounded(r)))
        right = sorted(right, key=lambda r: _key(_rounded(r)))
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems


def oracle_rows(root: str, query: str):
    con = duckdb_over(root)
    try:
        return con.execute(query).fetchall()
    finally:
        con.close()
