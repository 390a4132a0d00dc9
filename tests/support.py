"""Helpers shared by the tests: DuckDB over the same Parquet tables, and an
order-free comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-6


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Canonical hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return v if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rounded(v, digits=6):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, tuple):
        return tuple(_rounded(x, digits) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel_tol: float = REL_TOL) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def compare(got: list[tuple], expected: list[tuple], rel_tol: float = REL_TOL) -> list[str]:
    """Differences between two row multisets (empty when equal). Rows are
    matched exactly after rounding floats to 6 decimals, then leftovers are
    paired in sorted order and compared with the float tolerance ``rel_tol``
    (distances by acos near 1 need a looser one)."""
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    cg = Counter(_rounded(r) for r in got)
    ce = Counter(_rounded(r) for r in expected)
    left_g = sorted((cg - ce).elements(), key=repr)
    left_e = sorted((ce - cg).elements(), key=repr)
    if not left_g and not left_e:
        return problems
    for a, b in zip(left_g, left_e):
        if not _close(a, b, rel_tol):
            problems.append(f"got {a!r} expected {b!r}")
    for a in left_g[len(left_e):]:
        problems.append(f"extra {a!r}")
    for b in left_e[len(left_g):]:
        problems.append(f"missing {b!r}")
    return problems
