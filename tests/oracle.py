"""Comparing query results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["condominiums", "residents", "dwellings", "property_transactions", "api_responses", "fee_file_lines"]


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(lake_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _pair_floats(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only by floating-point rounding."""
    pool: dict = {}
    for row, n in extra.items():
        pool.setdefault(_exact_part(row), []).extend([row] * n)
    left = Counter()
    for row, n in missing.items():
        for _ in range(n):
            cands = pool.get(_exact_part(row), [])
            hit = next((i for i, c in enumerate(cands) if _close(row, c)), None)
            if hit is None:
                left[row] += 1
            else:
                cands.pop(hit)
    right = Counter()
    for rows in pool.values():
        for r in rows:
            right[r] += 1
    return left, right


def assert_same(df, con, sql: str, limit: int = 5):
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    missing, extra = want - got, got - want
    if missing or extra:
        missing, extra = _pair_floats(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:limit]}"
    )
