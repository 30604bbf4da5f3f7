"""Compare a Spark result with the SQL of the expected result, run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("air_traffic", "flight_capacity", "market_users", "listings", "purchase_requests", "ticks", "holdings")


def run_sql(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.6g}")
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(df, sql: str, base_dir: str, rel: float = 1e-9) -> None:
    cols, expected = run_sql(sql, base_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"
