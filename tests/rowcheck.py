"""Row-set comparison between a Spark result and a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ("sku_info", "user_info", "order_info", "order_detail", "payment_info",
          "order_status_log", "cart_info", "favor_info", "behavior_log", "students", "scores",
          "listing_pages", "lookups", "promotion_use")


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets (columns matched by name)."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert sorted(c.lower() for c in cols) == sorted(c.lower() for c in spark_df.columns), (
        cols, spark_df.columns)
    order = [spark_df.columns[[c.lower() for c in spark_df.columns].index(c.lower())]
             for c in cols]
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*order).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
    return len(got)
