"""Run reference SQL with DuckDB over the stored tables and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(got, want, label=""):
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected\n  unexpected: {extra}\n  missing: {missing}"
        )
