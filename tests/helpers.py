"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import decimal
import io

import duckdb
import pandas as pd

INPUT_TABLES = ("feed_records", "dashboard_requests", "events", "snapshot_files")


def norm(v):
    """A value in a form equal across Spark and DuckDB results."""
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str, extra: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def diff_message(got: collections.Counter, want: collections.Counter) -> str:
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return f"only in result: {extra}; only in expected: {missing}"
