"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("survey_train", "survey_test", "upload_batches", "form_requests", "stored_scores")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x).__name__), x if not isinstance(x, float) or not math.isnan(x) else "nan")) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def assert_same(df, con, sql, tol=1e-9):
    cols, left = rows_of_spark(df)
    right = rows_of_sql(con, sql, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    left = sorted(left, key=_key)
    right = sorted(right, key=_key)
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"
