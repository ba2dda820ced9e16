"""Comparing a Spark result with check SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("shop_users", "shop_transactions", "clickstream", "stream_records", "landing_lines")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), str(v)) for v in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    left, right = normalize(spark_rows), normalize(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"


def check_against_sql(df, sql: str, folder: str):
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.execute(sql).description]
    assert names == df.columns, f"columns differ: spark {df.columns} vs sql {names}"
    assert_same_rows([tuple(r) for r in df.collect()], expected)
