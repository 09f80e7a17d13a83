"""Comparison helpers: rows as multisets of normalized tuples."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

SOURCE_TABLES = ["customers", "customer_orders", "order_lines", "invoices", "payments", "products",
                 "customer_updates", "review_records"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(actual_rows, expected_rows):
    a, b = bag(actual_rows), bag(expected_rows)
    if a != b:
        extra = list((a - b).items())[:3]
        missing = list((b - a).items())[:3]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; extra={extra}; missing={missing}")
