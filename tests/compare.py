"""Row-set comparison between a Spark result and a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalize(value):
    """Comparable form of one value: decimals by value, floats rounded, times as text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return ("float", round(value, 9))
    if isinstance(value, int):
        return ("num", Decimal(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("ts", dt.datetime(value.year, value.month, value.day).isoformat()[:10])
    return value


def rows_of_spark(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con, sql):
    return [tuple(normalize(v) for v in row) for row in con.sql(sql).fetchall()]


def diff_rows(left, right, limit=5):
    """Multiset difference both ways; empty lists mean equal."""
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right


RAW_AND_LOOKUP = ["raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
                  "raw_customers", "raw_products", "raw_sellers", "category_translation"]


def duck_over(folder: str):
    """A DuckDB connection with the raw tables of ``folder`` as views under their names."""
    import duckdb
    con = duckdb.connect()
    for name in RAW_AND_LOOKUP:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
