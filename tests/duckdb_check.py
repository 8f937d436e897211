"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("date_dim", "customer_dim", "customer_extract", "product_dim", "promotion_dim", "web_channel_dim",
          "web_sales_fact", "retail_customer", "retail_product", "retail_sale")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, float, dt.date)):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", round(x, 4)
                  if isinstance(x, float) else x) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)


def assert_sorted(spark_df, *keys: str) -> None:
    """The rows come in the order of the keys, NULL last; "-name" is descending."""
    rows = spark_df.collect()
    assert len(rows) > 1
    for above, below in zip(rows, rows[1:]):
        for key in keys:
            a, b = above[key.lstrip("-")], below[key.lstrip("-")]
            if a != b:
                assert b is None or (a is not None and (a > b if key.startswith("-") else a < b)), (key, above, below)
                break
