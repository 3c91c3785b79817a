"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["calls", "pending_dates", "insert_log", "log_sheet", "series_points", "series_lists", "work_queue",
          "exchange_log", "shifts"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if ordered:
        for i, (x, y) in enumerate(zip(a, b)):
            assert tuple(_norm(v) for v in x) == tuple(_norm(v) for v in y), f"row {i}: {x} != {y}"
    ma, mb = as_multiset(a), as_multiset(b)
    if ma != mb:
        only_a = list((ma - mb).items())[:5]
        only_b = list((mb - ma).items())[:5]
        raise AssertionError(f"rows differ; only in spark: {only_a}; only in sql: {only_b}")
