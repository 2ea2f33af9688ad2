"""Shared helpers for comparing Spark results with equivalent DuckDB SQL."""

import datetime as dt
import math

import duckdb

OWN_TABLES = ["store_pages", "page_refetches", "game_docs", "feed_lines", "crawl_runs"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual, expected, columns=None):
    """Compare two row collections as multisets, with float tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            name = columns[i] if columns else i
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u)), f"{name}: {x} != {y}"
            else:
                assert u == v, f"{name}: {u!r} != {v!r}\n{x}\n{y}"
