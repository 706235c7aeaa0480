"""Helpers for tests: where the test tables are, DuckDB over them, and comparing rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

STORE_TABLES = ["genre", "artist", "album", "track", "store_customer", "invoice", "invoice_line", "employee"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, tol=1e-9):
    """Multiset equality of row tuples, floats compared with a tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    exact_got = Counter(got)
    exact_want = Counter(want)
    if exact_got == exact_want:
        return
    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row {g} != {w}"
