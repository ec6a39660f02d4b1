"""Helpers that compare a DataFrame with the rows of reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["listen_log", "song_catalog", "log_json", "song_json", "listener_state"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _split(row):
    vals = [_norm(v) for v in row]
    key = tuple(None if isinstance(v, float) else v for v in vals)
    floats = tuple(v for v in vals if isinstance(v, float))
    return key, floats


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert_rows_equal(got, expected)
    return got


def assert_rows_equal(got, expected):
    """Same multiset of rows; floats compared with a small tolerance."""
    g = sorted((_split(r) for r in got), key=repr)
    e = sorted((_split(r) for r in expected), key=repr)
    gk = Counter(k for k, _ in g)
    ek = Counter(k for k, _ in e)
    missing, extra = ek - gk, gk - ek
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
    by_key_g, by_key_e = {}, {}
    for k, f in g:
        by_key_g.setdefault(k, []).append(f)
    for k, f in e:
        by_key_e.setdefault(k, []).append(f)
    for k, fs in by_key_e.items():
        a, b = sorted(by_key_g[k]), sorted(fs)
        assert all(_close(x, y) for x, y in zip(a, b)), (k, a[:3], b[:3])
