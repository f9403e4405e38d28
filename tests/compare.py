"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["sensor_readings", "sensor_lines", "sensor_messages", "feed_text",
          "sensor_temps", "name_pairs", "sensor_temps_versioned"]


def duck(folder: str):
    # Tables are loaded, not viewed: parquet filter pushdown of isnan() is
    # unreliable in DuckDB, which would corrupt the expected rows.
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), cols


def rows_of_duck(folder, sql, cols, digits=6):
    con = duck(folder)
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return Counter(tuple(_norm(v, digits) for v in r) for r in res)


def assert_same(df, folder, sql, digits=6):
    got, cols = rows_of_spark(df, digits)
    want = rows_of_duck(folder, sql, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
    return sum(got.values())
