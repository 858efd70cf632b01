"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["tle_lines", "late_lines", "feed_hints", "states", "satcat", "conjunctions", "publish_markers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item(), digits)
    except ImportError:
        pass
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = [tuple(_norm(v, digits) for v in row) for row in res.fetchall()]
    return cols, sorted(out, key=repr)


def assert_same(df, con, sql, digits=6):
    scols, srows = rows_of_spark(df, digits)
    dcols, drows = rows_of_duck(con, sql, digits)
    assert scols == dcols, (scols, dcols)
    if srows != drows:
        extra = [r for r in srows if r not in drows][:5]
        missing = [r for r in drows if r not in srows][:5]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} oracle rows; "
                             f"only in spark: {extra}; only in oracle: {missing}")
