"""Comparing a Spark result with a DuckDB result, row set against row set."""

from __future__ import annotations

import glob
import math
import os
import datetime as dt
from decimal import Decimal

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, tol=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs sql {len(d)}"
    # Float columns may differ in the last bits, so the sort key leaves them out;
    # rows with equal non-float fields are then matched greedily.
    for a, b in zip(s, d):
        if all(_close(x, y, tol) for x, y in zip(a, b)):
            continue
        match = next((j for j, e in enumerate(d) if all(_close(x, y, tol) for x, y in zip(a, e))), None)
        assert match is not None, f"no SQL row matches Spark row {a}"
