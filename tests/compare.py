"""Comparison of Spark results with SQL statements run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["hotels", "reservations", "rate_amounts", "ota_rates", "inventories"]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def close(x, y) -> bool:
    """Equal, with floats compared to a relative tolerance (summation order differs)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(df, sql: str, folder: str, digits: int = 6):
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, folder)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = sorted((tuple(norm(x, digits) for x in r) for r in srows), key=sort_key)
    b = sorted((tuple(norm(x, digits) for x in r) for r in drows), key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert close(x, y), f"row {i} differs:\n spark {x}\n sql   {y}"
