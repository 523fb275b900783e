"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def norm(v):
    """A comparable form of a value: numbers to 6 places, times as ISO text."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, sql: str, data_dir: str):
    cols, expected = duck_rows(sql, data_dir)
    got = df.collect()
    assert list(df.columns) == cols
    g, e = bag(got), bag(expected)
    assert g == e, f"only in Spark: {list((g - e).items())[:3]}; only in DuckDB: {list((e - g).items())[:3]}"
