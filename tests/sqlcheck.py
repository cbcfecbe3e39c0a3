"""Comparing a Spark query's rows with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{digits}g}")
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist(), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def mismatch(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when the rows agree as multisets, else a short description."""
    names, expected = duckdb_rows(sql, data_dir)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {names} vs {spark_df.columns}"
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    if got == want:
        return None
    extra = [r for r in got if r not in want][:limit]
    missing = [r for r in want if r not in got][:limit]
    return f"{len(got)} vs {len(want)} rows; unexpected {extra}; missing {missing}"
