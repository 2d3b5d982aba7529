"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, root: str, limit: int = 5):
    """None when equal; otherwise a short description of the difference."""
    con = duck(root)
    rel = con.sql(sql)
    d_cols = [c.lower() for c in rel.columns]
    s_cols = [c.lower() for c in spark_df.columns]
    if d_cols != s_cols:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    left = bag(spark_df.collect())
    right = bag(rel.fetchall())
    if left == right:
        return None
    only_s = list((left - right).elements())[:limit]
    only_d = list((right - left).elements())[:limit]
    return (
        f"rows differ: spark={sum(left.values())} sql={sum(right.values())}\n"
        f"  only in spark: {only_s}\n  only in sql: {only_d}"
    )
