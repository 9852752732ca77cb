"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    """A hashable, engine-neutral form of one value (floats to 9 significant digits)."""
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(spark_rows: Counter, ref_rows: Counter, label: str = "") -> None:
    only_spark = list((spark_rows - ref_rows).elements())[:5]
    only_ref = list((ref_rows - spark_rows).elements())[:5]
    assert not only_spark and not only_ref, f"{label}: only in Spark {only_spark}; only in reference {only_ref}"
