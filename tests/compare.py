"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(tables_dir, f)}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = Counter(rows(spark_rows)), Counter(rows(duck_rows))
    if a == b:
        return True, ""
    return False, f"only spark: {list((a - b).elements())[:3]} only sql: {list((b - a).elements())[:3]}"
