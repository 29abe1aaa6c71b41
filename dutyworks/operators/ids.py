"""Surrogate keys for new rows.

A new row's id is the table's largest id plus a positive number that is
unique among the new rows (a request's ``seq``, for instance).  That makes ids
unique, larger than every existing id and ordered like the numbers, with no
global sort or single-task numbering; gaps are allowed.  The base is read
once per call, so every table derived from the same new rows sees the same
ids however often Spark recomputes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_base(existing: DataFrame, column: str = "id") -> int:
    """Largest id of ``existing`` (0 for an empty table)."""
    value = existing.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def new_id(base: int, unique_number: Column | str) -> Column:
    c = F.col(unique_number) if isinstance(unique_number, str) else unique_number
    return (F.lit(base) + c).cast("bigint")
