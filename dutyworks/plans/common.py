"""Parameters and small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyworks.sources.tables import Tables

# Default report date and clock of the jobs; each job also takes them as
# arguments, so a scheduler passes the run's own date.
DEFAULT_AS_OF = dt.date(2026, 1, 15)
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def tables(spark: SparkSession, tables_dir: str | Tables) -> Tables:
    """The tables of a folder.  Jobs pass on what they were given, so each also
    takes a ``Tables``, such as one with the rows that another job added."""
    return tables_dir if isinstance(tables_dir, Tables) else Tables(spark, tables_dir)


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), with
    their rank 1..k.

    ``orderBy().limit()`` plans as a top-k per partition and one merge of at
    most k rows per partition, so no full sort happens; the ranking window
    then sees only those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
