"""Writing job outputs.

A job never writes over its inputs.  Each run writes its tables to a fresh
folder (``<folder>/<table>.parquet``), and the job's result is read back from
what was written: downstream tables then agree on generated ids and
timestamps, and the lineage of the written data is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyworks.sources.tables import table_path


class OutputStore:
    """Tables written by one run under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def write(self, name: str, df: DataFrame, mode: str = "errorifexists",
              partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back."""
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        return self.write(name, df, mode="append")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
