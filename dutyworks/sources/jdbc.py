"""Reading the tables from, and appending rows to, a relational database.

Reads are split into parallel range scans on the ``id`` column, so a large
table is read by many tasks at once; the result is cast to the declared
schema (drivers map some types loosely, e.g. timestamps without zone).
Appends use batched inserts.  Connection details come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.schemas import schema_of


def jdbc_read_options(url: str, table: str, lower: int, upper: int, partitions: int,
                      properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a parallel read of ``table`` split on ``id`` into
    ``partitions`` ranges between ``lower`` and ``upper``."""
    if partitions < 1 or upper < lower:
        raise ValueError("need partitions >= 1 and upper >= lower")
    opts = {"url": url, "dbtable": table, "partitionColumn": "id", "lowerBound": str(lower),
            "upperBound": str(upper), "numPartitions": str(partitions), "fetchsize": "10000"}
    opts.update(properties or {})
    return opts


def read_jdbc(spark: SparkSession, name: str, url: str, lower: int, upper: int, partitions: int = 8,
              properties: dict[str, str] | None = None, table: str | None = None) -> DataFrame:
    """Table ``name`` read in parallel and typed by its declared schema."""
    opts = jdbc_read_options(url, table or name, lower, upper, partitions, properties)
    df = spark.read.format("jdbc").options(**opts).load()
    schema = schema_of(name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc(df: DataFrame, name: str, url: str, properties: dict[str, str] | None = None,
                table: str | None = None, batch_size: int = 10_000) -> None:
    """Append ``df``'s rows (declared columns only) to table ``name``."""
    schema = schema_of(name)
    rows = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    (rows.write.format("jdbc").mode("append")
     .options(url=url, dbtable=table or name, batchsize=str(batch_size), **(properties or {}))
     .save())
