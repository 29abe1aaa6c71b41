"""Typed scans of the stored tables and a container that shares them.

``read_table`` always applies the declared schema, so a file whose physical
types drift fails loudly instead of silently changing the arithmetic.  The
``Tables`` container resolves table locations under one folder and removes the
identical copies that fact tables may carry.  How tables are joined is left to
Spark, which knows their sizes when a query runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.schemas import schema_of

SUPPORTED_FORMATS = ("parquet", "csv", "json", "orc")


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name><suffix>``.

    The location may be a single file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               months: tuple[str, dt.date, dt.date] | None = None) -> DataFrame:
    """Scan one table with its declared schema (never inferred).

    ``months`` is (folder column, first month, month after the last): if the
    table is stored in such folders, only those are read.  It spares reading
    and replaces no filter, since other tables are read whole."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    schema = schema_of(name)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    df = reader.load(path)
    if months and months[0] in df.columns:
        df = df.where((F.col(months[0]) >= F.lit(months[1])) & (F.col(months[0]) < F.lit(months[2])))
    # Apply the declared column order even if the file stores another.
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def rows_with_keys(frame: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose ``key`` is among ``wanted`` (one column)."""
    keys = wanted.select(F.col(wanted.columns[0]).alias("_wanted_key")).distinct()
    return frame.join(keys, frame[key] == keys._wanted_key, "left_semi")


def repeated_ids(rows: DataFrame) -> DataFrame:
    """The ids that several of ``rows`` have, as :func:`rows_once` takes them."""
    return rows.groupBy("id").count().where("count > 1").select(F.col("id").alias("_repeated_id"))


def rows_once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Distinct ``rows``, given the ids that repeat.  Copies share an id, so other
    rows are neither compared nor shuffled.  Write the ids first: Spark then knows
    how few they are."""
    is_repeated = F.col("id").eqNullSafe(F.col("_repeated_id"))
    return rows.join(repeated, is_repeated, "left_anti").unionByName(rows.join(repeated, is_repeated, "left_semi").distinct())


class Tables:
    """The domain tables and feeds found under one folder.

    Parameters
    ----------
    spark: the session.
    root: folder holding ``<name>.parquet`` files or folders.
    fmt: storage format of the tables.
    suffix: file name suffix of each table.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 suffix: str | None = None, overrides: dict[str, DataFrame] | None = None,
                 repeated: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.suffix = f".{fmt}" if suffix is None else suffix
        self._overrides = dict(overrides or {})
        self._repeated = dict(repeated or {})

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy in which ``name`` is replaced by ``df`` (for what-if runs)."""
        repeated = {other: ids for other, ids in self._repeated.items() if other != name}
        return Tables(self.spark, self.root, self.fmt, self.suffix, {**self._overrides, name: df}, repeated)

    def with_repeated_ids(self, name: str, ids: DataFrame) -> "Tables":
        """A copy that knows which ids of ``name`` repeat (see :func:`rows_once`),
        for jobs that read most of the table several times."""
        return Tables(self.spark, self.root, self.fmt, self.suffix, self._overrides, {**self._repeated, name: ids})

    def with_rows(self, name: str, rows: DataFrame) -> "Tables":
        """A copy in which ``name`` also has ``rows``, such as those that a job
        wrote; they take the place of stored ones with the same id."""
        stored = self.raw(name)
        ids = rows.select(F.col("id").alias("_new_id")).distinct()
        kept = stored.join(ids, stored.id == ids._new_id, "left_anti")
        return self.with_table(name, kept.unionByName(rows.select(*stored.columns)))

    def raw(self, name: str, months: tuple[str, dt.date, dt.date] | None = None) -> DataFrame:
        """The table exactly as stored, typed by its declared schema; for
        ``months`` see :func:`read_table`."""
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, name, table_path(self.root, name, self.suffix), self.fmt, months)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.raw(name)

    # Fact tables may carry identical copies of a row (an overlapping extract
    # appended twice); rows sharing an id are such copies.  A whole-row
    # distinct keeps one of each: it runs as a hash aggregation with
    # map-side combining, and filters on any column still reach the scan.
    # Projecting before the distinct keeps the scan to the needed columns:
    # copies agree on every column, so they agree on any projection too.
    # The distinct is combined map-side before its shuffle, so even one row
    # copied into a third of the table crosses the network at most once per
    # task instead of landing whole in one task.
    def declarations(self, *columns: str, where=None) -> DataFrame:
        """Distinct declarations; with ``columns``, only id and those."""
        return self._once("import_declarations", columns, where)

    def payments_once(self, *columns: str, where=None) -> DataFrame:
        """Distinct payments; with ``columns``, only id and those."""
        return self._once("payments", columns, where)

    def _once(self, name: str, columns, where) -> DataFrame:
        df = self.raw(name)
        if where is not None:
            df = df.where(where)
        if columns:
            df = df.select("id", *[c for c in columns if c != "id"])
        return rows_once(df, self._repeated[name]) if name in self._repeated else df.distinct()

    def lookup(self, name: str, columns: list[str], wanted: DataFrame, key: str = "id") -> DataFrame:
        """Rows of table ``name`` whose ``key`` is among ``wanted`` (one column),
        so that a small batch never makes a large table shuffle in full."""
        return rows_with_keys(self.raw(name).select(*columns), key, wanted)
