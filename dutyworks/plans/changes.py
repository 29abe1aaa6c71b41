"""What changed between two extracts of the tables, and applying it to a copy.

The application keeps no record of changes, so a new extract is compared with the
one before it, row by row and by id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables, repeated_ids, rows_once

EXTRACT_TABLES = ["users", "countries", "product_categories", "products", "tariff_rates", "import_declarations", "payments"]


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from the row of ``before`` with
    their id, and rows that are gone, whole, with ``change`` (inserted, updated or
    deleted) and the names of an updated row's ``changed_columns``.

    Identical copies of a row count once; two nulls are equal."""
    return compare_rows(before.select(*after.columns).distinct(), after.distinct())


def _key(row_id: str) -> Column:
    """What rows are joined by; 0 also stands for no id."""
    return F.coalesce(F.col(row_id), F.lit(0))


def _same_id(one: str, other: str) -> Column:
    both_null = F.col(one).isNull() & F.col(other).isNull()
    return (_key(one) == _key(other)) & F.coalesce(F.col(one) == F.col(other), both_null)


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """:func:`table_changes` of two extracts that hold no row twice."""
    columns = after.columns
    old = before.select(*(F.col(c).alias(f"_old_{c}") for c in columns), F.lit(True).alias("_in_old"))
    new = after.withColumn("_in_new", F.lit(True))
    both = old.join(new, _same_id("_old_id", "id"), "full_outer")
    change = F.when(F.col("_in_old").isNull(), "inserted").when(F.col("_in_new").isNull(), "deleted").otherwise("updated")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(columns))))
    row = (F.when(F.col("_in_new").isNull(), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in columns)
    return (both.select(*row, change.alias("change"), differing.alias("_differing"))
            .where((F.col("change") != "updated") | (F.size("_differing") > 0))
            .select(*columns, "change", F.when(F.col("change") == "updated", F.col("_differing")).alias("changed_columns")))


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` brought up to date; the same changes again alter nothing."""
    ids = changes.select(F.col("id").alias("_changed_id"))
    kept = stored.join(ids, _same_id("id", "_changed_id"), "left_anti")
    return kept.unionByName(changes.where("change <> 'deleted'").select(*stored.columns))


def _once(rows: DataFrame, store: OutputStore, name: str) -> DataFrame:
    return rows_once(rows, store.write(name, repeated_ids(rows)))


def pass_on_changes(before: Tables, after: Tables, out_dir: str) -> DataFrame:
    """Write the changed rows of each table to ``<table>_changes`` and the copy
    of ``before`` brought up to date from them to ``<table>``; list all changes."""
    store, found = OutputStore(after.spark, out_dir), None
    partitions = int(after.spark.conf.get("spark.sql.shuffle.partitions"))
    for name in EXTRACT_TABLES:
        # The copy is laid out by id once, for the comparison and for the update.
        stored = _once(before.raw(name), store, f"{name}_repeated_before").repartition(partitions, _key("id")).persist(StorageLevel.DISK_ONLY)
        changes = store.write(f"{name}_changes", compare_rows(stored, _once(after.raw(name), store, f"{name}_repeated_after")))
        store.write(name, apply_changes(stored, changes))
        stored.unpersist()
        listed = changes.select(F.lit(name).alias("table_name"), F.col("id").alias("row_key"), "change", "changed_columns")
        found = listed if found is None else found.unionAll(listed)
    return found
