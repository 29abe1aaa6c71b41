"""Merging products that were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.functions.text import stripped
from dutyworks.plans.common import tables
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore


def merged_products(products: DataFrame) -> DataFrame:
    """Rows (product_id, kept_id): each product to remove and the one that stays.

    Products are the same when category, origin, name and code are equal, white
    space around the last two aside; two missing codes are equal.  The lowest id
    stays.  Products with a blank name are left alone."""
    keys = ["category_id", "country_id", "_name", "_code"]
    named = products.select("id", "category_id", "country_id", stripped("name").alias("_name"), stripped("hs_code").alias("_code"))
    named = named.where("_name <> ''")
    first = named.groupBy(*keys).agg(F.min("id").alias("kept_id"), F.count("*").alias("_n")).where("_n > 1")
    same = [named[k].eqNullSafe(first[k]) for k in keys]
    return named.join(first, same).where("id > kept_id").select(F.col("id").alias("product_id"), "kept_id").distinct()


def move_declarations(declarations: DataFrame, merged: DataFrame) -> DataFrame:
    """``declarations`` with removed products replaced by those kept."""
    moves = merged.select(F.col("product_id").alias("_removed"), "kept_id")
    moved = declarations.join(moves, declarations.product_id == moves._removed, "left")
    return moved.withColumn("product_id", F.coalesce("kept_id", "product_id")).select(*declarations.columns)


def merge_duplicate_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write products without repeated registrations, and declarations moved to
    the product that stays; return each removed product with the number of
    declarations moved from it."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "merge_duplicate_products"))
    merged = store.write("merged_products", merged_products(t.raw("products")))
    removed = merged.select(F.col("product_id").alias("id"))
    store.write("products", t.raw("products").join(removed, "id", "left_anti"))
    store.write("import_declarations", move_declarations(t.raw("import_declarations"), merged))
    filed = t.declarations("product_id").join(merged, "product_id", "left_semi")
    counts = filed.groupBy("product_id").agg(F.countDistinct("id").alias("declarations"))
    return merged.join(counts, "product_id", "left").select("product_id", "kept_id", F.coalesce("declarations", F.lit(0)).cast("bigint").alias("declarations"))


MERGE_DUPLICATE_PRODUCTS_SQL = r"""
WITH n AS (SELECT *, regexp_replace(name, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS n,
                  regexp_replace(hs_code, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS c FROM products),
k AS (SELECT id, min(id) OVER (PARTITION BY category_id, country_id, n, c) AS kept_id FROM n WHERE n <> '')
SELECT k.id AS product_id, kept_id,
       (SELECT count(DISTINCT d.id) FROM import_declarations d WHERE d.product_id = k.id) AS declarations
FROM k WHERE k.id > kept_id"""
