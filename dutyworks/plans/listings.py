"""Listings the importer picks from, and keyed fetches of declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.plans import sql
from dutyworks.plans.common import tables


def list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products with their code, as stored, in id order."""
    return tables(spark, tables_dir).products.select("id", "name", "hs_code").orderBy("id")


LIST_PRODUCTS_SQL = "SELECT id, name, hs_code FROM products ORDER BY id"


def list_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All countries by name in binary (code point) order, then id."""
    return (tables(spark, tables_dir).countries.select("id", "name", "iso_code")
            .orderBy("name", "id"))


LIST_COUNTRIES_SQL = "SELECT id, name, iso_code FROM countries ORDER BY name COLLATE C, id"


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All categories by name in binary order, then id."""
    return tables(spark, tables_dir).product_categories.select("id", "name").orderBy("name", "id")


LIST_CATEGORIES_SQL = "SELECT id, name FROM product_categories ORDER BY name COLLATE C, id"


def list_importers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose role is exactly 'importer', in id order."""
    users = tables(spark, tables_dir).users
    return (users.where(F.col("role") == "importer").select("id", "email", "company")
            .orderBy("id"))


LIST_IMPORTERS_SQL = "SELECT id, email, company FROM users WHERE role = 'importer' ORDER BY id"


def fetch_declarations(declarations: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Declarations whose id is among ``keys[key]`` (a semi-join: each
    declaration once however often it is asked for)."""
    wanted = keys.select(F.col(key).alias("_key"))
    return declarations.join(wanted, declarations.id == wanted._key, "left_semi")


def get_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations targeted by payment requests."""
    t = tables(spark, tables_dir)
    found = fetch_declarations(t.declarations(), t.payment_requests, "declaration_id")
    return found.select("id", "status", "quantity", "unit_cost", "declaration_date")


GET_DECLARATIONS_SQL = f"""WITH {sql.DECL}
SELECT id, status, quantity, unit_cost, declaration_date FROM decl
WHERE id IN (SELECT declaration_id FROM payment_requests)"""
