"""Pricing declarations: product pair, rate in force and duty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyworks.functions.money import duty
from dutyworks.operators.rates import attach_rate, rate_periods
from dutyworks.sources.tables import Tables

LEDGER_COLUMNS = ["id", "user_id", "product_id", "quantity", "unit_cost",
                  "declaration_date", "status", "due"]


def product_pairs(t: Tables, country: str = "country_id",
                  category: str = "category_id") -> DataFrame:
    """products reduced to (product id, country, category)."""
    return t.raw("products").select(
        F.col("id").alias("_product_id"), F.col("country_id").alias(country),
        F.col("category_id").alias(category))


def with_pair(t: Tables, rows: DataFrame, product_col: str = "product_id",
              how: str = "left", country: str = "country_id",
              category: str = "category_id") -> DataFrame:
    """Add the product's country and category ids (NULL for an unknown
    product under ``how='left'``)."""
    pairs = product_pairs(t, country, category)
    return rows.join(pairs, F.col(product_col) == pairs["_product_id"], how).drop("_product_id")


def periods(t: Tables, rates: DataFrame | None = None) -> DataFrame:
    """Rate validity periods of the stored rate log, or of ``rates``."""
    return rate_periods(t.raw("tariff_rates") if rates is None else rates)


def with_rate(t: Tables, rows: DataFrame, on_date="declaration_date",
              how: str = "left", rates: DataFrame | None = None, **names) -> DataFrame:
    """Attach the rate in force on ``on_date`` for rows carrying a pair."""
    source = periods(t, rates)
    return attach_rate(rows, source, on_date, how=how, **names)


def priced(t: Tables, decl: DataFrame | None = None, how: str = "inner",
           product_col: str = "product_id") -> DataFrame:
    """Declarations with pair, rate_id, rate_value and due.

    ``how='inner'`` keeps only declarations with a known product and a rate
    in force (the ledger); ``how='left'`` keeps all, with NULL rate and due.
    ``product_col`` names the column whose product gives the pair.
    """
    d = t.declarations() if decl is None else decl
    paired = with_pair(t, d, product_col=product_col, how="inner" if how == "inner" else "left")
    rated = with_rate(t, paired, how=how)
    return rated.withColumn("due", duty("quantity", "unit_cost", "rate_value"))


def ledger(t: Tables, decl: DataFrame | None = None) -> DataFrame:
    """The priced ledger rows, unordered."""
    return priced(t, decl, "inner").select(*LEDGER_COLUMNS)


def newest_first_order() -> list:
    return [F.col("declaration_date").desc(), F.col("id").desc()]


def ledger_newest_first(t: Tables, decl: DataFrame | None = None) -> DataFrame:
    """The ledger sorted by declaration_date then id, both descending.

    Copies are removed first with a map-side-combined distinct, then the
    rows are priced against the dimensions and range-sorted.  The
    range exchange sees unique rows only, so its partitions stay balanced
    even when one row is repeated many times (range partitioning cannot
    split equal keys)."""
    raw = t.raw("import_declarations") if decl is None else decl
    return ledger(t, raw.distinct()).orderBy(*newest_first_order())
