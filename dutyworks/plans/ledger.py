"""The declaration ledger and the rate lookups around it.

The ledger prices every declaration at the rate in force on its date:
declarations are deduplicated by id (one hash shuffle, no skew since ids are
unique), joined to the product pairs and rate periods and sorted newest first (one range shuffle).
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.money import DUE_TYPE, duty
from dutyworks.operators.ledger import ledger_newest_first, with_pair, with_rate
from dutyworks.operators.rates import PAIR, rate_periods
from dutyworks.plans import sql
from dutyworks.plans.common import DEFAULT_AS_OF, tables

# Columns needed to price a declaration.
PRICING_COLUMNS = ("product_id", "quantity", "unit_cost", "declaration_date")


def declaration_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declaration with a rate in force, priced, newest first."""
    return ledger_newest_first(tables(spark, tables_dir))


DECLARATION_LEDGER_SQL = "WITH " + sql.LEDGER + """
SELECT * FROM ledger ORDER BY declaration_date DESC, id DESC"""


def payable_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows still open for payment: status exactly 'submitted'."""
    t = tables(spark, tables_dir)
    submitted = t.raw("import_declarations").where(F.col("status") == "submitted")
    return ledger_newest_first(t, submitted)


PAYABLE_DECLARATIONS_SQL = "WITH " + sql.LEDGER + """
SELECT * FROM ledger WHERE status = 'submitted' ORDER BY declaration_date DESC, id DESC"""


def declaration_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declaration with its product's pair and the rate in force (NULLs
    when the product is unknown or no rate applies)."""
    t = tables(spark, tables_dir)
    d = t.declarations("product_id", "declaration_date")
    rated = with_rate(t, with_pair(t, d, how="left"), how="left")
    return rated.select("id", "product_id", "declaration_date", *PAIR, "rate_id", "rate_value")


DECLARATION_RATES_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + """
SELECT d.id, d.product_id, d.declaration_date, p.country_id, p.category_id,
       dr.rate_id, dr.rate_value
FROM decl d LEFT JOIN products p ON p.id = d.product_id
LEFT JOIN decl_rate dr ON dr.decl_id = d.id"""


def unrated_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations the ledger leaves out, with the cause."""
    t = tables(spark, tables_dir)
    d = t.declarations()
    products = t.products.select(
        F.col("id").alias("_pid"), "country_id", "category_id", F.lit(True).alias("_known"))
    paired = d.join(products, d.product_id == products._pid, "left").drop("_pid")
    missing = with_rate(t, paired, how="left_anti")
    pairs_with_rates = t.tariff_rates.select(*PAIR).distinct().withColumn("_rated", F.lit(True))
    flagged = missing.join(pairs_with_rates, PAIR, "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("_rated").isNull(), "no_rate_for_pair")
              .otherwise("before_first_rate"))
    return flagged.select("id", "user_id", "product_id", "quantity", "unit_cost", "status",
                          "declaration_date", reason.alias("reason"))


UNRATED_DECLARATIONS_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + """
SELECT d.id, d.user_id, d.product_id, d.quantity, d.unit_cost, d.status, d.declaration_date,
       CASE WHEN p.id IS NULL THEN 'unknown_product'
            WHEN NOT EXISTS (SELECT 1 FROM tariff_rates r WHERE r.country_id = p.country_id
                             AND r.category_id = p.category_id) THEN 'no_rate_for_pair'
            ELSE 'before_first_rate' END AS reason
FROM decl d LEFT JOIN products p ON p.id = d.product_id
WHERE d.id NOT IN (SELECT decl_id FROM decl_rate)"""


def rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods [effective_from, effective_to) per pair."""
    t = tables(spark, tables_dir)
    return rate_periods(t.tariff_rates).select(
        *PAIR, "effective_from", "effective_to", "rate_id", "rate_value")


RATE_INTERVALS_SQL = """
WITH per_day AS (
  SELECT country_id, category_id, effective_from, max(id) AS rate_id
  FROM tariff_rates GROUP BY 1, 2, 3)
SELECT pd.country_id, pd.category_id, pd.effective_from,
       lead(pd.effective_from) OVER (PARTITION BY pd.country_id, pd.category_id
                                     ORDER BY pd.effective_from) AS effective_to,
       pd.rate_id, r.rate_value
FROM per_day pd JOIN tariff_rates r ON r.id = pd.rate_id"""


def pair_rate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate in force for each distinct (pair, date) that declarations ask about.

    Probes come from a distinct over the fact table; the partial aggregation
    before the shuffle leaves at most one row per pair and date per task.
    """
    t = tables(spark, tables_dir)
    probes = (with_pair(t, t.import_declarations.select("product_id", "declaration_date"),
                        how="inner")
              .select(*PAIR, F.col("declaration_date").alias("on_date")).distinct())
    return with_rate(t, probes, on_date="on_date", how="left", effective_from="effective_from")


PAIR_RATE_LOOKUP_SQL = """
WITH probes AS (
  SELECT DISTINCT p.country_id, p.category_id, d.declaration_date AS on_date
  FROM import_declarations d JOIN products p ON p.id = d.product_id),
cand AS (
  SELECT pr.*, r.id AS rate_id, r.rate_value, r.effective_from,
         row_number() OVER (PARTITION BY pr.country_id, pr.category_id, pr.on_date
                            ORDER BY r.effective_from DESC, r.id DESC) AS rn
  FROM probes pr JOIN tariff_rates r ON r.country_id = pr.country_id
   AND r.category_id = pr.category_id AND r.effective_from <= pr.on_date)
SELECT pr.country_id, pr.category_id, pr.on_date, c.rate_id, c.rate_value, c.effective_from
FROM probes pr LEFT JOIN cand c ON c.rn = 1 AND c.country_id = pr.country_id
 AND c.category_id = pr.category_id AND c.on_date = pr.on_date"""


def current_rates_frame(rates: DataFrame, as_of: dt.date) -> DataFrame:
    p = rate_periods(rates)
    day = F.lit(as_of)
    live = (F.col("effective_from") <= day) & (
        F.col("effective_to").isNull() | (day < F.col("effective_to")))
    return p.where(live).select(*PAIR, "rate_id", "rate_value", "effective_from")


def current_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The schedule in force on ``as_of``: one rate per pair, future rates excluded."""
    return current_rates_frame(tables(spark, tables_dir).tariff_rates, as_of)


CURRENT_RATES_SQL = f"""
SELECT country_id, category_id, id AS rate_id, rate_value, effective_from FROM (
  SELECT *, row_number() OVER (PARTITION BY country_id, category_id
                               ORDER BY effective_from DESC, id DESC) AS rn
  FROM tariff_rates WHERE effective_from <= DATE '{DEFAULT_AS_OF}') WHERE rn = 1"""


def reprice_at_date(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each declaration's duty at its own date next to its duty under the
    schedule in force on ``as_of``."""
    t = tables(spark, tables_dir)
    d = with_pair(t, t.declarations(*PRICING_COLUMNS, "status"), how="inner")
    then = with_rate(t, d, how="left", rate_id=None, rate_value="_rate_then")
    both = with_rate(t, then, on_date=F.lit(as_of), how="left", rate_id=None,
                     rate_value="_rate_as_of")
    due_then = duty("quantity", "unit_cost", "_rate_then")
    due_as_of = duty("quantity", "unit_cost", "_rate_as_of")
    return both.select(
        "id", "status", due_then.alias("due_then"), due_as_of.alias("due_as_of"),
        (due_as_of - due_then).cast(T.DecimalType(30, 2)).alias("change"))


REPRICE_AT_DATE_SQL = f"""
WITH {sql.DECL},
x AS (SELECT d.*, p.country_id, p.category_id FROM decl d JOIN products p ON p.id = d.product_id),
y AS (SELECT x.*, {sql.rate_on('x.declaration_date')} AS r_then,
             {sql.rate_on(f"DATE '{DEFAULT_AS_OF}'")} AS r_now FROM x),
z AS (SELECT y.id, y.status,
             {sql.due_sql('y.quantity', 'y.unit_cost', 'a.rate_value')} AS due_then,
             {sql.due_sql('y.quantity', 'y.unit_cost', 'b.rate_value')} AS due_as_of
      FROM y LEFT JOIN tariff_rates a ON a.id = y.r_then LEFT JOIN tariff_rates b ON b.id = y.r_now)
SELECT id, status, due_then, due_as_of, CAST(due_as_of - due_then AS DECIMAL(30,2)) AS change FROM z"""


# The proposed back-dated change examined by default.
BACKDATED_RATE = {"country_id": 1, "category_id": 1, "rate_value": Decimal("6.00"),
                  "effective_from": dt.date(2024, 1, 20)}


def backdated_rate_impact(spark: SparkSession, tables_dir: str,
                          country_id: int = BACKDATED_RATE["country_id"],
                          category_id: int = BACKDATED_RATE["category_id"],
                          rate_value: Decimal = BACKDATED_RATE["rate_value"],
                          effective_from: dt.date = BACKDATED_RATE["effective_from"]) -> DataFrame:
    """Declarations of one pair whose duty a proposed back-dated rate would
    change, with the duty before and after (the ledger always reprices)."""
    t = tables(spark, tables_dir)
    rates = t.tariff_rates
    new_id = rates.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    proposed = spark.createDataFrame(
        [(int(new_id), int(country_id), int(category_id), rate_value, effective_from)],
        rates.schema)
    pair = (F.col("country_id") == country_id) & (F.col("category_id") == category_id)
    d = with_pair(t, t.declarations(*PRICING_COLUMNS, "status"), how="inner").where(pair)
    before = with_rate(t, d, how="left", rate_id=None, rate_value="_before",
                       rates=rates.where(pair))
    after = with_rate(t, before, how="left", rate_id=None, rate_value="_after",
                      rates=rates.where(pair).unionByName(proposed))
    due_before = duty("quantity", "unit_cost", "_before")
    due_after = duty("quantity", "unit_cost", "_after")
    out = after.select("id", "status", "declaration_date", due_before.alias("due_before"),
                       due_after.alias("due_after"))
    return out.where(~F.col("due_before").eqNullSafe(F.col("due_after")))


BACKDATED_RATE_IMPACT_SQL = f"""
WITH {sql.DECL},
rates2 AS (SELECT * FROM tariff_rates UNION ALL
           SELECT (SELECT max(id) + 1 FROM tariff_rates), 1, 1, CAST(6.00 AS DECIMAL(5,2)),
                  DATE '2024-01-20'),
x AS (SELECT d.*, p.country_id, p.category_id FROM decl d JOIN products p ON p.id = d.product_id
      WHERE p.country_id = 1 AND p.category_id = 1),
y AS (SELECT x.*, {sql.rate_on('x.declaration_date')} AS r0,
             {sql.rate_on('x.declaration_date', 'rates2')} AS r1 FROM x),
z AS (SELECT y.id, y.status, y.declaration_date,
             {sql.due_sql('y.quantity', 'y.unit_cost', 'a.rate_value')} AS due_before,
             {sql.due_sql('y.quantity', 'y.unit_cost', 'b.rate_value')} AS due_after
      FROM y LEFT JOIN tariff_rates a ON a.id = y.r0 LEFT JOIN rates2 b ON b.id = y.r1)
SELECT * FROM z WHERE due_before IS DISTINCT FROM due_after"""


def round_binary_half_even():
    """A pandas UDF rounding doubles to cents, halves to even, on their exact
    binary value (``Decimal(float)`` is exact).  Spark's own rounding of
    doubles goes through the shortest decimal string, which differs on
    near-ties.  Built per call as a nested function, so it is shipped to the
    Python workers by value and needs no installed package there."""

    def round_cents(x: pd.Series) -> pd.Series:
        cent = Decimal("0.01")
        return x.map(lambda v: None if pd.isna(v) else Decimal(v).quantize(cent, ROUND_HALF_EVEN))

    return F.pandas_udf(round_cents, DUE_TYPE)


def float_vs_decimal_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose binary floating-point quote differs from the exact
    decimal duty."""
    t = tables(spark, tables_dir)
    rows = with_rate(t, with_pair(t, t.declarations(*PRICING_COLUMNS), how="inner"), how="inner")
    product = F.col("quantity").cast("double") * F.col("unit_cost").cast("double")
    quote = product * (F.col("rate_value").cast("double") / F.lit(100.0))
    priced = rows.select("id", duty().alias("due"), round_binary_half_even()(quote).alias("quoted"))
    return (priced.where(F.col("quoted") != F.col("due"))
            .withColumn("difference", (F.col("quoted") - F.col("due")).cast(T.DecimalType(30, 2))))


def wrong_key_payment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted or paid declarations where the original payment code path
    (rate of the product whose id equals the declaration id) charges a
    different amount from the declaration's own product."""
    t = tables(spark, tables_dir)
    d = t.declarations(*PRICING_COLUMNS, where=F.col("status").isin("submitted", "paid"))
    own = with_rate(t, with_pair(t, d, how="left"), how="left", rate_id=None,
                    rate_value="_own_rate")
    coded = with_pair(t, own, product_col="id", how="left",
                      country="_k_country", category="_k_category")
    coded = with_rate(t, coded, how="left", rate_id=None, rate_value="_coded_rate",
                      country="_k_country", category="_k_category")
    zero = F.lit(Decimal("0.00")).cast(DUE_TYPE)
    correct = F.coalesce(duty("quantity", "unit_cost", "_own_rate"), zero)
    as_coded = F.coalesce(duty("quantity", "unit_cost", "_coded_rate"), zero)
    out = coded.select(F.col("id").alias("declaration_id"), correct.alias("amount_correct"),
                       as_coded.alias("amount_as_coded"))
    return (out.where(F.col("amount_correct") != F.col("amount_as_coded"))
            .withColumn("difference",
                        (F.col("amount_as_coded") - F.col("amount_correct")).cast(T.DecimalType(30, 2))))


WRONG_KEY_PAYMENT_AUDIT_SQL = f"""
WITH {sql.DECL},
x AS (SELECT d.*, p.country_id, p.category_id FROM decl d LEFT JOIN products p ON p.id = d.product_id
      WHERE d.status IN ('submitted', 'paid')),
y AS (SELECT x.id, x.quantity, x.unit_cost, {sql.rate_on('x.declaration_date')} AS r_own,
             (SELECT r.id FROM tariff_rates r JOIN products k ON k.id = x.id
               WHERE r.country_id = k.country_id AND r.category_id = k.category_id
                 AND r.effective_from <= x.declaration_date
               ORDER BY r.effective_from DESC, r.id DESC LIMIT 1) AS r_coded FROM x),
z AS (SELECT y.id AS declaration_id,
             coalesce({sql.due_sql('y.quantity', 'y.unit_cost', 'a.rate_value')}, 0) AS amount_correct,
             coalesce({sql.due_sql('y.quantity', 'y.unit_cost', 'b.rate_value')}, 0) AS amount_as_coded
      FROM y LEFT JOIN tariff_rates a ON a.id = y.r_own LEFT JOIN tariff_rates b ON b.id = y.r_coded)
SELECT declaration_id, CAST(amount_correct AS DECIMAL(29,2)) AS amount_correct,
       CAST(amount_as_coded AS DECIMAL(29,2)) AS amount_as_coded,
       CAST(amount_as_coded - amount_correct AS DECIMAL(30,2)) AS difference
FROM z WHERE amount_correct <> amount_as_coded"""
