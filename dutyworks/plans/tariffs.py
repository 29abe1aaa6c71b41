"""Reports on the tariff schedule itself: ties, changes, future and missing
rates, and the schedule as a month grid.  They work on the rate log, a
dimension whose size does not grow with the facts; only the effect of changes
reads declarations, summed per pair and day first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.money import TOTAL_TYPE, declared_value
from dutyworks.operators.ledger import priced
from dutyworks.operators.rates import PAIR, rate_periods
from dutyworks.plans import sql
from dutyworks.plans.common import DEFAULT_AS_OF, tables
from dutyworks.plans.ledger import current_rates_frame


def rate_tie_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pair, date) combinations carrying several rates, and the one used."""
    r = tables(spark, tables_dir).tariff_rates
    per = r.groupBy(*PAIR, "effective_from").agg(
        F.count("*").alias("rates"), F.sort_array(F.collect_list("id")).alias("rate_ids"),
        F.max(F.struct("id", "rate_value")).alias("_chosen"))
    return per.where(F.col("rates") >= 2).select(
        *PAIR, "effective_from", "rates", "rate_ids",
        F.col("_chosen.id").alias("chosen_id"), F.col("_chosen.rate_value").alias("chosen_value"))


RATE_TIE_DATES_SQL = """
SELECT country_id, category_id, effective_from, count(*) AS rates, list_sort(list(id)) AS rate_ids,
       max(id) AS chosen_id, arg_max(rate_value, id) AS chosen_value
FROM tariff_rates GROUP BY 1, 2, 3 HAVING count(*) >= 2"""


def rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the rate in force per pair, with old and new value."""
    p = rate_periods(tables(spark, tables_dir).tariff_rates)
    prev = F.lag("rate_value").over(Window.partitionBy(*PAIR).orderBy("effective_from"))
    return (p.withColumn("previous_value", prev).where(F.col("previous_value").isNotNull())
            .select(*PAIR, "effective_from", "previous_value",
                    F.col("rate_value").alias("new_value"),
                    (F.col("rate_value") - F.col("previous_value")).cast(T.DecimalType(6, 2))
                    .alias("change")))


RATE_CHANGES_SQL = """
WITH per_day AS (SELECT country_id, category_id, effective_from, arg_max(rate_value, id) AS v
                 FROM tariff_rates GROUP BY 1, 2, 3),
l AS (SELECT *, lag(v) OVER (PARTITION BY country_id, category_id ORDER BY effective_from) AS pv
      FROM per_day)
SELECT country_id, category_id, effective_from, pv AS previous_value, v AS new_value,
       CAST(v - pv AS DECIMAL(6,2)) AS change FROM l WHERE pv IS NOT NULL"""


def rate_change_effect(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Imports and duty in the ``days`` after each change of a rate, next to those
    before it.  Drafts don't count, and changes too close to the first or last
    declaration are left out."""
    t = tables(spark, tables_dir)
    filed = F.col("status") != "draft"
    first, last = t.raw("import_declarations").where(filed).agg(F.min("declaration_date"), F.max("declaration_date")).first()
    per_day = priced(t, t.declarations(where=filed), how="left").groupBy(
        F.col("country_id").alias("_country"), F.col("category_id").alias("_category"), F.col("declaration_date").alias("_day")).agg(
        F.count("*").alias("declarations"), F.sum(declared_value()).alias("value"), F.sum("due").alias("due"))
    changes = rate_changes(spark, t).where(F.col("change") != 0).drop("change").where(
        (F.date_sub("effective_from", days) >= F.lit(first)) & (F.date_add("effective_from", days - 1) <= F.lit(last)))
    apart = F.datediff("_day", "effective_from")
    near = (F.col("country_id") == F.col("_country")) & (F.col("category_id") == F.col("_category")) & (apart >= -days) & (apart < days)
    types = {"declarations": T.LongType(), "value": TOTAL_TYPE, "due": TOTAL_TYPE}
    sums = [F.coalesce(F.sum(F.when((apart < 0) == (side == "before"), F.col(name))), F.lit(0)).cast(kind).alias(f"{name}_{side}")
            for name, kind in types.items() for side in ("before", "after")]
    return changes.join(per_day, near, "left").groupBy(*changes.columns).agg(*sums)


RATE_CHANGE_EFFECT_SQL = f"""WITH changes AS ({RATE_CHANGES_SQL}),
{sql.DECL},{sql.DECL_RATE},
d AS (SELECT d.*, p.country_id, p.category_id, CAST(d.quantity AS DECIMAL(20,0)) * d.unit_cost AS value,
             {sql.due_sql("d.quantity", "d.unit_cost", "r.rate_value")} AS due
      FROM decl d LEFT JOIN products p ON p.id = d.product_id LEFT JOIN decl_rate r ON r.decl_id = d.id WHERE d.status <> 'draft'),
ends AS (SELECT min(declaration_date) AS a, max(declaration_date) AS b FROM d),
c AS (SELECT changes.* FROM changes, ends WHERE change <> 0 AND effective_from - 90 >= a AND effective_from + 89 <= b)
SELECT c.country_id, c.category_id, c.effective_from, c.previous_value, c.new_value,
       count(d.id) FILTER (declaration_date < effective_from) AS declarations_before,
       count(d.id) FILTER (declaration_date >= effective_from) AS declarations_after,
       CAST(coalesce(sum(value) FILTER (declaration_date < effective_from), 0) AS DECIMAL(38,2)) AS value_before,
       CAST(coalesce(sum(value) FILTER (declaration_date >= effective_from), 0) AS DECIMAL(38,2)) AS value_after,
       CAST(coalesce(sum(due) FILTER (declaration_date < effective_from), 0) AS DECIMAL(38,2)) AS due_before,
       CAST(coalesce(sum(due) FILTER (declaration_date >= effective_from), 0) AS DECIMAL(38,2)) AS due_after
FROM c LEFT JOIN d ON d.country_id = c.country_id AND d.category_id = c.category_id
                  AND declaration_date >= effective_from - 90 AND declaration_date < effective_from + 90
GROUP BY ALL"""


def future_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rate rows taking effect after ``as_of``, next to the rate in force then."""
    r = tables(spark, tables_dir).tariff_rates
    now = current_rates_frame(r, as_of).select(*PAIR, F.col("rate_value").alias("current_value"))
    return r.where(F.col("effective_from") > F.lit(as_of)).join(now, PAIR, "left").select(
        "id", *PAIR, "rate_value", "effective_from", "current_value")


FUTURE_RATES_SQL = f"""
WITH cur AS (SELECT country_id, category_id, arg_max(rate_value, (effective_from, id)) AS current_value
             FROM tariff_rates WHERE effective_from <= DATE '{DEFAULT_AS_OF}' GROUP BY 1, 2)
SELECT r.id, r.country_id, r.category_id, r.rate_value, r.effective_from, c.current_value
FROM tariff_rates r LEFT JOIN cur c ON c.country_id = r.country_id AND c.category_id = r.category_id
WHERE r.effective_from > DATE '{DEFAULT_AS_OF}'"""


def unrated_pairs(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of existing products with no rate in force on ``as_of``."""
    t = tables(spark, tables_dir)
    used = t.products.groupBy(*PAIR).agg(F.count("*").alias("products"))
    per_pair = t.tariff_rates.groupBy(*PAIR).agg(
        F.min("effective_from").alias("_first"))
    joined = used.join(per_pair, PAIR, "left")
    missing = joined.where(F.col("_first").isNull() | (F.col("_first") > F.lit(as_of)))
    reason = F.when(F.col("_first").isNull(), "no_rates").otherwise("only_future")
    return missing.select(*PAIR, "products", reason.alias("reason"))


UNRATED_PAIRS_SQL = f"""
WITH used AS (SELECT country_id, category_id, count(*) AS products FROM products GROUP BY 1, 2),
f AS (SELECT country_id, category_id, min(effective_from) AS first FROM tariff_rates GROUP BY 1, 2)
SELECT u.country_id, u.category_id, u.products,
       CASE WHEN f.first IS NULL THEN 'no_rates' ELSE 'only_future' END AS reason
FROM used u LEFT JOIN f ON f.country_id = u.country_id AND f.category_id = u.category_id
WHERE f.first IS NULL OR f.first > DATE '{DEFAULT_AS_OF}'"""


GRID_FIRST = dt.date(2021, 1, 1)
GRID_LAST = dt.date(2025, 12, 1)


def rate_schedule_by_month(spark: SparkSession, tables_dir: str,
                           first_month: dt.date = GRID_FIRST, last_month: dt.date = GRID_LAST) -> DataFrame:
    """The rate in force for every pair on the first day of each month.

    Each validity period is expanded to the month starts it contains, so the
    grid is built without pairing every pair with every month."""
    p = rate_periods(tables(spark, tables_dir).tariff_rates)
    start = F.when(F.dayofmonth("effective_from") == 1, F.col("effective_from")).otherwise(
        F.add_months(F.trunc("effective_from", "month"), 1))
    start = F.greatest(start, F.lit(first_month))
    end = F.trunc(F.date_sub(F.col("effective_to"), 1), "month")
    end = F.least(F.coalesce(end, F.lit(last_month)), F.lit(last_month))
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    return p.select(*PAIR, F.explode(months).alias("month"), "rate_id", "rate_value")


RATE_SCHEDULE_BY_MONTH_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2025-12-02', INTERVAL 1 MONTH) t(m)),
pairs AS (SELECT DISTINCT country_id, category_id FROM tariff_rates),
c AS (SELECT p.country_id, p.category_id, m.month, r.id AS rate_id, r.rate_value,
             row_number() OVER (PARTITION BY p.country_id, p.category_id, m.month
                                ORDER BY r.effective_from DESC, r.id DESC) AS rn
      FROM pairs p, months m JOIN tariff_rates r ON r.country_id = p.country_id
       AND r.category_id = p.category_id AND r.effective_from <= m.month)
SELECT country_id, category_id, month, rate_id, rate_value FROM c WHERE rn = 1"""


def product_current_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every product with the rate in force for its pair on ``as_of`` (NULL
    when none): the tariff an importer sees when picking a product."""
    t = tables(spark, tables_dir)
    p = t.products.select(F.col("id").alias("product_id"), "name", "hs_code", *PAIR)
    rates = current_rates_frame(t.tariff_rates, as_of)
    return p.join(rates, PAIR, "left").select(
        "product_id", "name", "hs_code", *PAIR, "rate_id", "rate_value", "effective_from")


PRODUCT_CURRENT_RATES_SQL = f"""
WITH cur AS (SELECT country_id, category_id, id AS rate_id, rate_value, effective_from FROM (
  SELECT *, row_number() OVER (PARTITION BY country_id, category_id ORDER BY effective_from DESC, id DESC) AS rn
  FROM tariff_rates WHERE effective_from <= DATE '{DEFAULT_AS_OF}') WHERE rn = 1)
SELECT p.id AS product_id, p.name, p.hs_code, p.country_id, p.category_id, c.rate_id, c.rate_value, c.effective_from
FROM products p LEFT JOIN cur c ON c.country_id = p.country_id AND c.category_id = p.category_id"""
