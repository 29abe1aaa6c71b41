"""Reports on declarations, collections and rates.

Every report aggregates with partial (map-side) aggregation before its
shuffle, so a hot key (one country, category or importer holding a large
share of the rows) costs one pre-aggregated row per task rather than a
skewed partition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.dates import month_start, ntz_literal, previous_month_bounds
from dutyworks.functions.money import TOTAL_TYPE, declared_value
from dutyworks.operators.ledger import ledger, with_pair
from dutyworks.plans import sql
from dutyworks.plans.common import DEFAULT_AS_OF, ranked_top, tables
from dutyworks.session import work_root
from dutyworks.sources.tables import Tables

COLLECTED_TYPE = T.DecimalType(22, 2)


# -- collections -------------------------------------------------------------

def completed_payments(t: Tables) -> DataFrame:
    """Distinct completed payments with a payment time, and their month."""
    done = (F.col("status") == "completed") & F.col("paid_at").isNotNull()
    return (t.payments_once("declaration_id", "amount", "paid_at", where=done)
            .withColumn("month", month_start("paid_at")))


def collections_by_dimension(t: Tables, dimension: str) -> DataFrame:
    """Completed payments with the name of their declaration's product
    ``category`` or ``country``; payments that do not resolve are dropped."""
    pays = completed_payments(t)
    decl = t.declarations("product_id").select(F.col("id").alias("_decl_id"), "product_id")
    joined = pays.join(decl, pays.declaration_id == decl._decl_id, "inner")
    paired = with_pair(t, joined, how="inner")
    if dimension == "category":
        names = t.product_categories.select(
            F.col("id").alias("_dim_id"), F.col("name").alias("category"))
        return paired.join(names, paired.category_id == names._dim_id, "inner")
    names = t.countries.select(
        F.col("id").alias("_dim_id"), F.col("name").alias("country"))
    return paired.join(names, paired.country_id == names._dim_id, "inner")


def _collected() -> F.Column:
    return F.sum("amount").cast(COLLECTED_TYPE).alias("collected")


def collected_last_month(spark: SparkSession, tables_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Completed payments in the calendar month before ``as_of``'s month.

    The bounds are literals compared with the bare column, so the filter
    reaches the Parquet scan; of a store partitioned by month, only that
    month's folder is read."""
    start, end = previous_month_bounds(as_of)
    p = tables(spark, tables_dir).raw("payments", months=("paid_month", start.date(), end.date()))
    hit = p.where((F.col("status") == "completed") & (F.col("paid_at") >= ntz_literal(start))
                  & (F.col("paid_at") < ntz_literal(end)))
    return (hit.select("id", "amount").distinct()
            .agg(F.sum("amount").cast(COLLECTED_TYPE).alias("total_collected_last_month")))


COLLECTED_LAST_MONTH_SQL = f"""
WITH {sql.PAY}
SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS total_collected_last_month FROM pay
WHERE status = 'completed'
  AND paid_at >= TIMESTAMP '{previous_month_bounds(DEFAULT_AS_OF)[0]}'
  AND paid_at < TIMESTAMP '{previous_month_bounds(DEFAULT_AS_OF)[1]}'"""

_BASE_SQL = """
{pay_decl} AS (
  SELECT p.id, p.amount, CAST(date_trunc('month', p.paid_at) AS DATE) AS month,
         c.name AS category, k.name AS country
  FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT * FROM import_declarations) d ON d.id = p.declaration_id
  JOIN products pr ON pr.id = d.product_id
  LEFT JOIN product_categories c ON c.id = pr.category_id
  LEFT JOIN countries k ON k.id = pr.country_id
  WHERE p.status = 'completed' AND p.paid_at IS NOT NULL)"""
BASE_CTE = _BASE_SQL.format(pay_decl="base")


def collections_by_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected duty per month and category name (dashboard cells)."""
    rows = collections_by_dimension(tables(spark, tables_dir), "category")
    return rows.groupBy("month", "category").agg(_collected())


COLLECTIONS_BY_MONTH_CATEGORY_SQL = "WITH " + BASE_CTE + """
SELECT month, category, CAST(sum(amount) AS DECIMAL(22,2)) AS collected
FROM base WHERE category IS NOT NULL GROUP BY 1, 2"""


def collections_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected duty by month, by category and overall, in one grouping-sets
    aggregation over one scan."""
    rows = collections_by_dimension(tables(spark, tables_dir), "category")
    sets = rows.groupingSets([["month"], ["category"], []], "month", "category").agg(
        _collected(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 1, "month").when(F.col("_gid") == 2, "category")
             .otherwise("all"))
    return sets.select(level.alias("level"), "month", "category", "collected")


COLLECTIONS_TOTALS_SQL = "WITH " + BASE_CTE + """,
b AS (SELECT * FROM base WHERE category IS NOT NULL)
SELECT 'month' AS level, month, CAST(NULL AS VARCHAR) AS category,
       CAST(sum(amount) AS DECIMAL(22,2)) AS collected FROM b GROUP BY month
UNION ALL
SELECT 'category', CAST(NULL AS DATE), category, CAST(sum(amount) AS DECIMAL(22,2))
FROM b GROUP BY category
UNION ALL
SELECT 'all', CAST(NULL AS DATE), CAST(NULL AS VARCHAR), CAST(sum(amount) AS DECIMAL(22,2))
FROM b HAVING count(*) > 0"""


def top_categories(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` category names that collected the most."""
    rows = collections_by_dimension(tables(spark, tables_dir), "category")
    per = rows.groupBy("category").agg(_collected())
    top = ranked_top(per, k, [F.col("collected").desc(), F.col("category").asc()])
    return top.select("rank", "category", "collected")


TOP_CATEGORIES_SQL = "WITH " + BASE_CTE + """,
per AS (SELECT category, CAST(sum(amount) AS DECIMAL(22,2)) AS collected
        FROM base WHERE category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY collected DESC, category) AS INTEGER) AS rank,
       category, collected FROM per ORDER BY rank LIMIT 5"""


def top_categories_per_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each month, the ``k`` category names that collected the most.

    The ranking window runs on the (month, category) aggregate, partitioned
    by month, and Spark limits each window group to k rows."""
    rows = collections_by_dimension(tables(spark, tables_dir), "category")
    per = rows.groupBy("month", "category").agg(_collected())
    ordered = Window.partitionBy("month").orderBy(F.col("collected").desc(), F.col("category"))
    ranked = per.withColumn("rank", F.row_number().over(ordered).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "category", "collected")


TOP_CATEGORIES_PER_MONTH_SQL = "WITH " + BASE_CTE + """,
per AS (SELECT month, category, CAST(sum(amount) AS DECIMAL(22,2)) AS collected
        FROM base WHERE category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY collected DESC, category)
             AS INTEGER) AS rank, category, collected FROM per)
SELECT * FROM r WHERE rank <= 5"""


def collections_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected duty and payment count per month and origin country name."""
    rows = collections_by_dimension(tables(spark, tables_dir), "country")
    return rows.groupBy("month", "country").agg(
        F.count("*").alias("payments"), _collected())


COLLECTIONS_BY_COUNTRY_MONTH_SQL = "WITH " + BASE_CTE + """
SELECT month, country, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS collected
FROM base WHERE country IS NOT NULL GROUP BY 1, 2"""


def monthly_collections(t: Tables) -> DataFrame:
    return completed_payments(t).groupBy("month").agg(_collected())


def collections_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly collections with the cumulative total.  The running window
    sees one row per month only."""
    per = monthly_collections(tables(spark, tables_dir))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("running_total", F.sum("collected").over(upto).cast(T.DecimalType(32, 2)))


_MONTHLY_SQL = f"""{sql.PAY},
per AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month,
               CAST(sum(amount) AS DECIMAL(22,2)) AS collected
        FROM pay WHERE status = 'completed' AND paid_at IS NOT NULL GROUP BY 1)"""

COLLECTIONS_RUNNING_TOTAL_SQL = "WITH " + _MONTHLY_SQL + """
SELECT month, collected,
       CAST(sum(collected) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(32,2)) AS running_total FROM per"""


def collections_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected duty per month with the preceding calendar month's amount
    and the change in percent."""
    per = monthly_collections(tables(spark, tables_dir))
    prev = per.select(F.add_months("month", 1).alias("month"), F.col("collected").alias("previous"))
    joined = per.join(prev, "month", "left")
    pct = F.when(F.col("previous") != 0,
                 (F.col("collected") - F.col("previous")).cast("double")
                 / F.col("previous").cast("double") * F.lit(100.0))
    return joined.select("month", "collected", "previous", pct.alias("change_pct"))


COLLECTIONS_MONTH_OVER_MONTH_SQL = "WITH " + _MONTHLY_SQL + """
SELECT a.month, a.collected, b.collected AS previous,
       CASE WHEN b.collected <> 0 THEN CAST(a.collected - b.collected AS DOUBLE)
            / CAST(b.collected AS DOUBLE) * 100.0 END AS change_pct
FROM per a LEFT JOIN per b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


# -- declarations ------------------------------------------------------------

def declarations_with_names(t: Tables, country: bool = True, category: bool = False,
                            rows: DataFrame | None = None, columns: tuple = ()) -> DataFrame:
    """Distinct declarations (id, product_id and ``columns``; or ``rows``)
    of existing products with the country and/or category name; unresolved
    rows are dropped."""
    d = with_pair(t, t.declarations("product_id", *columns) if rows is None else rows, how="inner")
    if country:
        c = t.countries.select(F.col("id").alias("_c_id"),
                               F.col("name").alias("country"))
        d = d.join(c, d.country_id == c._c_id, "inner").drop("_c_id")
    if category:
        g = t.product_categories.select(
            F.col("id").alias("_g_id"), F.col("name").alias("category"))
        d = d.join(g, d.category_id == g._g_id, "inner").drop("_g_id")
    return d


_DECL_NAMES_SQL = f"""{sql.DECL},
dn AS (SELECT d.*, k.name AS country, c.name AS category,
              d.quantity * d.unit_cost AS value
       FROM decl d JOIN products p ON p.id = d.product_id
       LEFT JOIN countries k ON k.id = p.country_id
       LEFT JOIN product_categories c ON c.id = p.category_id)"""


def top_countries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` country names with the most declarations of any status."""
    d = declarations_with_names(tables(spark, tables_dir))
    per = d.groupBy("country").agg(F.count("*").alias("declarations_count"))
    return per.orderBy(F.col("declarations_count").desc(), F.col("country")).limit(k)


TOP_COUNTRIES_SQL = "WITH " + _DECL_NAMES_SQL + """
SELECT country, count(*) AS declarations_count FROM dn WHERE country IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""


def avg_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every rate row per category name, rounded once.

    The mean is taken in whole hundredths with integer division, so it is
    rounded exactly once (half away from zero); a decimal division would
    round first to its own scale and could round twice."""
    t = tables(spark, tables_dir)
    names = t.product_categories.select(
        F.col("id").alias("_g_id"), F.col("name").alias("category"))
    rates = t.tariff_rates.join(names, F.col("category_id") == names._g_id, "inner")
    per = rates.groupBy("category").agg(
        F.sum((F.col("rate_value") * 100).cast("bigint")).alias("_cents"),
        F.count("*").alias("_n"))
    cents = F.expr("(2 * abs(_cents) + _n) div (2 * _n)") * F.signum("_cents").cast("bigint")
    avg = (cents.cast(T.DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(T.DecimalType(9, 2))
    return (per.select("category", avg.alias("avg_rate_percent"))
            .orderBy(F.col("avg_rate_percent").desc(), F.col("category")))


AVG_RATE_BY_CATEGORY_SQL = """
WITH per AS (
  SELECT c.name AS category, sum(CAST(r.rate_value * 100 AS BIGINT)) AS s, count(*) AS n
  FROM tariff_rates r JOIN product_categories c ON c.id = r.category_id GROUP BY 1)
SELECT category,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(9,2)) AS avg_rate_percent
FROM per ORDER BY avg_rate_percent DESC, category"""


def declared_value_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations, quantity and declared value per country name and month."""
    d = declarations_with_names(tables(spark, tables_dir),
                                columns=("declaration_date", "quantity", "unit_cost"))
    return d.groupBy("country", month_start("declaration_date").alias("month")).agg(
        F.count("*").alias("declarations"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum(declared_value()).cast(TOTAL_TYPE).alias("declared_value"))


DECLARED_VALUE_BY_COUNTRY_MONTH_SQL = "WITH " + _DECL_NAMES_SQL + """
SELECT country, CAST(date_trunc('month', declaration_date) AS DATE) AS month,
       count(*) AS declarations, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(value) AS DECIMAL(38,2)) AS declared_value
FROM dn WHERE country IS NOT NULL GROUP BY 1, 2"""


def effective_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duty owed as a share of declared value per country name (ledger rows)."""
    t = tables(spark, tables_dir)
    named = declarations_with_names(t, country=True, rows=ledger(t))
    per = named.groupBy("country").agg(
        F.sum(declared_value()).cast(TOTAL_TYPE).alias("declared_value"),
        F.sum("due").cast(TOTAL_TYPE).alias("due_total"))
    pct = F.when(F.col("declared_value") != 0,
                 F.col("due_total").cast("double") / F.col("declared_value").cast("double") * 100.0)
    return per.withColumn("effective_rate_pct", pct)


EFFECTIVE_RATE_BY_COUNTRY_SQL = "WITH " + sql.LEDGER + """
SELECT k.name AS country, CAST(sum(l.quantity * l.unit_cost) AS DECIMAL(38,2)) AS declared_value,
       CAST(sum(l.due) AS DECIMAL(38,2)) AS due_total,
       CASE WHEN sum(l.quantity * l.unit_cost) <> 0 THEN
         CAST(sum(l.due) AS DOUBLE) / CAST(sum(l.quantity * l.unit_cost) AS DOUBLE) * 100.0 END
         AS effective_rate_pct
FROM ledger l JOIN products p ON p.id = l.product_id JOIN countries k ON k.id = p.country_id
GROUP BY 1"""


def declarations_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations, quantity and declared value per stored status."""
    d = tables(spark, tables_dir).declarations("status", "quantity", "unit_cost")
    return d.groupBy("status").agg(
        F.count("*").alias("declarations"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum(declared_value()).cast(TOTAL_TYPE).alias("declared_value"))


DECLARATIONS_BY_STATUS_SQL = f"""WITH {sql.DECL}
SELECT status, count(*) AS declarations, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * unit_cost) AS DECIMAL(38,2)) AS declared_value FROM decl GROUP BY 1"""


def declarations_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration counts for every combination of country, category and
    status with all subtotals; ``level`` flags the totalled dimensions
    (4 country, 2 category, 1 status)."""
    d = declarations_with_names(tables(spark, tables_dir), country=True, category=True, columns=("status",))
    cube = d.cube("country", "category", "status").agg(
        F.count("*").alias("declarations"), F.grouping_id().alias("_gid"))
    return cube.select("country", "category", "status", F.col("_gid").cast("int").alias("level"),
                       "declarations")


DECLARATIONS_CUBE_SQL = "WITH " + _DECL_NAMES_SQL + """
SELECT country, category, status, CAST(grouping(country, category, status) AS INTEGER) AS level,
       count(*) AS declarations
FROM dn WHERE country IS NOT NULL AND category IS NOT NULL
GROUP BY CUBE (country, category, status)"""


def top_products_by_declarations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products declared most often, with their names."""
    t = tables(spark, tables_dir)
    # Counted before the join: a product then has one row, however often declared.
    counts = t.declarations("product_id").groupBy("product_id").agg(F.count("*").alias("declarations"))
    per = with_pair(t, counts, how="inner").select("product_id", "declarations")
    top = ranked_top(per, k, [F.col("declarations").desc(), F.col("product_id")])
    names = t.products.select(F.col("id").alias("product_id"), "name")
    # The top-k side holds at most k rows, so it is the one broadcast.
    return (names.join(F.broadcast(top), "product_id", "inner")
            .select("rank", "product_id", "name", "declarations"))


TOP_PRODUCTS_BY_DECLARATIONS_SQL = f"""WITH {sql.DECL},
per AS (SELECT d.product_id, count(*) AS declarations FROM decl d
        JOIN products p ON p.id = d.product_id GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY declarations DESC, product_id) AS INTEGER) AS rank,
             product_id, declarations FROM per)
SELECT r.rank, r.product_id, p.name, r.declarations FROM r JOIN products p ON p.id = r.product_id
WHERE r.rank <= 10"""


def top_importers_by_duty(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users owing the most duty across the ledger."""
    rows = ledger(tables(spark, tables_dir))
    per = rows.groupBy("user_id").agg(F.sum("due").cast(TOTAL_TYPE).alias("due_total"),
                                      F.count("*").alias("declarations"))
    top = ranked_top(per, k, [F.col("due_total").desc(), F.col("user_id")])
    return top.select("rank", "user_id", "due_total", "declarations")


TOP_IMPORTERS_BY_DUTY_SQL = "WITH " + sql.LEDGER + """,
per AS (SELECT user_id, CAST(sum(due) AS DECIMAL(38,2)) AS due_total, count(*) AS declarations
        FROM ledger GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY due_total DESC, user_id) AS INTEGER) AS rank, *
      FROM per)
SELECT rank, user_id, due_total, declarations FROM r WHERE rank <= 10"""


# -- approximate aggregates --------------------------------------------------

def approx_importers_per_country(spark: SparkSession, tables_dir: str,
                                 relative_sd: float = 0.01) -> DataFrame:
    """Distinct declaring users per country name, estimated with
    HyperLogLog++ (mergeable sketches, so no per-user shuffle), next to the
    exact number of declarations."""
    d = declarations_with_names(tables(spark, tables_dir), columns=("user_id",))
    return d.groupBy("country").agg(
        F.approx_count_distinct("user_id", relative_sd).alias("importers"),
        F.count("*").alias("declarations"))


def approx_heavy_products(spark: SparkSession, tables_dir: str, share: float = 0.01,
                          slack: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all declaration rows.

    One pass over the facts: a per-product count with map-side combining (a
    product holding a third of the rows collapses to one row per task), then
    the total is the sum of the per-product counts.  Products at or above
    ``share - slack/2`` are reported; counts are exact.  Needs the session's
    checkpoint folder (see :func:`dutyworks.session.work_root`)."""
    work_root(spark)
    d = tables(spark, tables_dir).raw("import_declarations")
    # The per-product counts are checkpointed to the shared folder, so the
    # total and the cut both read them and the facts are scanned once.
    per = d.groupBy("product_id").agg(F.count("*").alias("declarations")).checkpoint()
    total = per.agg(F.sum("declarations")).first()[0] or 0
    cut = F.col("declarations") >= F.lit(total * (share - slack / 2))
    return per.where(cut).select("product_id", "declarations")


def declared_value_quantiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of declared value per category name (rank
    error at most 1/accuracy of the count)."""
    d = declarations_with_names(tables(spark, tables_dir), country=False, category=True,
                                columns=("quantity", "unit_cost"))
    q = F.percentile_approx(declared_value(), [0.25, 0.5, 0.75], accuracy)
    per = d.groupBy("category").agg(F.count("*").alias("declarations"), q.alias("_q"))
    return per.select("category", "declarations",
                      *[F.col("_q")[i].cast(TOTAL_TYPE).alias(n)
                        for i, n in enumerate(["q25", "q50", "q75"])])


def payment_latency_percentiles(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Days from filing to first completed payment: approximate percentiles
    per filing month."""
    t = tables(spark, tables_dir)
    first_paid = completed_payments(t).groupBy("declaration_id").agg(
        F.min("paid_at").alias("_first_paid"))
    d = t.declarations("declaration_date")
    joined = d.join(first_paid, d.id == first_paid.declaration_id, "inner")
    latency = F.datediff(F.col("_first_paid").cast("date"), F.col("declaration_date"))
    per = joined.groupBy(month_start("declaration_date").alias("month")).agg(
        F.count("*").alias("payments"),
        F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return per.select("month", "payments",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
