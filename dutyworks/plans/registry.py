"""Registering master data: importers, products, countries, categories,
rates and flat feeds of tariff measures.

Inserts follow the schema's keys: an insert is refused (or silently
skipped, where the original loads used ON CONFLICT DO NOTHING) when its key
already exists or appeared earlier in the same feed.  Existing rows never
change.  Generated ids are the table's largest id plus a number unique in
the feed (its ``seq``), so every table built from one feed agrees on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.dates import ntz_literal
from dutyworks.functions.money import duty, money_or_null
from dutyworks.operators.ids import id_base, new_id
from dutyworks.operators.requests import first_failing, first_seq_per_key, keep_when_accepted
from dutyworks.plans import sql
from dutyworks.plans.common import DEFAULT_NOW, tables
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables


def assess_signups(t: Tables, requests: DataFrame, base_id: int, now: dt.datetime) -> DataFrame:
    """Signup requests in ``seq`` order; emails compare exactly (case and
    white space included)."""
    existing = t.raw("users").select(F.col("email").alias("_taken")).where(F.col("_taken").isNotNull()).distinct()
    joined = requests.join(existing, requests.email == existing._taken, "left")
    candidate = F.col("email").isNotNull() & F.col("company").isNotNull() & F.col("_taken").isNull()
    ranked = first_seq_per_key(joined, "email", candidate)
    reason = first_failing(
        (F.col("email").isNull(), "missing_email"),
        (F.col("company").isNull(), "missing_company"),
        (F.col("_taken").isNotNull() | (F.col("seq") > F.col("_first_seq")), "email_taken"))
    ok = F.col("reason")
    return ranked.withColumn("reason", reason).select(
        "seq", keep_when_accepted(ok, new_id(base_id, "seq")).alias("id"),
        keep_when_accepted(ok, F.col("email")).alias("email"),
        keep_when_accepted(ok, F.col("company")).alias("company"),
        keep_when_accepted(ok, F.lit("importer")).alias("role"),
        keep_when_accepted(ok, ntz_literal(now)).alias("created_at"),
        "reason")


def register_importers(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                       out_dir: str | None = None) -> DataFrame:
    """Register importers from signup requests, refusing emails in use."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "register_importers"))
    result = store.write("signup_results",
                         assess_signups(t, t.signup_requests, id_base(t.raw("users")), now))
    store.append("users", result.where(F.col("reason").isNull()).drop("seq", "reason"))
    store.append("quarantine", result.where(F.col("reason").isNotNull()).select("seq", "reason"))
    return result


def assess_products(t: Tables, requests: DataFrame, base_id: int) -> DataFrame:
    """Product requests (seq, name, hs_code, category_id, country_id):
    both references must exist; duplicates of existing products are fine."""
    cats = t.raw("product_categories").select(F.col("id").alias("_cat"))
    ctry = t.raw("countries").select(F.col("id").alias("_ctry"))
    j = (requests.join(cats, requests.category_id == cats._cat, "left")
         .join(ctry, requests.country_id == ctry._ctry, "left"))
    reason = first_failing(
        (F.col("name").isNull() | F.col("hs_code").isNull(), "missing_field"),
        (F.col("_cat").isNull(), "unknown_category"),
        (F.col("_ctry").isNull(), "unknown_country"))
    ok = F.col("reason")
    return j.withColumn("reason", reason).select(
        "seq", keep_when_accepted(ok, new_id(base_id, "seq")).alias("id"),
        keep_when_accepted(ok, F.col("name")).alias("name"),
        keep_when_accepted(ok, F.col("hs_code")).alias("hs_code"),
        keep_when_accepted(ok, F.col("category_id")).alias("category_id"),
        keep_when_accepted(ok, F.col("country_id")).alias("country_id"),
        "reason")


def register_products(t: Tables, requests: DataFrame, out_dir: str) -> DataFrame:
    """Register products; accepted rows are appended to ``products`` in
    ``out_dir``.  Returns seq, id, name, hs_code, reason."""
    store = OutputStore(t.spark, out_dir)
    result = store.write("product_results", assess_products(t, requests, id_base(t.raw("products"))))
    store.append("products", result.where(F.col("reason").isNull()).drop("seq", "reason"))
    return result.select("seq", "id", "name", "hs_code", "reason")


# Master-data feeds: (table, key column, name column) per loadable table.
MASTER_TABLES = {
    "users": ("email", "company"),
    "countries": ("iso_code", "name"),
    "product_categories": ("name", "name"),
}


def load_master_data(t: Tables, feed: DataFrame, out_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Bulk-load users, countries and categories from ``feed`` (seq,
    table_name, key, name, role).  A row is inserted unless its key exists
    or appeared earlier in the feed; existing rows win.  Returns the
    inserted rows (table_name, id, key, name); skipped rows are written to
    ``skipped``."""
    store = OutputStore(t.spark, out_dir)
    inserted, skipped = [], []
    for table, (key_col, name_col) in MASTER_TABLES.items():
        rows = feed.where(F.col("table_name") == table)
        existing = t.raw(table).select(F.col(key_col).alias("_existing")).distinct()
        j = rows.join(existing, rows.key == existing._existing, "left")
        ranked = first_seq_per_key(j, "key", F.col("_existing").isNull() & F.col("key").isNotNull())
        new = F.col("_existing").isNull() & (F.col("seq") == F.col("_first_seq"))
        base = id_base(t.raw(table))
        flagged = ranked.withColumn("_new", new)
        inserted.append(flagged.where("_new").select(
            F.lit(table).alias("table_name"), new_id(base, "seq").alias("id"), "key", "name", "role"))
        skipped.append(flagged.where(~F.col("_new")).select("seq", "table_name", "key"))
    result = store.write("inserted", inserted[0].unionByName(inserted[1]).unionByName(inserted[2]))
    store.write("skipped", skipped[0].unionByName(skipped[1]).unionByName(skipped[2]))
    users = result.where(F.col("table_name") == "users")
    store.append("users", users.select("id", F.col("key").alias("email"), F.col("name").alias("company"),
                                       "role", ntz_literal(now).alias("created_at")))
    store.append("countries", result.where(F.col("table_name") == "countries").select(
        "id", "name", F.col("key").alias("iso_code")))
    store.append("product_categories", result.where(F.col("table_name") == "product_categories").select(
        "id", "name"))
    return result.select("table_name", "id", "key", "name")


def measures_once(measures: DataFrame) -> DataFrame:
    """The measures feed with each ``seq`` once (rows sharing it are copies)."""
    return measures.distinct()


def new_countries(countries: DataFrame, measures: DataFrame) -> DataFrame:
    """Countries named by the feed whose exact ISO code is unknown; name from
    the code's lowest-seq row; codes not exactly two characters are ignored."""
    feed = measures.where(F.length("iso_code") == 2)
    per_code = feed.groupBy("iso_code").agg(F.min(F.struct("seq", "country")).alias("_first"))
    known = countries.select(F.col("iso_code").alias("_known")).distinct()
    fresh = per_code.join(known, per_code.iso_code == known._known, "left_anti")
    base = id_base(countries)
    return fresh.select(new_id(base, F.col("_first.seq")).alias("id"),
                        F.col("_first.country").alias("name"), "iso_code")


def merge_countries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the feed's countries whose ISO code is not yet known."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "merge_countries"))
    return store.append("countries", new_countries(t.countries, t.tariff_measures))


def new_categories(categories: DataFrame, measures: DataFrame) -> DataFrame:
    """Category names in the feed that no category has exactly."""
    per_name = measures.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.min("seq").alias("_seq"))
    known = categories.select(F.col("name").alias("_known")).distinct()
    fresh = per_name.join(known, per_name.category == known._known, "left_anti")
    base = id_base(categories)
    return fresh.select(new_id(base, "_seq").alias("id"), F.col("category").alias("name"))


def merge_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the feed's categories that do not exist under that exact name."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "merge_categories"))
    return store.append("product_categories", new_categories(t.product_categories, t.tariff_measures))


def assess_rate_requests(t: Tables, requests: DataFrame, base_id: int) -> DataFrame:
    """Rate requests (seq, country_id, category_id, rate_value,
    effective_from): both ids must exist.  Existing rates are never edited."""
    ctry = t.raw("countries").select(F.col("id").alias("_ctry"))
    cats = t.raw("product_categories").select(F.col("id").alias("_cat"))
    j = (requests.join(ctry, requests.country_id == ctry._ctry, "left")
         .join(cats, requests.category_id == cats._cat, "left"))
    reason = first_failing((F.col("_ctry").isNull(), "unknown_country"),
                           (F.col("_cat").isNull(), "unknown_category"))
    ok = F.col("reason")
    return j.withColumn("reason", reason).select(
        "seq", keep_when_accepted(ok, new_id(base_id, "seq")).alias("id"),
        *[keep_when_accepted(ok, F.col(c)).alias(c)
          for c in ["country_id", "category_id", "rate_value", "effective_from"]],
        "reason")


def publish_rates(t: Tables, requests: DataFrame, out_dir: str) -> DataFrame:
    """Append accepted rate changes to ``tariff_rates`` in ``out_dir``."""
    store = OutputStore(t.spark, out_dir)
    result = store.write("rate_results", assess_rate_requests(t, requests, id_base(t.raw("tariff_rates"))))
    store.append("tariff_rates", result.where(F.col("reason").isNull()).drop("seq", "reason"))
    return result


def assess_measures(t: Tables, measures: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """Normalise a flat feed of measures into rows for six tables.

    Returns ``result`` (one row per seq) and the new rows of countries,
    product_categories, products, tariff_rates, import_declarations and
    payments."""
    today = now.date()
    feed = measures_once(measures)
    ok_code = F.coalesce(F.length("iso_code") == 2, F.lit(False))
    countries = new_countries(t.raw("countries"), feed)
    all_countries = t.raw("countries").select("id", "iso_code").unionByName(countries.select("id", "iso_code"))
    cats = new_categories(t.raw("product_categories"), feed.where(ok_code))
    all_cats = (t.raw("product_categories").select("id", "name").unionByName(cats)
                .groupBy("name").agg(F.min("id").alias("_cat_id")))
    by_code = all_countries.groupBy("iso_code").agg(F.min("id").alias("_country_id"))
    j = (feed.join(by_code, "iso_code", "left")
         .join(all_cats, feed.category == all_cats.name, "left").drop("name"))
    importer = (t.raw("users").where(F.col("role") == "importer").agg(F.min("id")).first()[0])
    bases = {name: id_base(t.raw(name)) for name in
             ("products", "tariff_rates", "import_declarations", "payments")}
    has_importer = importer is not None
    amount = money_or_null(duty("quantity", "unit_cost", "rate_value"))
    reason = F.when(~ok_code, "bad_iso_code").when(amount.isNull(), "amount_overflow")
    valid = reason.isNull()
    result = j.select(
        "seq", "country", "iso_code", "category", "product", "hs_code", "rate_value", "quantity",
        "unit_cost",
        F.when(ok_code, F.col("_country_id")).alias("country_id"),
        F.when(ok_code, F.col("_cat_id")).alias("category_id"),
        F.when(valid, new_id(bases["products"], "seq")).alias("product_id"),
        F.when(valid, new_id(bases["tariff_rates"], "seq")).alias("rate_id"),
        F.when(valid & F.lit(has_importer), new_id(bases["import_declarations"], "seq")).alias("declaration_id"),
        F.when(valid & F.lit(has_importer), new_id(bases["payments"], "seq")).alias("payment_id"),
        F.when(valid & F.lit(has_importer), amount).alias("amount"),
        reason.alias("reason"))
    return {"result": result, "countries": countries, "product_categories": cats,
            "importer": importer, "today": today}


def load_tariff_measures(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                         out_dir: str | None = None) -> DataFrame:
    """Load the measures feed: merge origin and category, add a product and
    a rate effective today, and record one paid shipment per row by the
    lowest-id importer.  Where the duty is too large for a payment, only origin
    and category are merged."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "load_tariff_measures"))
    parts = assess_measures(t, t.tariff_measures, now)
    result = store.write("measure_results", parts["result"])
    store.append("countries", parts["countries"])
    store.append("product_categories", parts["product_categories"])
    ok = result.where(F.col("reason").isNull())
    store.append("products", ok.select(F.col("product_id").alias("id"), F.col("product").alias("name"),
                                       "hs_code", "category_id", "country_id"))
    store.append("tariff_rates", ok.select(F.col("rate_id").alias("id"), "country_id", "category_id",
                                           "rate_value", F.lit(parts["today"]).alias("effective_from")))
    shipped = ok.where(F.col("declaration_id").isNotNull())
    store.append("import_declarations", shipped.select(
        F.col("declaration_id").alias("id"), F.lit(parts["importer"]).cast("bigint").alias("user_id"),
        "product_id", "quantity", "unit_cost", F.lit("paid").alias("status"),
        F.lit(parts["today"]).alias("declaration_date")))
    store.append("payments", shipped.select(
        F.col("payment_id").alias("id"), "declaration_id", "amount", F.lit("completed").alias("status"),
        ntz_literal(now).alias("paid_at")))
    store.append("quarantine", result.where(F.col("reason").isNotNull()))
    return result.select("seq", "country_id", "category_id", "product_id", "rate_id", "declaration_id",
                         "payment_id", "amount", "reason")


REGISTER_IMPORTERS_SQL = f"""
WITH r AS (SELECT s.*, EXISTS (SELECT 1 FROM users u WHERE u.email = s.email) AS taken FROM signup_requests s),
f AS (SELECT email, min(seq) AS first_seq FROM r WHERE email IS NOT NULL AND company IS NOT NULL AND NOT taken
      GROUP BY 1),
w AS (SELECT r.*, CASE WHEN r.email IS NULL THEN 'missing_email' WHEN r.company IS NULL THEN 'missing_company'
                       WHEN r.taken OR r.seq > f.first_seq THEN 'email_taken' END AS why
      FROM r LEFT JOIN f ON f.email = r.email)
SELECT seq, CASE WHEN why IS NULL THEN (SELECT coalesce(max(id), 0) FROM users) + seq END AS id,
       CASE WHEN why IS NULL THEN email END AS email, CASE WHEN why IS NULL THEN company END AS company,
       CASE WHEN why IS NULL THEN 'importer' END AS role,
       CASE WHEN why IS NULL THEN TIMESTAMP '{DEFAULT_NOW}' END AS created_at, why AS reason
FROM w"""

MERGE_COUNTRIES_SQL = """
WITH f AS (SELECT iso_code, arg_min(country, seq) AS name, min(seq) AS s FROM tariff_measures
           WHERE length(iso_code) = 2 GROUP BY 1)
SELECT (SELECT coalesce(max(id), 0) FROM countries) + s AS id, name, iso_code FROM f
WHERE iso_code NOT IN (SELECT iso_code FROM countries WHERE iso_code IS NOT NULL)"""

MERGE_CATEGORIES_SQL = """
WITH f AS (SELECT category, min(seq) AS s FROM tariff_measures WHERE category IS NOT NULL GROUP BY 1)
SELECT (SELECT coalesce(max(id), 0) FROM product_categories) + s AS id, category AS name FROM f
WHERE category NOT IN (SELECT name FROM product_categories WHERE name IS NOT NULL)"""


LOAD_TARIFF_MEASURES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM tariff_measures),
valid AS (SELECT * FROM f WHERE length(iso_code) = 2),
newc AS (SELECT iso_code, min(seq) AS s FROM valid
         WHERE iso_code NOT IN (SELECT iso_code FROM countries WHERE iso_code IS NOT NULL) GROUP BY 1),
allc AS (SELECT iso_code, min(id) AS cid FROM (
           SELECT id, iso_code FROM countries
           UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM countries) + s, iso_code FROM newc) GROUP BY 1),
newg AS (SELECT category, min(seq) AS s FROM valid
         WHERE category NOT IN (SELECT name FROM product_categories WHERE name IS NOT NULL) GROUP BY 1),
allg AS (SELECT name, min(id) AS gid FROM (
           SELECT id, name FROM product_categories
           UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM product_categories) + s, category FROM newg)
         GROUP BY 1),
imp AS (SELECT min(id) AS uid FROM users WHERE role = 'importer'),
x AS (SELECT f.*, length(f.iso_code) = 2 AS ok, c.cid, g.gid, (SELECT uid FROM imp) AS uid,
             TRY_CAST({sql.due_sql()} AS DECIMAL(12,2)) AS amount
      FROM f LEFT JOIN allc c ON c.iso_code = f.iso_code LEFT JOIN allg g ON g.name = f.category),
y AS (SELECT *, CASE WHEN NOT ok OR ok IS NULL THEN 'bad_iso_code' WHEN amount IS NULL THEN 'amount_overflow' END AS reason FROM x)
SELECT seq,
       CASE WHEN ok THEN cid END AS country_id,
       CASE WHEN ok THEN gid END AS category_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM products) + seq END AS product_id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM tariff_rates) + seq END AS rate_id,
       CASE WHEN reason IS NULL AND uid IS NOT NULL THEN (SELECT coalesce(max(id), 0) FROM import_declarations) + seq END
         AS declaration_id,
       CASE WHEN reason IS NULL AND uid IS NOT NULL THEN (SELECT coalesce(max(id), 0) FROM payments) + seq END AS payment_id,
       CASE WHEN reason IS NULL AND uid IS NOT NULL THEN amount END AS amount,
       reason
FROM y"""
