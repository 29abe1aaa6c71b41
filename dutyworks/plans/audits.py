"""Audits of payments, callbacks, requests and identities.

Per-declaration and per-burst logic uses windows and aggregates partitioned
by the declaration (or payment) id, whose groups stay small; nothing is
ordered globally.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.dates import seconds_between
from dutyworks.functions.text import trimmed
from dutyworks.operators.ledger import priced
from dutyworks.operators.sessions import sessionize
from dutyworks.plans import sql
from dutyworks.plans.common import DEFAULT_AS_OF, tables
from dutyworks.plans.importers import paid_per_declaration
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore

COLLECTED_TYPE = T.DecimalType(22, 2)


def latest_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declaration: payment attempts, the latest one, and what was collected."""
    t = tables(spark, tables_dir)
    p = t.payments_once("declaration_id", "status", "amount")
    per = p.groupBy("declaration_id").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("id", "status")).alias("_last"),
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("_collected"))
    d = t.declarations("status")
    joined = d.join(per, d.id == per.declaration_id, "left")
    return joined.select(
        F.col("id").alias("declaration_id"), "status",
        F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"),
        F.col("_last.id").alias("last_payment_id"),
        F.col("_last.status").alias("last_status"),
        F.coalesce(F.col("_collected").cast(COLLECTED_TYPE),
                   F.lit(Decimal("0.00")).cast(COLLECTED_TYPE)).alias("collected"))


LATEST_PAYMENT_STATUS_SQL = f"""WITH {sql.DECL}, {sql.PAY},
per AS (SELECT declaration_id, count(*) AS attempts, max(id) AS last_id,
               sum(amount) FILTER (WHERE status = 'completed') AS collected
        FROM pay GROUP BY 1)
SELECT d.id AS declaration_id, d.status, coalesce(per.attempts, 0) AS attempts,
       per.last_id AS last_payment_id, lp.status AS last_status,
       CAST(coalesce(per.collected, 0) AS DECIMAL(22,2)) AS collected
FROM decl d LEFT JOIN per ON per.declaration_id = d.id LEFT JOIN pay lp ON lp.id = per.last_id"""


def failed_then_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations with a failed payment before their first completed one."""
    p = tables(spark, tables_dir).payments_once("declaration_id", "status")
    firsts = p.where(F.col("status") == "completed").groupBy("declaration_id").agg(
        F.min("id").alias("first_completed_id"))
    failed = p.where(F.col("status") == "failed")
    before = failed.join(firsts, "declaration_id").where(F.col("id") < F.col("first_completed_id"))
    return before.groupBy("declaration_id", "first_completed_id").agg(
        F.count("*").alias("failed_before"))


FAILED_THEN_COMPLETED_SQL = f"""WITH {sql.PAY},
f AS (SELECT declaration_id, min(id) AS first_completed_id FROM pay WHERE status = 'completed' GROUP BY 1)
SELECT f.declaration_id, f.first_completed_id, count(*) AS failed_before
FROM f JOIN pay p ON p.declaration_id = f.declaration_id AND p.status = 'failed'
 AND p.id < f.first_completed_id GROUP BY 1, 2"""


AGE_BUCKETS = ("0-30", "31-90", "91-365", "over_365")


def pending_payment_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pending payments bucketed by how long their declaration has waited."""
    t = tables(spark, tables_dir)
    p = t.payments_once("declaration_id", "amount", where=F.col("status") == "pending")
    d = t.declarations("declaration_date").select(F.col("id").alias("_decl_id"), "declaration_date")
    joined = p.join(d, p.declaration_id == d._decl_id, "inner")
    age = F.datediff(F.lit(as_of), F.col("declaration_date"))
    bucket = (F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365")
              .otherwise("over_365"))
    return joined.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("payments"), F.sum("amount").cast(COLLECTED_TYPE).alias("amount"))


PENDING_PAYMENT_AGING_SQL = f"""WITH {sql.DECL}, {sql.PAY},
a AS (SELECT p.amount, DATE '{DEFAULT_AS_OF}' - d.declaration_date AS age
      FROM pay p JOIN decl d ON d.id = p.declaration_id WHERE p.status = 'pending')
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365'
            ELSE 'over_365' END AS bucket, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM a GROUP BY 1"""


def distinct_callbacks(callbacks: DataFrame) -> DataFrame:
    """One row per callback ``seq``: its earliest copy, taken whole (ties on
    arrival time broken by the other columns, NULLs first)."""
    first = F.min(F.struct("received_at", "ts", "payment_id", "outcome"))
    return callbacks.groupBy("seq").agg(first.alias("_c")).select(
        "seq", "_c.payment_id", "_c.outcome", "_c.ts", "_c.received_at")


def late_callbacks(spark: SparkSession, tables_dir: str, limit_hours: int = 1) -> DataFrame:
    """Callbacks that arrived more than ``limit_hours`` after their outcome."""
    cb = distinct_callbacks(tables(spark, tables_dir).payment_callbacks)
    late = cb.where(F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(limit_hours)} HOURS"))
    return late.select("seq", "payment_id", "outcome", "ts", "received_at",
                       seconds_between("ts", "received_at").alias("delay_seconds"))


LATE_CALLBACKS_SQL = "WITH " + sql.CALLBACKS_ONCE + """
SELECT seq, payment_id, outcome, ts, received_at,
       CAST(floor(epoch_us(received_at - ts) / 1000000) AS BIGINT) AS delay_seconds
FROM c WHERE received_at > ts + INTERVAL 1 HOUR"""


def double_click_requests(spark: SparkSession, tables_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Bursts of payment requests for one declaration, each request less
    than ``gap_seconds`` after the previous one.  Bursts are found per
    (declaration, minute) and stitched across minutes, so one declaration
    with a flood of requests still spreads over many tasks."""
    r = tables(spark, tables_dir).payment_requests
    numbered = sessionize(r, "declaration_id", "requested_at", "seq", gap_seconds, out="_burst")
    bursts = numbered.groupBy("declaration_id", "_burst").agg(
        F.min(F.struct("requested_at", "seq")).alias("_first"),
        F.max("requested_at").alias("ended"), F.count("*").alias("requests"))
    return bursts.where(F.col("requests") >= 2).select(
        "declaration_id", F.col("_first.seq").alias("first_seq"),
        F.col("_first.requested_at").alias("started"), "ended", "requests")


DOUBLE_CLICK_REQUESTS_SQL = """
WITH o AS (SELECT *, lag(requested_at) OVER (PARTITION BY declaration_id ORDER BY requested_at, seq) AS prev
           FROM payment_requests),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR requested_at >= prev + INTERVAL 10 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY declaration_id ORDER BY requested_at, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM o)
SELECT declaration_id, arg_min(seq, (requested_at, seq)) AS first_seq, min(requested_at) AS started,
       max(requested_at) AS ended, count(*) AS requests
FROM f GROUP BY declaration_id, burst HAVING count(*) >= 2"""


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid declarations (or ones with completed payments) whose completed
    payments differ from the ledger's duty, with the finding."""
    t = tables(spark, tables_dir)
    rows = priced(t, how="left").select("id", "status", "due")
    paid = paid_per_declaration(t)
    joined = rows.join(paid, rows.id == paid.declaration_id, "left")
    considered = joined.where((F.col("status") == "paid") | F.col("declaration_id").isNotNull())
    paid_amount = F.coalesce(F.col("_paid"), F.lit(0)).cast(COLLECTED_TYPE)
    has_completed = F.col("declaration_id").isNotNull()
    out = considered.select(F.col("id").alias("declaration_id"), "status", "due",
                            paid_amount.alias("paid"), has_completed.alias("_has"))
    out = out.withColumn("difference", (F.col("paid") - F.col("due")).cast(T.DecimalType(30, 2)))
    finding = (F.when(F.col("due").isNull(), "unrated")
               .when((F.col("status") == "paid") != F.col("_has"), "status_mismatch")
               .when(F.col("paid") < F.col("due"), "underpaid")
               .when(F.col("paid") > F.col("due"), "overpaid"))
    return (out.withColumn("finding", finding).where(F.col("finding").isNotNull())
            .drop("_has"))


RECONCILE_PAYMENTS_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + """,
paid AS (SELECT declaration_id, sum(amount) AS paid
         FROM (SELECT DISTINCT * FROM payments) WHERE status = 'completed' GROUP BY 1),
x AS (SELECT d.id AS declaration_id, d.status,
             """ + sql.due_sql('d.quantity', 'd.unit_cost', 'r.rate_value') + """ AS due,
             CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid, p.declaration_id IS NOT NULL AS has
      FROM decl d LEFT JOIN decl_rate r ON r.decl_id = d.id LEFT JOIN paid p ON p.declaration_id = d.id
      WHERE d.status = 'paid' OR p.declaration_id IS NOT NULL),
y AS (SELECT declaration_id, status, due, paid, CAST(paid - due AS DECIMAL(30,2)) AS difference,
             CASE WHEN due IS NULL THEN 'unrated'
                  WHEN (status = 'paid') <> has THEN 'status_mismatch'
                  WHEN paid < due THEN 'underpaid' WHEN paid > due THEN 'overpaid' END AS finding
      FROM x)
SELECT * FROM y WHERE finding IS NOT NULL"""


def duplicate_rows_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ids carried by several rows of a fact table, and whether the copies
    are identical in every column.

    Repeated ids are found first, and written to the run folder; only their rows
    are compared.  Bare ids are dealt out before they are counted, so that no task
    keeps count of all ids in its part of a large file."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "duplicate_rows_report"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = []
    for name in ("import_declarations", "payments"):
        df = t.raw(name)
        counted = df.select(F.col("id").alias("_id")).repartition(tasks, "_id").groupBy("_id").agg(F.count("*").alias("copies"))
        repeated = store.write(f"{name}_repeated", counted.where(F.col("copies") > 1))
        whole = F.struct(*[F.col(c) for c in df.columns])
        per = (df.join(repeated, df.id.eqNullSafe(repeated._id)).groupBy("id", "copies")
               .agg(F.count_distinct(whole).alias("_variants")))
        parts.append(per.select(F.lit(name).alias("table_name"), "id", "copies", (F.col("_variants") == 1).alias("identical")))
    return parts[0].unionByName(parts[1])


DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'import_declarations' AS table_name, id, count(*) AS copies,
       count(DISTINCT (user_id, product_id, quantity, unit_cost, status, declaration_date)) = 1 AS identical
FROM import_declarations GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'payments', id, count(*), count(DISTINCT (declaration_id, amount, status, paid_at)) = 1
FROM payments GROUP BY id HAVING count(*) > 1"""


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails that differ only in letter case, with the user ids sharing them."""
    u = tables(spark, tables_dir).users.select("id", F.lower("email").alias("email_key"))
    per = u.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        F.count_distinct("id").alias("users"), F.sort_array(F.collect_set("id")).alias("ids"))
    return per.where(F.col("users") >= 2)


EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(email) AS email_key, count(DISTINCT id) AS users, list_sort(list(DISTINCT id)) AS ids
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""


def country_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names that merge or nearly merge (same trimmed, lower-cased text)."""
    c = tables(spark, tables_dir).countries.withColumn("name_key", F.lower(trimmed("name")))
    per = c.groupBy("name_key").agg(
        F.count("*").alias("countries"), F.sort_array(F.collect_list("iso_code")).alias("iso_codes"),
        F.count_distinct("name").alias("exact_names"))
    return per.where(F.col("countries") >= 2)


COUNTRY_NAME_COLLISIONS_SQL = r"""
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, count(*) AS countries,
       list_sort(list(iso_code)) AS iso_codes, count(DISTINCT name) AS exact_names
FROM countries GROUP BY 1 HAVING count(*) >= 2"""
