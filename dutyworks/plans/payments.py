"""Payment workflows: immediate settlement, two-step payment with provider
callbacks, status updates and back-filled payment rows.

Each job returns one row per request with a rejection reason (NULL when
accepted) and writes the new or changed rows to its run folder: new
payments, declarations whose status changed, and a quarantine of rejected
requests.  Payment and status change are both derived from the one written
result, so they always agree.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.dates import clock_start, ntz_literal
from dutyworks.functions.money import MONEY_TYPE, money_or_null
from dutyworks.functions.text import trimmed
from dutyworks.operators.ids import id_base, new_id
from dutyworks.operators.ledger import priced
from dutyworks.operators.requests import first_failing, first_seq_per_key, keep_when_accepted
from dutyworks.plans import sql
from dutyworks.plans.audits import distinct_callbacks
from dutyworks.plans.common import DEFAULT_NOW, tables
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables, rows_with_keys

PAYMENT_RESULT_COLUMNS = ["seq", "declaration_id", "payment_id", "amount", "status", "paid_at",
                          "rate_missing", "reason"]
DECLARATION_COLUMNS = ["id", "user_id", "product_id", "quantity", "unit_cost", "status",
                       "declaration_date"]


def priced_targets(t: Tables, wanted_table: str | None = None, wanted_key: str = "declaration_id",
                   rate_key: str = "product_id") -> DataFrame:
    """Distinct declarations with the amount owed (0.00 without a rate) and
    whether the rate was missing; ``_amount`` is NULL when it overflows
    decimal(12,2).

    With ``wanted_table`` (a feed of requests), only the declarations its
    ``wanted_key`` names are priced: the facts are semi-joined with the
    requested ids first, so a batch of requests costs a scan of the facts, not a
    shuffle and pricing of all of them.

    ``rate_key='declaration_id'`` prices with the pair of the product whose
    id equals the declaration id, as payments migrated from a legacy system
    were priced; use it to reproduce their amounts."""
    decl = None
    if wanted_table is not None:
        raw = t.raw("import_declarations")
        keys = t.raw(wanted_table).select(F.col(wanted_key).alias("_wanted")).distinct()
        decl = raw.join(keys, raw.id == keys._wanted, "left_semi").distinct()
    p = priced(t, decl, how="left", product_col="product_id" if rate_key == "product_id" else "id").select(
        F.col("id").alias("_decl_id"), F.col("status").alias("_decl_status"), "due", "rate_value")
    amount = F.coalesce(F.col("due"), F.lit(Decimal("0.00")))
    return p.select("_decl_id", "_decl_status", money_or_null(amount).alias("_amount"),
                    F.col("rate_value").isNull().alias("_rate_missing"))


def assess_payment_requests(t: Tables, store: OutputStore, base_id: int, now: dt.datetime,
                            pending: bool = False, rate_key: str = "product_id") -> DataFrame:
    """Settle (or, with ``pending``, open) the payment requests of ``t``; a
    declaration with a pending payment takes no second one in two-step mode.

    The ids asked for are written to ``store`` first, so that Spark knows how few
    they are when it looks them up, and the priced declarations next, so that no
    task sorts the facts and the requests at once."""
    requests = t.raw("payment_requests")
    wanted = store.write("requested_ids", requests.select("declaration_id").distinct())
    targets = store.write("priced_declarations", priced_targets(t.with_table("payment_requests", wanted), "payment_requests", rate_key=rate_key))
    taken = None
    if pending:
        taken = rows_with_keys(t.raw("payments").where(F.col("status") == "pending"), "declaration_id", wanted).select("declaration_id")
    return decide_payment_requests(requests, targets, taken, base_id, now, pending)


def decide_payment_requests(requests: DataFrame, targets: DataFrame, taken: DataFrame | None, base_id: int,
                            now: dt.datetime, pending: bool = False) -> DataFrame:
    """Decide requests in ``seq`` order against ``targets`` (see
    :func:`priced_targets`); ``taken`` names declarations (declaration_id) that
    already have the payment asked for.

    Reasons, first that applies: not_found, not_submitted, already_pending
    (two-step only: taken, or an earlier request here was accepted),
    amount_overflow.  For immediate settlement taken declarations, and those of
    an earlier accepted request, are not_submitted."""
    # Whether a payment is possible depends on the declaration alone, so each is
    # looked up once, with its first request, and not again for every request.
    asked = requests.where(F.col("declaration_id").isNotNull()).groupBy("declaration_id").agg(F.min("seq").alias("_first_seq"))
    facts = asked.join(targets, asked.declaration_id == targets._decl_id)
    is_taken = F.lit(False)
    if taken is not None:
        ids = taken.select(F.col("declaration_id").alias("_taken_id")).distinct()
        facts = facts.join(ids, facts.declaration_id == ids._taken_id, "left")
        is_taken = F.col("_taken_id").isNotNull()
    facts = facts.select(F.col("declaration_id").alias("_asked_id"), *targets.columns, "_first_seq", is_taken.alias("_is_taken"))
    ranked = requests.join(facts, requests.declaration_id == facts._asked_id, "left")
    found = F.col("_decl_id").isNotNull()
    submitted = F.col("_decl_status") == "submitted"
    later = F.col("_is_taken") | (F.col("_amount").isNotNull() & (F.col("seq") > F.col("_first_seq")))
    reason = first_failing((~found, "not_found"), (~submitted, "not_submitted"),
                           (later, "already_pending" if pending else "not_submitted"),
                           (F.col("_amount").isNull(), "amount_overflow"))
    out = ranked.withColumn("reason", reason)
    ok = F.col("reason")
    status = "pending" if pending else "completed"
    paid_at = F.lit(None).cast(T.TimestampNTZType()) if pending else ntz_literal(now)
    return out.select(
        "seq", "declaration_id",
        keep_when_accepted(ok, new_id(base_id, "seq")).alias("payment_id"),
        keep_when_accepted(ok, F.col("_amount")).cast(MONEY_TYPE).alias("amount"),
        keep_when_accepted(ok, F.lit(status)).alias("status"),
        keep_when_accepted(ok, paid_at).alias("paid_at"),
        keep_when_accepted(ok, F.col("_rate_missing")).alias("rate_missing"),
        "reason")


def _new_payments(result: DataFrame) -> DataFrame:
    return result.where(F.col("reason").isNull()).select(
        F.col("payment_id").alias("id"), "declaration_id", "amount", "status", "paid_at")


def mark_paid(declarations: DataFrame, paid_ids: DataFrame, key: str = "declaration_id") -> DataFrame:
    """Declarations with status 'paid' where their id is in ``paid_ids``;
    all other rows pass through unchanged."""
    hits = paid_ids.select(F.col(key).alias("_hit")).distinct()
    joined = declarations.join(hits, declarations.id == hits._hit, "left")
    status = F.when(F.col("_hit").isNotNull(), F.lit("paid")).otherwise(F.col("status"))
    return joined.select(*[status.alias(c) if c == "status" else F.col(c) for c in DECLARATION_COLUMNS])


def pay_declarations(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                     out_dir: str | None = None, rate_key: str = "product_id") -> DataFrame:
    """Settle payment requests at once: a completed payment per accepted
    request, and its declaration set to paid.  ``rate_key`` is described at
    :func:`priced_targets`."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "pay_declarations"))
    base = id_base(t.raw("payments"))
    result = store.write("payment_results",
                         assess_payment_requests(t, store, base, now, pending=False, rate_key=rate_key))
    store.append("payments", _new_payments(result))
    accepted = result.where(F.col("reason").isNull())
    # Only the declarations that accepted requests name are deduplicated.
    paid_ids = accepted.select(F.col("declaration_id").alias("_paid_id"))
    raw = t.raw("import_declarations")
    changed = raw.join(paid_ids, raw.id == paid_ids._paid_id, "left_semi").distinct()
    store.append("import_declarations", changed.withColumn("status", F.lit("paid")).select(*DECLARATION_COLUMNS))
    store.append("quarantine", result.where(F.col("reason").isNotNull()).select("seq", "declaration_id", "reason"))
    return result


def open_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open a pending payment for each acceptable request (first half of
    the callback payment flow); declarations keep their status."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "open_payments"))
    base = id_base(t.raw("payments"))
    result = store.write("payment_results",
                         assess_payment_requests(t, store, base, DEFAULT_NOW, pending=True))
    store.append("payments", _new_payments(result))
    store.append("quarantine", result.where(F.col("reason").isNotNull()).select("seq", "declaration_id", "reason"))
    return result


GOOD_OUTCOMES = ("completed", "failed")


def assess_callbacks(callbacks: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per callback ``seq`` with the payment's declaration and the
    reason it is not applied (NULL: applied)."""
    cb = distinct_callbacks(callbacks).withColumn("outcome", F.lower(trimmed("outcome")))
    pays = payments.select(F.col("id").alias("_pay_id"), F.col("declaration_id"),
                           F.col("status").alias("_pay_status"))
    joined = cb.join(pays, cb.payment_id == pays._pay_id, "left")
    good = F.col("outcome").isin(*GOOD_OUTCOMES)
    ranked = first_seq_per_key(joined, "payment_id", good)
    reason = first_failing(
        (~F.coalesce(good, F.lit(False)), "bad_outcome"),
        (F.col("_pay_id").isNull(), "not_found"),
        (F.col("seq") > F.col("_first_seq"), "superseded"),
        (F.col("_pay_status") != "pending", "not_pending"))
    return ranked.select("seq", "payment_id", "declaration_id", "outcome", "ts", reason.alias("reason"))


def apply_callbacks(payments: DataFrame, declarations: DataFrame, assessed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Updated payments and declarations after applying accepted callbacks."""
    applied = assessed.where(F.col("reason").isNull()).select(
        F.col("payment_id").alias("_pid"), F.col("outcome").alias("_outcome"), F.col("ts").alias("_ts"))
    j = payments.join(applied, payments.id == applied._pid, "left")
    hit = F.col("_pid").isNotNull()
    new_payments = j.select(
        "id", "declaration_id", "amount",
        F.when(hit, F.col("_outcome")).otherwise(F.col("status")).alias("status"),
        F.when(hit & (F.col("_outcome") == "completed"), F.col("_ts"))
         .when(hit, F.lit(None).cast(T.TimestampNTZType())).otherwise(F.col("paid_at")).alias("paid_at"))
    completed = assessed.where(F.col("reason").isNull() & (F.col("outcome") == "completed"))
    return new_payments, mark_paid(declarations, completed)


def apply_payment_callbacks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply provider callbacks in a batch; write the updated payments and
    declarations tables and a quarantine of rejected callbacks."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "apply_payment_callbacks"))
    payments = t.payments_once()
    result = store.write("callback_results", assess_callbacks(t.payment_callbacks, payments))
    store.write("quarantine", result.where(F.col("reason").isNotNull()))
    new_payments, new_declarations = apply_callbacks(payments, t.declarations(), result)
    store.write("payments", new_payments)
    store.write("import_declarations", new_declarations)
    return result


def mark_paid_declarations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declarations with status 'paid' wherever a completed payment exists;
    the updated table is written to the run folder."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "mark_paid_declarations"))
    completed = t.raw("payments").where(F.col("status") == "completed").select("declaration_id")
    return store.write("import_declarations", mark_paid(t.declarations(), completed))


def backfill_payments(spark: SparkSession, tables_dir: str, paid_at: dt.datetime = DEFAULT_NOW,
                      out_dir: str | None = None) -> DataFrame:
    """Payment rows for non-draft declarations that have none: pending for
    submitted ones, completed at ``paid_at`` for paid ones."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "backfill_payments"))
    base = id_base(t.raw("payments"))
    d = t.declarations(where=F.col("status") != "draft")
    has_payment = t.raw("payments").select(F.col("declaration_id").alias("_decl")).distinct()
    missing = d.join(has_payment, d.id == has_payment._decl, "left_anti")
    rows = priced(t, missing, how="left")
    amount = money_or_null(F.col("due"))
    reason = first_failing((F.col("due").isNull(), "no_rate"), (amount.isNull(), "amount_overflow"))
    status = F.when(F.col("status") == "submitted", "pending").when(F.col("status") == "paid", "completed")
    when_paid = F.when(F.col("status") == "paid", ntz_literal(paid_at))
    out = rows.withColumn("reason", reason).select(
        F.col("id").alias("declaration_id"),
        keep_when_accepted(F.col("reason"), new_id(base, "id")).alias("payment_id"),
        keep_when_accepted(F.col("reason"), amount).alias("amount"),
        keep_when_accepted(F.col("reason"), status).alias("status"),
        keep_when_accepted(F.col("reason"), when_paid).alias("paid_at"),
        "reason")
    result = store.write("backfill_results", out)
    store.append("payments", result.where(F.col("reason").isNull()).select(
        F.col("payment_id").alias("id"), "declaration_id", "amount", "status", "paid_at"))
    return result


def _payment_requests_sql(pending: bool) -> str:
    open_cte = (",\nopen_pay AS (SELECT DISTINCT declaration_id FROM payments WHERE status = 'pending')"
                if pending else "")
    has_pending = ("EXISTS (SELECT 1 FROM open_pay o WHERE o.declaration_id = r.declaration_id)"
                   if pending else "false")
    if pending:
        why = """CASE WHEN found IS NULL THEN 'not_found' WHEN status <> 'submitted' THEN 'not_submitted'
                      WHEN has_pending OR seq > first_seq THEN 'already_pending'
                      WHEN amount IS NULL THEN 'amount_overflow' END"""
    else:
        why = """CASE WHEN found IS NULL THEN 'not_found'
                      WHEN status <> 'submitted' OR seq > first_seq THEN 'not_submitted'
                      WHEN amount IS NULL THEN 'amount_overflow' END"""
    status = "'pending'" if pending else "'completed'"
    paid_at = "CAST(NULL AS TIMESTAMP)" if pending else f"TIMESTAMP '{DEFAULT_NOW}'"
    return f"""WITH {sql.PAYABLE_TARGETS}{open_cte},
r0 AS (SELECT q.seq, q.declaration_id, t.id AS found, t.status, t.amount, t.rate_missing
       FROM payment_requests q LEFT JOIN targets t ON t.id = q.declaration_id),
r AS (SELECT r.*, {has_pending} AS has_pending FROM r0 r),
f AS (SELECT declaration_id, min(seq) AS first_seq FROM r
      WHERE found IS NOT NULL AND status = 'submitted' AND NOT has_pending AND amount IS NOT NULL GROUP BY 1),
z AS (SELECT r.*, f.first_seq FROM r LEFT JOIN f USING (declaration_id)),
w AS (SELECT *, {why} AS why FROM z)
SELECT seq, declaration_id,
       CASE WHEN why IS NULL THEN (SELECT coalesce(max(id), 0) FROM payments) + seq END AS payment_id,
       CASE WHEN why IS NULL THEN amount END AS amount,
       CASE WHEN why IS NULL THEN {status} END AS status,
       CASE WHEN why IS NULL THEN {paid_at} END AS paid_at,
       CASE WHEN why IS NULL THEN rate_missing END AS rate_missing,
       why AS reason
FROM w"""


PAY_DECLARATIONS_SQL = _payment_requests_sql(pending=False)
OPEN_PAYMENTS_SQL = _payment_requests_sql(pending=True)

APPLY_PAYMENT_CALLBACKS_SQL = "WITH " + sql.CALLBACKS_ONCE + r""",
c1 AS (SELECT seq, payment_id, lower(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) AS outcome, ts FROM c),
p AS (SELECT DISTINCT id, declaration_id, status FROM payments),
j AS (SELECT c1.*, p.id AS pid, p.declaration_id, p.status AS pstatus FROM c1 LEFT JOIN p ON p.id = c1.payment_id),
f AS (SELECT payment_id, min(seq) AS first_seq FROM j WHERE outcome IN ('completed', 'failed') GROUP BY 1)
SELECT j.seq, j.payment_id, j.declaration_id, j.outcome, j.ts,
       CASE WHEN j.outcome IS NULL OR j.outcome NOT IN ('completed', 'failed') THEN 'bad_outcome'
            WHEN j.pid IS NULL THEN 'not_found' WHEN j.seq > f.first_seq THEN 'superseded'
            WHEN j.pstatus <> 'pending' THEN 'not_pending' END AS reason
FROM j LEFT JOIN f USING (payment_id)"""

MARK_PAID_DECLARATIONS_SQL = f"""WITH {sql.DECL}
SELECT id, user_id, product_id, quantity, unit_cost,
       CASE WHEN id IN (SELECT declaration_id FROM payments WHERE status = 'completed') THEN 'paid'
            ELSE status END AS status, declaration_date
FROM decl"""

BACKFILL_PAYMENTS_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + f""",
m AS (SELECT d.*, {sql.due_sql('d.quantity', 'd.unit_cost', 'dr.rate_value')} AS due FROM decl d
      LEFT JOIN decl_rate dr ON dr.decl_id = d.id
      WHERE d.status <> 'draft' AND d.id NOT IN (SELECT declaration_id FROM payments
                                                  WHERE declaration_id IS NOT NULL)),
w AS (SELECT *, TRY_CAST(due AS DECIMAL(12,2)) AS amount,
             CASE WHEN due IS NULL THEN 'no_rate' WHEN TRY_CAST(due AS DECIMAL(12,2)) IS NULL
                  THEN 'amount_overflow' END AS why FROM m)
SELECT id AS declaration_id,
       CASE WHEN why IS NULL THEN (SELECT coalesce(max(id), 0) FROM payments) + id END AS payment_id,
       CASE WHEN why IS NULL THEN amount END AS amount,
       CASE WHEN why IS NULL THEN CASE status WHEN 'submitted' THEN 'pending' WHEN 'paid' THEN 'completed' END
            END AS status,
       CASE WHEN why IS NULL AND status = 'paid' THEN TIMESTAMP '{DEFAULT_NOW}' END AS paid_at,
       why AS reason
FROM w"""


def callback_outcome_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider feed quality per hour of arrival: callbacks by normalised
    outcome and by the reason a batch run would not apply them (NULL when
    it would)."""
    t = tables(spark, tables_dir)
    assessed = assess_callbacks(t.payment_callbacks, t.payments_once())
    arrived = distinct_callbacks(t.payment_callbacks).select(
        "seq", clock_start("received_at").alias("hour"))
    return (assessed.join(arrived, "seq").groupBy("hour", "outcome", "reason")
            .agg(F.count("*").alias("callbacks")))


CALLBACK_OUTCOME_MIX_SQL = f"""
WITH a AS ({APPLY_PAYMENT_CALLBACKS_SQL}),
{sql.CALLBACKS_ONCE}
SELECT CAST(date_trunc('hour', c.received_at) AS TIMESTAMP) AS hour, a.outcome, a.reason, count(*) AS callbacks
FROM a JOIN c ON c.seq = a.seq GROUP BY 1, 2, 3"""
