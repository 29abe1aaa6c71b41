"""Replaying a period of activity day by day.

Each day, that day's declaration submissions are taken first, then its
payment requests, then the provider callbacks received that day; the state
left by one day is what the next day sees.  The replay is computed for all
days at once rather than in a loop over days, because the dependencies
between days are few and can be expressed as joins:

- a submission's outcome depends only on the reference tables (users,
  products, rates), so every day's submissions are assessed together;
- a callback changes only pending payments that existed before the period,
  and payment requests never touch those, so callbacks are assessed
  together in arrival order;
- a payment request on day d is accepted when its declaration exists by
  then (stored, or submitted on a day up to d), was submitted, is not paid
  by an earlier accepted request, and was not completed by a callback on a
  day before d.  The last two are an aggregate (first accepted request per
  declaration) and a join with the first completion day per declaration.

So the whole period is a handful of shuffles however many days it spans.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.dates import ntz_literal
from dutyworks.functions.money import MONEY_TYPE, TOTAL_TYPE, money_or_null
from dutyworks.operators.ids import id_base, new_id
from dutyworks.operators.requests import first_failing, first_seq_per_key, keep_when_accepted
from dutyworks.plans.audits import distinct_callbacks
from dutyworks.plans.common import DEFAULT_NOW, tables
from dutyworks.plans.payments import priced_targets, assess_callbacks
from dutyworks.plans.submissions import assess_submissions
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables

SUMMARY_COLUMNS = ["day", "declarations_accepted", "declarations_rejected", "duty_assessed",
                   "payments_accepted", "payments_rejected", "amount_paid", "callbacks_applied",
                   "callbacks_rejected", "collected_by_callbacks"]


def replay_outcomes(t: Tables, now: dt.datetime) -> dict[str, DataFrame]:
    """Outcomes of every submission, payment request and callback of the
    period, each with the ``day`` it was applied on."""
    requests = t.declaration_requests
    subs = assess_submissions(t, requests, id_base(t.raw("import_declarations"))).join(
        requests.select("seq", F.to_date("received_at").alias("day")), "seq")

    payments = t.payments_once()
    callbacks = assess_callbacks(t.payment_callbacks, payments).join(
        distinct_callbacks(t.payment_callbacks).select("seq", F.to_date("received_at").alias("day")), "seq")
    amounts = payments.select(F.col("id").alias("payment_id"), F.col("amount").alias("_pay_amount"))
    callbacks = callbacks.join(amounts, "payment_id", "left")
    completed_on = (callbacks.where(F.col("reason").isNull() & (F.col("outcome") == "completed"))
                    .groupBy("declaration_id").agg(F.min("day").alias("_done_day")))

    existing = priced_targets(t, "payment_requests").withColumn("_since", F.lit(None).cast(T.DateType()))
    created = subs.where(F.col("reason").isNull()).select(
        F.col("id").alias("_decl_id"), F.lit("submitted").alias("_decl_status"),
        money_or_null(F.col("due")).alias("_amount"), F.lit(False).alias("_rate_missing"),
        F.col("day").alias("_since"))
    targets = existing.unionByName(created)

    pay_requests = t.payment_requests.withColumn("day", F.to_date("requested_at"))
    joined = (pay_requests.join(targets, pay_requests.declaration_id == targets._decl_id, "left")
              .join(completed_on, "declaration_id", "left"))
    found = F.col("_decl_id").isNotNull() & (F.col("_since").isNull() | (F.col("_since") <= F.col("day")))
    submitted = F.col("_decl_status") == "submitted"
    settled = F.col("_done_day").isNotNull() & (F.col("_done_day") < F.col("day"))
    candidate = found & submitted & ~settled & F.col("_amount").isNotNull()
    ranked = first_seq_per_key(joined, "declaration_id", candidate)
    later = F.col("_first_seq").isNotNull() & (F.col("seq") > F.col("_first_seq"))
    reason = first_failing((~found, "not_found"), (~submitted | settled | later, "not_submitted"),
                           (F.col("_amount").isNull(), "amount_overflow"))
    base = id_base(t.raw("payments"))
    ok = F.col("reason")
    pays = ranked.withColumn("reason", reason).select(
        "seq", "day", "declaration_id",
        keep_when_accepted(ok, new_id(base, "seq")).alias("payment_id"),
        keep_when_accepted(ok, F.col("_amount")).cast(MONEY_TYPE).alias("amount"),
        keep_when_accepted(ok, F.lit("completed")).alias("status"),
        keep_when_accepted(ok, ntz_literal(now)).alias("paid_at"),
        keep_when_accepted(ok, F.col("_rate_missing")).alias("rate_missing"),
        "reason")
    return {"submissions": subs, "payments": pays, "callbacks": callbacks}


def daily_summary(outcomes: dict[str, DataFrame]) -> DataFrame:
    """One row per day with activity: counts and amounts per kind of event."""
    accepted = F.col("reason").isNull()
    zero = F.lit(Decimal("0.00")).cast(TOTAL_TYPE)
    subs = outcomes["submissions"].groupBy("day").agg(
        F.count(F.when(accepted, 1)).alias("declarations_accepted"),
        F.count(F.when(~accepted, 1)).alias("declarations_rejected"),
        F.coalesce(F.sum("due").cast(TOTAL_TYPE), zero).alias("duty_assessed"))
    pays = outcomes["payments"].groupBy("day").agg(
        F.count(F.when(accepted, 1)).alias("payments_accepted"),
        F.count(F.when(~accepted, 1)).alias("payments_rejected"),
        F.coalesce(F.sum("amount").cast(TOTAL_TYPE), zero).alias("amount_paid"))
    done = accepted & (F.col("outcome") == "completed")
    cbs = outcomes["callbacks"].groupBy("day").agg(
        F.count(F.when(accepted, 1)).alias("callbacks_applied"),
        F.count(F.when(~accepted, 1)).alias("callbacks_rejected"),
        F.coalesce(F.sum(F.when(done, F.col("_pay_amount"))).cast(TOTAL_TYPE), zero)
        .alias("collected_by_callbacks"))
    days = subs.join(pays, "day", "full_outer").join(cbs, "day", "full_outer")
    counts = [c for c in SUMMARY_COLUMNS if c.endswith(("accepted", "rejected", "applied"))]
    filled = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in counts
              else F.coalesce(F.col(c), zero).alias(c) if c != "day" else F.col("day")
              for c in SUMMARY_COLUMNS]
    return days.select(*filled)


def daily_settlement_replay(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                            out_dir: str | None = None) -> DataFrame:
    """Replay the period's submissions, payment requests and callbacks day
    by day; write every outcome and return the per-day summary."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "daily_settlement_replay"))
    outcomes = replay_outcomes(t, now)
    written = {name: store.write(f"{name}_outcomes", df) for name, df in outcomes.items()}
    return store.write("daily_summary", daily_summary(written))
