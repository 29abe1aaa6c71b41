"""Settling what importers owe with what they paid too much elsewhere.

An importer's excesses, oldest first, are laid end to end on a line of money, and
so are the open amounts.  Money moves between two declarations as far as their
stretches of the line overlap.  Stretches are looked up in cells of the line, so
that an importer with very many declarations is spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyworks.functions.money import TOTAL_TYPE, total
from dutyworks.operators.ids import id_base, new_id
from dutyworks.operators.ledger import priced
from dutyworks.plans import sql
from dutyworks.plans.common import DEFAULT_NOW, tables
from dutyworks.plans.payments import mark_paid
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables, repeated_ids

#: Declarations of an importer for each cell of the line, on average.
PER_CELL = 500


def balances(t: Tables) -> DataFrame:
    """Rows (id, user_id, status, declaration_date, balance) of all rated
    declarations but drafts; ``balance`` is what was paid beyond the duty."""
    filed = t.declarations("user_id", "product_id", "quantity", "unit_cost", "declaration_date", "status",
                           where=~F.col("status").eqNullSafe("draft"))
    paid = t.payments_once("declaration_id", "amount", where=F.col("status") == "completed").groupBy("declaration_id").agg(total("amount").alias("paid"))
    zero = F.lit(0).cast(TOTAL_TYPE)
    balance = F.coalesce("paid", zero) - F.greatest(F.col("due").cast(TOTAL_TYPE), zero)
    due = priced(t, filed).select("id", "user_id", "status", "declaration_date", "due")
    return due.join(paid, due.id == paid.declaration_id, "left").select(
        "id", "user_id", "status", "declaration_date", balance.cast(TOTAL_TYPE).alias("balance"))


def _on_line(rows: DataFrame, name: str) -> DataFrame:
    """Where the ``amount`` of each row starts and stops on its user's line.

    Days are summed first: no task holds more than a user's days, or one day."""
    days = rows.groupBy("user_id", "declaration_date").agg(total("amount").alias("day"))
    earlier = Window.partitionBy("user_id").orderBy("declaration_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "declaration_date", F.coalesce(F.sum("day").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("user_id", "declaration_date").orderBy("id")
    stop = (F.col("before") + F.sum("amount").over(upto)).cast(TOTAL_TYPE)
    return rows.join(days, ["user_id", "declaration_date"]).withColumn("stop", stop).select(
        "user_id", F.col("id").alias(f"{name}_id"), (F.col("stop") - F.col("amount")).cast(TOTAL_TYPE).alias(f"{name}_start"), F.col("stop").alias(f"{name}_stop"))


def find_transfers(balance: DataFrame) -> DataFrame:
    """Rows (user_id, from_id, to_id, amount) that settle open amounts with
    excesses of the same user, both by date and id.

    Declarations without a user take no part."""
    excess = _on_line(balance.where("balance > 0").withColumn("amount", F.col("balance")), "from")
    owed = _on_line(balance.where("balance < 0").withColumn("amount", (-F.col("balance")).cast(TOTAL_TYPE)), "to")
    lines = (excess.groupBy("user_id").agg(F.max("from_stop").alias("_excess"), F.count("*").alias("_n"))
             .join(owed.groupBy("user_id").agg(F.max("to_stop").alias("_owed"), F.count("*").alias("_m")), "user_id"))
    reach = F.least("_excess", "_owed").cast("double")
    lines = lines.select("user_id", reach.alias("reach"), (reach / F.ceil((F.col("_n") + F.col("_m")) / PER_CELL)).alias("width"))

    def cell(at: Column) -> Column:
        return F.floor(at.cast("double") / F.col("width"))

    def in_cells(side: DataFrame, name: str) -> DataFrame:
        used = side.join(lines, "user_id").where(F.col(f"{name}_start").cast("double") < F.col("reach"))
        last = cell(F.least(F.col(f"{name}_stop").cast("double"), F.col("reach")))
        return used.withColumn("cell", F.explode(F.sequence(cell(F.col(f"{name}_start")), last)))

    start, stop = F.greatest("from_start", "to_start"), F.least("from_stop", "to_stop")
    both = in_cells(excess, "from").join(in_cells(owed, "to").drop("reach", "width"), ["user_id", "cell"])
    # Two stretches may share several cells; the one where their overlap starts counts.
    return both.where((start < stop) & (cell(start) == F.col("cell"))).select("user_id", "from_id", "to_id", (stop - start).cast("decimal(22,2)").alias("amount"))


def record_transfers(t: Tables, balance: DataFrame, moves: DataFrame, store: OutputStore, now: dt.datetime) -> None:
    """Write payments with one more row for each declaration that gave (below 0)
    or got money, and declarations with those now paid in full set to paid."""
    given = moves.select(F.col("from_id").alias("declaration_id"), (-F.col("amount")).alias("amount"))
    moved = given.unionAll(moves.select("to_id", "amount")).groupBy("declaration_id").agg(total("amount").alias("amount"))
    added = moved.select(new_id(id_base(t.raw("payments")), "declaration_id").alias("id"), "declaration_id", F.col("amount").cast("decimal(12,2)").alias("amount"),
                         F.lit("completed").alias("status"), F.lit(now).alias("paid_at"))
    store.write("payments", t.payments_once("declaration_id", "amount", "status", "paid_at").unionByName(added))
    settled = balance.where("status = 'submitted'").join(moved, balance.id == moved.declaration_id).where("balance < 0 and balance + amount = 0")
    store.write("import_declarations", mark_paid(t.declarations(), settled.select("declaration_id")))


def transfer_overpayments(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW, out_dir: str | None = None) -> DataFrame:
    """Settle open duty with overpayments of the same importer, before anything
    is refunded or collected; a second run over the written tables moves nothing."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "transfer_overpayments"))
    for name in ("import_declarations", "payments"):
        t = t.with_repeated_ids(name, store.write(f"{name}_repeated", repeated_ids(t.raw(name))))
    balance = store.write("balances", balances(t))
    moves = store.write("transfers", find_transfers(balance))
    record_transfers(t, balance, moves, store, now)
    return moves


TRANSFER_OVERPAYMENTS_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + "," + sql.PAY + f""",
paid AS (SELECT declaration_id, sum(amount) AS paid FROM pay WHERE status = 'completed' GROUP BY 1),
b AS (SELECT d.id, d.user_id, d.declaration_date,
             coalesce(p.paid, 0) - greatest({sql.due_sql("d.quantity", "d.unit_cost", "r.rate_value")}, 0) AS balance
      FROM decl d JOIN decl_rate r ON r.decl_id = d.id LEFT JOIN paid p ON p.declaration_id = d.id
      WHERE d.status IS DISTINCT FROM 'draft'),
line AS (SELECT *, sum(abs(balance)) OVER (PARTITION BY user_id, balance > 0 ORDER BY declaration_date, id) AS stop
         FROM b WHERE balance <> 0)
SELECT f.user_id, f.id AS from_id, o.id AS to_id,
       CAST(least(f.stop, o.stop) - greatest(f.stop - f.balance, o.stop + o.balance) AS DECIMAL(22,2)) AS amount
FROM line f JOIN line o ON o.user_id = f.user_id AND f.balance > 0 AND o.balance < 0
WHERE least(f.stop, o.stop) > greatest(f.stop - f.balance, o.stop + o.balance)"""
