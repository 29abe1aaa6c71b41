"""Bringing the stored ledger up to date after new tariff rates.

New rates, back-dated ones too, can only alter duties on days on which one of
them is now the rate in force.  Those periods are few; the stored ledger is read
for their months alone, and only rows whose duty changes are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyworks.functions.money import duty
from dutyworks.operators.ledger import LEDGER_COLUMNS, with_pair
from dutyworks.operators.rates import PAIR, attach_rate, rate_periods
from dutyworks.plans import storage
from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables, rows_with_keys

LAST_DAY = dt.date(9999, 12, 31)


def changed_periods(old: DataFrame, new: DataFrame) -> DataFrame:
    """Periods in which a rate of ``new`` is in force once both logs are one.

    ``opens`` tells whether the pair had no rate at all in that period before;
    no period holds the start of an older rate within."""
    periods = rows_with_keys(rate_periods(old.unionByName(new)), "rate_id", new.select("id"))
    first = old.groupBy(*PAIR).agg(F.min("effective_from").alias("_first"))
    opens = F.col("_first").isNull() | (F.col("_first") > F.col("effective_from"))
    return periods.join(first, PAIR, "left").withColumn("opens", opens).drop("_first")


def _months_of(periods: DataFrame) -> Column | None:
    """A condition on ``declaration_month`` that holds for all months touched by
    ``periods``, or None if there are none."""
    start, end = F.trunc("effective_from", "month"), F.date_sub("effective_to", 1)
    closed = periods.where("effective_to is not null").select(F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month"))
    months = [row.month for row in closed.distinct().collect()]  # a row per calendar month
    onwards = periods.where("effective_to is null").agg(F.min(start)).first()[0]
    if not months and onwards is None:
        return None
    month = F.col(storage.LEDGER_PARTITION)
    listed = month.isin(months) if months else F.lit(False)
    return listed if onwards is None else listed | (month >= F.lit(onwards))


def _priced_anew(t: Tables, rows: DataFrame, periods: DataFrame) -> DataFrame:
    """``rows`` filed in one of ``periods``, with ``due_after``."""
    rated = attach_rate(with_pair(t, rows, how="inner"), periods, "declaration_date", how="inner", rate_id=None)
    return rated.select(*rows.columns, duty("quantity", "unit_cost", "rate_value").alias("due_after"))


def changed_duties(t: Tables, periods: DataFrame, folder: str) -> DataFrame:
    """Ledger rows whose duty ``periods`` change, with ``due_before`` (null for a
    declaration that had no rate) and ``due`` as it is now.

    ``folder`` is the snapshot of a ledger that holds the declarations of ``t``."""
    months = _months_of(periods)
    stored = storage.read_snapshot(t.spark, folder, F.lit(False) if months is None else months)
    repriced = _priced_anew(t, stored, periods).where(~F.col("due").eqNullSafe(F.col("due_after")))
    repriced = repriced.select(*LEDGER_COLUMNS[:-1], F.col("due").alias("due_before"), F.col("due_after").alias("due"), F.lit("updated").alias("change"))

    opened = periods.where("opens")
    first, last = opened.agg(F.min("effective_from"), F.max(F.coalesce("effective_to", F.lit(LAST_DAY)))).first()
    if first is None:
        return repriced
    filed = t.raw("import_declarations").where(F.col("declaration_date").between(F.lit(first), F.lit(last))).select(*LEDGER_COLUMNS[:-1])
    # Few declarations enter, so copies are removed from these alone.
    entering = _priced_anew(t, filed, opened).distinct()
    entering = entering.join(stored.select("id"), "id", "left_anti").select(  # stored if the job ran before
        *LEDGER_COLUMNS[:-1], F.lit(None).cast("decimal(29,2)").alias("due_before"), F.col("due_after").alias("due"), F.lit("inserted").alias("change"))
    return repriced.unionByName(entering)


def publish_and_reprice(t: Tables, new_rates: DataFrame, ledger_path: str, out_dir: str) -> DataFrame:
    """Add ``new_rates`` (with ids of their own) to the rate log and update the
    ledger stored at ``ledger_path``; return the declarations whose duty changed.

    Writes the whole rate log and the changes to ``out_dir``.  A run that was
    stopped can be repeated: what is up to date is left alone, and without any
    change the ledger gets no new version."""
    store = OutputStore(t.spark, out_dir)
    log = store.write("tariff_rates", t.with_rows("tariff_rates", new_rates).raw("tariff_rates"))
    is_new = new_rates.select("id").distinct()
    periods = store.write("changed_periods", changed_periods(log.join(is_new, "id", "left_anti"), log.join(is_new, "id", "left_semi")))
    folder = storage.ledger_snapshot(t.spark, ledger_path)
    changes = store.write("repriced", changed_duties(t, periods, folder))
    if not changes.isEmpty():
        storage.append_changes(folder, changes, storage.newest_version(t.spark, folder) + 1)
    return changes.select("id", "status", "declaration_date", "due_before", F.col("due").alias("due_after"))
