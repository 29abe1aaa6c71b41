"""The tariff rate in force: validity periods and the as-of lookup.

A rate row has a start date and no end; it holds until the next rate of the
same (country, category) pair.  Rows sharing a pair and date tie, and the
highest id wins.  Rather than ranking every rate against every declaration,
the rate log is first turned into non-overlapping periods ``[from, to)``,
so each probe matches at most one period through an equi-join on the pair
plus a range condition.  The period table is a function of the rate log
only, whose size does not grow with the facts; Spark broadcasts it while it is
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["country_id", "category_id"]


def rate_periods(rates: DataFrame) -> DataFrame:
    """Non-overlapping validity periods per pair.

    Columns: country_id, category_id, effective_from, effective_to (NULL for
    the open last period), rate_id, rate_value.
    """
    # One shuffle by pair serves both the aggregate and the window.
    per_day = rates.repartition(*PAIR).groupBy(*PAIR, "effective_from").agg(
        F.max("id").alias("rate_id"), F.max_by("rate_value", "id").alias("rate_value"))
    ordered = Window.partitionBy(*PAIR).orderBy("effective_from")
    return per_day.select(
        *PAIR,
        "effective_from",
        F.lead("effective_from").over(ordered).alias("effective_to"),
        "rate_id",
        "rate_value",
    )


def _in_period(on: Column, start: Column, end: Column) -> Column:
    return (start <= on) & (end.isNull() | (on < end))


def attach_rate(probes: DataFrame, periods: DataFrame, on_date: str | Column,
                *, how: str = "left",
                country: str = "country_id", category: str = "category_id",
                rate_id: str | None = "rate_id", rate_value: str = "rate_value",
                effective_from: str | None = None) -> DataFrame:
    """Attach the rate in force on ``on_date`` for each probe's pair.

    ``how`` is ``left`` (keep probes without a rate, with NULLs), ``inner``
    (drop them) or ``left_anti`` (keep only them).  Output columns are named
    by ``rate_id``, ``rate_value`` and ``effective_from`` (omitted if None).
    """
    on = F.col(on_date) if isinstance(on_date, str) else on_date
    p = periods.select(
        F.col("country_id").alias("_p_country"),
        F.col("category_id").alias("_p_category"),
        F.col("effective_from").alias("_p_from"),
        F.col("effective_to").alias("_p_to"),
        F.col("rate_id").alias("_p_rate_id"),
        F.col("rate_value").alias("_p_rate_value"),
    )
    pair_eq = (F.col(country) == F.col("_p_country")) & (F.col(category) == F.col("_p_category"))
    in_period = _in_period(on, F.col("_p_from"), F.col("_p_to"))
    # Periods of a pair do not overlap, so a probe meets one of them at most.
    joined = probes.join(p, pair_eq & in_period, how)
    if how in ("left_anti", "left_semi"):
        return joined
    out = [F.col(c) for c in probes.columns]
    if rate_id:
        out.append(F.col("_p_rate_id").alias(rate_id))
    out.append(F.col("_p_rate_value").alias(rate_value))
    if effective_from:
        out.append(F.col("_p_from").alias(effective_from))
    return joined.select(*out)
