"""Exact decimal money arithmetic.

Duty is quantity x unit cost x rate / 100, computed in decimals and rounded
once to cents with halves away from zero (Spark's ``round`` on a decimal).
Dividing a decimal column by a float literal would silently turn it into a
double, so the percentage is applied by multiplying with the decimal 0.01.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HUNDREDTH = Decimal("0.01")

DUE_TYPE = T.DecimalType(29, 2)
MONEY_TYPE = T.DecimalType(12, 2)
TOTAL_TYPE = T.DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def declared_value(quantity: Column | str = "quantity",
                   unit_cost: Column | str = "unit_cost") -> Column:
    """quantity x unit_cost, exact: decimal(23,2)."""
    return _col(quantity).cast(T.DecimalType(10, 0)) * _col(unit_cost)


def duty(quantity: Column | str = "quantity", unit_cost: Column | str = "unit_cost",
         rate_value: Column | str = "rate_value") -> Column:
    """Duty owed in cents, halves away from zero: decimal(29,2).

    The product of the largest legal inputs needs 21 integer digits, so the
    result always fits; NULL when the rate is NULL.
    """
    exact = declared_value(quantity, unit_cost) * _col(rate_value) * F.lit(HUNDREDTH)
    return F.round(exact, 2).cast(DUE_TYPE)


def money_or_null(amount: Column) -> Column:
    """``amount`` as decimal(12,2), or NULL when it does not fit."""
    return amount.try_cast(MONEY_TYPE)


def total(c: Column | str) -> Column:
    """Exact sum of a money column as decimal(38,2)."""
    return F.sum(_col(c)).cast(TOTAL_TYPE)
