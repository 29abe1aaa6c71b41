"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date.

    (``date_trunc`` would return a timestamp; ``trunc`` returns a date.)
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")


def clock_start(c: Column | str, unit: str = "hour") -> Column:
    """The hour or minute in which a timestamp without zone lies.

    (``date_trunc`` goes through the session's zone, where a local time may not
    exist.)
    """
    if unit not in ("hour", "minute"):
        raise ValueError(f"unit must be hour or minute, not {unit!r}")
    col = F.col(c) if isinstance(c, str) else c
    minutes = F.minute(col) if unit == "hour" else F.lit(0)
    return col - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.extract(F.lit("SECOND"), col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to a later ``end``, both without zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    part = lambda unit: F.extract(F.lit(unit), end - start).cast("bigint")
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def previous_month_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[first day of the previous month, first day of as_of's month) at midnight."""
    first = as_of.replace(day=1)
    prev = (first - dt.timedelta(days=1)).replace(day=1)
    return (dt.datetime.combine(prev, dt.time()), dt.datetime.combine(first, dt.time()))


def ntz_literal(value: dt.datetime | None) -> Column:
    """A timestamp-without-zone literal.  Built from text, so neither the
    Python process's zone nor the session's can shift it (a plain
    ``lit(datetime)`` is a zoned instant taken in the local zone)."""
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())
