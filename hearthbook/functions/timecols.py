"""Time expressions over ``timestamp_ntz`` columns (wall-clock time, no zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text like ``2025-09-01 12:00:00`` or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    return dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00:00")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when reversed)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``, as a date difference in days."""
    return seconds_between(start, end).cast("double") / F.lit(float(SECONDS_PER_DAY))


def clipped_seconds(start: str | Column, end: str | Column, lo: Column, hi: Column) -> Column:
    """Length in seconds of ``[start, end)`` clipped to ``[lo, hi)``, never negative."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.greatest(seconds_between(F.greatest(s, lo), F.least(e, hi)), F.lit(0))


def overlaps(start: str | Column, end: str | Column, lo: Column, hi: Column) -> Column:
    """Half-open overlap of ``[start, end)`` with ``[lo, hi)``; touching ends do not overlap."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e > lo) & (s < hi)


def month_text(col: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def day_text(col: str | Column) -> Column:
    """``YYYY-MM-DD`` of a timestamp."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd")


def midnight(value: str | dt.datetime | dt.date) -> dt.datetime:
    d = to_datetime(value)
    return dt.datetime(d.year, d.month, d.day)


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """First-of-month arithmetic on the driver for literal window bounds."""
    index = value.year * 12 + (value.month - 1) + months
    return dt.datetime(index // 12, index % 12 + 1, 1)
