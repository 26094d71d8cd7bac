"""Date and duration measures on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_range(start, end) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def day_of(c) -> Column:
    """Calendar date of a timestamp (NULL stays NULL)."""
    return F.to_date(_col(c))


def on_day(c, day) -> Column:
    """True when the timestamp falls on the given date, written as a half-open range so
    the Parquet scan can push it down."""
    return in_days(c, day, day)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_days(c, start, end) -> Column:
    """True when the timestamp falls on a date in [start, end]."""
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end), dt.time()) + dt.timedelta(days=1)
    col = _col(c)
    return (col >= ntz_literal(lo)) & (col < ntz_literal(hi))


def elapsed_micros(start, stop) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(stop))


def whole_days(start, stop) -> Column:
    """Complete 24-hour periods from start to stop, truncated toward zero (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(stop)).cast("int")


def duration_minutes(start, stop) -> Column:
    """Elapsed seconds / 60, rounded half to even (150 s is 2, 210 s is 4)."""
    minutes = elapsed_micros(start, stop).cast("decimal(20,0)") / F.lit(MICROS_PER_MINUTE).cast("decimal(20,0)")
    return F.bround(minutes, 0).cast("int")


def whole_hours(start, stop) -> Column:
    """Whole hours from start to stop, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(stop))


def patient_pay(claim, coverage) -> Column:
    """What is left to pay: claim minus coverage, NULL if either is NULL, may be negative."""
    return (_col(claim) - _col(coverage)).cast("decimal(18,2)")


def run_time(day) -> dt.datetime:
    """When the daily run for a date happens: the next day at 01:00."""
    return dt.datetime.combine(as_date(day) + dt.timedelta(days=1), dt.time(1, 0))
