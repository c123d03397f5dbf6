"""Time expressions over zoneless wall-clock event times (``timestamp_ntz``).

All of them are independent of the session time zone: dates, hours and
weekdays are read straight off the wall-clock value, and epoch seconds apply
an explicit UTC offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Shipped price history is recorded in UTC+8 wall-clock time.
DEFAULT_UTC_OFFSET_HOURS = 8

LOOKBACKS = {
    "3d": dt.timedelta(days=3),
    "7d": dt.timedelta(days=7),
    "30d": dt.timedelta(days=30),
    "12w": dt.timedelta(weeks=12),
}


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ``as_of`` given as text (``yyyy-MM-dd[ HH:mm:ss]``), date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def to_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def as_lookback(value: str | dt.timedelta) -> dt.timedelta:
    """A lookback given as a timedelta or as one of ``3d``, ``7d``, ``30d``, ``12w``."""
    if isinstance(value, dt.timedelta):
        return value
    return LOOKBACKS[value]


def ntz_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (folded to a constant, so it reaches the Parquet scan)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def epoch_seconds(ts: Column | str, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> Column:
    """Whole seconds since 1970-01-01 UTC of a wall-clock time at the given UTC offset."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), ts) - F.lit(utc_offset_hours * 3600)


def truncate_to_second(ts: Column | str) -> Column:
    """Drop sub-second digits, keeping the value a ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -micros, ts)
