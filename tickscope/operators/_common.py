"""Small helpers shared by the tick operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.timecols import as_lookback, date_lit, ntz_lit, to_date, to_datetime

TS = "timestamp"
PRICE = "price_usd"


def keys(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def first_value(value: str, order: Sequence[str] = (TS, "id")) -> Column:
    """Aggregate: ``value`` of the row that is first in ``order``.

    The minimum of a struct compares field by field, so the struct
    ``(order..., value)`` picks the first row and carries its value along.
    """
    return F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))["_v"]


def last_value(value: str, order: Sequence[str] = (TS, "id")) -> Column:
    """Aggregate: ``value`` of the row that is last in ``order``."""
    return F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))["_v"]


def day_of(ts: str = TS) -> Column:
    return F.to_date(F.col(ts))


def cutoff_of(as_of, lookback) -> dt.datetime:
    """``as_of`` minus the lookback, keeping the time of day."""
    return to_datetime(as_of) - as_lookback(lookback)


def since(ticks: DataFrame, start: dt.datetime, ts: str = TS) -> DataFrame:
    """Ticks at or after ``start``; also prunes ``date`` or ``month`` partitions when the table has them."""
    out = ticks.where(F.col(ts) >= ntz_lit(start))
    if "date" in ticks.columns:
        out = out.where(F.col("date") >= date_lit(start.date()))
    if "month" in ticks.columns:
        out = out.where(F.col("month") >= date_lit(start.date().replace(day=1)))
    return out


def on_dates(ticks: DataFrame, dates, ts: str = TS) -> DataFrame:
    """Ticks whose calendar date is one of ``dates``, as time ranges the scan can use.

    Consecutive dates merge into one range, so a month of dates is one predicate.
    """
    days = sorted({to_date(d) for d in dates})
    if not days:
        return ticks.limit(0)
    runs = [[days[0], days[0]]]
    for d in days[1:]:
        if d == runs[-1][1] + dt.timedelta(days=1):
            runs[-1][1] = d
        else:
            runs.append([d, d])
    cond = None
    for first, last in runs:
        start = dt.datetime(first.year, first.month, first.day)
        stop = dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1)
        c = (F.col(ts) >= ntz_lit(start)) & (F.col(ts) < ntz_lit(stop))
        cond = c if cond is None else cond | c
    out = ticks.where(cond)
    if "date" in ticks.columns:
        out = out.where(F.col("date").isin([date_lit(d) for d in days]))
    if "month" in ticks.columns:
        months = sorted({d.replace(day=1) for d in days})
        out = out.where(F.col("month").isin([date_lit(m) for m in months]))
    return out
