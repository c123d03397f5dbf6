"""Tick-level views: trailing windows, chart series, latest and current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.timecols import DEFAULT_UTC_OFFSET_HOURS, epoch_seconds
from tickscope.operators._common import PRICE, TS, cutoff_of, day_of, keys, since


def trailing_window(ticks: DataFrame, as_of, lookback="7d") -> DataFrame:
    """Ticks with ``timestamp >= as_of - lookback``.

    The bound keeps its time of day and is inclusive; there is no upper bound,
    so ticks after ``as_of`` stay. The predicate reaches the Parquet scan, and
    a ``date`` partition column, when present, is pruned too.
    """
    return since(ticks, cutoff_of(as_of, lookback))


def price_series(ticks: DataFrame, as_of, lookback="7d", by=(),
                 utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Epoch seconds and price of every tick in the window, in ``(timestamp, id)`` order."""
    by = keys(by)
    src = trailing_window(ticks, as_of, lookback)
    return (src.select("id", *by, epoch_seconds(TS, utc_offset_hours).alias("time"), PRICE, TS)
            .orderBy(*by, TS, "id")
            .drop(TS))


def price_time_scatter(ticks: DataFrame, as_of, lookback="7d",
                       utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """The 7-day series with its columns swapped: price first, then epoch seconds."""
    src = trailing_window(ticks, as_of, lookback)
    return (src.select("id", PRICE, epoch_seconds(TS, utc_offset_hours).alias("time_indicator"), TS)
            .orderBy(TS, "id")
            .drop(TS))


def latest_price(ticks: DataFrame, by=()) -> DataFrame:
    """Every tick at its own series-day's greatest timestamp, plus ``date_only``.

    Ties on that timestamp are all kept. ``rank() == 1`` lets Spark insert a
    partial group limit before the shuffle, so a busy day sends only its
    latest ticks across the network.
    """
    by = keys(by)
    w = Window.partitionBy(*by, day_of()).orderBy(F.col(TS).desc())
    return (ticks.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank")
            .withColumn("date_only", day_of()))


def current_price(ticks: DataFrame) -> DataFrame:
    """One row: the price of the tick with the greatest ``(timestamp, id)``; none when empty.

    A distributed top-1: each task keeps its own newest tick and only those
    are merged.
    """
    return ticks.orderBy(F.col(TS).desc(), F.col("id").desc()).limit(1).select(PRICE)


def newest_price(ticks: DataFrame) -> F.Column:
    """The newest price as a scalar subquery column (NULL for an empty table)."""
    return current_price(ticks).scalar()


def current_price_by(ticks: DataFrame, by=("exchange_id",)) -> DataFrame:
    """Per series: timestamp and price of its tick with the greatest ``(timestamp, id)``."""
    by = keys(by)
    last = F.max(F.struct(F.col(TS), F.col("id"), F.col(PRICE))).alias("_last")
    return ticks.groupBy(*by).agg(last).select(*by, "_last.timestamp", "_last.price_usd")
