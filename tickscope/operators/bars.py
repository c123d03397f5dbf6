"""Daily bars: open/high/low/close, means, volume and change per date.

All bars come from one aggregate on ``(by..., date)``: Spark computes partial
aggregates before the shuffle, so each task sends at most one row per
series-day, whatever the tick volume or skew. Open and close are the minimum
and maximum of ``(timestamp, id, price)`` structs, which avoids correlated
``ORDER BY ... LIMIT 1`` subqueries per day.

Means are exact: the sum and count are aggregated and the quotient is rounded
once with integer arithmetic (see ``tickscope.functions.decimals``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickscope.functions.decimals import with_exact_mean, with_ratio
from tickscope.functions.timecols import ntz_lit
from tickscope.operators._common import (
    PRICE, TS, cutoff_of, day_of, first_value, keys, last_value, on_dates, since,
)
from tickscope.schemas import CHANGE, MARKET_CAP_MEAN, MEAN
from tickscope.schemas import PRICE as PRICE_T

DEFAULT_SUPPLY = 19_000_000


def with_mean_price(df: DataFrame, out: str, total: str = "_sum", count: str = "_n") -> DataFrame:
    """Adds ``out``: mean of prices rounded half up to 12 places, as ``decimal(24,12)``."""
    return with_exact_mean(df, total, count, 8, 12, MEAN, out)


def with_changes(df: DataFrame, open_: str = "opening_price", close: str = "closing_price") -> DataFrame:
    """Adds ``price_change`` and ``price_change_percent`` of a bar, each to 4 places.

    The percent is ``100 * (close - open) / open`` rounded once, half away from
    zero; it is NULL when the open is 0. Either is NULL when it does not fit
    ``decimal(10,4)``.
    """
    diff = F.col(close) - F.col(open_)
    df = df.withColumn("price_change", F.round(diff, 4).try_cast(CHANGE))
    return with_ratio(df, diff, F.col(open_), 8, 6, 4, CHANGE, "price_change_percent")


def _bar_aggs(order: Sequence[str]) -> list[Column]:
    p = F.col(PRICE)
    return [
        first_value(PRICE, order).alias("opening_price"),
        last_value(PRICE, order).alias("closing_price"),
        F.max(p).alias("highest_price"),
        F.min(p).alias("lowest_price"),
        F.sum(p).alias("_sum"),
        F.count(p).alias("_n"),
    ]


def daily_summary(ticks: DataFrame, dates=None, by=(), order: Sequence[str] = (TS, "id")) -> DataFrame:
    """Daily summary rows, one per series-day with ticks.

    ``average_price`` is the mean rounded half up to 12 places, then to 8.
    ``total_volume`` adds the non-NULL ``volume_24h`` values, 0 when all are
    NULL, and NULL when the sum exceeds its type; as those are rolling 24-hour
    snapshots, the sum overstates traded volume. ``dates`` restricts the days (default: all).
    """
    by = keys(by)
    src = ticks if dates is None else on_dates(ticks, dates)
    bars = (src.groupBy(*by, day_of().alias("date"))
            .agg(*_bar_aggs(order), F.sum(F.col("volume_24h").cast("decimal(20,0)")).alias("_vol")))
    return _summary_rows(bars, by)


def _summary_rows(bars: DataFrame, by: list[str]) -> DataFrame:
    bars = with_changes(with_mean_price(bars, "_mean"))
    return bars.select(
        *by, "date", "opening_price", "closing_price", "highest_price", "lowest_price",
        F.col("_mean").cast(PRICE_T).alias("average_price"),
        F.coalesce(F.col("_vol"), F.lit(0)).try_cast("bigint").alias("total_volume"),
        "price_change", "price_change_percent",
    )


def day_states(ticks: DataFrame, by=()) -> DataFrame:
    """What a series-day's ticks add to its summary: first and last tick, extremes, sums and count.

    States of parts of a day merge into the state of the whole (``merge_states``), in any order.
    """
    tick = F.struct(TS, "id", PRICE)
    return ticks.groupBy(*keys(by), day_of().alias("date")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.min(PRICE).alias("low"), F.max(PRICE).alias("high"),
        F.sum(PRICE).cast("decimal(38,8)").alias("total"), F.count(PRICE).alias("ticks"),
        F.sum(F.col("volume_24h").cast("decimal(20,0)")).cast("decimal(38,0)").alias("volume"))


def merge_states(states: DataFrame, by=()) -> DataFrame:
    return states.groupBy(*keys(by), "date").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.sum("total").cast("decimal(38,8)").alias("total"), F.sum("ticks").alias("ticks"),
        F.sum("volume").cast("decimal(38,0)").alias("volume"))


def summaries_of(states: DataFrame, by=()) -> DataFrame:
    """The rows of ``daily_summary`` for the ticks that ``states`` stand for."""
    by = keys(by)
    return _summary_rows(states.select(
        *by, "date", F.col(f"first.{PRICE}").alias("opening_price"), F.col(f"last.{PRICE}").alias("closing_price"),
        F.col("high").alias("highest_price"), F.col("low").alias("lowest_price"), F.col("total").alias("_sum"),
        F.col("ticks").alias("_n"), F.col("volume").alias("_vol")), by)


def open_close(ticks: DataFrame, by=()) -> DataFrame:
    """First and last price of each series-day by ``(timestamp, id)``."""
    by = keys(by)
    return (ticks.groupBy(*by, day_of().alias("date"))
            .agg(first_value(PRICE).alias("opening_price"), last_value(PRICE).alias("closing_price")))


def price_trends(ticks: DataFrame, by=()) -> DataFrame:
    """Daily low, high, mean, open and close over all ticks, newest date first within a series."""
    by = keys(by)
    bars = with_mean_price(ticks.groupBy(*by, day_of().alias("date")).agg(*_bar_aggs((TS, "id"))),
                           "daily_average")
    return (bars.select(
        *by, "date",
        F.col("lowest_price").alias("daily_low"),
        F.col("highest_price").alias("daily_high"),
        "daily_average",
        "opening_price", "closing_price",
    ).orderBy(*[F.col(c).asc() for c in by], F.col("date").desc()))


def daily_candles(ticks: DataFrame, as_of, lookback="30d", by=()) -> DataFrame:
    """Daily candles for the window starting ``lookback`` before ``as_of``.

    Low, high and mean use only ticks at or after the cutoff, while open and
    close are the first and last ticks of the whole day, so on the cutoff's
    own date the open may precede the cutoff. The scan starts at the cutoff's
    midnight; days without a tick inside the window are dropped.
    """
    by = keys(by)
    cutoff = cutoff_of(as_of, lookback)
    midnight = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    inside = F.col(TS) >= ntz_lit(cutoff)
    p_in = F.when(inside, F.col(PRICE))
    bars = (since(ticks, midnight).groupBy(*by, day_of().alias("date"))
            .agg(F.min(p_in).alias("lowest_price"), F.max(p_in).alias("highest_price"),
                 first_value(PRICE).alias("opening_price"), last_value(PRICE).alias("closing_price"),
                 F.sum(p_in).alias("_sum"), F.count(p_in).alias("_n")))
    return (with_mean_price(bars.where(F.col("_n") > 0), "average_price")
            .select(*by, "date", "lowest_price", "highest_price", "opening_price", "closing_price",
                    "average_price")
            .orderBy(*by, "date"))


def daily_range(ticks: DataFrame, as_of, lookback="12w", by=()) -> DataFrame:
    """Highest and lowest price per series-day inside the trailing window (per day, not per week)."""
    by = keys(by)
    src = since(ticks, cutoff_of(as_of, lookback))
    return (src.groupBy(*by, day_of().alias("date"))
            .agg(F.max(PRICE).alias("highest_price"), F.min(PRICE).alias("lowest_price"))
            .orderBy(*by, "date"))


def daily_market_cap(ticks: DataFrame, as_of, lookback="7d", supply: int = DEFAULT_SUPPLY, by=()) -> DataFrame:
    """Daily mean of ``price * supply`` (a fixed supply; the ``market_cap`` column is ignored)."""
    by = keys(by)
    src = since(ticks, cutoff_of(as_of, lookback))
    cap = F.col(PRICE) * F.lit(supply).cast(DecimalType(len(str(supply)), 0))
    agg = src.groupBy(*by, day_of().alias("date")).agg(F.sum(cap).alias("_sum"), F.count(cap).alias("_n"))
    agg = with_exact_mean(agg, "_sum", "_n", 8, 12, MARKET_CAP_MEAN, "daily_avg_market_cap", total_int_digits=24)
    return agg.select(*by, "date", "daily_avg_market_cap").orderBy(*by, "date")


def daily_volatility(ticks: DataFrame, as_of, lookback="30d", by=()) -> DataFrame:
    """Population standard deviation (0 for a single tick) and exact mean of price per series-day."""
    by = keys(by)
    src = since(ticks, cutoff_of(as_of, lookback))
    agg = (src.groupBy(*by, day_of().alias("date"))
           .agg(F.stddev_pop(F.col(PRICE).cast("double")).alias("volatility"),
                F.sum(PRICE).alias("_sum"), F.count(PRICE).alias("_n")))
    return (with_mean_price(agg, "avg_price").select(*by, "date", "volatility", "avg_price")
            .orderBy(*by, "date"))


def hourly_profile(ticks: DataFrame, as_of, lookback="7d", by=()) -> DataFrame:
    """Mean price and tick count per hour of day (0-23) inside the window; empty hours are absent."""
    by = keys(by)
    src = since(ticks, cutoff_of(as_of, lookback))
    agg = (src.groupBy(*by, F.hour(TS).alias("hour"))
           .agg(F.sum(PRICE).alias("_sum"), F.count(PRICE).alias("count")))
    agg = with_mean_price(agg, "avg_price", count="count")
    return (agg.select(*by, F.col("hour").cast("int").alias("hour"), "avg_price", "count")
            .orderBy(*by, "hour"))
