"""Tick-to-tick percent returns and their daily and weekday-by-hour means.

A return needs the previous tick in ``(timestamp, id)`` order across the whole
series. A window ordered over the whole series would put every tick of a
series into one task. Instead the lag runs within windows of one series and
one span of time: an hour, or a minute or second where some hour or minute of a series holds more
than ``SPAN_ROWS`` ticks. The first tick of each span takes the last price of the series' previous
non-empty span from a small table with one row per series and span. That table
joins back on the same keys the window partitioned by, so only the small
side moves; Spark broadcasts it when its measured size is small enough
(adaptive execution) and shuffle-joins it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.decimals import with_exact_mean, with_ratio
from tickscope.functions.timecols import EPOCH_NTZ
from tickscope.operators._common import PRICE, TS, cutoff_of, day_of, keys, last_value, since
from tickscope.schemas import MEAN_RETURN, RETURN


SPAN_ROWS = 5_000_000


def with_percent_return(df: DataFrame, price: str = PRICE, prev: str = "_prev",
                        out: str = "price_change") -> DataFrame:
    """Adds ``100 * r`` with ``r = (price - prev) / prev`` rounded half away from zero to 14 places.

    NULL when there is no previous price or it is 0.
    """
    return with_ratio(df, F.col(price) - F.col(prev), F.col(prev), 8, 14, 12, RETURN, out)


def time_bucket(seconds: int, ts: str = TS) -> F.Column:
    """Index of the ``seconds``-wide bucket holding ``ts`` (a long, counted from 1970-01-01)."""
    return F.floor(F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), F.col(ts)) / F.lit(seconds)).cast("bigint")


def span_seconds(ticks: DataFrame, by=()) -> int:
    """The widest span of 3600, 60 or 1 seconds in which no series has more than ``SPAN_ROWS`` ticks.

    Mostly no hour has that many ticks in all series together, which takes one number per hour to tell.
    """
    for seconds in (3600, 60):
        for series in ([], keys(by)):
            spans = ticks.groupBy(*series, time_bucket(seconds).alias("_span")).agg(F.count("*").alias("_n"))
            if (spans.agg(F.max("_n")).first()[0] or 0) <= SPAN_ROWS:
                return seconds
    return 1


def with_previous_price(ticks: DataFrame, by=(), bucket_seconds: int | None = None) -> DataFrame:
    """Adds ``_prev``: the price of the series' previous tick in ``(timestamp, id)`` order.

    The lag runs inside ``(series, bucket)`` windows, as wide as ``span_seconds``
    finds unless given. The first tick of each
    bucket takes the last price of the series' previous non-empty bucket from
    a table with one row per series-bucket, lagged per series. That table is
    bounded by the calendar, not by the tick volume: ten years of one series
    are under 90,000 hours, so ordering one series' buckets in one task is cheap.
    """
    bucket_seconds = bucket_seconds or span_seconds(ticks, by)
    by = keys(by)
    t = ticks.withColumn("_bucket", time_bucket(bucket_seconds))
    in_bucket = t.withColumn(
        "_prev_in", F.lag(PRICE).over(Window.partitionBy(*by, "_bucket").orderBy(TS, "id")))
    closes = t.groupBy(*by, "_bucket").agg(last_value(PRICE).alias("_close"))
    carry = closes.select(
        *by, "_bucket", F.lag("_close").over(Window.partitionBy(*by).orderBy("_bucket")).alias("_prev_close"))
    joined = in_bucket.join(carry, on=[*by, "_bucket"], how="left")
    return (joined.withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_close")))
            .drop("_prev_in", "_prev_close", "_bucket"))


def tick_returns(ticks: DataFrame, by=(), bucket_seconds: int | None = None) -> DataFrame:
    """Every tick with ``price_change``, its percent change from the series' previous tick.

    Returns cross midnight and empty days; the first tick has none.
    ``bucket_seconds`` sets the lag windows' width instead of measuring it: a narrower bucket
    splits a very dense series over more tasks, at the price of a larger carry table.
    """
    by = keys(by)
    prev = with_previous_price(ticks.select("id", *by, TS, PRICE), by, bucket_seconds)
    return with_percent_return(prev).select("id", *by, TS, PRICE, "price_change")


def _mean_returns(grouped) -> DataFrame:
    """Mean of the non-NULL returns per group; groups without one are dropped.

    ``sum`` and ``count`` skip NULL returns themselves, so no row filter on
    the return is needed (a filter there would be pushed below, and repeat,
    the return's arithmetic).
    """
    agg = grouped.agg(F.sum("price_change").alias("_sum"), F.count("price_change").alias("_n"))
    agg = agg.where(F.col("_n") > 0)
    return with_exact_mean(agg, "_sum", "_n", 12, 16, MEAN_RETURN, "avg_change", total_int_digits=20)


def windowed_returns(ticks: DataFrame, as_of, lookback="30d", by=(), bucket_seconds: int | None = None) -> DataFrame:
    """Returns computed only among ticks inside the window (the window's first tick has none)."""
    src = since(ticks, cutoff_of(as_of, lookback))
    return tick_returns(src, by, bucket_seconds)


def daily_avg_return(ticks: DataFrame, as_of, lookback="30d", by=()) -> DataFrame:
    """Mean return per series-day; a return belongs to its later tick's day."""
    return daily_means(windowed_returns(ticks, as_of, lookback, by), by)


def daily_means(returns: DataFrame, by=()) -> DataFrame:
    by = keys(by)
    return (_mean_returns(returns.groupBy(*by, day_of().alias("date")))
            .select(*by, "date", "avg_change").orderBy(*by, "date"))


def return_heatmap(ticks: DataFrame, as_of, lookback="30d", by=()) -> DataFrame:
    """Mean return per weekday (1 = Sunday) and hour of the later tick; empty cells absent."""
    return weekday_hour_means(windowed_returns(ticks, as_of, lookback, by), by)


def weekday_hour_means(returns: DataFrame, by=()) -> DataFrame:
    by = keys(by)
    return (_mean_returns(returns.groupBy(*by, F.dayofweek(TS).alias("day_of_week"), F.hour(TS).alias("hour")))
            .select(*by, F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "avg_change")
            .orderBy(*by, "day_of_week", "hour"))
