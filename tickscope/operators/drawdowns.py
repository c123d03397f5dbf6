"""Losses from a peak: how deep the price fell below its previous high, and when it came back.

The peak of a tick is the greatest ``(price, timestamp, id)`` before it. No task orders a whole
series for that: each span of time is ordered by itself and takes the peak of all earlier spans
from a small table with one row per series and span. A drawdown is then one group of ticks with
the same peak, combined before the shuffle however long it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.functions.decimals import with_ratio
from tickscope.operators._common import PRICE, TS, keys
from tickscope.operators.returns import span_seconds, time_bucket


def drawdown_periods(ticks: DataFrame, by=(), bucket_seconds: int | None = None) -> DataFrame:
    """One row per run of ticks below the series' high so far; prices of 0 or less don't count.

    The peak is the tick right before the run. ``recovery_time`` is NULL while the high isn't reached again.
    """
    by = keys(by)
    ticks = ticks.select("id", *by, TS, PRICE).where(F.col(PRICE) > 0)
    ticks = ticks.withColumn("_span", time_bucket(bucket_seconds or span_seconds(ticks, by)))
    tick = F.struct(PRICE, TS, "id")
    of_series = Window.partitionBy(*by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    in_span = Window.partitionBy(*by, "_span").orderBy(TS, "id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ticks.groupBy(*by, "_span").agg(F.max(tick).alias("_top")).select(*by, "_span", F.max("_top").over(of_series).alias("_earlier"))
    peaks = (ticks.withColumn("_here", F.max(tick).over(in_span)).join(earlier, [*by, "_span"])
             .withColumn("_peak", F.greatest("_earlier", "_here")).where("_peak IS NOT NULL"))
    below = F.col(PRICE) < F.col("_peak")[PRICE]
    runs = peaks.groupBy(*by, "_peak").agg(F.min(F.when(below, tick)).alias("_trough"),
                                           F.min(F.when(~below, F.col(TS))).alias("recovery_time")).where("_trough IS NOT NULL")
    runs = runs.select(*by, F.col("_peak.id").alias("peak_id"), F.col(f"_peak.{TS}").alias("peak_time"),
                       F.col(f"_peak.{PRICE}").alias("peak_price"), F.col(f"_trough.{TS}").alias("trough_time"),
                       F.col(f"_trough.{PRICE}").alias("trough_price"), "recovery_time")
    return with_ratio(runs, F.col("peak_price") - F.col("trough_price"), F.col("peak_price"), 8, 6, 4,
                      T.DecimalType(10, 4), "drawdown_percent")
