"""Threshold alerts, matched against the newest price or against the whole history.

An alert fires when it is active and its target has been reached:
``ABOVE`` when ``target_price <= price``, ``BELOW`` when ``target_price >= price``.
Both bounds are inclusive, types compare exactly, and firing changes nothing,
so an alert fires again on every check. ``first_reached`` finds when each alert
was first reached, for jobs that record it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.timecols import DEFAULT_UTC_OFFSET_HOURS, EPOCH_NTZ
from tickscope.operators._common import PRICE, TS, keys
from tickscope.operators.series import current_price_by, newest_price

ABOVE = "ABOVE"
BELOW = "BELOW"


def fires(alert_type: Column, target: Column, is_active: Column, price: Column) -> Column:
    reached = (((alert_type == F.lit(ABOVE)) & (target <= price))
               | ((alert_type == F.lit(BELOW)) & (target >= price)))
    return F.coalesce(is_active & reached, F.lit(False))


def triggered_alerts(alerts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Active alerts reached by the newest price; none when there are no ticks.

    The newest price is a scalar subquery (a distributed top-1), so this is a
    plain filter over the alerts with no join and nothing collected.
    """
    price = newest_price(ticks)
    return (alerts.where(fires(F.col("alert_type"), F.col("target_price"), F.col("is_active"), price))
            .select("id", "alert_type", "target_price"))


def triggered_alerts_by(alerts: DataFrame, ticks: DataFrame, by=("exchange_id",)) -> DataFrame:
    """Alerts keyed by series, matched against each series' newest price (an equi-join on ``by``).

    The newest prices have one row per series; whether they are broadcast is
    left to their measured size.
    """
    by = keys(by)
    latest = current_price_by(ticks, by).select(*by, F.col("price_usd").alias("_price"))
    j = alerts.join(latest, on=by, how="inner")
    return (j.where(fires(F.col("alert_type"), F.col("target_price"), F.col("is_active"), F.col("_price")))
            .select(*by, "id", "alert_type", "target_price"))


# -- first crossing -------------------------------------------------------------

MINUTE, DAY = 60_000_000, 86_400_000_000


def open_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts still waiting: active, of an exact type and never triggered."""
    return alerts.where(F.col("is_active") & F.col("triggered_at").isNull() & F.col("alert_type").isin(ABOVE, BELOW))


def _spans(inner: DataFrame, width: int) -> DataFrame:
    """Price extremes of spans ``width`` microseconds wide, each with those of the times ``inside`` it, in order."""
    return (inner.groupBy(F.floor(F.col("at") / width).cast("bigint").alias("span"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                 F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("inside"))
            .withColumn("at", F.col("span") * width))


def first_reached(alerts: DataFrame, ticks: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """The first tick, by ``(timestamp, id)``, that reaches each of ``alerts`` from its ``created_at`` on.

    Returns id, alert_type, target_price, triggered_at (the tick's instant) and
    price_usd; alerts that no tick reaches are absent. A NULL ``created_at`` means
    from the first tick on. Ticks carry wall-clock times at the given UTC offset.

    No alert is compared with single ticks until its moment is known. The ticks
    are reduced to the lowest and highest price of every moment, minute and day.
    An alert looks through the rest of its first minute, then of its first day,
    then through the later days, and from the first span that reaches its target
    down to the moment. So it reads at most one entry per day of history and
    some thousands more, each found by an equi-join on the span, however many ticks there are.
    """
    offset = utc_offset_hours * 3_600_000_000
    at = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(TS)) - F.lit(offset)
    priced = ticks.select(at.alias("at"), "id", PRICE)
    moments = priced.groupBy("at").agg(F.min(PRICE).alias("low"), F.max(PRICE).alias("high"))
    minutes = _spans(moments, MINUTE)
    days = _spans(minutes.select("at", "low", "high"), DAY)
    # one entry per calendar day of the history
    history = days.select(F.sort_array(F.collect_list(F.struct("at", "low", "high")))).scalar()

    def first(inside: Column, earliest: Column) -> Column:
        def reaches(span: Column) -> Column:
            return (span["at"] >= earliest) & F.when(F.col("alert_type") == ABOVE, span["high"] >= F.col("target_price")).otherwise(
                span["low"] <= F.col("target_price"))
        return F.get(F.filter(inside, reaches), F.lit(0))["at"]

    def look_in(df: DataFrame, spans: DataFrame, where: str, width: int, earliest: Column, out: str) -> DataFrame:
        """Adds ``out``: the first time in the span holding time ``where`` that reaches the target."""
        inside = spans.select(F.col("span").alias("_span"), F.col("inside").alias("_inside"))
        joined = df.join(inside, F.floor(F.col(where) / width).cast("bigint") == F.col("_span"), "left")
        return joined.withColumn(out, first(F.col("_inside"), earliest)).drop("_span", "_inside")

    always = F.lit(-(1 << 62))
    start = F.col("_start")
    found = alerts.select("id", "alert_type", "target_price", F.unix_micros("created_at").alias("_start"))
    found = look_in(found, minutes, "_start", MINUTE, start, "_soon")
    found = look_in(found, days, "_start", DAY, (F.floor(start / MINUTE) + 1) * MINUTE, "_today")
    later = first(F.col("_history"), F.coalesce((F.floor(start / DAY) + 1) * DAY, always))
    found = found.withColumn("_history", history).withColumn("_day", F.when(F.coalesce("_soon", "_today").isNull(), later))
    found = look_in(found, days, "_day", DAY, always, "_then").withColumn("_minute", F.when(
        F.col("_soon").isNull(), F.coalesce("_today", "_then")))
    found = look_in(found, minutes, "_minute", MINUTE, always, "_moment").withColumn("at", F.coalesce("_soon", "_moment"))

    # ticks of one moment count once per price
    prices = priced.groupBy("at", PRICE).agg(F.min("id").alias("_tick"))
    reached = F.when(F.col("alert_type") == ABOVE, F.col(PRICE) >= F.col("target_price")).otherwise(
        F.col(PRICE) <= F.col("target_price"))
    hits = found.select("id", "alert_type", "target_price", "at").join(prices, "at").where(reached)
    best = hits.groupBy("id", "alert_type", "target_price", "at").agg(F.min(F.struct("_tick", PRICE)).alias("_first"))
    return best.select("id", "alert_type", "target_price", F.timestamp_micros("at").alias("triggered_at"), f"_first.{PRICE}")
