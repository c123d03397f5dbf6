"""Repairs of the stored tick history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.defaults import new_ids
from tickscope.operators.returns import time_bucket
from tickscope.plans.audits import compare_venues, find_gaps
from tickscope.plans.ingest import _store
from tickscope.plans.summaries import delete_summaries, summarize_dates
from tickscope.session import checkpoint_root
from tickscope.sources.store import Store

REPEATED = ["timestamp", "price_usd", "change_24h", "market_cap", "volume_24h"]


def hourly_market(venue_ticks: DataFrame, venues: DataFrame) -> DataFrame:
    """The venues' median price of every hour in which one of them quoted."""
    return compare_venues(venue_ticks, venues).groupBy("hour").agg(F.first("market_price").alias("market_price"))


def fill_gaps(store: Store, venue_ticks: DataFrame, venues: DataFrame) -> DataFrame:
    """Give every hour of an outage the venues' median price as a tick, and renew the summaries of these dates.

    Hours in which no known venue quoted stay empty. Each filled hour is a load of its own. A second
    run finds those hours taken and adds nothing. Returns the new ticks.
    """
    checkpoint_root(store.spark)
    hour = F.expr("INTERVAL 1 HOUR")
    missing = find_gaps(store.read_ticks()).select(F.explode(F.sequence("gap_start", F.col("gap_end") - hour, hour)).alias("hour"))
    found = (missing.join(hourly_market(venue_ticks, venues), "hour")
             .select(F.col("hour").alias("timestamp"), F.round("market_price", 8).cast("decimal(20,8)").alias("price_usd"))
             .checkpoint())
    dates = [r[0] for r in found.select(F.to_date("timestamp")).distinct().collect()]
    if dates:
        rows = found.withColumn("created_at", F.current_timestamp()).withColumn("load_id", time_bucket(3600))
        store.write_run("backfill", rows, {"price_ticks": new_ids(rows, store.max_id("price_ticks"))}, found.count())
        summarize_dates(store, dates)
    return found


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "backfill")
    return fill_gaps(store, store.read_ticks("venue_ticks"), store.read_table("exchanges"))


def find_bad_ticks(ticks: DataFrame, market: DataFrame, max_percent: Decimal | int = 20) -> DataFrame:
    """The ``ticks`` to remove, with ``reason`` OFF_MARKET or REPEAT.

    A price is off the market when it differs from its hour's ``market_price`` by more than ``max_percent``
    percent of it; hours without a market price above 0 judge nothing. Of the other ticks, those equal in all
    values but ``id`` and ``created_at`` (NULL equals NULL) are repeats, except the one of the smallest id.

    Repeated values are counted before ticks are joined with them, so one value held by very many ticks costs
    each task one row, and the join's other side holds repeated values only.
    """
    market = market.where("market_price > 0").select(time_bucket(3600, "hour").alias("_hour"), "market_price")
    far = F.abs(F.col("price_usd") - F.col("market_price")) * 100 > F.col("market_price") * F.lit(Decimal(max_percent))
    judged = (ticks.withColumn("_hour", time_bucket(3600)).join(market, "_hour", "left")
              .withColumn("_far", F.coalesce(far, F.lit(False))).drop("_hour", "market_price"))
    near = judged.where("NOT _far")
    groups = (near.groupBy(*[F.col(c).alias(f"_{c}") for c in REPEATED])
              .agg(F.min("id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    same = F.col("id") > F.col("_first")
    for c in REPEATED:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (judged.where("_far").select(*ticks.columns, F.lit("OFF_MARKET").alias("reason"))
            .unionAll(near.join(groups, same, "left_semi").select(*ticks.columns, F.lit("REPEAT").alias("reason"))))


def clean_ticks(store: Store, venue_ticks: DataFrame, venues: DataFrame, max_percent: Decimal | int = 20) -> DataFrame:
    """Remove repeated and off-market ticks from the store and renew the summaries of the dates that lose some.

    Removed ticks are kept in ``removed_ticks`` with the reason. A date left without ticks loses its summary.
    Returns one row per such date: what it lost, and the summary of what remains. A second run finds nothing.
    Should a run stop between the two steps, the audit of the daily summaries lists the dates left stale.
    """
    checkpoint_root(store.spark)
    bad = find_bad_ticks(store.read_ticks(), hourly_market(venue_ticks, venues), max_percent).checkpoint()
    lost = bad.groupBy("date").agg(F.count_if(F.col("reason") == "OFF_MARKET").alias("off_market"),
                                   F.count_if(F.col("reason") == "REPEAT").alias("repeats")).checkpoint()
    dates = [r[0] for r in lost.select("date").collect()]
    if dates:
        store.remove_ticks(bad)
    summaries = summarize_dates(store, dates).checkpoint()
    left = {r[0] for r in summaries.select("date").collect()}
    delete_summaries(store, [d for d in dates if d not in left])
    return lost.join(summaries, "date", "left")


def clean_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "clean")
    return clean_ticks(store, store.read_ticks("venue_ticks"), store.read_table("exchanges"))
