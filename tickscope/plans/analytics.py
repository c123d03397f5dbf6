"""Analytics jobs over the stored tables: one function per report or chart dataset.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected. Trailing-window jobs take
``as_of`` in place of the current time so that their results are repeatable;
the default is the reporting instant of the stored price history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import alerts, bars, quality, returns, series
from tickscope.sources.tables import scan_table

# Reporting instant used when a job is run without one (local wall-clock time).
DEFAULT_AS_OF = "2025-12-31 12:00:00"
VENUE = ("exchange_id",)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "price_ticks")


def venue_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "venue_ticks")


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Expose the trends and latest-price views to SQL as ``price_trends`` and ``latest_price``."""
    t = ticks(spark, data_dir)
    bars.price_trends(t).createOrReplaceTempView("price_trends")
    series.latest_price(t).createOrReplaceTempView("latest_price")


# -- single series -----------------------------------------------------------

def read_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks(spark, data_dir)


def daily_summary(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    return bars.daily_summary(ticks(spark, data_dir), dates=dates)


def open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.open_close(ticks(spark, data_dir))


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir)
    return spark.table("price_trends")


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir)
    return spark.table("latest_price")


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.current_price(ticks(spark, data_dir))


def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.tick_returns(ticks(spark, data_dir))


def trailing_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lookback="7d") -> DataFrame:
    return series.trailing_window(ticks(spark, data_dir), as_of, lookback)


def price_series_3d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.price_series(ticks(spark, data_dir), as_of, "3d")


def price_series_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.price_series(ticks(spark, data_dir), as_of, "7d")


def price_time_scatter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.price_time_scatter(ticks(spark, data_dir), as_of, "7d")


def daily_candles_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_candles(ticks(spark, data_dir), as_of, "30d")


def daily_range_12w(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_range(ticks(spark, data_dir), as_of, "12w")


def daily_market_cap_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_market_cap(ticks(spark, data_dir), as_of, "7d")


def daily_volatility_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_volatility(ticks(spark, data_dir), as_of, "30d")


def hourly_profile_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.hourly_profile(ticks(spark, data_dir), as_of, "7d")


def daily_avg_return_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return returns.daily_avg_return(ticks(spark, data_dir), as_of, "30d")


def return_heatmap_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return returns.return_heatmap(ticks(spark, data_dir), as_of, "30d")


def check_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.triggered_alerts(scan_table(spark, data_dir, "price_alerts"), ticks(spark, data_dir))


# -- per venue ---------------------------------------------------------------

def venue_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.daily_summary(venue_ticks(spark, data_dir), by=VENUE)


def venue_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.open_close(venue_ticks(spark, data_dir), by=VENUE)


def venue_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.price_trends(venue_ticks(spark, data_dir), by=VENUE)


def venue_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.latest_price(venue_ticks(spark, data_dir), by=VENUE)


def venue_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.current_price_by(venue_ticks(spark, data_dir), by=VENUE)


def venue_tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.tick_returns(venue_ticks(spark, data_dir), by=VENUE)


def venue_price_series_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.price_series(venue_ticks(spark, data_dir), as_of, "7d", by=VENUE)


def venue_daily_candles_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_candles(venue_ticks(spark, data_dir), as_of, "30d", by=VENUE)


def venue_daily_range_12w(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_range(venue_ticks(spark, data_dir), as_of, "12w", by=VENUE)


def venue_daily_volatility_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.daily_volatility(venue_ticks(spark, data_dir), as_of, "30d", by=VENUE)


def venue_hourly_profile_7d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bars.hourly_profile(venue_ticks(spark, data_dir), as_of, "7d", by=VENUE)


def venue_daily_avg_return_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return returns.daily_avg_return(venue_ticks(spark, data_dir), as_of, "30d", by=VENUE)


def venue_return_heatmap_30d(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return returns.return_heatmap(venue_ticks(spark, data_dir), as_of, "30d", by=VENUE)


# -- data quality ------------------------------------------------------------

def check_alert_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(scan_table(spark, data_dir, "price_alerts"), quality.alert_rules())


def check_exchange_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(scan_table(spark, data_dir, "exchanges"), quality.exchange_rules())


def orphan_venue_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_key(venue_ticks(spark, data_dir), scan_table(spark, data_dir, "exchanges"),
                                     "exchange_id")


def duplicate_summary_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(scan_table(spark, data_dir, "daily_summaries"), ["date"])


def duplicate_exchange_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(scan_table(spark, data_dir, "exchanges"), ["name"])
