"""Reports for traders: losses from a peak, and price differences between venues worth trading on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import arbitrage, drawdowns
from tickscope.sources.tables import scan_table


def drawdown_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss from a peak over the whole tick history."""
    return drawdowns.drawdown_periods(scan_table(spark, data_dir, "price_ticks"))


def arbitrage_windows(spark: SparkSession, data_dir: str, validity_seconds: int = 300, least_percent: int = 1) -> DataFrame:
    """When the asset could be bought on one venue and sold on another for at least ``least_percent`` more."""
    return arbitrage.arbitrage_windows(scan_table(spark, data_dir, "venue_ticks"), scan_table(spark, data_dir, "exchanges"),
                                       validity_seconds, least_percent)
