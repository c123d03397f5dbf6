"""Alert maintenance: recording when each open alert was first reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.alerts import first_reached, open_alerts
from tickscope.plans.ingest import _store
from tickscope.session import checkpoint_root
from tickscope.sources.store import Store


def mark_triggered(store: Store) -> DataFrame:
    """Replay all ticks against the open alerts and store ``triggered_at`` of those reached.

    Returns the alerts marked, with the price that reached them. Other alerts keep every
    value, and marked alerts are no longer open, so a second run finds nothing new.
    """
    checkpoint_root(store.spark)
    alerts = store.read_table("price_alerts")
    marked = first_reached(open_alerts(alerts), store.read_ticks()).checkpoint()
    times = open_alerts(alerts).select("id").join(marked.select("id", F.col("triggered_at").alias("_at")), "id")
    stored = alerts.join(times.distinct(), "id", "left")
    is_open = F.col("is_active") & F.col("alert_type").isin("ABOVE", "BELOW")
    triggered = F.coalesce("triggered_at", F.when(is_open, F.col("_at")))
    store.replace_table("price_alerts", stored.withColumn("triggered_at", triggered).select(*alerts.columns))
    return marked


def mark_triggered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_triggered(_store(spark, data_dir, "mark-alerts"))
