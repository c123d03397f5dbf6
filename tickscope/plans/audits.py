"""Checks of the collected data against its history, its declared rules and other venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.functions.decimals import with_ratio
from tickscope.operators import bars
from tickscope.operators._common import last_value
from tickscope.operators.alerts import fires
from tickscope.operators.quality import declared_rules, violations
from tickscope.schemas import SUMMARY_MEASURES, TABLES
from tickscope.session import new_work_dir
from tickscope.sources.tables import scan_table


def _hour_text(ts: str = "timestamp") -> Column:
    return F.substring(F.col(ts).cast("string"), 1, 13)


def _hour(text: str) -> Column:
    return F.to_timestamp_ntz(F.concat(F.col(text), F.lit(":00:00")))


def find_gaps(ticks: DataFrame) -> DataFrame:
    """Outages of the collector: runs of clock hours without any tick, between the first tick and the last.

    The window orders hours, not ticks, so it is bounded by the calendar.
    """
    hours = ticks.select(_hour_text().alias("h")).distinct().select(_hour("h").alias("gap_end"))
    before = F.lag("gap_end").over(Window.orderBy("gap_end"))
    missed = 24 * F.date_diff("gap_end", "before") + F.hour("gap_end") - F.hour("before") - 1
    return (hours.withColumn("before", before).withColumn("missed_hours", missed.cast("bigint")).where("missed_hours > 0")
            .select((F.col("before") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), "gap_end", "missed_hours"))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_gaps(scan_table(spark, data_dir, "price_ticks"))


def audit_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose stored summary is missing, differs from the ticks, or has no ticks."""
    expected = bars.daily_summary(scan_table(spark, data_dir, "price_ticks")).select(
        "date", F.struct(*SUMMARY_MEASURES).alias("expected"))
    stored = scan_table(spark, data_dir, "daily_summaries").select("date", "id", F.struct(*SUMMARY_MEASURES).alias("stored"))
    differing = F.concat_ws(",", *[F.when(~F.col("stored")[m].eqNullSafe(F.col("expected")[m]), F.lit(m)) for m in SUMMARY_MEASURES])
    status = (F.when(F.col("stored").isNull(), "MISSING").when(F.col("expected").isNull(), "NO_TICKS")
              .when(differing != "", "STALE"))
    return (stored.join(expected, "date", "full").withColumn("status", status).where("status IS NOT NULL")
            .select("date", "id", "status", F.when(F.col("status") == "STALE", differing).alias("differing")))


def venue_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active alerts on single venues that the venue's newest price has reached."""
    newest = scan_table(spark, data_dir, "venue_ticks").groupBy("exchange_id").agg(last_value("price_usd").alias("price_usd"))
    alerts = scan_table(spark, data_dir, "venue_alerts").join(newest, "exchange_id")
    return (alerts.where(fires(F.col("alert_type"), F.col("target_price"), F.col("is_active"), F.col("price_usd")))
            .select("id", "exchange_id", "alert_type", "target_price", "price_usd"))


def compare_venues(ticks: DataFrame, venues: DataFrame) -> DataFrame:
    """Each venue's last price of every hour against the exact median of all venues.

    The median sorts one price per venue, so its list is bounded by the venue table.
    """
    ticks = ticks.withColumn("h", _hour_text())
    venues = venues.select(F.col("id").alias("exchange_id"), "name")
    last = ticks.groupBy("h", "exchange_id").agg(last_value("price_usd").alias("price_usd")).join(venues, "exchange_id")
    prices, n = F.col("prices"), F.size("prices")
    middle = (prices[F.floor((n - 1) / 2).cast("int")] + prices[F.floor(n / 2).cast("int")]) * F.lit("0.5").cast("decimal(2,1)")
    market = (last.groupBy("h").agg(F.sort_array(F.collect_list("price_usd")).alias("prices"))
              .select("h", middle.cast("decimal(24,12)").alias("market_price")))
    joined = last.join(market, "h")
    wide = lambda c: c.cast("decimal(22,9)")
    joined = with_ratio(joined, wide(F.col("price_usd") - F.col("market_price")), wide(F.col("market_price")), 9, 6, 4,
                        T.DecimalType(10, 4), "deviation_percent")
    return joined.select(_hour("h").alias("hour"), "exchange_id", "name", "price_usd", "market_price", "deviation_percent")


def venue_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_venues(scan_table(spark, data_dir, "venue_ticks"), scan_table(spark, data_dir, "exchanges"))


AUDITED = ("price_ticks", "daily_summaries", "price_alerts", "exchanges", "venue_ticks")


def audit_rules(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Rows checked and violations of every rule that the schemas of ``tables`` declare, also where none breaks it.

    The violations themselves (table_name, column_name, rule, id) are written to ``folder`` first and counted there.
    """
    spark = next(iter(tables.values())).sparkSession
    found = checked = None
    for name, rows in tables.items():
        table = F.lit(name).alias("table_name")
        listed = violations(rows, TABLES[name], tables).select(table, "column_name", "rule", "id")
        total = rows.agg(F.count("*").alias("rows_checked")).select(table, "rows_checked")
        found = listed if found is None else found.unionAll(listed)
        checked = total if checked is None else checked.unionAll(total)
    found.write.parquet(folder)
    counts = spark.read.parquet(folder).groupBy("table_name", "column_name", "rule").agg(F.count("*").alias("violations"))
    rules = spark.createDataFrame([(name, *rule) for name, rows in tables.items() for rule in declared_rules(TABLES[name], rows.schema)],
                                  "table_name string, column_name string, rule string")
    return (rules.join(checked, "table_name").join(counts, ["table_name", "column_name", "rule"], "left")
            .select("table_name", "column_name", "rule", "rows_checked", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def check_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored tables against their declared schemas."""
    return audit_rules({name: scan_table(spark, data_dir, name) for name in AUDITED}, new_work_dir(spark, "violations"))
