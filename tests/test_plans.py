"""Physical plans: filters reach the scan, columns are pruned, and no window spans a whole series."""

import os

from tickscope.operators import bars, returns, series
from tickscope.sources.tables import scan_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ticks(spark):
    return scan_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "venue_ticks")


def test_window_filter_reaches_the_scan(spark):
    p = plan(series.price_series(ticks(spark), "2025-12-31 12:00:00", "7d"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(bars.daily_range(ticks(spark), "2025-12-31 12:00:00", "12w"))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,price_usd:decimal(20,8)>" in p


def test_returns_window_is_partitioned(spark):
    p = plan(returns.tick_returns(ticks(spark)))
    windows = [line for line in p.splitlines() if "Window [lag(price_usd" in line]
    assert windows and all("_bucket" in w.split("windowspecdefinition(")[1] for w in windows)


def test_daily_bars_aggregate_partially_before_the_shuffle(spark):
    p = plan(bars.daily_summary(ticks(spark), by=["exchange_id"]))
    assert "partial_sum" in p and "partial_min" in p


def test_latest_price_limits_groups_before_the_shuffle(spark):
    p = plan(series.latest_price(ticks(spark), by=["exchange_id"]))
    assert "WindowGroupLimit" in p


def test_current_price_is_a_top_one(spark):
    p = plan(series.current_price(ticks(spark)))
    assert "TakeOrderedAndProject" in p


def test_store_windows_prune_date_partitions(spark):
    from tickscope.plans.ingest import load_staged_lines
    from tickscope.session import new_work_dir
    from tickscope.sources.store import Store

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = Store(spark, new_work_dir(spark, "prune"))
    load_staged_lines(store, scan_table(spark, d, "staged_lines"))
    p = plan(series.price_series(store.read_ticks(), "2025-12-31 12:00:00", "7d"))
    assert "PartitionFilters: [" in p and "(date#" in p.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
