"""Jobs against their DuckDB expected-result SQL, on the sf0.01 tables and the odd tables."""

import os

import pytest

from tests.oracle import compare
from tickscope.plans import alerts, analytics, audits, exports, ingest, market, repairs, summaries
from tickscope.plans.sql import expected_sql

MODULES = (alerts, analytics, audits, summaries, ingest, exports, market, repairs)
ALIASES = {"read_captures": "read_captures_job", "validate_price": "validate_price_job",
           "write_ticks_csv": "write_ticks_csv_job"}
ORDERED = {
    "price_trends", "price_series_3d", "price_series_7d", "price_time_scatter", "daily_candles_30d",
    "daily_range_12w", "daily_market_cap_7d", "daily_volatility_30d", "hourly_profile_7d",
    "daily_avg_return_30d", "return_heatmap_30d", "daily_summary", "weekly_summary_report",
    "venue_price_trends", "venue_price_series_7d", "venue_daily_candles_30d", "venue_daily_range_12w",
    "venue_daily_volatility_30d", "venue_hourly_profile_7d", "venue_daily_avg_return_30d",
    "venue_return_heatmap_30d",
}


def job(name):
    name = ALIASES.get(name, name)
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


@pytest.mark.parametrize("name", sorted(n for n in expected_sql() if job(n) is not None))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = job(name)(spark, data_dir)
    compare(df, data_dir, expected_sql()[name], ordered=name in ORDERED)


def test_every_expected_sql_has_a_job():
    assert all(job(n) is not None for n in expected_sql())
