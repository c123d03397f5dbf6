"""Views, series and checks on a handful of made-up ticks whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tickscope.operators import bars, quality, returns, series
from tickscope.plans.analytics import register_views
from tickscope.plans.audits import audit_rules
from tickscope.schemas import PRICE_TICKS
from tickscope.session import new_work_dir

SCHEMA = "id bigint, timestamp timestamp_ntz, price_usd decimal(20,8), exchange_id bigint"


def at(day, hour, minute=0, second=0):
    return dt.datetime(2025, 3, day, hour, minute, second)


TICKS = [
    (7, at(1, 9), D("100"), 1), (3, at(1, 9), D("101.5"), 1),      # equal times: the smaller id opens the day
    (4, at(1, 23, 59, 59), D("99"), 2), (5, at(2, 0), D("110"), 2),
    (9, at(4, 12), D("120.25"), 1), (8, at(4, 12), D("120"), 9), (6, at(4, 11), D("0"), 1)]


@pytest.fixture(scope="module")
def ticks(spark):
    return spark.createDataFrame(TICKS, SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trends_newest_day_first(ticks):
    assert rows(bars.price_trends(ticks)) == [
        (at(4, 0).date(), D("0"), D("120.25"), D("80.083333333333"), D("0"), D("120.25")),
        (at(2, 0).date(), D("110"), D("110"), D("110"), D("110"), D("110")),
        (at(1, 0).date(), D("99"), D("101.5"), D("100.166666666667"), D("101.5"), D("99"))]


def test_open_and_close(ticks):
    assert sorted(rows(bars.open_close(ticks))) == [
        (at(1, 0).date(), D("101.5"), D("99")), (at(2, 0).date(), D("110"), D("110")), (at(4, 0).date(), D("0"), D("120.25"))]
    per_venue = {r[:2]: r[2:] for r in rows(bars.open_close(ticks, by="exchange_id"))}
    assert per_venue[1, at(1, 0).date()] == (D("101.5"), D("100")) and per_venue[9, at(4, 0).date()] == (D("120"), D("120"))


def test_price_series_and_scatter(ticks):
    # 2025-03-01 00:00 in UTC+8 is 1740758400 s after 1970
    midnight = 1740758400
    series_3d = [(5, midnight + 86400, D("110")), (6, midnight + 3 * 86400 + 39600, D("0")),
                 (8, midnight + 3 * 86400 + 43200, D("120")), (9, midnight + 3 * 86400 + 43200, D("120.25"))]
    assert rows(series.price_series(ticks, at(5, 0), "3d").select("id", "time", "price_usd")) == series_3d
    week = [(3, midnight + 32400, D("101.5")), (7, midnight + 32400, D("100")), (4, midnight + 86399, D("99")), *series_3d]
    assert rows(series.price_series(ticks, at(8, 9), "7d").select("id", "time", "price_usd")) == week
    assert len(rows(series.price_series(ticks, at(8, 9, 0, 1), "7d"))) == 5
    scatter = series.price_time_scatter(ticks, at(8, 9)).select("price_usd", "time_indicator")
    assert rows(scatter) == [(price, time) for _, time, price in week]


def test_returns(ticks):
    got = {r.id: r.price_change for r in returns.tick_returns(ticks).collect()}
    assert got == {3: None, 7: D("-1.477832512315"), 4: D("-1"), 5: D("11.111111111111"), 6: D("-100"), 8: None, 9: D("0.208333333333")}


def test_ticks_of_a_busy_hour_spread_over_tasks(spark, monkeypatch):
    busy = [(i * 37 % 600, at(1, 9) + dt.timedelta(seconds=i * i % 1800), D(100 + i % 7), i % 3) for i in range(600)]
    frame = spark.createDataFrame(busy, SCHEMA)
    expected = {}
    for venue in range(3):
        series_ = sorted((t for t in busy if t[3] == venue), key=lambda t: (t[1], t[0]))
        expected |= {b[0]: a[2] for a, b in zip(series_, series_[1:])} | {series_[0][0]: None}
    for most, seconds in ((600, 3600), (60, 60), (2, 1)):
        monkeypatch.setattr(returns, "SPAN_ROWS", most)
        assert returns.span_seconds(frame, "exchange_id") == seconds
        previous = returns.with_previous_price(frame, "exchange_id")
        assert {r.id: r._prev for r in previous.collect()} == expected
    windows = frame.repartition(8, "exchange_id", returns.time_bucket(60))
    assert windows.select(F.spark_partition_id()).distinct().count() > 4


def test_views_are_open_to_sql(spark, ticks):
    folder = new_work_dir(spark, "views")
    ticks.drop("exchange_id").write.parquet(f"{folder}/price_ticks")
    register_views(spark, folder)
    assert rows(spark.sql("SELECT id, date_only FROM latest_price ORDER BY id")) == [
        (4, at(1, 0).date()), (5, at(2, 0).date()), (8, at(4, 0).date()), (9, at(4, 0).date())]
    assert rows(spark.sql("SELECT closing_price FROM price_trends WHERE daily_low = 99")) == [(D("99"),)]


def test_unknown_venues_and_repeated_keys(spark, ticks):
    venues = spark.createDataFrame([(1, "One"), (2, "Two"), (2, "two"), (5, "One"), (None, None), (None, None)], "id bigint, name string")
    assert [r.id for r in quality.check_foreign_key(ticks, venues, "exchange_id").collect()] == [8]
    assert rows(quality.check_unique(venues, ["id"])) == [(2, 2)]
    assert rows(quality.check_unique(venues, ["name"])) == [("One", 2)]
    assert rows(quality.check_unique(venues, ["id", "name"])) == []


def test_declared_rules_of_price_ticks(spark):
    """Ticks as another system may deliver them, with text for prices."""
    delivered = spark.createDataFrame(
        [(1, at(1, 1), "5.5", None), (1, at(1, 1), "1000000000000", None), (2, None, "x", "1.23456"), (None, at(1, 1), None, "1000000")],
        "id bigint, timestamp timestamp_ntz, price_usd string, change_24h string").selectExpr(
        "*", "0L AS market_cap", "0L AS volume_24h", "current_timestamp() AS created_at")
    assert sorted(rows(quality.violations(delivered, PRICE_TICKS, {})), key=str) == sorted([
        ("id", "unique", 1), ("id", "unique", 1), ("price_usd", "range", 1), ("timestamp", "not_null", 2), ("price_usd", "range", 2),
        ("id", "not_null", None), ("price_usd", "not_null", None), ("change_24h", "range", None)], key=str)


def test_audit_counts_every_rule(spark, ticks):
    venues = spark.createDataFrame([(1, "é" * 100, "u" * 256), (2, "é" * 101, None), (2, "One", ""), (None, "One", None)],
                                   "id bigint, name string, website_url string").selectExpr("*", "'x' AS api_endpoint")
    folder = f"{new_work_dir(spark, 'audit')}/found"
    counts = {r[:3]: r[3:] for r in rows(audit_rules({"exchanges": venues, "venue_ticks": ticks}, folder))}
    assert {k: v[1] for k, v in counts.items() if v[1]} == {
        ("exchanges", "id", "not_null"): 1, ("exchanges", "id", "unique"): 2, ("exchanges", "name", "unique"): 2,
        ("exchanges", "name", "length"): 1, ("exchanges", "website_url", "length"): 1, ("venue_ticks", "exchange_id", "foreign_key"): 1}
    assert len(counts) == 13 and {v[0] for k, v in counts.items() if k[0] == "exchanges"} == {4}
    assert spark.read.parquet(folder).count() == 8
