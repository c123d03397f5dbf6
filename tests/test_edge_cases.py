"""Hand-made ticks covering tied timestamps, midnight, a zero price, an all-NULL volume day,
an empty day and a one-tick day; and alerts at the exact newest price."""

import datetime as dt
from decimal import Decimal

import pytest

from tickscope.operators import alerts, bars, returns, series

T = dt.datetime


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [
        (1, T(2024, 3, 2, 9, 0, 0), Decimal("100"), 10),
        (2, T(2024, 3, 2, 9, 0, 0), Decimal("120"), None),
        (3, T(2024, 3, 2, 23, 59, 59), Decimal("90"), 5),
        (4, T(2024, 3, 2, 23, 59, 59), Decimal("110"), None),
        (5, T(2024, 3, 3, 0, 0, 0), Decimal("0"), None),
        (6, T(2024, 3, 3, 1, 0, 0), Decimal("50"), None),
        (7, T(2024, 3, 5, 12, 0, 0), Decimal("75"), 7),
    ]
    return spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz, price_usd decimal(20,8), volume_24h bigint")


def test_returns_cross_midnight_and_gaps(ticks):
    got = {r.id: r.price_change for r in returns.tick_returns(ticks).collect()}
    assert got == {1: None, 2: Decimal("20"), 3: Decimal("-25"), 4: Decimal("22.222222222222"),
                   5: Decimal("-100"), 6: None, 7: Decimal("50")}


def test_returns_are_the_same_on_one_partition_or_many(ticks):
    one = {r.id: r.price_change for r in returns.tick_returns(ticks.coalesce(1)).collect()}
    many = {r.id: r.price_change for r in returns.tick_returns(ticks.repartition(7)).collect()}
    assert one == many


def test_daily_summary(ticks):
    got = {str(r.date): r for r in bars.daily_summary(ticks).collect()}
    d = got["2024-03-02"]
    assert (d.opening_price, d.closing_price, d.highest_price, d.lowest_price) == (100, 110, 120, 90)
    assert (d.average_price, d.total_volume, d.price_change, d.price_change_percent) == (105, 15, 10, 10)
    d = got["2024-03-03"]
    assert (d.opening_price, d.closing_price, d.average_price, d.total_volume) == (0, 50, 25, 0)
    assert d.price_change == 50 and d.price_change_percent is None
    d = got["2024-03-05"]
    assert (d.opening_price, d.closing_price, d.price_change, d.price_change_percent) == (75, 75, 0, 0)
    assert "2024-03-04" not in got


def test_volatility_and_mean_returns(ticks):
    as_of = "2024-03-05 12:00:00"
    vol = {str(r.date): r.volatility for r in bars.daily_volatility(ticks, as_of, "30d").collect()}
    assert vol["2024-03-02"] == pytest.approx(11.180339887498949, rel=1e-12)
    assert vol["2024-03-03"] == pytest.approx(25.0) and vol["2024-03-05"] == 0.0
    avg = {str(r.date): r.avg_change for r in returns.daily_avg_return(ticks, as_of, "30d").collect()}
    assert avg == {"2024-03-02": Decimal("5.7407407407406667"), "2024-03-03": Decimal("-100"),
                   "2024-03-05": Decimal("50")}


def test_heatmap(ticks):
    got = {(r.day_of_week, r.hour): r.avg_change
           for r in returns.return_heatmap(ticks, "2024-03-05 12:00:00", "30d").collect()}
    assert got == {(1, 0): Decimal("-100"), (3, 12): Decimal("50"), (7, 9): Decimal("20"),
                   (7, 23): Decimal("-1.388888888889")}


def test_latest_price_keeps_ties(ticks):
    assert sorted(r.id for r in series.latest_price(ticks).collect()) == [3, 4, 6, 7]


def test_window_bound_is_inclusive_and_keeps_time_of_day(ticks):
    got = sorted(r.id for r in series.trailing_window(ticks, "2024-03-05 23:59:59", "3d").collect())
    assert got == [3, 4, 5, 6, 7]


def test_candles_open_may_precede_the_cutoff(ticks):
    rows = {str(r.date): r for r in bars.daily_candles(ticks, "2024-03-05 23:00:00", "3d").collect()}
    first = rows["2024-03-02"]
    assert first.opening_price == 100 and first.lowest_price == 90 and first.highest_price == 110
    assert first.closing_price == 110


def test_alerts_fire_inclusively_and_only_when_active(spark, ticks):
    rows = [(1, "ABOVE", Decimal("75"), True), (2, "BELOW", Decimal("75"), True),
            (3, "ABOVE", Decimal("75.01"), True), (4, "BELOW", Decimal("74.99"), True),
            (5, "ABOVE", Decimal("10"), False), (6, "BELOW", Decimal("99"), None),
            (7, "above", Decimal("1"), True), (8, " BELOW", Decimal("99"), True)]
    a = spark.createDataFrame(rows, "id bigint, alert_type string, target_price decimal(20,8), is_active boolean")
    assert sorted(r.id for r in alerts.triggered_alerts(a, ticks).collect()) == [1, 2]
    assert alerts.triggered_alerts(a, ticks.limit(0)).collect() == []


def test_empty_input_gives_empty_results(ticks):
    empty = ticks.limit(0)
    assert bars.daily_summary(empty).collect() == []
    assert returns.tick_returns(empty).collect() == []
    assert series.current_price(empty).collect() == []


def test_collection_log_rules(spark):
    from tickscope.operators import quality

    rows = [(1, T(2025, 1, 1), "SUCCESS", 1), (2, None, "success", 0), (3, T(2025, 1, 1), None, -1)]
    logs = spark.createDataFrame(rows, "id bigint, collection_time timestamp_ntz, status string, records_processed int")
    got = {r.id: r.violations for r in quality.check_constraints(logs, quality.collection_log_rules()).collect()}
    assert got == {2: "collection_time_null,status_domain", 3: "status_null,records_processed_negative"}


def test_alerts_per_series_use_each_series_newest_price(spark):
    rows = [(1, 7, T(2025, 1, 1, 9), Decimal("10")), (2, 7, T(2025, 1, 1, 10), Decimal("12")),
            (3, 8, T(2025, 1, 1, 11), Decimal("50"))]
    ticks = spark.createDataFrame(rows, "id bigint, exchange_id bigint, timestamp timestamp_ntz, "
                                        "price_usd decimal(20,8)")
    a = spark.createDataFrame(
        [(1, 7, "ABOVE", Decimal("12"), True), (2, 8, "ABOVE", Decimal("60"), True),
         (3, 8, "BELOW", Decimal("50"), True), (4, 9, "BELOW", Decimal("99"), True)],
        "id bigint, exchange_id bigint, alert_type string, target_price decimal(20,8), is_active boolean")
    assert sorted(r.id for r in alerts.triggered_alerts_by(a, ticks).collect()) == [1, 3]


def test_returns_do_not_depend_on_the_bucket_width(ticks):
    hourly = {r.id: r.price_change for r in returns.tick_returns(ticks).collect()}
    for width in (1, 60, 86400, 7 * 86400):
        assert {r.id: r.price_change for r in returns.tick_returns(ticks, bucket_seconds=width).collect()} == hourly
