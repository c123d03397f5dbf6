"""First crossings against a plain loop over random ticks, and the stored alert table. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

from tickscope.operators.alerts import first_reached
from tickscope.plans.alerts import mark_triggered
from tickscope.session import new_work_dir
from tickscope.sources.store import Store

ALERTS = ("id bigint, alert_type string, target_price decimal(20,8), is_active boolean, created_at timestamp, "
          "triggered_at timestamp")
TICKS = "id bigint, timestamp timestamp_ntz, price_usd decimal(20,8)"
EPOCH = dt.datetime(2025, 3, 1)
UTC = dt.timezone.utc


def plain_loop(alerts, ticks):
    out = {}
    for i, kind, target, _, created, _ in alerts:
        for tick_id, at, price in sorted(ticks, key=lambda t: (t[1], t[0])):
            instant = (at - dt.timedelta(hours=8)).replace(tzinfo=UTC)
            if (created is None or instant >= created) and (price >= target if kind == "ABOVE" else price <= target):
                out[i] = (instant, price)
                break
    return out


def test_first_crossings_equal_a_plain_loop(spark):
    rng = random.Random(11)
    for step in (1, 40, 4000, 90000):
        price, at, ticks = 1000, EPOCH, []
        for _ in range(300):
            at += dt.timedelta(seconds=rng.choice([0, 0, 1, step, step * 3]))
            price = max(0, price + rng.randint(-9, 9))
            ticks.append((rng.randrange(10 ** 12), at, Decimal(price)))
        alerts = []
        for i in range(200):
            created = rng.choice(ticks)[1] - dt.timedelta(hours=8, seconds=rng.randint(-70, 70), microseconds=rng.choice([0, 1]))
            alerts.append((i, rng.choice(["ABOVE", "BELOW"]), Decimal(1000 + rng.randint(-60, 60)), True,
                           None if i % 9 == 0 else created.replace(tzinfo=UTC), None))
        found = first_reached(spark.createDataFrame(alerts, ALERTS), spark.createDataFrame(ticks, TICKS))
        got = {r.id: (r.triggered_at.astimezone(UTC), r.price_usd) for r in found.collect()}
        assert got == plain_loop(alerts, ticks)


def test_marking_twice_finds_nothing_new_and_keeps_other_alerts(spark):
    store = Store(spark, new_work_dir(spark, "marks"))
    old = dt.datetime(2025, 1, 1, tzinfo=UTC)
    alerts = [(1, "ABOVE", Decimal(10), True, old, None), (2, "BELOW", Decimal(5), True, old, None),
              (3, "ABOVE", Decimal(10), False, old, None), (4, "above", Decimal(10), True, old, None),
              (5, "ABOVE", Decimal(10), None, None, None), (6, "ABOVE", Decimal(10), True, old, old),
              (7, "ABOVE", Decimal(99), True, old, None)]
    store.replace_table("price_alerts", spark.createDataFrame(alerts, ALERTS))
    ticks = [(1, EPOCH, Decimal("9.99999999")), (2, EPOCH + dt.timedelta(days=40), Decimal(10)), (3, EPOCH, Decimal(0))]
    spark.createDataFrame(ticks, TICKS).selectExpr("*", "1 AS load_id").createOrReplaceTempView("marked_ticks")
    store.write_run("made", spark.table("marked_ticks"), {"price_ticks": spark.table("marked_ticks")}, 3)
    marked = {r.id: r.price_usd for r in mark_triggered(store).collect()}
    assert marked == {1: Decimal(10), 2: Decimal(0)}
    assert mark_triggered(store).collect() == []
    stored = {r.id: r for r in store.read_table("price_alerts").collect()}
    assert {i for i, r in stored.items() if r.triggered_at is not None} == {1, 2, 6}
    assert [tuple(stored[a[0]])[:4] for a in alerts] == [a[:4] for a in alerts]


def test_without_ticks_or_alerts(spark):
    none = spark.createDataFrame([], TICKS)
    one = spark.createDataFrame([(1, "ABOVE", Decimal(1), True, None, None)], ALERTS)
    assert first_reached(one, none).collect() == []
    assert first_reached(one.limit(0), spark.createDataFrame([(1, EPOCH, Decimal(5))], TICKS)).collect() == []
