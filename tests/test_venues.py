"""Seeding and updating venues, and declared defaults. All venues and alerts are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tickscope.plans.venues import new_alerts, seed_exchanges, update_exchanges
from tickscope.session import new_work_dir
from tickscope.sources.store import Store

OLD, NOW = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)
VENUES = ("id bigint, name string, website_url string, api_endpoint string, is_active boolean, "
          "created_at timestamp, updated_at timestamp")
DETAILS = "id bigint, website_url string, api_endpoint string, is_active boolean"


@pytest.fixture
def store(spark):
    made = Store(spark, new_work_dir(spark, "venues"))
    made.replace_table("exchanges", spark.createDataFrame([
        (1, "Alpha", "a.example", "", True, OLD, OLD), (2, "Beta", None, None, None, OLD, OLD),
        (3, "Gamma", "g.example", "/v1", False, OLD, OLD), (4, "Delta", "Ü", "/v1", True, None, None)], VENUES))
    return made


def test_update_renews_the_time_of_changed_venues_only(spark, store):
    rows = spark.createDataFrame([(1, "a.example", None, True), (2, None, None, None), (4, "Ü", "/v1", True),
                                  (9, "new", "new", True)], DETAILS)
    once = {r.id: r for r in update_exchanges(store, rows, NOW).collect()}
    assert {i: r.updated_at for i, r in once.items()} == {1: NOW, 2: OLD, 3: OLD, 4: NOW}
    assert (once[1].api_endpoint, once[1].created_at, once[4].website_url, once[3].website_url) == (None, OLD, "Ü", "g.example")
    again = {r.id: r for r in update_exchanges(store, rows, NOW + dt.timedelta(days=1)).collect()}
    assert again == once


def test_seeding_inserts_new_names_once(spark, store):
    seed = spark.createDataFrame([(2, "Epsilon", "second", "x"), (1, "Epsilon", "first", "x"), (3, "Alpha", None, None), (4, "alpha", None, None)],
                                 "seq bigint, name string, website_url string, api_endpoint string")
    once = seed_exchanges(store, seed).collect()
    assert sorted((r.name, r.website_url) for r in once if r.id > 4) == [("Epsilon", "first"), ("alpha", None)]
    assert all(r.is_active for r in once if r.id > 4) and len({r.id for r in once}) == 6
    assert sorted(seed_exchanges(store, seed).collect()) == sorted(once)


def test_new_alerts_get_the_declared_defaults(spark, store):
    store.create_tables(["price_alerts"])
    incoming = spark.createDataFrame([("ABOVE", Decimal(5)), ("BELOW", None)], "alert_type string, target_price decimal(20,8)")
    rows = new_alerts(store, incoming).collect()
    assert len({r.id for r in rows}) == 2 and all(r.is_active and r.created_at and r.triggered_at is None for r in rows)
