"""Venue dimension jobs: seeding and updating venues, and filling declared defaults of new rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.operators.defaults import alert_defaults, apply_defaults, exchange_defaults
from tickscope.schemas import EXCHANGES, PRICE_ALERTS
from tickscope.sources.store import Store

DETAILS = ["website_url", "api_endpoint", "is_active"]
VENUE_COLUMNS = ["id", "name", *DETAILS]


def seed_exchanges(store: Store, seed: DataFrame, order_col: str = "seq") -> DataFrame:
    """Insert seed venues whose name is not stored yet; returns the venue table after seeding.

    ``seed`` has ``name``, ``website_url``, ``api_endpoint`` and ``order_col``
    (the seed order). Names compare exactly; of several seed rows with one
    name only the first is inserted. Inserted rows get new ids, ``is_active``
    true and the run instant. Seeding twice equals seeding once.
    """
    existing = store.read_table("exchanges")
    first = (seed.withColumn("_r", F.row_number().over(Window.partitionBy("name").orderBy(order_col)))
             .where(F.col("_r") == 1))
    names = existing.select("name").distinct()
    fresh = first.join(names, "name", "left_anti").select("name", "website_url", "api_endpoint")
    after = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar().cast("bigint")
    rows = apply_defaults(fresh, EXCHANGES, exchange_defaults(), after)
    store.replace_table("exchanges", existing.unionByName(rows))
    return store.read_table("exchanges").select(*VENUE_COLUMNS)


def update_exchanges(store: Store, incoming: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Give stored venues the details of ``incoming`` (id, website_url, api_endpoint, is_active); returns all venues.

    A venue takes all three values, NULLs included. ``updated_at`` becomes ``now``
    (default: the current time; without a zone, UTC) only if one of them differs,
    where NULL equals NULL only and text compares exactly, so the same rows applied
    again change nothing. Ids that are not stored add no venue. Of several incoming
    rows with one id the greatest by (website_url, api_endpoint, is_active) counts.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    instant = F.lit(now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc))
    stored = store.read_table("exchanges")
    details = incoming.groupBy("id").agg(F.max(F.struct(*DETAILS)).alias("_new"))
    changed = F.lit(False)
    for c in DETAILS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_new.{c}"))
    given = F.col("_new").isNotNull()
    merged = stored.join(details, "id", "left").select(
        "id", "name", *[F.when(given, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in DETAILS],
        "created_at", F.when(given & changed, instant).otherwise(F.col("updated_at")).alias("updated_at"))
    store.replace_table("exchanges", merged)
    return store.read_table("exchanges")


def new_alerts(store: Store, incoming: DataFrame) -> DataFrame:
    """Supplied alerts with the declared defaults filled: new ids, active, created now, never triggered."""
    after = (store.read_table("price_alerts").select(F.coalesce(F.max("id"), F.lit(0))).scalar().cast("bigint"))
    return apply_defaults(incoming, PRICE_ALERTS, alert_defaults(), after)
