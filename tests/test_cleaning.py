"""Removal of repeated and off-market ticks, on small made-up histories."""

import datetime as dt
from decimal import Decimal

from tickscope.plans.ingest import load_staged_lines
from tickscope.plans.repairs import clean_ticks
from tickscope.plans.summaries import upsert_summaries
from tickscope.operators import bars
from tickscope.session import new_work_dir
from tickscope.sources.store import Store

LINES = "batch_id long, line_no int, line string"


def quotes(spark, *hours):
    """Two venues around 100 in the given hours."""
    rows = [(i, 1 + i % 2, dt.datetime.fromisoformat(h), Decimal(99 + 2 * (i % 2))) for i, h in enumerate(sorted(hours * 2))]
    return spark.createDataFrame(rows, "id long, exchange_id long, timestamp timestamp_ntz, price_usd decimal(20,8)")


def test_only_bad_ticks_go(spark):
    store = Store(spark, new_work_dir(spark, "clean"))
    lines = {
        1: ["2025-03-01 10:00:00,100,,,5", "2025-03-01 10:00:00,100,,,5", "2025-03-01 10:00:01,100,,,5",
            "2025-03-01 10:00:02,120,,,", "2025-03-01 10:00:03,120.01,,,", "2025-03-01 11:00:00,500,,,"],
        2: ["2025-03-01 10:00:00,100,,,5", "2025-04-02 10:00:00,7,,,", "2025-04-02 10:00:00,7,,,"],
        3: ["2025-05-01 10:00:00,100,,,", "2025-05-01 10:00:00,100,1,,"],
    }
    for batch, texts in lines.items():
        load_staged_lines(store, spark.createDataFrame([(batch, i, t) for i, t in enumerate(texts)], LINES))
    upsert_summaries(store, bars.daily_summary(store.read_ticks()))
    before = {r.id: r for r in store.read_ticks().collect()}
    stored = {r.date: r for r in store.read_table("daily_summaries").collect()}
    venues = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    market = quotes(spark, "2025-03-01 10:30:00", "2025-04-02 10:00:00", "2025-05-01 10:59:59")

    got = {r.date: r for r in clean_ticks(store, market, venues).collect()}
    first, gone, kept = dt.date(2025, 3, 1), dt.date(2025, 4, 2), dt.date(2025, 5, 1)
    assert {d: (r.off_market, r.repeats) for d, r in got.items()} == {first: (1, 2), gone: (2, 0)}
    assert (got[first].opening_price, got[first].closing_price, got[first].total_volume) == (100, 500, 10)
    assert got[gone].opening_price is None and got[gone].total_volume is None

    after = {r.id: r for r in store.read_ticks().collect()}
    removed = {r.id: r for r in store.read_table("removed_ticks").collect()}
    assert after == {i: r for i, r in before.items() if i in after} and after.keys() | removed.keys() == before.keys()
    assert len(after) == 6 and all(before[i][c] == r[c] for i, r in removed.items() for c in ("price_usd", "batch_id", "created_at"))
    summaries = {r.date: r for r in store.read_table("daily_summaries").collect()}
    assert summaries.keys() == {first, kept} and summaries[kept] == stored[kept]
    assert summaries[first].id == stored[first].id and summaries[first].highest_price == 500

    assert clean_ticks(store, market, venues).count() == 0
    again = spark.createDataFrame([(1, 0, "2025-03-01 10:00:00,101,,,")], LINES)
    load_staged_lines(store, again)
    ticks = store.read_ticks().where("batch_id = 1").collect()
    assert [r.price_usd for r in ticks] == [101] and ticks[0].id > max(before)
    assert {r.batch_id for r in store.read_table("collection_logs").collect()} == {1, 2, 3}


def test_snapshot_stays_and_its_copy_is_clean(spark):
    folder = new_work_dir(spark, "before")
    rows = [(i, dt.datetime(2025, 3, 1, 10), Decimal(100)) for i in (1, 2, 9)]
    spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, price_usd decimal(20,8)").selectExpr(
        "*", "cast(null as decimal(10,4)) change_24h", "cast(null as long) market_cap", "cast(null as long) volume_24h",
        "cast(null as timestamp) created_at").write.parquet(f"{folder}/price_ticks")
    store = Store(spark, new_work_dir(spark, "clean"), snapshot=folder)
    venues = spark.createDataFrame([], "id long, name string")
    got = clean_ticks(store, quotes(spark, "2025-03-01 10:00:00"), venues).collect()
    assert [(r.off_market, r.repeats, r.closing_price) for r in got] == [(0, 2, 100)]
    assert [r.id for r in store.read_ticks().collect()] == [1] and spark.read.parquet(f"{folder}/price_ticks").count() == 3
    load_staged_lines(store, spark.createDataFrame([(1, 0, "2025-03-01 10:00:00,101,,,")], LINES))
    old, new = sorted(r.id for r in store.read_ticks().collect())
    assert old == 1 and new > 9
