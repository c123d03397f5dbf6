"""Streams over small inputs built by the tests, including a stop and restart."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from tickscope.operators.bars import daily_summary, day_states, summaries_of
from tickscope.plans.ingest import collect_captures, uncollected
from tickscope.plans.summaries import stored_summaries, summarize_dates
from tickscope.session import new_work_dir
from tickscope.sources.captures import read_page_files
from tickscope.sources.store import Store
from tickscope.streaming.ingest import collected_ticks, stream_collect_pages, stream_load_staged_csv
from tickscope.streaming.latest import stream_check_alerts
from tickscope.streaming.summaries import _renew_states, stream_daily_summary

SCHEMA = ("id bigint, timestamp timestamp_ntz, price_usd decimal(20,8), change_24h decimal(10,4), "
          "market_cap bigint, volume_24h bigint, created_at timestamp")


def _ticks(spark, rows):
    full = [(i, t, Decimal(p), None, None, v, dt.datetime(2025, 1, 1)) for i, t, p, v in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_page_stream_collects_new_files_after_a_restart(spark):
    work = new_work_dir(spark, "page-stream")
    pages, ckpt = os.path.join(work, "pages"), os.path.join(work, "ckpt")
    os.makedirs(pages)
    store = Store(spark, os.path.join(work, "store"))
    # made-up quote pages for the test
    with open(os.path.join(pages, "p1.html"), "w") as fh:
        fh.write('<p>"price":"100.5","market_cap":12.5,</p>\n')
    with open(os.path.join(pages, "p2.html"), "w") as fh:
        fh.write("<p>no price here</p>\n")
    stream_collect_pages(spark, pages, store, ckpt)
    assert [r.price_usd for r in collected_ticks(store).collect()] == [Decimal("100.5")]
    with open(os.path.join(pages, "p3.html"), "w") as fh:
        fh.write("<p>now $90,193.20</p>\n")
    stream_collect_pages(spark, pages, store, ckpt)
    got = sorted(r.price_usd for r in collected_ticks(store).collect())
    assert got == [Decimal("100.5"), Decimal("90193.2")]
    assert {r.market_cap for r in collected_ticks(store).collect()} == {13, None}


def test_pages_stream_as_they_are_read(spark):
    """Made-up pages, two of them empty and one in a folder of its own."""
    work = new_work_dir(spark, "every-page")
    pages = os.path.join(work, "pages")
    os.makedirs(os.path.join(pages, "late night"))
    texts = {"p1.html": '"price":"5.5"', "p2.html": "", "late night/p 3%.html": "$7.25", "late night/é.html": "", "_hidden": "$1.5"}
    for name, text in texts.items():
        with open(os.path.join(pages, name), "w") as fh:
            fh.write(text)
    batch, stream = Store(spark, os.path.join(work, "batch")), Store(spark, os.path.join(work, "stream"))
    for _ in range(2):
        collect_captures(batch, uncollected(batch, read_page_files(spark, pages)))
        stream_collect_pages(spark, pages, stream, os.path.join(work, "ckpt"))
    for table in ("price_ticks", "capture_rejects"):
        columns = ["capture_id", "timestamp", "price_usd"] if table == "price_ticks" else ["capture_id", "url", "fetched_at", "reason"]
        rows = [sorted((s.read_ticks() if table == "price_ticks" else s.read_table(table)).select(*columns).collect()) for s in (batch, stream)]
        assert rows[0] == rows[1] and len(rows[0]) == 2
    assert sum(r.records_processed for r in batch.read_table("collection_logs").collect()) == 2
    assert spark.read.parquet(batch.path("price_ticks")).count() == 2


@pytest.mark.parametrize("files", [1, 9])
def test_staged_batches_have_a_log_row_each(spark, files):
    """Made-up staging batches, a file each."""
    work = new_work_dir(spark, "staged-logs")
    for batch, lines in enumerate((["2025-01-01 09:00:00,5,,,"], ["x", "2025-01-01 10:00:00,6,,,"], ["y"])):
        rows = [(batch, i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "batch_id bigint, line_no int, line string").coalesce(1).write.mode("append").parquet(f"{work}/in")
    store = Store(spark, f"{work}/store")
    stream_load_staged_csv(spark, f"{work}/in", store, f"{work}/ckpt", files_per_batch=files)
    logs = {(r.batch_id, r.status, r.records_processed) for r in store.read_table("collection_logs").collect()}
    assert logs == {(0, "SUCCESS", 1), (1, "PARTIAL", 1), (2, "FAILED", 0)}


def test_late_ticks_update_old_dates(spark):
    work = new_work_dir(spark, "late-stream")
    src, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    store = Store(spark, os.path.join(work, "store"))
    T = dt.datetime
    _ticks(spark, [(1, T(2025, 1, 1, 9), "10", 1), (2, T(2025, 1, 2, 9), "20", 2)]).coalesce(1).write.parquet(src)
    stream_daily_summary(spark, src, store, ckpt)
    # a late tick for the first day arrives after its day was summarised
    _ticks(spark, [(3, T(2025, 1, 1, 23), "30", None)]).coalesce(1).write.mode("append").parquet(src)
    stream_daily_summary(spark, src, store, ckpt)
    rows = {str(r.date): r for r in stored_summaries(store).collect()}
    assert rows["2025-01-01"].closing_price == 30 and rows["2025-01-01"].average_price == 20
    assert rows["2025-01-01"].total_volume == 1
    assert rows["2025-01-02"].opening_price == 20


def test_states_give_the_daily_summary(spark):
    """Random made-up ticks in parts, a part replayed, and ticks that another job adds."""
    rng = random.Random(6)
    store = Store(spark, new_work_dir(spark, "states"))

    def part(seed):
        return _ticks(spark, [(seed * 1000 + i, dt.datetime(2025, 1, rng.randint(30, 31)) + dt.timedelta(hours=rng.randint(0, 60)),
                               str(rng.randint(0, 99999) / 100), rng.choice([None, 7])) for i in range(30)])

    def add(source, load, ticks):
        rows = ticks.selectExpr("*", f"{load}L AS load_id")
        store.write_run(source, rows, {"price_ticks": rows}, 30)

    parts = [part(n) for n in range(4)]
    for batch_id, n in enumerate([0, 1, 1, 2]):
        batch_id -= n == 1 and batch_id == 2
        add("stream", batch_id, parts[n])
        if n == 2:
            add("other", 0, parts[3])
        states = _renew_states(store, "states", day_states(parts[n]), batch_id, store.other_runs("stream"), "price_ticks", [])
        touched = states.select("date").distinct()
        expected = daily_summary(store.read_ticks()).join(touched, "date", "left_semi")
        assert sorted(summaries_of(states).collect()) == sorted(expected.collect())
    # without loads of other jobs, known dates are not read again
    add("stream", 4, parts[0].limit(1))
    unread = Store(spark, store.root)
    unread.read_ticks = None
    assert _renew_states(unread, "states", day_states(parts[0].limit(1)), 4, store.other_runs("stream"), "price_ticks", []).count() == 1


def test_alert_stream_ignores_late_older_ticks(spark):
    work = new_work_dir(spark, "alert-stream")
    src, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    store = Store(spark, os.path.join(work, "store"))
    alerts = spark.createDataFrame(
        [(1, "ABOVE", Decimal("15"), True), (2, "BELOW", Decimal("15"), True)],
        "id bigint, alert_type string, target_price decimal(20,8), is_active boolean")
    T = dt.datetime
    _ticks(spark, [(1, T(2025, 1, 2), "20", None)]).coalesce(1).write.parquet(src)
    stream_check_alerts(spark, src, alerts, store, ckpt)
    assert [r.id for r in store.read_table("fired_alerts").collect()] == [1]
    _ticks(spark, [(2, T(2025, 1, 1), "5", None)]).coalesce(1).write.mode("append").parquet(src)
    stream_check_alerts(spark, src, alerts, store, ckpt)
    assert [r.id for r in store.read_table("fired_alerts").collect()] == [1]


def test_scheduled_flow_on_a_fresh_store(spark):
    work = new_work_dir(spark, "scheduled")
    pages = os.path.join(work, "pages")
    os.makedirs(pages)
    # a made-up quote page for the test
    with open(os.path.join(pages, "p.html"), "w") as fh:
        fh.write('<p>"price":"100.5"</p>\n')
    store = Store(spark, os.path.join(work, "store"))
    store.create_tables()
    store.create_tables()
    collect_captures(store, read_page_files(spark, pages))
    day = collected_ticks(store).first().timestamp.date()
    summarize_dates(store, [day])
    rows = stored_summaries(store).collect()
    assert [(r.date, r.opening_price) for r in rows] == [(day, Decimal("100.5"))]
    assert store.read_table("collection_logs").count() == 1
