"""Ingest jobs against plain-Python statements of their rules."""

import os
from collections import Counter

import pytest

from tests import bruteforce as B
from tickscope.plans import ingest
from tickscope.sources.tables import scan_table


def _dir(which):
    return os.path.join(os.environ["TEST_DATA_DIR"], which)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    d = _dir(request.param)
    caps = {r.capture_id: r for r in scan_table(spark, d, "captures").collect()}
    return d, caps


def test_extract_price(spark, tables):
    d, caps = tables
    got = {r.capture_id: r.price_raw for r in ingest.extract_price(spark, d).collect()}
    assert got == {k: B.price_raw(v.html) for k, v in caps.items()}


def test_extract_metrics(spark, tables):
    d, caps = tables
    got = {r.capture_id: (r.change_24h, r.market_cap, r.volume_24h)
           for r in ingest.extract_metrics(spark, d).collect()}
    want = {k: (B.change(B.metric_text(v.html, "percent_change_24h")),
                B.whole(B.metric_text(v.html, "market_cap")),
                B.whole(B.metric_text(v.html, "volume_24h"))) for k, v in caps.items()}
    assert got == want


def test_validate_price(spark, tables):
    d, caps = tables
    got = {r.capture_id: (r.accepted, r.price_usd) for r in ingest.validate_price_job(spark, d).collect()}
    want = {}
    for k, v in caps.items():
        p = B.price_value(B.price_raw(v.html))
        want[k] = (p is not None, p)
    assert got == want


def test_collect_ticks_every_capture_accepted_or_quarantined(spark, tables):
    d, caps = tables
    out = ingest.collect_ticks(spark, d).collect()
    accepted = {k for k, v in caps.items() if B.price_value(B.price_raw(v.html)) is not None}
    assert Counter(r.capture_id for r in out) == Counter(accepted)
    for r in out:
        c = caps[r.capture_id]
        assert r.timestamp == c.fetched_at.replace(microsecond=0)
        assert r.price_usd == B.price_value(B.price_raw(c.html))
        assert r.market_cap == B.whole(B.metric_text(c.html, "market_cap"))


def test_load_staged_csv(spark, tables):
    d, _ = tables
    lines = scan_table(spark, d, "staged_lines").collect()
    want = Counter()
    for r in lines:
        ok, fields = B.staged(r.line)
        if ok:
            want[(r.batch_id, r.line_no, *fields)] += 1
    got = Counter((r.batch_id, r.line_no, r.timestamp, r.price_usd, r.change_24h, r.market_cap, r.volume_24h)
                  for r in ingest.load_staged_csv(spark, d).collect())
    assert got == want


def test_collection_log(spark, tables):
    d, _ = tables
    per = {}
    for r in scan_table(spark, d, "staged_lines").collect():
        n, ok = per.get(r.batch_id, (0, 0))
        per[r.batch_id] = (n + 1, ok + int(B.staged(r.line)[0]))
    got = {r.batch_id: (r.status, r.records_processed, r.error_message)
           for r in ingest.collection_log(spark, d).collect()}
    assert set(got) == set(per)
    for b, (n, ok) in per.items():
        status, rec, err = got[b]
        assert rec == ok
        assert status == ("SUCCESS" if ok == n else "FAILED" if ok == 0 else "PARTIAL")
        assert (err is None) == (status == "SUCCESS")
        assert err is None or err != ""


def test_append_ticks_replay_replaces_batches(spark, tables):
    d, _ = tables
    from tickscope.plans.ingest import load_staged_lines
    from tickscope.session import new_work_dir
    from tickscope.sources.store import Store

    store = Store(spark, new_work_dir(spark, "replay"), snapshot=d)
    lines = scan_table(spark, d, "staged_lines")
    load_staged_lines(store, lines)
    once = Counter(tuple(r) for r in store.read_ticks().drop("id", "created_at").collect())
    load_staged_lines(store, lines)
    twice = Counter(tuple(r) for r in store.read_ticks().drop("id", "created_at").collect())
    assert once == twice
    ids = [r.id for r in store.read_ticks().select("id").collect()]
    assert len(ids) == len(set(ids))


def test_quarantine_is_the_complement_of_collected(spark, tables):
    d, caps = tables
    rejected = {r.capture_id: r for r in ingest.quarantined_captures(spark, d).collect()}
    accepted = {k for k, v in caps.items() if B.price_value(B.price_raw(v.html)) is not None}
    assert set(rejected) == set(caps) - accepted
    for k, r in rejected.items():
        assert r.price_raw == B.price_raw(caps[k].html)
        assert r.reason == ("no price found" if r.price_raw is None else "invalid price text")


def test_rejected_lines_are_the_complement_of_loaded(spark, tables):
    d, _ = tables
    lines = scan_table(spark, d, "staged_lines").collect()
    want = Counter((r.batch_id, r.line_no, r.line) for r in lines if not B.staged(r.line)[0])
    got = Counter((r.batch_id, r.line_no, r.line) for r in ingest.rejected_staged_lines(spark, d).collect())
    assert got == want


def test_captures_to_daily_summary(spark, tables):
    from tests.test_properties import expected_summary
    from tickscope.plans import summaries

    d, caps = tables
    new = []
    for k, c in caps.items():
        p = B.price_value(B.price_raw(c.html))
        if p is not None:
            new.append(((1, k), c.fetched_at.replace(microsecond=0), p,
                        B.whole(B.metric_text(c.html, "volume_24h"))))
    touched = {r[1].date() for r in new}
    stored = [((0, r.id), r.timestamp, r.price_usd, r.volume_24h)
              for r in scan_table(spark, d, "price_ticks").collect() if r.timestamp.date() in touched]
    want = expected_summary(stored + new)
    got = {r.date: (r.opening_price, r.closing_price, r.highest_price, r.lowest_price, r.average_price,
                    r.total_volume, r.price_change, r.price_change_percent)
           for r in summaries.captures_to_daily_summary(spark, d).collect()}
    assert got == want


def test_capture_collection_log(spark, tables):
    d, caps = tables
    got = {r.capture_id: (r.status, r.records_processed, r.error_message is None)
           for r in ingest.capture_collection_log(spark, d).collect()}
    want = {}
    for k, c in caps.items():
        ok = B.price_value(B.price_raw(c.html)) is not None
        want[k] = ("SUCCESS", 1, True) if ok else ("FAILED", 0, False)
    assert got == want


def test_ids_stay_unique_over_many_appends(spark, tables):
    d, _ = tables
    from tickscope.plans.ingest import load_staged_lines
    from tickscope.session import new_work_dir
    from tickscope.sources.store import Store

    store = Store(spark, new_work_dir(spark, "many-appends"), snapshot=d)
    lines = scan_table(spark, d, "staged_lines")
    middle = lines.agg({"batch_id": "max"}).first()[0] // 2
    first, second = lines.where(f"batch_id <= {middle}"), lines.where(f"batch_id > {middle}")
    load_staged_lines(store, first)
    load_staged_lines(store, second)
    load_staged_lines(store, first)
    ids = [r.id for r in store.read_ticks().select("id").collect()]
    assert len(ids) == len(set(ids))
    stored = scan_table(spark, d, "price_ticks").count()
    accepted = sum(1 for r in lines.collect() if B.staged(r.line)[0])
    assert len(ids) == stored + accepted


def test_redelivered_batch_leaving_a_month_leaves_no_stale_rows(spark):
    from tickscope.plans.ingest import load_staged_lines
    from tickscope.session import new_work_dir
    from tickscope.sources.store import Store

    store = Store(spark, new_work_dir(spark, "redelivery"))
    first = spark.createDataFrame([(5, 1, "2025-11-30 23:00:00,10.5,,,"), (5, 2, "2025-12-01 01:00:00,11,,,"),
                                   (6, 1, "2025-11-30 22:00:00,9,,,")], "batch_id bigint, line_no int, line string")
    load_staged_lines(store, first)
    # batch 5 is delivered again with its November line corrected into December
    again = spark.createDataFrame([(5, 1, "2025-12-01 00:30:00,10.5,,,"), (5, 2, "2025-12-01 01:00:00,11,,,")],
                                  "batch_id bigint, line_no int, line string")
    load_staged_lines(store, again)
    got = sorted((r.batch_id, str(r.timestamp)) for r in store.read_ticks().collect())
    assert got == [(5, "2025-12-01 00:30:00"), (5, "2025-12-01 01:00:00"), (6, "2025-11-30 22:00:00")]


def test_redelivered_batch_emptying_a_partition(spark):
    from tickscope.plans.ingest import load_staged_lines
    from tickscope.session import new_work_dir
    from tickscope.sources.store import Store

    store = Store(spark, new_work_dir(spark, "redelivery-empty"))
    load_staged_lines(store, spark.createDataFrame([(7, 1, "2025-10-05 10:00:00,1,,,")],
                                                   "batch_id bigint, line_no int, line string"))
    load_staged_lines(store, spark.createDataFrame([(7, 1, "2025-12-05 10:00:00,2,,,")],
                                                   "batch_id bigint, line_no int, line string"))
    assert [(r.batch_id, r.price_usd) for r in store.read_ticks().collect()] == [(7, 2)]
