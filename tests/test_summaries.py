"""Summary-table jobs: upsert laws, kept ids, and agreement with the daily summary."""

import os

import pytest

from tests.oracle import compare, duck
from tickscope.operators import bars
from tickscope.plans import summaries
from tickscope.plans.sql import expected_sql
from tickscope.session import new_work_dir
from tickscope.sources.store import Store
from tickscope.sources.tables import scan_table

MEASURES = ["opening_price", "closing_price", "highest_price", "lowest_price", "average_price", "total_volume",
            "price_change", "price_change_percent"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(df):
    return {r["date"]: r for r in df.collect()}


def test_rebuild_keeps_ids_and_matches_daily_summary(spark, data_dir):
    out = _rows(summaries.rebuild_daily_summaries(spark, data_dir))
    stored = _rows(scan_table(spark, data_dir, "daily_summaries"))
    cols, fresh = duck(data_dir, expected_sql()["daily_summary"])
    fresh = {r[0]: dict(zip(cols, r)) for r in fresh}
    assert set(out) == set(stored) | set(fresh)
    for d, r in out.items():
        if d in stored:
            assert r["id"] == stored[d]["id"]
        if d in fresh:
            assert all(r[m] == fresh[d][m] for m in MEASURES), d
        else:
            assert all(r[m] == stored[d][m] for m in MEASURES), d
    ids = [r["id"] for r in out.values()]
    assert len(ids) == len(set(ids))


def test_upsert_twice_equals_once(spark, data_dir):
    store = Store(spark, new_work_dir(spark, "upsert-law"), snapshot=data_dir)
    days = ["2025-12-01", "2025-12-02", "2025-12-03", "2025-12-30"]
    summaries.summarize_dates(store, days)
    once = {d: tuple(r) for d, r in _rows(summaries.stored_summaries(store)).items()}
    summaries.summarize_dates(store, days)
    twice = {d: tuple(r) for d, r in _rows(summaries.stored_summaries(store)).items()}
    assert once == twice


def test_upsert_leaves_other_dates_alone(spark, data_dir):
    store = Store(spark, new_work_dir(spark, "upsert-scope"), snapshot=data_dir)
    before = _rows(scan_table(spark, data_dir, "daily_summaries"))
    summaries.summarize_dates(store, ["2025-12-10"])
    after = _rows(summaries.stored_summaries(store))
    for d, r in before.items():
        if str(d) != "2025-12-10":
            assert all(after[d][c] == r[c] for c in ["id", *MEASURES])


def test_generate_reports_the_stored_row(spark, data_dir):
    out = summaries.generate_daily_summary(spark, data_dir, d="2025-12-15").collect()
    want = bars.daily_summary(scan_table(spark, data_dir, "price_ticks"), dates=["2025-12-15"]).collect()
    assert len(out) == len(want) <= 1
    for a, b in zip(out, want):
        assert all(a[c] == b[c] for c in summaries.REPORT_COLUMNS)


def test_generate_for_a_date_without_ticks_writes_nothing(spark, data_dir):
    out = summaries.generate_daily_summary(spark, data_dir, d="2031-01-01").collect()
    assert out == []


def test_summary_and_alerts_checks_alerts(spark, data_dir):
    df = summaries.summary_and_alerts(spark, data_dir, d="2025-12-31")
    compare(df, data_dir, expected_sql()["check_price_alerts"])
