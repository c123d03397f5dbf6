"""Restoring ticks and summaries from raw input, against plain-Python statements of the ingest rules."""

import os
from collections import Counter, defaultdict

import pytest

from tests import bruteforce as B
from tickscope.plans.recovery import restore
from tickscope.session import new_work_dir
from tickscope.sources.captures import read_captures
from tickscope.sources.store import Store
from tickscope.sources.tables import scan_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_restored_dates_hold_every_accepted_tick(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    captures, staged = read_captures(spark, d), scan_table(spark, d, "staged_lines")
    ticks = []
    for c in captures.collect():
        price = B.price_value(B.price_raw(c.html))
        if price is not None:
            ticks.append((c.fetched_at.replace(microsecond=0), 0, c.capture_id, 0, price))
    for r in staged.collect():
        accepted, fields = B.staged(r.line)
        if accepted:
            ticks.append((fields[0], 1, r.batch_id, r.line_no, fields[1]))
    days = defaultdict(list)
    for t in sorted(ticks):
        days[t[0].date()].append(t[-1])

    store = Store(spark, new_work_dir(spark, "restored"))
    rows = restore(store, captures, staged).collect()
    assert {r.date: (r.tick_count, r.opening_price, r.closing_price, r.highest_price, r.lowest_price) for r in rows} == {
        day: (len(p), p[0], p[-1], max(p), min(p)) for day, p in days.items()}
    ids = [r.id for r in store.read_ticks().select("id").collect()]
    assert len(ids) == len(set(ids)) == len(ticks)
    assert store.read_table("daily_summaries").count() == len(days)
    logs = Counter(r.batch_id for r in store.read_table("collection_logs").collect())
    assert logs == Counter([r.capture_id for r in captures.collect()]) + Counter({r.batch_id for r in staged.collect()})
    rejected = store.read_table("capture_rejects").count() + store.read_table("staged_rejects").count()
    assert rejected == captures.count() + staged.count() - len(ticks)
    with pytest.raises(ValueError):
        restore(store, captures, staged)
