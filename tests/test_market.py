"""Losses from a peak, trades between venues and filled outages, on small made-up price histories."""

import datetime as dt
import os
import random
from decimal import Decimal

from tickscope.operators.arbitrage import arbitrage_windows
from tickscope.operators.drawdowns import drawdown_periods
from tickscope.plans.audits import find_gaps
from tickscope.plans.repairs import fill_gaps
from tickscope.session import new_work_dir
from tickscope.sources.store import Store
from tickscope.sources.tables import scan_table

START = dt.datetime(2025, 3, 1)
TICKS = "id long, timestamp timestamp_ntz, price_usd decimal(20,8)"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_drawdowns_equal_a_plain_loop(spark):
    rng = random.Random(4)
    ticks = [(i, at(rng.randint(0, 4000)), Decimal(rng.randint(0, 12))) for i in range(400)]
    expected, peak, run = [], None, []
    for tick in sorted((t for t in ticks if t[2] > 0), key=lambda t: (t[1], t[0])):
        if peak and tick[2] < peak[2]:
            run.append(tick)
            continue
        if run:
            expected.append((peak[0], min(t[2] for t in run), tick[1]))
        peak, run = tick, []
    if run:
        expected.append((peak[0], min(t[2] for t in run), None))
    frame = spark.createDataFrame(ticks, TICKS)
    for seconds in (None, 60):
        got = drawdown_periods(frame, bucket_seconds=seconds).collect()
        assert sorted((r.peak_id, r.trough_price, r.recovery_time) for r in got) == sorted(expected, key=lambda r: r[:2])
    assert drawdown_periods(frame.limit(0)).count() == 0


def test_windows_cross_slices_and_end_with_the_quote(spark):
    quotes = [(1, 1, 1000, 100), (2, 2, 1100, 103), (3, 1, 1250, 100), (4, 2, 1300, 105), (5, 2, 1300, 104), (6, 1, 1400, 104),
              (7, 9, 1000, 500), (8, 1, 5000, 0), (9, 2, 5000, 100)]
    frame = spark.createDataFrame([(i, venue, at(s), Decimal(p)) for i, venue, s, p in quotes],
                                  "id long, exchange_id long, timestamp timestamp_ntz, price_usd decimal(20,8)")
    venues = spark.createDataFrame([(1,), (2,)], "id long")
    rows = arbitrage_windows(frame, venues).collect()
    assert [tuple(r) for r in rows] == [(at(1100), at(1400), 1, Decimal(100), 2, Decimal(104), 4.0)]
    assert arbitrage_windows(frame.limit(0), venues).count() == 0


def test_filled_outages_stay_filled(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = Store(spark, new_work_dir(spark, "fill"), snapshot=tables)
    venue_ticks, venues = scan_table(spark, tables, "venue_ticks"), scan_table(spark, tables, "exchanges")
    before, gaps = store.read_ticks().count(), find_gaps(store.read_ticks()).selectExpr("sum(missed_hours)").first()[0]
    new = fill_gaps(store, venue_ticks, venues).collect()
    after = store.read_ticks()
    assert new and after.count() == after.select("id").distinct().count() == before + len(new)
    assert find_gaps(after).selectExpr("coalesce(sum(missed_hours), 0)").first()[0] == gaps - len(new)
    assert {r.timestamp.date() for r in new} <= {r.date for r in store.read_table("daily_summaries").collect()}
    assert fill_gaps(store, venue_ticks, venues).count() == 0
    assert store.read_ticks().count() == before + len(new)
