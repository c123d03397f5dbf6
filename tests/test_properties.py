"""Random tick sets against plain-Python statements of the daily summary and the returns."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickscope.operators import bars, returns

BASE = dt.datetime(2025, 3, 1, 22, 0, 0)
SCHEMA = "id bigint, timestamp timestamp_ntz, price_usd decimal(20,8), volume_24h bigint"

prices = st.one_of(
    st.just(Decimal(0)),
    st.integers(min_value=1, max_value=10 ** 13).map(lambda n: Decimal(n).scaleb(-8)),
    st.integers(min_value=1, max_value=200000).map(lambda n: Decimal(n).scaleb(-2)),
)
tick = st.tuples(st.integers(min_value=0, max_value=3 * 86400).map(lambda s: BASE + dt.timedelta(seconds=s)),
                 prices, st.one_of(st.none(), st.integers(min_value=0, max_value=10 ** 12)))
tick_sets = st.lists(tick, min_size=1, max_size=40).map(
    lambda ts: [(i * 7 + 3, t, p, v) for i, (t, p, v) in enumerate(ts)])


def q(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def expected_summary(rows):
    with localcontext() as ctx:
        ctx.prec = 80
        return _summary(rows)


def _summary(rows):
    days = defaultdict(list)
    for r in rows:
        days[r[1].date()].append(r)
    out = {}
    for d, rs in days.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        ps = [r[2] for r in rs]
        o, c = ps[0], ps[-1]
        vols = [r[3] for r in rs if r[3] is not None]
        pct = None if o == 0 else q((c - o) * 100 / o, 4)
        out[d] = (o, c, max(ps), min(ps), q(q(sum(ps) / len(ps), 12), 8), sum(vols) if vols else 0,
                  q(c - o, 4), pct if pct is None or abs(pct) < 10 ** 6 else None)
    return out


def expected_returns(rows):
    with localcontext() as ctx:
        ctx.prec = 80
        return _returns(rows)


def _returns(rows):
    rs = sorted(rows, key=lambda r: (r[1], r[0]))
    out, prev = {}, None
    for r in rs:
        out[r[0]] = None if prev is None or prev == 0 else q((r[2] - prev) / prev, 14) * 100
        prev = r[2]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_sets, parts=st.integers(min_value=1, max_value=5))
def test_daily_summary_matches_plain_python(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {r.date: (r.opening_price, r.closing_price, r.highest_price, r.lowest_price, r.average_price,
                    r.total_volume, r.price_change, r.price_change_percent)
           for r in bars.daily_summary(df).collect()}
    assert got == expected_summary(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_sets, parts=st.integers(min_value=1, max_value=5))
def test_returns_match_plain_python(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {r.id: r.price_change for r in returns.tick_returns(df).collect()}
    want = {k: (v if v is None or abs(v) < Decimal(10) ** 18 else None) for k, v in expected_returns(rows).items()}
    assert got == want


# Staging-line pieces: valid and deliberately broken values, made up for the test.
TIMES = ["2025-12-27 12:30:16", "2025-02-30 12:00:00", "2025-12-27 24:00:00", "2025-12-27T12:30:16",
         "2025-1-05 10:00:00", "", " 2025-12-27 12:30:16", "2024-02-29 23:59:59"]
PRICES = ["84218.91", "0", "12.", "-5", "1e5", "1,234.50", " 1.5", "", "n/a", "0000000000001.123456789",
          "9999999999999.5", "999999999999.999999995", "１２"]
METRICS = ["", "7}", "null", "1.5e12", "1673429698941.5", "-2.28", " 3 ", "+4", "9223372036854775808",
           "-9223372036854775808", "1e400", "0.00005", "999999.99995", ".5", "12."]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(TIMES), st.sampled_from(PRICES), st.sampled_from(METRICS),
                          st.sampled_from(METRICS), st.sampled_from(METRICS), st.integers(1, 7), st.booleans()),
                min_size=1, max_size=60))
def test_staged_lines_match_plain_python(spark, pieces):
    from tests import bruteforce as B
    from tickscope.operators.staging import parse_staged_lines

    lines = []
    for i, (t, p, c, m, v, n, cr) in enumerate(pieces):
        fields = [t, p, c, m, v, "x", "y"][:n]
        lines.append((1, i, ",".join(fields) + ("\r" if cr else "")))
    df = spark.createDataFrame(lines, "batch_id bigint, line_no int, line string")
    got = {r.line_no: (r.accepted, (r.timestamp, r.price_usd, r.change_24h, r.market_cap, r.volume_24h)
                       if r.accepted else None)
           for r in parse_staged_lines(df).collect()}
    want = {i: B.staged(line) for _, i, line in lines}
    assert got == want
