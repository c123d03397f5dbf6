"""Chart datasets of 59 ticks collected over three days, against the known results for that series."""

import datetime as dt
from decimal import Decimal

import pytest

from tickscope.operators import bars, returns

AS_OF = "2025-12-12 00:00:00"
# Epoch second and price of each tick, in the order of collection.
TICKS = """
1765265298 90308.83  1765265423 90402.19  1765267191 90524.15  1765267200 90524.15  1765270801 90569.75
1765272796 90356.15  1765272798 90356.15  1765272801 90356.15  1765272802 90356.15  1765272805 90356.15
1765272807 90356.15  1765272809 90356.15  1765272812 90356.15  1765272814 90356.15  1765272816 90356.15
1765274403 90198.48  1765278385 90199.07  1765285202 90645.50  1765288801 90342.64  1765292401 90235.16
1765296001 92678.92  1765299600 94243.70  1765303201 93972.27  1765306800 93962.75  1765310401 93912.38
1765314002 93091.13  1765317602 92405.61  1765321200 92890.73  1765324801 92753.97  1765328401 92300.97
1765332002 92340.68  1765335602 92322.04  1765339201 92428.37  1765342801 92604.46  1765346402 92573.42
1765350002 92703.98  1765353601 92694.05  1765357201 92639.79  1765360801 92869.49  1765364401 92334.33
1765368001 92123.77  1765371601 91967.57  1765382403 91972.86  1765386001 92329.16  1765389601 92426.40
1765393202 92473.15  1765396802 92896.79  1765400401 92590.39  1765404002 92662.74  1765414224 91385.22
1765414803 91401.50  1765418402 90824.54  1765422001 90077.01  1765425602 89850.84  1765429202 90404.22
1765432802 90338.17  1765436401 90251.25  1765440002 90257.89  1765443606 90193.20
"""


@pytest.fixture(scope="module")
def ticks(spark):
    values = TICKS.split()
    clock = dt.datetime(1970, 1, 1, 8)  # wall-clock time is UTC+8
    rows = [(i, clock + dt.timedelta(seconds=int(second)), Decimal(price))
            for i, (second, price) in enumerate(zip(values[::2], values[1::2]), 1)]
    assert len(rows) == 59
    return spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz, price_usd decimal(20,8)")


def rows_of(df):
    return [tuple(str(v) if isinstance(v, dt.date) else v for v in row) for row in df.collect()]


def test_daily_range(ticks):
    assert rows_of(bars.daily_range(ticks, AS_OF)) == [
        ("2025-12-09", Decimal("90645.50"), Decimal("90198.48")),
        ("2025-12-10", Decimal("94243.70"), Decimal("91967.57")),
        ("2025-12-11", Decimal("92896.79"), Decimal("89850.84"))]


def test_daily_volatility(ticks):
    got = rows_of(bars.daily_volatility(ticks, AS_OF))
    assert [(day, mean) for day, _, mean in got] == [
        ("2025-12-09", Decimal("90375.571")), ("2025-12-10", Decimal("92809.744545454545")),
        ("2025-12-11", Decimal("91313.842941176471"))]
    assert [deviation for _, deviation, _ in got] == pytest.approx(
        [111.12308427594604, 626.8694610720701, 1062.832703335564], rel=1e-9)


def test_daily_market_cap(ticks):
    assert rows_of(bars.daily_market_cap(ticks, AS_OF)) == [
        ("2025-12-09", Decimal("1717135849000")), ("2025-12-10", Decimal("1763385146363.636363636364")),
        ("2025-12-11", Decimal("1734963015882.352941176471"))]


def test_hourly_profile(ticks):
    got = rows_of(bars.hourly_profile(ticks, AS_OF))
    assert len(got) == 24
    assert got[15:18] == [(15, Decimal("90838.08"), 5), (16, Decimal("91158.696666666667"), 3),
                          (17, Decimal("90535.710769230769"), 13)]


def test_daily_mean_return(ticks):
    assert rows_of(returns.daily_avg_return(ticks, AS_OF)) == [
        ("2025-12-09", Decimal("-0.0041668381469474")), ("2025-12-10", Decimal("0.0892837859874545")),
        ("2025-12-11", Decimal("-0.1134385631117059"))]


def test_return_heatmap(ticks):
    got = rows_of(returns.return_heatmap(ticks, AS_OF))
    assert len(got) == 47
    assert got[:8] == [
        (3, 15, Decimal("0.1191434158045")), (3, 16, Decimal("0")), (3, 17, Decimal("-0.0168606395298182")),
        (3, 18, Decimal("-0.174498360101")), (3, 19, Decimal("0.000654113018")), (3, 21, Decimal("0.494938584178")),
        (3, 22, Decimal("-0.334114765763")), (3, 23, Decimal("-0.118969292905"))]
