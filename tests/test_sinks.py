"""CSV and TSV sinks: exact round trips and the text format."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from tickscope.plans import exports
from tickscope.schemas import TICK_CSV
from tickscope.session import new_work_dir
from tickscope.sources.csv import read_ticks_csv, tick_csv_lines
from tickscope.sources.tables import scan_table
from tickscope.sources.tsv import export_tsv, tsv_lines


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_round_trip_is_exact(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ticks = scan_table(spark, d, "price_ticks")
    back = exports.read_ticks_csv_job(spark, d)
    cols = [f.name for f in TICK_CSV.fields]
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in ticks.select(*cols).collect())


def test_csv_line_format(spark):
    rows = [(1, dt.datetime(2025, 12, 11, 17, 0, 6), Decimal("0"), None, None, None),
            (2, dt.datetime(2025, 1, 2, 3, 4, 5), Decimal("90193.2"), Decimal("-1.25"), 12, 7)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz, price_usd decimal(20,8), "
                                     "change_24h decimal(10,4), market_cap bigint, volume_24h bigint")
    lines = {r.id: r.line for r in tick_csv_lines(df).collect()}
    assert lines[1] == "2025-12-11 17:00:06,0.00000000,,,"
    assert lines[2] == "2025-01-02 03:04:05,90193.20000000,-1.2500,12,7"


def test_reading_a_missing_path_fails(spark):
    with pytest.raises(Exception):
        read_ticks_csv(spark, os.path.join(new_work_dir(spark, "missing"), "nothing-here")).collect()


def test_tsv_header_nulls_and_order(spark):
    rows = [(dt.date(2025, 12, 2), Decimal("0"), None), (dt.date(2025, 12, 1), Decimal("-0.5"), Decimal("1.25"))]
    df = spark.createDataFrame(rows, "date date, a decimal(20,8), b decimal(10,4)")
    out = export_tsv(df, new_work_dir(spark, "tsv"), ["date"], header=True)
    lines = [r.line for r in out.orderBy("line_no").collect()]
    assert lines == ["date\ta\tb", "2025-12-01\t-0.50000000\t1.2500", "2025-12-02\t0.00000000\tNULL"]
    assert [r.line_no for r in out.orderBy("line_no").collect()] == [1, 2, 3]


def test_distributed_numbering_is_dense(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id", "cast(id % 13 as int) as k")
    lines = tsv_lines(df, ["k", "id"]).collect()
    assert sorted(r.line_no for r in lines) == list(range(1, 5001))
    by_no = {r.line_no: r.line for r in lines}
    want = sorted(((i % 13, i) for i in range(5000)))
    assert [by_no[n + 1] for n in range(5000)] == [f"{i}\t{k}" for k, i in want]


def test_export_report_job(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = [r.line for r in exports.export_tsv_job(spark, d).orderBy("line_no").collect()]
    assert lines[0].split("\t") == ["date", "opening_price", "closing_price", "highest_price", "lowest_price",
                                    "price_change_percent"]
    assert all(len(x.split("\t")) == 6 for x in lines)
    assert [x.split("\t")[0] for x in lines[1:]] == sorted(x.split("\t")[0] for x in lines[1:])


def test_chart_job_exports_every_dataset(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = exports.chart_datasets_all(spark, d)
    counts = {r.dataset: r["count"] for r in out.groupBy("dataset").count().collect()}
    assert set(counts) == {"price_series_3d", "price_series_7d", "daily_candles_30d", "daily_avg_return_30d",
                           "price_time_scatter", "daily_range_12w", "daily_market_cap_7d", "daily_volatility_30d",
                           "hourly_profile_7d", "return_heatmap_30d"}
    from tickscope.plans import analytics
    assert counts["price_series_7d"] == analytics.price_series_7d(spark, d).count()
    assert counts["return_heatmap_30d"] == analytics.return_heatmap_30d(spark, d).count()


def test_plain_decimal_text(spark):
    from tickscope.sources.text_format import plain_decimal
    from pyspark.sql import functions as F
    from pyspark.sql.types import DecimalType

    vals = ["0", "0.00000001", "-0.5", "96871.12", "999999999999.99999999", "-123456789012.1", "1"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "x decimal(20,8)")
    got = [r.t for r in df.select(plain_decimal(F.col("x"), DecimalType(20, 8)).alias("t")).collect()]
    assert got == [f"{Decimal(v):.8f}" for v in vals]
