"""Export jobs: staging CSV round trip, tab-separated reports and the chart job."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.timecols import to_date, to_datetime
from tickscope.operators import bars, returns, series
from tickscope.operators._common import cutoff_of, since
from tickscope.plans.analytics import DEFAULT_AS_OF, ticks
from tickscope.plans.summaries import weekly_report
from tickscope.session import new_work_dir
from tickscope.sources.csv import read_ticks_csv, tick_csv_lines, write_ticks_csv
from tickscope.sources.tables import scan_table
from tickscope.sources.tsv import export_tsv, tsv_lines


def write_ticks_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored ticks as staging CSV files and return ``(id, line)`` per tick."""
    t = ticks(spark, data_dir)
    write_ticks_csv(t, new_work_dir(spark, "ticks-csv"))
    return tick_csv_lines(t)


def read_ticks_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: write the stored ticks as staging CSV, then read those files back typed."""
    path = new_work_dir(spark, "ticks-csv")
    write_ticks_csv(ticks(spark, data_dir), path)
    return read_ticks_csv(spark, path)


def export_tsv_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Export the weekly report ending at ``as_of`` with a header; returns its numbered lines."""
    day = to_date(to_datetime(as_of))
    report = weekly_report(scan_table(spark, data_dir, "daily_summaries"), day - dt.timedelta(days=7), day)
    return export_tsv(report, new_work_dir(spark, "report-tsv"), ["date"], header=True, bounded=True)


# The datasets with a row per tick. The others have at most one row per day of the window,
# hour of the day or weekday-hour cell.
TICK_LEVEL = {"price_series_3d", "price_series_7d", "price_time_scatter"}


def chart_datasets(t: DataFrame, as_of) -> dict[str, tuple[DataFrame, list[str], list[str] | None]]:
    """The ten chart datasets: ``name -> (rows, sort order, exported columns)``."""
    changes = returns.windowed_returns(t, as_of, "30d")
    return {
        "price_series_3d": (series.price_series(t, as_of, "3d"), ["time", "id"], ["time", "price_usd"]),
        "price_series_7d": (series.price_series(t, as_of, "7d"), ["time", "id"], ["time", "price_usd"]),
        "daily_candles_30d": (bars.daily_candles(t, as_of, "30d"), ["date"], None),
        "daily_avg_return_30d": (returns.daily_means(changes), ["date"], None),
        "price_time_scatter": (series.price_time_scatter(t, as_of, "7d"), ["time_indicator", "id"],
                               ["price_usd", "time_indicator"]),
        "daily_range_12w": (bars.daily_range(t, as_of, "12w"), ["date"], None),
        "daily_market_cap_7d": (bars.daily_market_cap(t, as_of, "7d"), ["date"], None),
        "daily_volatility_30d": (bars.daily_volatility(t, as_of, "30d"), ["date"], None),
        "hourly_profile_7d": (bars.hourly_profile(t, as_of, "7d"), ["hour"], None),
        "return_heatmap_30d": (returns.weekday_hour_means(changes), ["day_of_week", "hour"], None),
    }


def chart_datasets_all(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compute the ten chart datasets in one run and export each as headerless TSV.

    The widest window (12 weeks) is scanned once and persisted; every dataset
    reads that slice. All lines are numbered, checkpointed once, and written
    in a single job into one folder per dataset (``dataset=<name>``), large ones
    as several files, all in line order. Returns ``(dataset, line_no, line)``.
    """
    out_root = new_work_dir(spark, "charts")
    slice_ = since(ticks(spark, data_dir).select("id", "timestamp", "price_usd"), cutoff_of(as_of, "12w"))
    slice_ = slice_.persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    for name, (df, order, columns) in chart_datasets(slice_, as_of).items():
        bounded = name not in TICK_LEVEL
        lines = tsv_lines(df, order, columns=columns, bounded=bounded).select(F.lit(name).alias("dataset"), "line_no", "line")
        out = lines if out is None else out.unionByName(lines)
    out = out.checkpoint(eager=True)
    slice_.unpersist()
    (out.repartitionByRange("dataset", "line_no").sortWithinPartitions("dataset", "line_no").select("dataset", "line")
     .write.partitionBy("dataset").mode("overwrite").text(out_root))
    return out
