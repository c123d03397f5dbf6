"""Recovery of the tick and summary tables from the raw input alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators import bars
from tickscope.plans.ingest import collect_captures, load_staged_lines
from tickscope.plans.summaries import upsert_summaries
from tickscope.session import new_work_dir
from tickscope.sources.captures import read_captures
from tickscope.sources.store import RUNS, Store
from tickscope.sources.tables import scan_table


def restore(store: Store, captures: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Fill the empty ``store`` with every tick, reject, log row and daily summary that the raw input gives.

    Captures come first, then staged lines, and ids follow that order, so equal
    times are decided the same way on every run. A capture and a batch of the same
    number stay apart. Returns one row per date: its tick count and summary.

    Restore into a new folder and point the jobs to it when this returns: the tables in
    use stay as they are until then, and a restore that stops half-way is
    started again in another folder.
    """
    if store.has(RUNS):
        raise ValueError(f"{store.root} already holds loads; restore into a new folder")
    collect_captures(store, captures)
    load_staged_lines(store, staged_lines)
    ticks = store.read_ticks()
    summaries = bars.daily_summary(ticks)
    upsert_summaries(store, summaries)
    counts = ticks.groupBy(F.to_date("timestamp").alias("date")).agg(F.count("*").alias("tick_count"))
    return counts.join(summaries, "date")


def restore_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, new_work_dir(spark, "restore"))
    return restore(store, read_captures(spark, data_dir), scan_table(spark, data_dir, "staged_lines"))
