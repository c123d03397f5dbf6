"""Daily summary table maintenance: upsert, nightly run, full rebuild, late-date repair.

The stored summary table is partitioned by ``month`` (the first day of the
date's month), so a year is twelve small files. An upsert reads only the
touched months' stored rows, keeps the ``id`` and ``created_at`` of stored
keys, replaces the eight measures, gives new keys new ids, and overwrites
just the touched month partitions. The rows to write are checkpointed first, which cuts their
lineage from the files being replaced. Re-running any job gives the same
table (the ids of new dates aside, which stay unique).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.timecols import to_date, to_datetime
from tickscope.operators import alerts, bars
from tickscope.operators.defaults import new_ids
from tickscope.plans.analytics import DEFAULT_AS_OF
from tickscope.plans.ingest import _store, collect_captures
from tickscope.schemas import DAILY_SUMMARIES, SUMMARY_MEASURES
from tickscope.session import checkpoint_root, new_work_dir
from tickscope.sources.captures import read_captures
from tickscope.sources.store import Store
from tickscope.sources.tables import scan_table
from tickscope.sources.tsv import export_tsv

TABLE = "daily_summaries"
PART = "month"
SUMMARY_COLUMNS = [f.name for f in DAILY_SUMMARIES.fields if f.name != "created_at"]
REPORT_COLUMNS = ["date", "opening_price", "closing_price", "highest_price", "lowest_price",
                  "average_price", "price_change", "price_change_percent"]


def upsert_summaries(store: Store, incoming: DataFrame, keys: Sequence[str] = ("date",),
                     table: str = TABLE) -> None:
    """Merge summary rows into the stored table by ``keys``.

    A stored key keeps ``id`` and ``created_at`` and takes the incoming
    measures; a new key gets a new id and the run instant. Stored rows of the
    touched months that are not incoming are carried over unchanged, since a
    month is the unit that is rewritten.
    """
    keys = list(keys)
    store.ensure_copied(table, partition_by=[PART], transform=_with_month)
    checkpoint_root(store.spark)
    existing = store.read_table(table).drop(PART) if store.has(table) else None
    incoming = incoming.select(*keys, *SUMMARY_MEASURES)
    if existing is None:
        merged = new_ids(incoming.withColumn("created_at", F.current_timestamp()), F.lit(0).cast("bigint"))
        carried = None
    else:
        touched = incoming.select(F.trunc("date", "month").alias("_m")).distinct()
        stored = existing.join(touched, F.trunc(existing["date"], "month") == touched["_m"], "left_semi")
        old = stored.select(*keys, F.col("id").alias("_old_id"), F.col("created_at").alias("_old_created"))
        joined = incoming.join(old, keys, "left")
        after = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar().cast("bigint")
        with_new = new_ids(joined, after, "_new_id")
        merged = with_new.select(
            *keys, *SUMMARY_MEASURES,
            F.coalesce("_old_id", "_new_id").alias("id"),
            F.coalesce(F.col("_old_created"), F.current_timestamp()).alias("created_at"))
        carried = stored.join(incoming.select(*keys), keys, "left_anti")
    cols = [c for c in existing.columns] if existing is not None else [*keys, *SUMMARY_MEASURES, "id", "created_at"]
    if "date" not in cols:
        cols.append("date")
    rows = merged.select(*[F.col(c) for c in cols if c in merged.columns])
    if carried is not None:
        rows = rows.unionByName(carried.select(*rows.columns))
    rows = _with_month(rows).checkpoint(eager=True)
    store.replace_partitions(table, rows.repartition(PART), [PART])


def delete_summaries(store: Store, dates: Sequence[dt.date]) -> None:
    """Take the rows of ``dates`` out of the stored summaries; only their months are written again."""
    if not dates:
        return
    store.ensure_copied(TABLE, partition_by=[PART], transform=_with_month)
    checkpoint_root(store.spark)
    months = sorted({d.replace(day=1) for d in dates})
    kept = (store.read_table(TABLE).where(F.col(PART).isin(months) & ~F.col("date").isin(list(dates)))
            .coalesce(1).checkpoint())
    for month in months:
        # by folder, since a month left without rows is no partition of the rows to write
        kept.where(F.col(PART) == month).drop(PART).write.mode("overwrite").parquet(store.path(f"{TABLE}/{PART}={month}"))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.trunc("date", "month"))


def stored_summaries(store: Store, table: str = TABLE) -> DataFrame:
    t = store.read_table(table)
    return t.select(*[c for c in SUMMARY_COLUMNS if c in t.columns] + [c for c in t.columns if c == "exchange_id"])


def summarize_dates(store: Store, dates, table: str = TABLE) -> DataFrame:
    """Recompute and upsert the summaries of ``dates`` from all stored ticks; returns the new rows."""
    rows = bars.daily_summary(store.read_ticks(), dates=dates)
    upsert_summaries(store, rows, table=table)
    return rows


def report_row(store: Store, d, table: str = TABLE) -> DataFrame:
    """The stored row of date ``d`` without id, volume and creation time (at most one row)."""
    return store.read_table(table).where(F.col("date") == F.lit(str(to_date(d))).cast("date")).select(
        *REPORT_COLUMNS)


# -- jobs over a table folder -------------------------------------------------

def upsert_daily_summaries(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31") -> DataFrame:
    """Merge the recomputed summaries of the dates from ``start`` to ``end`` that have ticks."""
    store = _store(spark, data_dir, "upsert")
    a, b = to_date(start), to_date(end)
    days = [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
    summarize_dates(store, days)
    return stored_summaries(store)


def generate_daily_summary(spark: SparkSession, data_dir: str, d="2025-12-15") -> DataFrame:
    """Nightly job for one date: upsert its summary (when it has ticks) and report the stored row."""
    store = _store(spark, data_dir, "nightly")
    summarize_dates(store, [d])
    row = report_row(store, d)
    export_tsv(row, store.path(f"reports/daily_summary/{to_date(d)}"), ["date"], header=True, bounded=True)
    return row


def rebuild_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "rebuild")
    upsert_summaries(store, bars.daily_summary(store.read_ticks()))
    return stored_summaries(store)


def resummarize_late_dates(spark: SparkSession, data_dir: str, cutoff="2025-12-20 00:00:00") -> DataFrame:
    """Re-run the summaries of dates that received ticks inserted after the instant ``cutoff``.

    A ``cutoff`` without a zone is read as UTC; a NULL ``created_at`` never counts.
    """
    store = _store(spark, data_dir, "late")
    ticks = store.read_ticks()
    instant = to_datetime(cutoff)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    late = ticks.where(F.col("created_at") > F.lit(instant))
    touched = late.select("date", "month").distinct()
    rows = bars.daily_summary(ticks.join(touched, ["date", "month"], "left_semi"))
    upsert_summaries(store, rows)
    return rows


def captures_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the captures, then recompute and upsert the summary of every date they touch.

    New ticks get their ids after all stored ones and in capture order, so equal
    timestamps are decided the same way on every later run.
    """
    store = _store(spark, data_dir, "capture-rollup")
    collected = collect_captures(store, read_captures(spark, data_dir))
    dates = [r[0] for r in collected.select(F.to_date("timestamp")).distinct().collect()]
    return summarize_dates(store, dates)


def summary_and_alerts(spark: SparkSession, data_dir: str, d="2025-12-31") -> DataFrame:
    """The nightly action: upsert and report the summary of ``d``, then check alerts on the newest price."""
    store = _store(spark, data_dir, "nightly-alerts")
    summarize_dates(store, [d])
    export_tsv(report_row(store, d), store.path(f"reports/daily_summary/{to_date(d)}"), ["date"], header=True, bounded=True)
    return alerts.triggered_alerts(scan_table(spark, data_dir, "price_alerts"), store.read_ticks())


def summary_for_date(spark: SparkSession, data_dir: str, d="2025-11-03") -> DataFrame:
    return scan_table(spark, data_dir, TABLE).where(F.col("date") == F.lit(str(to_date(d))).cast("date")).select(
        *REPORT_COLUMNS)


def weekly_report(summaries: DataFrame, start, end) -> DataFrame:
    """Stored rows from ``start`` to ``end`` inclusive, ascending; nothing is aggregated."""
    return (summaries.where(F.col("date").between(F.lit(str(to_date(start))).cast("date"),
                                                  F.lit(str(to_date(end))).cast("date")))
            .select("date", "opening_price", "closing_price", "highest_price", "lowest_price",
                    "price_change_percent")
            .orderBy("date"))


def weekly_summary_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=None, end=None) -> DataFrame:
    """Report of the stored rows over the eight dates ending at ``as_of``'s date (bounds adjustable)."""
    day = to_date(to_datetime(as_of))
    start = start or day - dt.timedelta(days=7)
    end = end or day
    report = weekly_report(scan_table(spark, data_dir, TABLE), start, end)
    export_tsv(report, new_work_dir(spark, "weekly-report"), ["date"], header=True, bounded=True)
    return report
