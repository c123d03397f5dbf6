"""Keeping daily summaries current while ticks stream in, late ticks included.

Each micro-batch appends its ticks to the store's tick table as a load of its
own. Beside the summaries the stream keeps a state per series and date, from which a
summary follows. A micro-batch reduces its own ticks to such states, merges them with those
stored and upserts the summaries of the dates it touched, so a late tick for an old
date reads no old ticks. Nothing is dropped for being late.

A state says which micro-batch it includes last, and the state before stays beside it, so a
micro-batch that is replayed starts from there and counts nothing twice. Dates without a state, and
all dates after another job has added ticks to the table, are read once from the stored
ticks. So the final table does not depend on batch boundaries, replays or other loads.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.operators import bars
from tickscope.operators._common import keys as key_list
from tickscope.operators._common import on_dates
from tickscope.plans.summaries import upsert_summaries
from tickscope.schemas import PRICE_TICKS
from tickscope.session import checkpoint_root
from tickscope.sources.store import Store
from tickscope.streaming.runner import file_stream, run_batches


def _renew_states(store: Store, table: str, batch_states: DataFrame, batch_id: int, others: str,
                  tick_table: str, by: list[str]) -> DataFrame:
    """Store and return the states of the dates in ``batch_states``, the micro-batch included.

    ``others`` names the loads of other jobs that the tick table holds; states made before these don't count.
    """
    keys = [*by, "date"]
    fresh = batch_states.persist(StorageLevel.MEMORY_AND_DISK)
    dates = [r[0] for r in fresh.select("date").distinct().collect()]
    unknown, stored, renewed = fresh.select(*keys), None, None
    if store.has(table):
        months = {d.replace(day=1) for d in dates}
        newest = Window.partitionBy(*keys).orderBy(F.desc("load_id"))
        stored = (store.read_table(table).where(F.col("month").isin(months) & (F.col("load_id") < batch_id) & (F.col("others") == others))
                  .withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n"))
        unknown = unknown.join(stored.select(*keys), keys, "left_anti")
        dates = [r[0] for r in unknown.select("date").distinct().collect()]
        touched = stored.join(fresh.select(*keys), keys, "left_semi").drop("month", "load_id", "others")
        renewed = bars.merge_states(fresh.join(stored.select(*keys), keys, "left_semi").unionByName(touched), by)
    if dates:
        whole = bars.day_states(on_dates(store.read_ticks(tick_table), dates).join(unknown, keys, "left_semi"), by)
        renewed = whole if renewed is None else renewed.unionByName(whole)
    rows = renewed.select("*", F.lit(batch_id).cast("bigint").alias("load_id"), F.lit(others).alias("others"),
                          F.trunc("date", "month").alias("month"))
    # cut from the files that are about to be replaced
    rows = (rows if stored is None else rows.unionByName(stored)).checkpoint()
    store.replace_partitions(table, rows.repartition("month"), ["month"])
    fresh.unpersist()
    return rows.where(F.col("load_id") == batch_id)


def stream_daily_summary(spark: SparkSession, source_dir: str, store: Store, checkpoint: str,
                         by=(), schema: StructType = PRICE_TICKS, tick_table: str = "price_ticks",
                         summary_table: str = "daily_summaries", files_per_batch: int = 1,
                         available_now: bool = True, name: str = "stream-ticks"):
    """Run the streaming rollup over tick files landing in ``source_dir``."""
    by = key_list(by)
    keys = [*by, "date"]
    checkpoint_root(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        load = F.lit(batch_id).cast("bigint").alias("load_id")
        store.write_run(name, spark.range(1).select(load), {tick_table: batch.select("*", load)}, batch.count())
        states = _renew_states(store, f"{summary_table}_states", bars.day_states(batch, by), batch_id,
                               store.other_runs(name), tick_table, by)
        upsert_summaries(store, bars.summaries_of(states, by), keys=keys, table=summary_table)
        batch.unpersist()

    return run_batches(file_stream(spark, source_dir, schema, files_per_batch), handle, checkpoint,
                       available_now=available_now)
