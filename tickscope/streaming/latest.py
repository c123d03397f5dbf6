"""Streams that keep the latest prices and the fired alert set current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.operators import series
from tickscope.operators._common import keys as key_list
from tickscope.operators.alerts import fires
from tickscope.schemas import PRICE_TICKS
from tickscope.sources.store import Store
from tickscope.streaming.runner import file_stream, run_batches


def stream_latest_price(spark: SparkSession, source_dir: str, store: Store, checkpoint: str, by=(),
                        schema: StructType = PRICE_TICKS, table: str = "latest_price",
                        files_per_batch: int = 1, available_now: bool = True):
    """Keep each series-day's latest-timestamp ticks in ``table``, partitioned by month.

    A batch's candidates are merged with the stored rows of the months it
    touches: a later timestamp replaces a day's rows, an equal one joins them.
    Rows are unique by tick id, so a replayed batch changes nothing.
    """
    by = key_list(by)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cand = series.latest_price(batch, by)
        if store.has(table):
            touched = cand.select(F.trunc("date_only", "month").alias("month")).distinct()
            stored = store.read_table(table).join(touched, "month", "left_semi")
            cand = cand.unionByName(stored.select(*cand.columns))
        merged = series.latest_price(cand.drop("date_only"), by).dropDuplicates(["id"])
        merged = merged.withColumn("month", F.trunc("date_only", "month")).checkpoint(eager=True)
        store.replace_partitions(table, merged.repartition("month"), ["month"])

    return run_batches(file_stream(spark, source_dir, schema, files_per_batch), handle, checkpoint,
                       available_now=available_now)


def stream_check_alerts(spark: SparkSession, source_dir: str, alerts: DataFrame, store: Store, checkpoint: str,
                        schema: StructType = PRICE_TICKS, table: str = "fired_alerts",
                        files_per_batch: int = 1, available_now: bool = True):
    """Check alerts as ticks stream in; ``table`` always holds the set fired by the newest price.

    The newest tick is a streaming aggregate (the greatest ``(timestamp, id)``)
    kept in Spark's state store, so a late tick with an older timestamp does
    not change it and a restart resumes from the checkpointed state.
    """
    newest = (file_stream(spark, source_dir, schema, files_per_batch)
              .groupBy().agg(F.max(F.struct("timestamp", "id", "price_usd")).alias("newest")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        price = batch.select("newest.price_usd").scalar()
        fired = (alerts.where(fires(F.col("alert_type"), F.col("target_price"), F.col("is_active"), price))
                 .select("id", "alert_type", "target_price"))
        store.create(table, fired)

    return run_batches(newest, handle, checkpoint, available_now=available_now, output_mode="complete")
