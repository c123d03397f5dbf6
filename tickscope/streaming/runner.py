"""Starting streams and running them to completion over the files present."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``source_dir`` as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(source_dir))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None, available_now: bool = True, interval: str = "1 hour",
                output_mode: str = "append"):
    """Run ``handler(batch, batch_id)`` per micro-batch with progress kept in ``checkpoint``.

    With ``available_now`` the stream processes every file present and stops
    (the scheduled-job form); otherwise it keeps running on ``interval``.
    """
    w = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
