"""Streaming ingest of saved pages and staging files into the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.plans.ingest import TICK_COLUMNS, collect_captures, load_staged_lines, uncollected
from tickscope.schemas import CAPTURES, STAGED_LINES
from tickscope.session import checkpoint_root
from tickscope.sources.captures import PAGE_TIME_ZONE, page_captures, read_page_files
from tickscope.sources.store import Store
from tickscope.streaming.runner import file_stream, run_batches


def stream_collect_ticks(spark: SparkSession, source_dir: str, store: Store, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True, name: str = "stream-captures"):
    """Ingest capture files as they land: validate, append ticks per micro-batch, quarantine, log.

    A replayed micro-batch replaces its own ticks. Streams into one store need names of their own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        collect_captures(store, batch, load=(name, batch_id))

    return run_batches(file_stream(spark, source_dir, CAPTURES, files_per_batch), handle, checkpoint,
                       available_now=available_now)


# The fixed columns of Spark's binary file source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def page_file_stream(spark: SparkSession, pages_dir: str, time_zone: str = PAGE_TIME_ZONE,
                     files_per_batch: int = 100) -> DataFrame:
    """Saved page files landing in ``pages_dir`` as a stream of captures, as ``read_page_files`` gives them.

    File streams skip zero-length files; ``stream_collect_pages`` adds those.
    """
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
           .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
           .load(pages_dir))
    return page_captures(raw, F.col("modificationTime"), time_zone)


def stream_collect_pages(spark: SparkSession, pages_dir: str, store: Store, checkpoint: str,
                         files_per_batch: int = 100, available_now: bool = True, name: str = "stream-pages"):
    """The hourly collector as a stream over saved page files instead of the captures table.

    Empty pages are collected as well, so every file is accounted for: each is a load of its own, taken with
    the next micro-batch, and with ``available_now`` also at the end.
    """
    def collect_empty_pages() -> None:
        source = f"{name}-empty"
        fresh = uncollected(store, read_page_files(spark, pages_dir, only_empty=True), source).checkpoint()
        if not fresh.isEmpty():
            collect_captures(store, fresh, source=source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        collect_captures(store, batch, load=(name, batch_id))
        if not available_now:
            collect_empty_pages()

    checkpoint_root(spark)
    query = run_batches(page_file_stream(spark, pages_dir, files_per_batch=files_per_batch), handle, checkpoint,
                        available_now=available_now)
    if available_now:
        collect_empty_pages()
    return query


def collected_ticks(store: Store) -> DataFrame:
    """Ticks that came from captures, keyed by capture id."""
    return store.read_ticks().where(F.col("capture_id").isNotNull()).select("capture_id", *TICK_COLUMNS)


def stream_load_staged_csv(spark: SparkSession, source_dir: str, store: Store, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True, name: str = "stream-staged"):
    """Load staging files as they land; the result does not depend on which files share a micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        load_staged_lines(store, batch, load=(name, batch_id))

    return run_batches(file_stream(spark, source_dir, STAGED_LINES, files_per_batch), handle, checkpoint,
                       available_now=available_now)


def loaded_lines(store: Store) -> DataFrame:
    """Accepted staged rows with their batch id and line number."""
    return (store.read_ticks().where(F.col("line_no").isNotNull())
            .select("batch_id", "line_no", *TICK_COLUMNS))
