"""Ingest jobs: saved pages and staged CSV files into the tick table.

Each job splits its input into accepted ticks and rejects in one pass, then
writes one run with three outputs: the accepted ticks, the rejects with their
raw text and reason, and one collection-log row per capture run or staging batch. A load (a capture, a
staging batch, or a stream's micro-batch) that arrives again replaces all three. The split is persisted
(memory and disk) so the three writes share one pass over the input; if an
executor is lost its blocks are recomputed from the same deterministic input.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.timecols import truncate_to_second
from tickscope.operators.defaults import new_ids
from tickscope.operators.extract import metric_columns, price_text, validate_price
from tickscope.operators.staging import parse_staged_lines
from tickscope.session import new_work_dir
from tickscope.sources.captures import read_captures
from tickscope.sources.store import Store
from tickscope.sources.tables import scan_table

TICK_COLUMNS = ["timestamp", "price_usd", "change_24h", "market_cap", "volume_24h"]


def capture_outcomes(captures: DataFrame) -> DataFrame:
    """Every capture with its raw price text, parsed metrics, ``accepted`` and ``price_usd``."""
    html = F.col("html")
    extracted = captures.select(
        "capture_id", "url", "fetched_at",
        price_text(html).alias("price_raw"),
        *metric_columns(html))
    v = validate_price(extracted)
    reason = (F.when(F.col("price_raw").isNull(), F.lit("no price found"))
              .when(~F.col("accepted"), F.lit("invalid price text")))
    return v.withColumn("reason", reason).withColumn("timestamp", truncate_to_second("fetched_at"))


def _log_rows(outcomes: DataFrame, store: Store, number: str, began: float) -> DataFrame:
    """One log row per load and ``number``: SUCCESS when all rows were accepted, FAILED when none, else PARTIAL."""
    g = outcomes.groupBy("load_id", F.col(number).alias("_number")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("accepted")).alias("_ok"),
        F.min("reason").alias("_reason"))
    status = (F.when(F.col("_ok") == F.col("_n"), F.lit("SUCCESS"))
              .when(F.col("_ok") == 0, F.lit("FAILED"))
              .otherwise(F.lit("PARTIAL")))
    err = F.when(F.col("_ok") < F.col("_n"), F.concat(
        (F.col("_n") - F.col("_ok")).cast("string"), F.lit(" of "), F.col("_n").cast("string"),
        F.lit(" records rejected: "), F.col("_reason")))
    rows = g.select(
        "load_id", F.col("_number").alias("batch_id"),
        F.localtimestamp().alias("collection_time"),
        status.alias("status"), err.alias("error_message"),
        F.col("_ok").cast("int").alias("records_processed"),
        F.lit(time.time() - began).cast("decimal(10,3)").alias("execution_time_seconds"))
    return new_ids(rows, store.max_id("collection_logs"))


def _write(store: Store, source: str, outcomes: DataFrame, order: list[str], table: str,
           rejects: str, reject_columns: list[str], logged: str, began: float) -> None:
    """Write ticks, rejects and log rows (one per ``logged``) of ``outcomes`` as one run; tick ids follow ``order``."""
    size = outcomes.count()
    ticks = outcomes.where("accepted").withColumn("created_at", F.current_timestamp()).orderBy(*order)
    store.write_run(source, outcomes.select("load_id"), {
        table: new_ids(ticks, store.max_id(table)),
        rejects: outcomes.where(~F.col("accepted")).select("load_id", *reject_columns),
        "collection_logs": _log_rows(outcomes, store, logged, began)}, size)


def uncollected(store: Store, captures: DataFrame, source: str = "captures") -> DataFrame:
    """The captures that ``source`` has not brought yet.

    A folder of saved pages that is collected every hour thus adds its new pages only, and storage grows with them.
    """
    return captures.join(store.loads(source).withColumnRenamed("load_id", "capture_id"), "capture_id", "left_anti")


def collect_captures(store: Store, captures: DataFrame, load: tuple[str, int] | None = None,
                     table: str = "price_ticks", source: str = "captures") -> DataFrame:
    """Turn saved pages into ticks, append them, quarantine rejects and log each run.

    Each capture is a load of its own, so collecting it again, alone or with others,
    replaces its tick, reject and log row. A stream passes ``load``, its name and
    micro-batch number, and gets one log row per micro-batch. Returns the accepted
    ticks keyed by ``capture_id``.
    """
    began = time.time()
    source, number = load or (source, None)
    load_id = F.col("capture_id") if number is None else F.lit(number)
    outcomes = capture_outcomes(captures).withColumn("load_id", load_id.cast("bigint")).persist(StorageLevel.MEMORY_AND_DISK)
    _write(store, source, outcomes, ["capture_id"], table, "capture_rejects",
           ["capture_id", "url", "fetched_at", "price_raw", "reason"], "load_id", began)
    accepted = outcomes.where("accepted").select("capture_id", *TICK_COLUMNS)
    outcomes.unpersist()
    return accepted


def load_staged_lines(store: Store, lines: DataFrame, load: tuple[str, int] | None = None,
                      table: str = "price_ticks") -> DataFrame:
    """Parse staged lines, append accepted ticks, and write rejects and one log row per staging batch.

    Each staging batch is a load, so a batch loaded again replaces what it left
    before. A stream passes ``load``, its name and micro-batch number, so a batch
    that lands in several files keeps all its lines, with a log row for each
    micro-batch that brought some. Returns the accepted rows with
    their batch id and line number; repeated lines each count.
    """
    began = time.time()
    source, number = load or ("staged", None)
    load_id = F.col("batch_id") if number is None else F.lit(number)
    parsed = parse_staged_lines(lines).withColumn("load_id", load_id.cast("bigint")).persist(StorageLevel.MEMORY_AND_DISK)
    _write(store, source, parsed, ["batch_id", "line_no", "price_usd"], table, "staged_rejects",
           ["batch_id", "line_no", "line", "reason"], "batch_id", began)
    accepted = parsed.where("accepted").select("batch_id", "line_no", *TICK_COLUMNS)
    parsed.unpersist()
    return accepted


# -- jobs over a table folder -------------------------------------------------

def _store(spark: SparkSession, data_dir: str, purpose: str) -> Store:
    return Store(spark, new_work_dir(spark, purpose), snapshot=data_dir)


def read_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_captures(spark, data_dir)


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_captures(spark, data_dir).select("capture_id", price_text(F.col("html")).alias("price_raw"))


def extract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_captures(spark, data_dir).select("capture_id", *metric_columns(F.col("html")))


def validate_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = extract_price(spark, data_dir)
    return validate_price(raw).select("capture_id", "price_raw", "accepted", "price_usd")


def collect_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly collection over the stored captures into a fresh store layered on ``data_dir``."""
    store = _store(spark, data_dir, "collect")
    return collect_captures(store, read_captures(spark, data_dir))


def load_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "staged")
    return load_staged_lines(store, scan_table(spark, data_dir, "staged_lines"))


def append_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table after appending every staged batch (stored rows keep ``batch_id`` NULL)."""
    store = _store(spark, data_dir, "append")
    load_staged_lines(store, scan_table(spark, data_dir, "staged_lines"))
    return store.read_ticks().select("id", "batch_id", *TICK_COLUMNS)


def capture_collection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per capture run of the collection job: SUCCESS with 1 record or FAILED with 0."""
    store = _store(spark, data_dir, "capture-log")
    collect_captures(store, read_captures(spark, data_dir))
    return store.read_table("collection_logs").select(
        F.col("batch_id").alias("capture_id"), "collection_time", "status", "error_message", "records_processed")


def quarantined_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures the collection job rejected, with their raw price text and the reason."""
    store = _store(spark, data_dir, "quarantine")
    collect_captures(store, read_captures(spark, data_dir))
    return store.read_table("capture_rejects").select("capture_id", "url", "fetched_at", "price_raw", "reason")


def rejected_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines the load job rejected, with the raw line and the reason."""
    store = _store(spark, data_dir, "staged-rejects")
    load_staged_lines(store, scan_table(spark, data_dir, "staged_lines"))
    return store.read_table("staged_rejects").select("batch_id", "line_no", "line", "reason")


def collection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "log")
    load_staged_lines(store, scan_table(spark, data_dir, "staged_lines"))
    return store.read_table("collection_logs").select(
        "batch_id", "collection_time", "status", "error_message", "records_processed")
