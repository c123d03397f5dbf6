"""Loads that arrive again, overlap or fail, on made-up captures and staged lines."""

import datetime as dt
import os

import pytest

from tickscope.plans.ingest import collect_captures, load_staged_lines
from tickscope.session import new_work_dir
from tickscope.sources.captures import read_page_files
from tickscope.sources.store import Store
from tickscope.sources.text_format import join_fields
from tickscope.schemas import TICK_CSV
from tickscope.streaming.ingest import stream_load_staged_csv

LINES = "batch_id bigint, line_no int, line string"


@pytest.fixture
def store(spark):
    return Store(spark, new_work_dir(spark, "loads"))


def captures(spark, *pages):
    rows = [(i, "u", dt.datetime(2025, 9, 1, 10), f'"price":"{price}"') for i, price in pages]
    return spark.createDataFrame(rows, "capture_id bigint, url string, fetched_at timestamp_ntz, html string")


def ticks(store):
    return sorted((r.batch_id or 0, r.capture_id or 0, float(r.price_usd)) for r in store.read_ticks().collect())


def test_sources_with_equal_numbers_keep_apart(spark, store):
    load_staged_lines(store, spark.createDataFrame([(5, 1, "2025-09-01 10:00:00,1,,,"), (5, 2, "2025-09-01 10:00:59,2,,,")], LINES))
    collect_captures(store, captures(spark, (5, "3")))
    assert [price for *_, price in ticks(store)] == [3.0, 1.0, 2.0]
    assert store.read_table("collection_logs").count() == 2
    assert all(r.execution_time_seconds is not None for r in store.read_table("collection_logs").collect())


def test_collecting_a_grown_folder_does_not_duplicate(spark, store):
    collect_captures(store, captures(spark, (10, "1"), (11, "bad")))
    collect_captures(store, captures(spark, (5, "2"), (10, "1"), (11, "4")))
    assert ticks(store) == [(0, 5, 2.0), (0, 10, 1.0), (0, 11, 4.0)]
    assert store.read_table("capture_rejects").count() == 0
    assert store.read_table("collection_logs").count() == 3
    ids = {r.capture_id: r.id for r in store.read_ticks().collect()}
    assert ids[5] < ids[10] < ids[11]


def test_a_batch_that_comes_back_rejected_leaves_nothing(spark, store):
    load_staged_lines(store, spark.createDataFrame([(1, 1, "2025-09-01 10:00:00,1,,,"), (2, 1, "x,1,,,")], LINES))
    load_staged_lines(store, spark.createDataFrame([(1, 1, "2025-09-01 10:00:60,1,,,")], LINES))
    assert ticks(store) == []
    assert sorted(r.batch_id for r in store.read_table("staged_rejects").collect()) == [1, 2]
    assert sorted(r.batch_id for r in store.read_table("collection_logs").collect()) == [1, 2]


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_a_batch_in_two_files_keeps_both(spark, store, files_per_batch):
    source = new_work_dir(spark, "staging")
    for n in (1, 2):
        spark.createDataFrame([(7, n, f"2025-09-01 10:00:00,{n},,,")], LINES).coalesce(1).write.mode("append").parquet(source)
    stream_load_staged_csv(spark, source, store, new_work_dir(spark, "checkpoint"), files_per_batch=files_per_batch)
    assert ticks(store) == [(7, 0, 1.0), (7, 0, 2.0)]


def test_every_page_file_gives_a_row(spark):
    folder = new_work_dir(spark, "pages")
    os.makedirs(folder)
    for name, content in (("good", b'"price":"5"'), ("latin", 'caf\xe9 "price":"6"'.encode("latin-1")), ("empty", b"")):
        with open(os.path.join(folder, name), "wb") as page:
            page.write(content)
    assert sorted(r.html for r in read_page_files(spark, folder).collect()) == ["", '"price":"5"', 'caf� "price":"6"']


def test_event_times_print_as_stored_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS timestamp, 1.0bd AS price_usd, NULL AS change_24h, "
                         "NULL AS market_cap, NULL AS volume_24h").select(join_fields(TICK_CSV, ",", "").alias("line"))
        assert rows.first().line.startswith("2025-03-09 02:30:00,")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
