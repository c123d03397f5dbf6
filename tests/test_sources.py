"""Sources: saved page files read whole, and stored tables read with their declared schemas."""

import os
import time

from tickscope.schemas import PRICE_TICKS
from tickscope.session import new_work_dir
from tickscope.sources.captures import read_page_files
from tickscope.sources.tables import scan_table


def test_page_files_are_read_whole(spark):
    folder = new_work_dir(spark, "pages")
    os.makedirs(folder)
    # made-up pages for the test: one multi-line quote page, one empty page
    pages = {"a.html": '<html>\n<p>"price":"101.50"</p>\n<p>ценa 價格</p>\n</html>\n', "b.html": ""}
    for name, text in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
        time.sleep(0.01)
    rows = {os.path.basename(r.url): r for r in read_page_files(spark, folder).collect()}
    assert set(rows) == set(pages)
    assert {k: r.html for k, r in rows.items()} == pages
    assert len({r.capture_id for r in rows.values()}) == 2
    assert all(r.fetched_at is not None for r in rows.values())


def test_stored_ticks_keep_their_declared_types(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = scan_table(spark, d, "price_ticks")
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in PRICE_TICKS.fields]
    import duckdb

    n = duckdb.connect().execute(f"select count(*) from '{d}/price_ticks.parquet'").fetchall()[0][0]
    assert df.count() == n


def test_create_tables_is_idempotent_and_typed(spark):
    from tickscope.sources.store import Store

    store = Store(spark, new_work_dir(spark, "declare"))
    made = store.create_tables()
    assert set(made) == {"price_ticks", "venue_ticks", "exchanges", "price_alerts", "daily_summaries",
                         "collection_logs", "capture_rejects", "staged_rejects", "removed_ticks"}
    assert store.create_tables() == []
    assert store.read_ticks().count() == 0
    cols = store.read_ticks().columns
    assert {"id", "timestamp", "price_usd", "batch_id", "date", "month"} <= set(cols)
