"""The stored summaries' audit: it finds planted faults, and nothing wrong after a rebuild."""

import os

from tickscope.plans import audits, summaries
from tickscope.schemas import SUMMARY_MEASURES
from tickscope.session import new_work_dir
from tickscope.sources.tables import scan_table


def test_audit_names_what_differs(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = new_work_dir(spark, "audit")
    scan_table(spark, tables, "price_ticks").write.parquet(os.path.join(folder, "price_ticks.parquet"))
    right = summaries.rebuild_daily_summaries(spark, tables)
    ticked = scan_table(spark, tables, "price_ticks").selectExpr("to_date(timestamp) AS date").distinct()
    days = sorted(r.date for r in ticked.collect())
    rows = right.selectExpr("*", "timestamp'2025-01-01' AS created_at").join(ticked, "date", "left_semi")
    changed = rows.where(f"date <> '{days[0]}'").selectExpr(
        "id", "date", *[f"IF(date = '{days[1]}', {m} + 1, {m}) AS {m}" if m in ("highest_price", "total_volume") else m
                        for m in SUMMARY_MEASURES], "created_at")
    typed = changed.select(*[changed[f.name].cast(f.dataType).alias(f.name) for f in scan_table(spark, tables, "daily_summaries").schema])
    typed.write.parquet(os.path.join(folder, "daily_summaries.parquet"))
    found = {r.date: (r.status, r.differing) for r in audits.audit_daily_summaries(spark, folder).collect()}
    assert found == {days[0]: ("MISSING", None), days[1]: ("STALE", "highest_price,total_volume")}
