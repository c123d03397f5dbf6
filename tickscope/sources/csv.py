"""Staging CSV: headerless five-field tick records.

Format: ``yyyy-MM-dd HH:mm:ss,price,change_24h,market_cap,volume_24h`` with an
empty field for a missing value and no quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.schemas import TICK_CSV
from tickscope.sources.text_format import join_fields

CSV_FIELDS = [f.name for f in TICK_CSV.fields]


def tick_csv_lines(ticks: DataFrame, key: str = "id") -> DataFrame:
    """``(key, line)``: each tick rendered as one staging line."""
    typed = ticks.select(key, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICK_CSV.fields])
    return typed.select(key, join_fields(TICK_CSV, ",", "").alias("line"))


def write_ticks_csv(ticks: DataFrame, path: str) -> None:
    """Write the staging lines as text files (no header, no quoting)."""
    tick_csv_lines(ticks).select("line").write.mode("overwrite").text(path)


def read_ticks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staging files by position with the declared types; empty fields are NULL.

    A missing path raises an error rather than giving an empty result, and a
    malformed line fails the read instead of turning into NULLs.
    """
    return (spark.read.schema(TICK_CSV)
            .option("header", "false")
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))
