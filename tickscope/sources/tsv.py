"""Tab-separated export of results: chart data without a header, reports with one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.sources.text_format import join_fields


def numbered(df: DataFrame, order: Sequence[str], start: int = 1, col: str = "line_no") -> DataFrame:
    """Dense row numbers in ``order`` without moving all rows into one task.

    Rows are range-partitioned by the order, each partition is numbered
    locally, and a per-partition offset (one row per partition, so its size is
    bounded by the partition count) is added. The partitioned rows are
    checkpointed once so both uses see the same partition ids, whatever
    adaptive execution does to later shuffles.
    """
    from tickscope.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(col, (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("bigint"))
            .drop("_pid", "_rn", "_off"))


def numbered_small(df: DataFrame, order: Sequence[str], start: int = 1, col: str = "line_no") -> DataFrame:
    """Row numbers for a result whose size has a fixed bound (days of a window, hours of a day).

    One ordered window; use ``numbered`` for anything that grows with the data.
    """
    w = Window.orderBy(*order)
    return df.withColumn(col, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def tsv_lines(df: DataFrame, order: Sequence[str], header: bool = False,
              columns: Sequence[str] | None = None, bounded: bool = False) -> DataFrame:
    """``(line_no, line)``: the header (when asked) then one line per row in ``order``.

    ``columns`` (default: all) are the fields written; ``order`` may use others.
    ``bounded`` marks a result whose row count has a fixed bound, which is
    numbered in one small window instead of the distributed numbering.
    """
    columns = list(columns or df.columns)
    shown = df.select(*columns).schema
    number = numbered_small if bounded else numbered
    body = number(df.select(*order, join_fields(shown, "\t", "NULL").alias("line")),
                  order, start=2 if header else 1).select("line_no", "line")
    if not header:
        return body
    head = df.sparkSession.range(1).select(F.lit(1).alias("line_no"), F.lit("\t".join(columns)).alias("line"))
    return head.unionByName(body)


def export_tsv(df: DataFrame, path: str, order: Sequence[str], header: bool = False,
               columns: Sequence[str] | None = None, bounded: bool = False) -> DataFrame:
    """Write the lines in order as text files under ``path`` and return them."""
    lines = tsv_lines(df, order, header, columns, bounded)
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "overwrite").text(path)
    return lines
