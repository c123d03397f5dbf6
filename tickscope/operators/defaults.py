"""Declared column defaults and new row ids for incoming rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_ids(df: DataFrame, after: Column, col: str = "id") -> DataFrame:
    """Adds unique ids greater than ``after`` (a scalar, e.g. the greatest stored id).

    Ids come from each task's partition index and row position, so they are
    unique without a global ordering or a single-task numbering pass.
    """
    return df.withColumn(col, (after + F.lit(1) + F.monotonically_increasing_id()).cast("bigint"))


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, Column], after_id: Column) -> DataFrame:
    """Fill declared defaults for columns the rows do not supply, then order columns by ``schema``.

    A column the input supplies, even as NULL, is kept as given. ``id`` is
    always new when absent; any other absent column without a default is NULL.
    """
    out = df
    if "id" not in df.columns:
        out = new_ids(out, after_id)
    for f in schema.fields:
        if f.name in out.columns:
            continue
        value = defaults.get(f.name, F.lit(None))
        out = out.withColumn(f.name, value.cast(f.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def alert_defaults(run_instant: Column | None = None) -> dict[str, Column]:
    """Alerts are active by default and stamped with the run instant."""
    now = run_instant if run_instant is not None else F.current_timestamp()
    return {"is_active": F.lit(True), "created_at": now}


def exchange_defaults(run_instant: Column | None = None) -> dict[str, Column]:
    now = run_instant if run_instant is not None else F.current_timestamp()
    return {"is_active": F.lit(True), "created_at": now, "updated_at": now}
