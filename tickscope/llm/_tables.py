"""Reading the corpus tables, and Arrow-batched Python steps over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name, spark))


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                rows: int = 256) -> DataFrame:
    """``step`` applied to slices of at most ``rows`` rows, so that very long texts do not add up in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield step(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def per_text(function: Callable[[str], object], kind: str) -> Column:
    """``function`` of the column ``text``, NULL read as empty."""

    @F.pandas_udf(kind)
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(function)

    return values(F.coalesce(F.col("text"), F.lit("")))
