"""Table scans with declared schemas.

A table is a Parquet file (``<name>.parquet``) or folder (``<name>``) under a
root folder. Reads bind the declared ``StructType`` so nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickscope.schemas import TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read (local, HDFS, object stores)."""
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hp)


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """``root/name.parquet`` when that exists, else the folder ``root/name``."""
    flat = os.path.join(root, f"{name}.parquet")
    exists = path_exists(spark, flat) if spark is not None else os.path.exists(flat)
    return flat if exists else os.path.join(root, name)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    A single ``<name>.parquet`` file is read with the declared schema; a
    folder may carry extra partition columns, so it is read as written.
    """
    path = table_path(root, name, spark)
    schema = TABLES.get(name)
    if schema is None or not path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)
