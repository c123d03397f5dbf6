"""Saved quote pages: the captures table, or a folder of saved page files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources.tables import scan_table

PAGE_TIME_ZONE = "+08:00"


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """The stored captures: one row per capture, page text whole, nothing dropped."""
    return scan_table(spark, root, "captures").select("capture_id", "url", "fetched_at", "html")


def page_text(content: Column) -> Column:
    """A page's bytes as text; bytes that are no UTF-8 become replacement characters, no bytes an empty text."""
    return F.coalesce(F.make_valid_utf8(content.cast("string")), F.lit(""))


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path (``file:/pages``, ``s3a://bucket/pages``) and the path in it."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe=":/"))


def page_files(spark: SparkSession, path: str, only_empty: bool = False, tasks: int | None = None) -> DataFrame:
    """``path``, ``modified_ms`` and ``content`` of every file under ``path``, zero-length files included.

    Spark's own file readers skip those. Each of the ``tasks`` lists the folder and reads its share of the files
    by a hash of their names, so no list passes through the driver. Hidden files (``.``, ``_``) are left out.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    root = system.makeQualified(folder).toString().rstrip("/")
    tasks = tasks or 2 * spark.sparkContext.defaultParallelism

    def read_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(root)
        for share in (n for batch in batches for n in batch.column(0).to_pylist()):
            for info in files.get_file_info(fs.FileSelector(base, recursive=True)):
                name = info.path[len(base):]
                if not info.is_file or info.base_name.startswith((".", "_")) or crc32(name.encode()) % tasks != share:
                    continue
                if only_empty and info.size:
                    continue
                with files.open_input_stream(info.path, compression=None) as stream:
                    content = stream.read()
                yield pa.record_batch([pa.array([root + name]), pa.array([info.mtime_ns // 1_000_000]), pa.array([content], pa.binary())],
                                      ["path", "modified_ms", "content"])

    return spark.range(0, tasks, 1, tasks).mapInArrow(read_share, "path string, modified_ms long, content binary")


def page_captures(files: DataFrame, modified: Column, time_zone: str = PAGE_TIME_ZONE) -> DataFrame:
    """Files (``path``, ``content`` and the instant ``modified``) as captures."""
    session_tz = files.sparkSession.conf.get("spark.sql.session.timeZone")
    fetched = F.convert_timezone(F.lit(session_tz), F.lit(time_zone), modified.cast("timestamp_ntz"))
    return files.select(F.xxhash64("path", F.unix_millis(modified)).alias("capture_id"), F.col("path").alias("url"),
                        fetched.alias("fetched_at"), page_text(F.col("content")).alias("html"))


def read_page_files(spark: SparkSession, path: str, time_zone: str = PAGE_TIME_ZONE, only_empty: bool = False) -> DataFrame:
    """Saved pages under ``path`` as captures: one row per file, read whole, an empty file as an empty page.

    ``fetched_at`` is the file's modification time as wall-clock time in
    ``time_zone``; ``url`` is the file's location and ``capture_id`` a 64-bit
    hash of location and time, so a page saved anew is a new capture.
    """
    return page_captures(page_files(spark, path, only_empty), F.timestamp_millis("modified_ms"), time_zone)
