"""The writable table store behind the ingest and rollup jobs.

A store is a folder of Parquet tables, optionally layered over a read-only
snapshot folder holding the tables as they were before any job ran:

* Loaded tables (ticks, rejects, collection logs) grow by runs. A run writes its
  rows to partitions of its own, ticks by date as well, and becomes visible in
  all its tables at once when its line is added to the list of runs. Every row
  belongs to a load, known by its source and number: a capture, a staging batch,
  a micro-batch. A load that arrives again replaces its earlier rows, whether or
  not any of its new rows were accepted: the run that held it is retired, and
  what else it held moves to the new run. Other runs are neither read nor
  rewritten.
* Ticks are removed by writing the runs that hold them again without them; a
  snapshot's ticks become a run of the store then.
* Daily summaries are copied from the snapshot on their first write and then
  rewritten one touched partition at a time.
* Tables that are replaced whole (venues, alerts) are written as a new version
  beside the old ones; readers take the newest complete version.

A run that stops half-way leaves files that no reader looks at.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.schemas import TABLES
from tickscope.sources.tables import scan_table, table_path

TICK_TABLES = ("price_ticks", "venue_ticks")
LOADED_TABLES = (*TICK_TABLES, "collection_logs", "capture_rejects", "staged_rejects", "removed_ticks")
LINEAGE_COLUMNS = {"batch_id": "bigint", "capture_id": "bigint", "line_no": "int"}
SMALL_RUN = 1_000_000
RUNS, LOADS = "store_runs", "store_loads"
RUNS_SCHEMA = "run string, source string, replaces array<string>, max_ids map<string,bigint>"


def loaded_schema(name: str) -> T.StructType:
    """Declared columns plus the load's number, lineage columns for ticks, and the partition columns."""
    fields = [(f.name, f.dataType) for f in TABLES[name].fields]
    if name in TICK_TABLES:
        kinds = {"bigint": T.LongType(), "int": T.IntegerType()}
        fields += [(c, kinds[t]) for c, t in LINEAGE_COLUMNS.items()]
    fields.append(("load_id", T.LongType()))
    if name in TICK_TABLES:
        fields.append(("date", T.DateType()))
    fields.append(("run", T.StringType()))
    return T.StructType([T.StructField(c, t, True) for c, t in fields])


# Partition column the store adds to each declared keyed table.
KEYED_PARTITIONS = {"daily_summaries": ("month", T.DateType())}


def keyed_table_schema(name: str) -> T.StructType | None:
    """Declared schema of a keyed store table with its partition column (None when undeclared)."""
    if name not in TABLES or name in LOADED_TABLES:
        return None
    fields = [T.StructField(f.name, f.dataType, True) for f in TABLES[name].fields]
    if name in KEYED_PARTITIONS:
        col, dtype = KEYED_PARTITIONS[name]
        fields.append(T.StructField(col, dtype, True))
    return T.StructType(fields)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hp)


class Store:
    """Tables under ``root``, layered over the optional read-only ``snapshot`` folder."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None,
                 snapshot_tables: set[str] | None = None):
        self.spark = spark
        self.root = root
        self.snapshot = snapshot
        self.snapshot_tables = snapshot_tables

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def has(self, name: str) -> bool:
        return _fs_exists(self.spark, self.path(name))

    def _snapshot_has(self, name: str) -> bool:
        if self.snapshot is None or (self.snapshot_tables is not None and name not in self.snapshot_tables):
            return False
        return _fs_exists(self.spark, table_path(self.snapshot, name, self.spark))

    def _snapshot_ticks(self, name: str) -> DataFrame | None:
        """The snapshot's ticks, unless a run of the store took their place."""
        if not self._snapshot_has(name) or any(r["source"] == f"snapshot_{name}" for r in self._all_runs()):
            return None
        base = scan_table(self.spark, self.snapshot, name)
        for c, t in LINEAGE_COLUMNS.items():
            if c not in base.columns:
                base = base.withColumn(c, F.lit(None).cast(t))
        return base if "date" in base.columns else base.withColumn("date", F.to_date("timestamp"))

    def create_tables(self, names=None) -> list[str]:
        """Declare empty tables with their schemas, leaving existing ones alone (idempotent).

        Loaded tables get the store's own columns. Returns the names created.
        """
        made = []
        for name in names or TABLES:
            if self.has(name) or name in ("captures", "staged_lines"):
                continue
            schema = loaded_schema(name) if name in LOADED_TABLES else keyed_table_schema(name)
            parts = [c for c in ("date", "run") if c in schema.names] if name in LOADED_TABLES else (
                [KEYED_PARTITIONS[name][0]] if name in KEYED_PARTITIONS else [])
            self.spark.createDataFrame([], schema).write.partitionBy(*parts).parquet(self.path(name))
            made.append(name)
        return made

    # -- loaded tables --------------------------------------------------------

    def _all_runs(self) -> list[Row]:
        if not self.has(RUNS):
            return []
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.path(RUNS)).collect()

    def _live_runs(self) -> list[Row]:
        runs = self._all_runs()
        retired = {run for r in runs for run in r["replaces"]}
        return [r for r in runs if r["run"] not in retired]

    def _loaded(self, name: str, runs: list[str]) -> DataFrame:
        return self.spark.read.schema(loaded_schema(name)).parquet(self.path(name)).where(F.col("run").isin(runs))

    def read_ticks(self, name: str = "price_ticks") -> DataFrame:
        """The tick table: snapshot rows (``batch_id`` NULL) plus those of every live run."""
        parts = [base] if (base := self._snapshot_ticks(name)) is not None else []
        if self.has(name):
            parts.append(self._loaded(name, [r["run"] for r in self._live_runs()]).drop("load_id", "run"))
        if not parts:
            raise FileNotFoundError(f"no table {name} in {self.root} or its snapshot")
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        return out.withColumn("month", F.trunc("date", "month"))

    def loads(self, source: str) -> DataFrame:
        """``load_id`` of every load that ``source`` has brought."""
        runs = [r["run"] for r in self._live_runs() if r["source"] == source]
        if not runs:
            return self.spark.createDataFrame([], "load_id bigint")
        return self.spark.read.schema("load_id bigint, run string").parquet(self.path(LOADS)).where(
            F.col("run").isin(runs)).select("load_id").distinct()

    def other_runs(self, source: str) -> str:
        """A digest of the live runs of all sources but ``source``: it changes when another job adds ticks."""
        return md5(" ".join(sorted(r["run"] for r in self._live_runs() if r["source"] != source)).encode()).hexdigest()

    def max_id(self, name: str) -> Column:
        """Greatest id given so far (0 for an empty table); the table is only scanned before its first run."""
        known = [r["max_ids"][name] for r in self._all_runs() if r["max_ids"].get(name) is not None]
        if known:
            return F.lit(max(known)).cast("bigint")
        if name not in TICK_TABLES or not self._snapshot_has(name):
            return F.lit(0).cast("bigint")
        return self.read_ticks(name).select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()

    def write_run(self, source: str, loads: DataFrame, outputs: dict[str, DataFrame], size: int) -> None:
        """Add the rows of ``outputs`` (by table, each with its ``load_id``) as one run.

        ``loads`` names every ``load_id`` of ``source`` that arrived, also those without rows.
        ``size``, the rows that came in, decides how dates are dealt to tasks: opening a file per
        date takes longest in a small run, so dates are spread; in a large one Spark balances the bytes.
        """
        run = f"{source}-{uuid.uuid4().hex}"
        loads = loads.select("load_id").distinct()
        own = [r["run"] for r in self._live_runs() if r["source"] == source]
        replaced: list[str] = []
        index = self.path(LOADS)
        if own:
            known = self.spark.read.schema("load_id bigint, run string").parquet(index).where(F.col("run").isin(own))
            replaced = [r["run"] for r in known.join(loads, "load_id", "left_semi").select("run").distinct().collect()]
            if replaced:
                moved = known.where(F.col("run").isin(replaced)).select("load_id")
                all_loads = loads.unionByName(moved).distinct()
            else:
                all_loads = loads
        else:
            all_loads = loads
        max_ids = {}

        def write(name: str) -> None:
            if name == LOADS:
                all_loads.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(index)
                return
            rows = outputs[name]
            if replaced and self.has(name):
                rows = self._as_loaded(name, rows).unionByName(
                    self._loaded(name, replaced).drop("run").join(loads, "load_id", "left_anti"))
            self._append(name, rows, run, size)
            if "id" in TABLES[name].names:
                max_ids[name] = self._loaded(name, [run]).agg(F.max("id")).first()[0]

        with ThreadPoolExecutor(len(outputs) + 1) as pool:
            list(pool.map(inheritable_thread_target(write), [*outputs, LOADS]))
        self._commit([(run, source, replaced, max_ids)])

    def _as_loaded(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns of the loaded table, but for its ``run``; those they lack are NULL."""
        if name in TICK_TABLES and "date" not in rows.columns:
            rows = rows.withColumn("date", F.to_date("timestamp"))
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in loaded_schema(name).fields if f.name != "run"])

    def _append(self, name: str, rows: DataFrame, run: str, size: int) -> None:
        """Write ``rows`` as partitions of ``run``, which nobody reads before it is committed."""
        rows, by = self._as_loaded(name, rows), ["date"] if name in TICK_TABLES else []
        if by and size < SMALL_RUN:
            rows = rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *by)
        else:
            rows = rows.hint("rebalance", *by)
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy(*by, "run").parquet(self.path(name))

    def _commit(self, runs: list[tuple]) -> None:
        """Add lines to the list of runs, all in one file, so that they count at the same moment."""
        self.spark.createDataFrame(runs, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(RUNS))

    def remove_ticks(self, removed: DataFrame, name: str = "price_ticks") -> None:
        """Take the ticks ``removed`` (ticks as read, with a ``reason``) out of the table and keep them in ``removed_ticks``.

        Only runs that hold such a tick are written again; their loads, logs and rejects move along, so a load
        that arrives again still replaces its rows.
        """
        ids, size = removed.select("id"), removed.count()
        last = self.spark.range(1).select(self.max_id(name)).first()[0]
        live = {r["run"]: r["source"] for r in self._live_runs()}
        without = lambda rows: rows.join(ids, "id", "left_anti")
        lines = [(f"removal-{uuid.uuid4().hex}", "removal", [], {name: last})]
        self._append("removed_ticks", removed, lines[0][0], size)
        if self.has(name):
            held = self._loaded(name, list(live)).join(ids, "id", "left_semi").select("run").distinct().collect()
            for source in sorted({live[r["run"]] for r in held}):
                old, run = [r["run"] for r in held if live[r["run"]] == source], f"{source}-{uuid.uuid4().hex}"
                for table in filter(self.has, LOADED_TABLES):
                    rows = self._loaded(table, old).drop("run")
                    self._append(table, without(rows) if table == name else rows, run, SMALL_RUN)
                if self.has(LOADS):
                    loads = self.spark.read.schema("load_id bigint, run string").parquet(self.path(LOADS))
                    (loads.where(F.col("run").isin(old)).withColumn("run", F.lit(run))
                     .write.mode("append").partitionBy("run").parquet(self.path(LOADS)))
                lines.append((run, source, old, {}))
        base = self._snapshot_ticks(name)
        if base is not None and not base.join(ids, "id", "left_semi").isEmpty():
            run = f"snapshot_{name}-{uuid.uuid4().hex}"
            self._append(name, without(base), run, SMALL_RUN)
            lines.append((run, f"snapshot_{name}", [], {}))
        self._commit(lines)

    # -- keyed tables ---------------------------------------------------------

    def read_table(self, name: str) -> DataFrame:
        """A table other than ticks: the store's copy once written, else the snapshot's.

        Declared tables are read with their schema plus the store's partition
        column, so an empty table reads as empty rather than failing.
        """
        if name in LOADED_TABLES and self.has(name):
            return self._loaded(name, [r["run"] for r in self._live_runs()]).drop("load_id", "run")
        if self.has(name):
            schema = keyed_table_schema(name)
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(self._newest_version(name) or self.path(name))
        if self._snapshot_has(name):
            return scan_table(self.spark, self.snapshot, name)
        raise FileNotFoundError(f"no table {name} in {self.root} or its snapshot")

    def _newest_version(self, name: str) -> str | None:
        """Folder of the newest version that was written to its end."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), "version=*", "_SUCCESS"))
        done = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return max((d.getPath().getParent().toString() for d in done or []), default=None)

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Make ``rows``, which may come from the table itself, its whole content."""
        newest = self._newest_version(name)
        number = int(newest.rpartition("version=")[2].partition("-")[0]) + 1 if newest else 1
        rows.write.parquet(os.path.join(self.path(name), f"version={number:09d}-{uuid.uuid4().hex}"))

    def ensure_copied(self, name: str, partition_by=(), transform=None) -> None:
        """Copy a snapshot table into the store before its first in-place rewrite."""
        if self.has(name) or not self._snapshot_has(name):
            return
        rows = scan_table(self.spark, self.snapshot, name)
        if transform is not None:
            rows = transform(rows)
        if partition_by:
            rows = rows.repartition(*partition_by)
        w = rows.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def replace_partitions(self, name: str, rows: DataFrame, partition_by) -> None:
        """Overwrite only the partitions present in ``rows``."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def create(self, name: str, rows: DataFrame) -> None:
        """Replace the whole (small) table with ``rows``."""
        rows.write.mode("overwrite").parquet(self.path(name))
