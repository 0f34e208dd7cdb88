"""The Parquet warehouse: table layout, partition-wise writes and run staging.

Everything lives under one root URI (any Hadoop file system):

* ``landing/events``       flattened raw rows, partitioned by ``batch_id``
* ``landing/unparseable``  rows whose time could not be parsed (side path)
* ``tables/<name>``        published tables; ``fact_events`` partitioned by ``batch_date``
* ``staging/<run_id>/<name>``  a run's private copy of the partitions it changes
* ``quarantine``           rows set aside before staging, with their reason
* ``audits``               one record per audited batch

Writes use dynamic partition overwrite, so a write replaces exactly the
partitions present in its input and leaves every other day's files alone.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from eventyard.schemas import FACT_EVENTS

FACT_TABLE = "fact_events"


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run id that is unique even for runs started in the same second."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def work_root(spark: SparkSession, name: str = "eventyard") -> str:
    """A fresh folder under the session's shared checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    for written intermediate tables. Only when none is configured (a local
    test session) is a new temporary folder created and set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}/{new_run_id()}"


class Warehouse:
    """Paths and partition-wise reads and writes of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths
    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def staging_path(self, run_id: str, name: str = FACT_TABLE) -> str:
        return f"{self.root}/staging/{run_id}/{name}"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/staging/{run_id}"

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landing/events"

    @property
    def unparseable_path(self) -> str:
        return f"{self.root}/landing/unparseable"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audits_path(self) -> str:
        return f"{self.root}/audits"

    # ---- file system
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it does not exist)."""
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

    def size(self, path: str) -> int:
        """Bytes of all files below ``path``."""
        fs, hpath = self._fs(path)
        return int(fs.getContentSummary(hpath).getLength())

    def remove_path(self, path: str) -> None:
        """Delete a folder this library wrote in the current run (a staged partition)."""
        fs, hpath = self._fs(path)
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def is_complete(self, path: str) -> bool:
        """Whether the write of a staged table came to its end."""
        return self.exists(f"{path}/_SUCCESS")

    def mark_complete(self, path: str) -> None:
        """Note that a staged table is whole; writes of single partitions leave no such mark."""
        fs, hpath = self._fs(f"{path}/_SUCCESS")
        fs.create(hpath, True).close()

    def remove_run(self, run_id: str) -> None:
        """Delete the staging folder of one run, which this library created.

        The marks of complete tables go first, so a removal that stops midway
        never leaves a partial copy that looks whole.
        """
        for name in self.list_dirs(self.run_path(run_id)):
            self.remove_path(f"{self.run_path(run_id)}/{name}/_SUCCESS")
        fs, hpath = self._fs(self.run_path(run_id))
        if fs.exists(hpath):
            fs.delete(hpath, True)

    # ---- reads
    def read(self, path: str, schema: T.StructType) -> DataFrame:
        """Read a Parquet folder with an explicit schema (keeps day partitions as strings).

        A folder that does not exist yet reads as an empty table.
        """
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def read_facts(self, schema: T.StructType = FACT_EVENTS) -> DataFrame:
        return self.read_ordered(self.table_path(FACT_TABLE), schema)

    def read_ordered(self, path: str, schema: T.StructType) -> DataFrame:
        """Like :meth:`read`, with columns in schema order (partition columns read last)."""
        return self.read(path, schema).select(*schema.fieldNames())

    # ---- writes
    @staticmethod
    def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
        """Replace exactly the partitions present in ``df``; others stay untouched.

        Each task writes a file for every partition of which it has rows. Rows read from stored
        partitions are together already; others go through :meth:`together` first.
        """
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)

    @staticmethod
    def together(df: DataFrame, *partition_cols: str) -> DataFrame:
        """The rows clustered by the partition columns, so that a day is written as a few files.

        Adaptive execution splits a large day over several tasks of advisory size.
        """
        return df.hint("rebalance", *partition_cols)

    def replace_files(self, rows: DataFrame, files: DataFrame, path: str, day: str, days: DataFrame | None = None) -> None:
        """Write ``rows`` by ``day`` in place of all stored rows of ``files``; rows of other files stay.

        ``files`` has the ``file_name`` of every delivered file, also of those without rows now.
        ``days`` are the days of ``rows``, if they are known without reading them. Days are not
        divided by file, so the number of stored files does not grow with that of the deliveries.
        A day that loses all its rows keeps one with position -1, which is never read.
        """
        name = path.removeprefix(self.root).strip("/").replace("/", "-")
        for run in self.list_dirs(f"{self.root}/staging"):  # days that a stopped run had not put back
            if run.startswith("files-") and self.is_complete(self.staging_path(run, name)):
                self.write_partitions(self.read(self.staging_path(run, name), rows.schema), path, day)
                self.remove_run(run)
        if not self.exists(path):
            self.write_partitions(self.together(rows, day), path, day)
            return
        stored = self.read(path, rows.schema)
        emptied = stored.join(files, "file_name", "left_semi").groupBy(day).agg(F.min("file_name").alias("file_name")).collect()
        touched = {r[day] for r in emptied} | {r[0] for r in (rows.select(day) if days is None else days).distinct().collect()}
        kept = stored.where(F.col(day).isin(list(touched)) & (F.col("pos") >= 0)).join(files, "file_name", "left_anti")
        before = set(stored.inputFiles())
        if kept.isEmpty():
            self.write_partitions(self.together(rows, day), path, day)
        else:
            run_id = f"files-{new_run_id()}"
            staged = self.staging_path(run_id, name)
            self.write_partitions(self.together(rows.unionByName(kept, allowMissingColumns=True), day), staged, day)
            self.mark_complete(staged)
            self.write_partitions(self.read(staged, rows.schema), path, day)
            self.remove_run(run_id)
        same = before.intersection(self.read(path, rows.schema).inputFiles())
        lost = [(r[day], r.file_name, -1) for r in emptied if any(f"/{day}={r[day]}/" in f for f in same)]
        if lost:
            marks = self.spark.createDataFrame(lost, f"{day} string, file_name string, pos int")
            self.write_partitions(stored.limit(0).unionByName(marks, allowMissingColumns=True), path, day)

    @staticmethod
    def replace_table(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    def install_staged(self, run_id: str, name: str, schema: T.StructType) -> None:
        """Replace table ``name`` with a run's complete staged copy, then drop the copy."""
        self.replace_table(self.read(self.staging_path(run_id, name), schema), self.table_path(name))
        self.remove_run(run_id)

    def finish_installs(self, name: str, schema: T.StructType) -> None:
        """Install complete copies of table ``name`` that a stopped run left staged."""
        for run_id in self.list_dirs(f"{self.root}/staging"):
            if self.is_complete(self.staging_path(run_id, name)):
                self.install_staged(run_id, name, schema)

    def create_if_absent(self, path: str, schema: T.StructType, partition_col: str | None = None) -> bool:
        """Create an empty table unless one exists; returns True when it was created."""
        if self.exists(path):
            return False
        writer = self.spark.createDataFrame([], schema).write.mode("ignore")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(path)
        return True

    @staticmethod
    def append(df: DataFrame, path: str, partition_col: str | None = None) -> None:
        writer = df.write.mode("append")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(path)
