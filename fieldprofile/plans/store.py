"""Stored reports: replace, upsert and append, each published atomically.

A ReportStore is a folder of snapshots. Every write builds the complete new report and writes
it as a new snapshot folder; Spark's commit writes _SUCCESS last, and readers take the newest
snapshot that has it. A reader therefore never sees a half-written report, an upsert never
overwrites the files it is reading, and a failed write leaves the previous report current.
Nothing is ever deleted: earlier snapshots stay as history for the operator to prune.
One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldprofile.report import KEY, REPORT_COLUMNS, REPORT_SCHEMA

_SNAPSHOT = re.compile(r"^snapshot-(\d{12})-([0-9a-f]+)$")


def _filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for a location (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder; empty when it does not exist."""
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def changed_at(spark: SparkSession, path: str) -> int:
    """When the file or folder was last written, in milliseconds."""
    fs, hadoop_path = _filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


class SnapshotStore:
    """A table kept as atomically published snapshots under `root`."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # ------------------------------------------------------------------ reading
    def snapshots(self) -> list[str]:
        """Committed snapshot folders, oldest first."""
        names = [n for n in list_names(self.spark, self.root) if _SNAPSHOT.match(n)]
        return [n for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def current_path(self) -> str | None:
        snaps = self.snapshots()
        return f"{self.root}/{snaps[-1]}" if snaps else None

    def read(self) -> DataFrame:
        """The current table; empty (with the store's schema) when nothing was published."""
        path = self.current_path()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"nothing published under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    # ------------------------------------------------------------------ writing
    def _next_name(self) -> str:
        snaps = [n for n in list_names(self.spark, self.root) if _SNAPSHOT.match(n)]
        seq = int(_SNAPSHOT.match(snaps[-1]).group(1)) + 1 if snaps else 0
        return f"snapshot-{seq:012d}-{uuid.uuid4().hex[:12]}"

    def _shape(self, frame: DataFrame) -> DataFrame:
        if self.schema is None:
            return frame
        return frame.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def publish(self, frame: DataFrame) -> str:
        """Write a complete table as the new current snapshot and return its path."""
        path = f"{self.root}/{self._next_name()}"
        self._shape(frame).write.mode("errorifexists").parquet(path)
        return path


class ReportStore(SnapshotStore):
    """A stored report kept as atomically published snapshots under `root`.

    With a view, the report can also be queried by that name in the session's catalog. The view always
    shows the snapshot published last; a query that is already running keeps the one it began with.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str] = KEY, view: str | None = None):
        super().__init__(spark, root, REPORT_SCHEMA)
        self.key = list(key)
        self.view = view

    def publish(self, frame: DataFrame) -> str:
        path = super().publish(frame)
        if self.view:
            name = ".".join(f"`{part}`" for part in self.view.split("."))
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
        return path

    def replace(self, report: DataFrame) -> str:
        """Mode table: the stored report becomes exactly these rows."""
        return self.publish(report)

    def upsert(self, report: DataFrame) -> str:
        """Mode incremental: new rows replace every stored row with the same key.

        Stored rows of other keys are kept unchanged, duplicates included. Upserting the same
        rows twice gives the same report as upserting them once.
        """
        new_keys = report.select(*self.key).distinct()
        kept = self.read().join(F.broadcast(new_keys), self.key, "left_anti")
        return self.publish(kept.unionByName(report.select(*REPORT_COLUMNS)))

    def append(self, report: DataFrame) -> str:
        """Strategy append: stored rows stay and the new rows are added; keys may repeat."""
        return self.publish(self.read().unionByName(report.select(*REPORT_COLUMNS)))


def write_replace(spark: SparkSession, report: DataFrame, target: str) -> DataFrame:
    """Replace the report stored at target and return what a reader now sees."""
    store = ReportStore(spark, target)
    store.replace(report)
    return store.read()


def write_incremental(
    spark: SparkSession, report: DataFrame, target: str, strategy: str = "upsert"
) -> DataFrame:
    """Merge the report into the one stored at target ('upsert' by key, or 'append')."""
    store = ReportStore(spark, target)
    if strategy == "upsert":
        store.upsert(report)
    elif strategy == "append":
        store.append(report)
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use 'upsert' or 'append'")
    return store.read()
