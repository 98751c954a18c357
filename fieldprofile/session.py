"""Session helpers: where intermediate results live and how they are kept."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: What Spark calls the folder it adds to a checkpoint directory.
RANDOM_FOLDER = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")

#: Compressed bytes that a task which counts values reads from files and from a shuffle. A million rows of a file
#: may take less than 20 MB, and nearly a GB in a task's hash table. Row groups of a file are never split, so their rows are shuffled before.
COUNTING_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
#: Spark joins small parts of a shuffle up to the size above but never splits one, so it starts with many.
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTS = 2000


class NoSharedFolderError(RuntimeError):
    """Raised when a job needs a shared folder and the session names none."""


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Reads spark.checkpoint.dir, or the directory set with SparkContext.setCheckpointDir. A
    local-mode session that names none gets a fresh temporary folder, since its one machine is
    the whole cluster; a cluster session without one gets None.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldprofile-"))
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for one run's files."""
    return f"{_shared_root(spark)}/fieldprofile/{name}-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs keep their intermediate tables there"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str, tables: str) -> str:
    """The folder of a job that resumes: the same for every call on the same tables, in any session.

    Spark adds a random folder to the directory that a session sets for checkpoints, so progress lies
    beside it. A local session that names no directory has a temporary one, and nothing outlasts it.
    """
    root = _shared_root(spark)
    parent, _, last = root.rpartition("/")
    key = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return f"{parent if RANDOM_FOLDER.fullmatch(last) else root}/fieldprofile-runs/{name}-{key}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once so that later plans read its rows instead of computing them again.

    The rows go to the shared checkpoint folder, which also ends the lineage. Spark's cache is not
    used: it recognises a frame by its plan, so a later run over changed files would get old rows.
    """
    _shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run what is inside with these settings of the session, which has its own again afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def bounded_tasks(spark: SparkSession):
    """Settings for counting values, under which the memory of a task doesn't grow with the tables.

    Parquet files and shuffled values unfold to many times their size in a task's hash table, so a task
    takes less of them than usual. A session that sets smaller sizes keeps its own.
    """
    size_of = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    values = {key: str(min(size, size_of(spark.conf.get(key)))) for key, size in COUNTING_TASK_BYTES.items()}
    parts = int(spark.conf.get(SHUFFLE_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    return settings(spark, values | {SHUFFLE_PARTS: str(max(parts, LEAST_PARTS))})
