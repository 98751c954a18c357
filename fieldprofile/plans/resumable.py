"""Schema profiles that resume where a stopped run left off.

Tables are profiled one at a time. After a table's report rows are upserted into the stored
report, a progress record (schema, table, snapshot) is appended to a small Parquet table next
to it; appends only add files, so the record of earlier tables is never rewritten. A restarted
run reads the progress table and skips every table already recorded. A stop between the
upsert and its record only repeats that table, and upserting the same rows twice equals
upserting them once, so the final report equals that of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fieldprofile.options import ProfileOptions
from fieldprofile.plans.profile import Profiler
from fieldprofile.plans.store import ReportStore, path_exists
from fieldprofile.sources.tables import ProfileSource

PROGRESS_SCHEMA = "table_schema string, table_name string, snapshot string"

SourceFor = Callable[[str, str], ProfileSource]


class StopRequested(RuntimeError):
    """Raised by a run told to stop after a number of tables."""


class ResumableRun:
    """Profile tables one by one into a ReportStore, recording each finished table."""

    def __init__(self, spark: SparkSession, store: ReportStore, progress_path: str):
        self.spark = spark
        self.store = store
        self.progress_path = progress_path

    def finished(self) -> set[tuple[str, str]]:
        """Tables recorded as done; one small row per table."""
        if not path_exists(self.spark, self.progress_path):
            return set()
        rows = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path).collect()
        return {(r.table_schema, r.table_name) for r in rows}

    def _record(self, table_schema: str, table_name: str, snapshot: str) -> None:
        row = self.spark.createDataFrame([(table_schema, table_name, snapshot)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.progress_path)

    def run(
        self,
        tables: Iterable[tuple[str, str]],
        source_for: SourceFor,
        options: ProfileOptions | None = None,
        stop_after: int | None = None,
    ) -> list[tuple[str, str]]:
        """Profile every table not yet finished; returns the tables profiled by this call.

        stop_after stops the run (raising StopRequested) once that many tables are done, as
        an interruption would.
        """
        done = self.finished()
        profiled: list[tuple[str, str]] = []
        for table_schema, table_name in tables:
            if (table_schema, table_name) in done:
                continue
            if stop_after is not None and len(profiled) >= stop_after:
                raise StopRequested(f"stopped after {len(profiled)} tables")
            profiler = Profiler(source_for(table_schema, table_name), options)
            snapshot = self.store.upsert(profiler.report())
            self._record(table_schema, table_name, snapshot)
            profiled.append((table_schema, table_name))
        return profiled


def catalog_tables(catalog, schemas: Iterable[str]) -> list[tuple[str, str]]:
    """The (schema, table) pairs a catalog lists under the given schemas, sorted."""
    rows = (
        catalog.where(F.col("table_schema").isin(list(schemas)))
        .select("table_schema", "table_name")
        .distinct()
        .collect()
    )
    return sorted((r.table_schema, r.table_name) for r in rows)
