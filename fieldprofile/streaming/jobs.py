"""Streaming jobs over a folder of Parquet tables described by a column catalog.

Each job reads one table of the folder as a stream (in a few micro-batches), keeps its counts
and output under the session's checkpoint folder, and returns the output once every file
that has arrived is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldprofile.plans import jobs
from fieldprofile.plans.store import ReportStore, SnapshotStore, changed_at, is_folder
from fieldprofile.session import run_dir
from fieldprofile.sources.tables import ProfileSource
from fieldprofile.streaming.event_days import EventDays
from fieldprofile.streaming.profile_stream import (
    stream_profile,
    stream_report_upserts,
    stream_source,
    stream_value_counts,
    table_stream,
)

#: Every batch ends with a profile of all rows so far, so their number must not grow with the table.
BATCHES = 4
#: Progress that an earlier version kept in another form is left alone.
PROGRESS_FORMAT = 2


def streamed_table(
    spark: SparkSession, base_dir: str, table_schema: str, table_name: str, batches: int = BATCHES
) -> ProfileSource:
    """The catalog's columns of one table, with the table read as a stream of its files.

    All files of the table make that many batches at most, however many there are.
    """
    batch = jobs.source(spark, base_dir, schemas=table_schema, table_name=table_name)
    table = batch.tables[0]
    folder, files = base_dir, f"{table_name}.parquet"
    files_per_batch = -(-len(table.frame.inputFiles()) // batches) or 1
    if is_folder(spark, f"{base_dir}/{files}"):
        # Spark writes a table as a folder of part files; new parts are its new rows.
        folder, files = f"{base_dir}/{files}", "*"
    stream = table_stream(spark, folder, files, table.frame.schema, files_per_batch)
    return stream_source(spark, stream, table_schema, table_name, table.fields, table.ordinals)


def _progress(spark: SparkSession, job: str, base_dir: str, table_name: str) -> str:
    """Where a job keeps its progress on a table. A table of one file that was written anew is another one."""
    path = f"{base_dir}/{table_name}.parquet"
    version = "" if is_folder(spark, path) else f"@{changed_at(spark, path)}"
    return run_dir(spark, job, f"{path}{version}#{PROGRESS_FORMAT}")


def stream_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running order-free profile of store.rentals read as a stream."""
    root = _progress(spark, "stream_table_profile", base_dir, "rentals")
    sink = SnapshotStore(spark, f"{root}/profile")
    query = stream_profile(
        streamed_table(spark, base_dir, "store", "rentals"), f"{root}/checkpoint", sink
    )
    query.awaitTermination()
    return sink.read()


def stream_value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column value counts of store.payments read as a stream."""
    root = _progress(spark, "stream_value_frequencies", base_dir, "payments")
    sink = SnapshotStore(spark, f"{root}/frequencies")
    query = stream_value_counts(
        streamed_table(spark, base_dir, "store", "payments"), f"{root}/checkpoint", sink
    )
    query.awaitTermination()
    return sink.read()


def stream_upsert_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile staff.pay_records as it streams in, upserting into the stored report."""
    root = _progress(spark, "stream_upsert_report", base_dir, "pay_records")
    store = ReportStore(spark, f"{root}/report")
    if store.current_path() is None:
        store.publish(jobs.stored_report(spark, base_dir))
    query = stream_report_upserts(
        streamed_table(spark, base_dir, "staff", "pay_records"), f"{root}/checkpoint", store
    )
    query.awaitTermination()
    return store.read()


def profile_by_event_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of store.rentals for each day of rental, finished 30 days after the day's end.

    Files carry no order among themselves, so all that have arrived make one batch; those that
    arrive before a later run hold later rows.
    """
    root = _progress(spark, "profile_by_event_window", base_dir, "rentals")
    rentals = streamed_table(spark, base_dir, "store", "rentals", batches=1)
    days = EventDays(rentals, "rental_ts", "last_update", root, grace_days=30)
    days.advance()
    return days.read()
