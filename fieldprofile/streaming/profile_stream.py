"""Profiles of tables read as streams.

Every batch of a streamed table is turned into cells and counted exactly as in batch runs. Its counts
(for a profile the frequency table: one row per column and distinct whole value) are kept as files of
their own beside the stream's checkpoint. What is published after a batch comes from the counts of all
batches so far, with the same plans as a batch run. Neither the counts nor their sum has to fit into
memory, and no batch writes again what earlier ones have counted.

A stopped query goes on after its last committed batch. A batch that is replayed after a failure writes
its counts again, and only the last counts of each batch are read, so no row is lost or counted twice.
Publishing a whole snapshot is idempotent too. Late or repeated rows count like any other; nothing is
dropped for lateness, so no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldprofile.operators.frequencies import frequency_table, sum_frequencies, truncated_values
from fieldprofile.options import ProfileOptions
from fieldprofile.plans.profile import Profiler
from fieldprofile.plans.store import ReportStore, SnapshotStore, list_names, path_exists
from fieldprofile.report import KEY
from fieldprofile.session import bounded_tasks
from fieldprofile.sources.tables import ProfileSource, TableInput

BatchHandler = Callable[[DataFrame, int], None]

# Order-free report columns: what a running profile of a stream reports.
STREAM_PROFILE_COLUMNS = (
    "table_schema",
    "table_name",
    "field",
    "rec_count",
    "fill_count",
    "fill_rate",
    "cardinality",
    "min_length",
    "max_length",
    "ave_length",
    "is_numeric",
    "is_timestamp",
    "numeric_min",
    "numeric_max",
    "numeric_mean",
    "numeric_std_dev",
    "timestamp_min",
    "timestamp_max",
)


def table_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    schema: StructType,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """A table read as a stream from the Parquet files of a folder that match file_glob.

    Without files_per_batch, all files that have arrived make one batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_source(
    spark: SparkSession,
    stream: DataFrame,
    table_schema: str,
    table_name: str,
    fields: Sequence[str],
    ordinals: Sequence[int] | None = None,
) -> ProfileSource:
    """A profile source whose one table is a streaming DataFrame."""
    return ProfileSource(
        spark, [TableInput(table_schema, table_name, stream, list(fields), list(ordinals or []))]
    )


def run_counted(
    cells: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    add: Callable[[DataFrame], DataFrame],
    checkpoint_location: str,
    handle: BatchHandler,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Count the cells of every batch and hand the counts of all batches so far to `handle`.

    count makes the counts of one batch, add those of several together. With available_now the query
    processes what has arrived and stops; otherwise it runs on the given processing-time trigger until
    stopped.
    """
    spark, checkpoint = cells.sparkSession, checkpoint_location.rstrip("/")
    if path_exists(spark, f"{checkpoint}/state"):
        raise ValueError(f"{checkpoint} keeps its counts as streaming state; start with a new checkpoint folder")
    kept = f"{checkpoint}-counts"

    def run(batch: DataFrame, batch_id: int) -> None:
        with bounded_tasks(batch.sparkSession):
            SnapshotStore(spark, f"{kept}/{batch_id:012d}").publish(count(batch))
        batches = [SnapshotStore(spark, f"{kept}/{name}").current_path() for name in list_names(spark, kept)]
        handle(add(spark.read.parquet(*filter(None, batches))), batch_id)

    writer = cells.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def stream_profile(
    source: ProfileSource,
    checkpoint_location: str,
    sink: SnapshotStore,
    options: ProfileOptions | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a running profile of a streamed table, published to `sink` after every batch."""
    options = options or ProfileOptions()

    def count(cells: DataFrame) -> DataFrame:
        return frequency_table(cells, options.max_char_length)

    def handle(frequencies: DataFrame, batch_id: int) -> None:
        profiler = Profiler.from_frequencies(source, frequencies, options)
        rows = profiler.metrics().join(profiler.moments(), "cid", "left")
        sink.publish(rows.select(*STREAM_PROFILE_COLUMNS))

    return run_counted(source.cells(), count, sum_frequencies, checkpoint_location, handle, available_now)


def stream_value_counts(
    source: ProfileSource,
    checkpoint_location: str,
    sink: SnapshotStore,
    max_char_length: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-column counts of truncated values of a streamed table, published per batch."""

    def count(cells: DataFrame) -> DataFrame:
        return truncated_values(cells, max_char_length).groupBy("cid", "value").agg(F.count(F.lit(1)).alias("n"))

    def add(counts: DataFrame) -> DataFrame:
        return counts.groupBy("cid", "value").agg(F.sum("n").alias("n"))

    def handle(frequencies: DataFrame, batch_id: int) -> None:
        sink.publish(source.with_keys(frequencies).select(*KEY, "value", "n"))

    return run_counted(source.cells(), count, add, checkpoint_location, handle, available_now)


def stream_report_upserts(
    source: ProfileSource,
    checkpoint_location: str,
    store: ReportStore,
    options: ProfileOptions | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Re-profile a streamed table after every batch and upsert its rows into a stored report.

    Upserting the full report of all rows so far is idempotent, so a replayed batch leaves
    the stored report as one run would.
    """
    options = options or ProfileOptions()

    def count(cells: DataFrame) -> DataFrame:
        return frequency_table(cells, options.max_char_length)

    def handle(frequencies: DataFrame, batch_id: int) -> None:
        profiler = Profiler.from_frequencies(source, frequencies, options)
        store.upsert(profiler.report())

    return run_counted(source.cells(), count, sum_frequencies, checkpoint_location, handle, available_now)
