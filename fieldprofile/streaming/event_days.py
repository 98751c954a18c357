"""Profiles of a streamed table day by day, each finished once when its late period is over.

Rows are counted under the day of their event time. A day stays open for some days after its end, and
rows that arrive later than that are late: they are only counted. Both are decided by the rows' own
arrival times, never by the batch that brings them, so the results do not depend on batch sizes or stops.

Open days are streaming state: one row for each day, column and distinct value, spread over all tasks.
The watermark follows the arrival times. When it passes the end of a day's late period, Spark hands the
day's values to a second aggregation, which makes the profile, and forgets them. The file sink commits
each batch once. Of closed days, only the number of late rows is kept.

Rows must arrive in order of their arrival times; within one batch any order will do. Rows without an event
time belong to no day and are left out; a row without an arrival time counts as arriving with its event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldprofile.functions.text import qcol, text_form
from fieldprofile.operators.frequencies import describe_groups, frequency_table
from fieldprofile.operators.metrics import column_stats
from fieldprofile.options import ProfileOptions
from fieldprofile.plans.store import SnapshotStore
from fieldprofile.session import settings
from fieldprofile.sources.tables import ProfileSource

#: Open days can hold more values than fit into memory, so they are kept on the executors' disks.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
DAY_MILLIS = 86_400_000
#: Milliseconds from 1970 back to a time before the year 1.
BEFORE_ALL_ROWS = -100_000_000_000_000

METRICS = {
    "rec_count": "bigint",
    "fill_count": "bigint",
    "fill_rate": "double",
    "cardinality": "bigint",
    "is_numeric": "int",
    "is_timestamp": "int",
    "numeric_min": "double",
    "numeric_max": "double",
    "timestamp_min": "timestamp_ntz",
    "timestamp_max": "timestamp_ntz",
}
#: Metrics that are 0, not NULL, on a day that has late rows only.
COUNTS = ("rec_count", "fill_count", "cardinality", "is_numeric", "is_timestamp")


def wall_millis(time: Column) -> Column:
    """Milliseconds since 1970 on the clock that a time shows, rounded up; no time zone shifts them."""
    seconds = F.unix_date(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1000 + F.ceil(F.date_part(F.lit("SECOND"), time) * 1000).cast("long")


class EventDays:
    """Daily profiles of the one table of a streaming source, kept under `root`."""

    def __init__(
        self,
        source: ProfileSource,
        event_col: str,
        arrival_col: str,
        root: str,
        grace_days: int = 30,
        options: ProfileOptions | None = None,
    ):
        self.source = source
        self.root = root.rstrip("/")
        self.options = options or ProfileOptions()
        self.spark = source.spark
        event = qcol(event_col)
        self.day = event.cast("date")
        self.arrived = wall_millis(F.coalesce(qcol(arrival_col), event))
        # The first millisecond at which a row of the day is late.
        self.closing = (F.unix_date(self.day).cast("long") + 1 + grace_days) * DAY_MILLIS + 1
        self.rows = source.tables[0].frame.where(event.isNotNull())
        self.late = SnapshotStore(self.spark, f"{self.root}/late")

    def closed_days(self) -> DataFrame:
        """The stream of finished days: one row for each day and column."""
        types = {f.name: f.dataType for f in self.rows.schema.fields}
        values = [text_form(qcol(c.field), types[c.field]).alias(str(c.cid)) for c in self.source.columns]
        # Spark follows the lesser of two watermarks. No row closes before it arrives, so that is the clock.
        # Both filters read the watermarked column, so that late rows and the clock's rows leave only after it.
        rows = (
            self.rows.select(
                F.timestamp_millis(F.greatest(self.closing, self.arrived)).alias("closes"),
                F.timestamp_millis(self.arrived).alias("clock"),
                self.day.alias("day"),
                *values,
            )
            .withWatermark("closes", "0 seconds")
            .where("closes > clock")
        )
        clock = (
            self.rows.select(F.timestamp_millis(self.arrived).alias("closes"))
            .withWatermark("closes", "0 seconds")
            .where(F.col("closes") < F.timestamp_millis(F.lit(BEFORE_ALL_ROWS)))
            .selectExpr("closes", "DATE'1970-01-01' AS day", "'' AS cid", "'' AS v")
        )
        keys = ("closes", "day", "cid")
        cells = rows.unpivot(["closes", "day"], [str(c.cid) for c in self.source.columns], "cid", "v").union(clock)
        values = frequency_table(cells, self.options.max_char_length, keys)
        stats = column_stats(describe_groups(values, keys), self.options.precision, keys=keys)
        return stats.select("day", F.col("cid").cast("int"), *METRICS)

    def late_rows(self) -> DataFrame:
        """The running number of late rows of each day."""
        late = self.rows.where(self.arrived >= self.closing)
        return late.groupBy(self.day.alias("day")).agg(F.count("*").alias("late_rows"))

    def start_late_rows(self) -> StreamingQuery:
        return self._start(
            self.late_rows()
            .writeStream.outputMode("complete")
            .foreachBatch(lambda counts, batch: self.late.publish(counts)),
            "late-progress",
        )

    def start_closed_days(self) -> StreamingQuery:
        return self._start(
            self.closed_days().writeStream.outputMode("append").format("parquet").option("path", f"{self.root}/days"),
            "days-progress",
        )

    def _start(self, writer, progress: str) -> StreamingQuery:
        with settings(self.spark, STATE_ON_DISK):
            return writer.option("checkpointLocation", f"{self.root}/{progress}").trigger(availableNow=True).start()

    def advance(self) -> None:
        """Take in all rows that have arrived since the last call, in this session or an earlier one."""
        self.start_late_rows().awaitTermination()
        self.start_closed_days().awaitTermination()

    def read(self) -> DataFrame:
        """One row for each closed day and column: day, field, the metrics and late_rows."""
        schema = ", ".join(["day date", "cid int", *(f"{name} {kind}" for name, kind in METRICS.items())])
        closed = self.spark.read.schema(schema).parquet(f"{self.root}/days")
        late = self.late.read()
        only_late = late.join(closed.select("day").distinct(), "day", "left_anti").select(
            "day",
            F.explode(F.array(*(F.lit(c.cid) for c in self.source.columns))).alias("cid"),
            *((F.lit(0) if name in COUNTS else F.lit(None)).cast(kind).alias(name) for name, kind in METRICS.items()),
            "late_rows",
        )
        rows = closed.join(late, "day", "left").unionByName(only_late)
        return self.source.with_keys(rows, ["field"]).select(
            "day", "field", *METRICS, F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")
        )
