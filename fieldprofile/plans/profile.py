"""Profile plans: from a ProfileSource to report rows.

    tables -> text form + unpivot -> union across tables
      -> groupBy(cid, value).count()            the one large shuffle, materialized once
           |- aggregate per column              counts, lengths, flags, ranges, sums
           |- centred second pass               standard deviation
           |- truncate, regroup, top-k          modes
           |- mask, regroup, top-k twice        popular and rare patterns
           '- numeric columns: rank selection   quartiles
      -> left join onto the column list         every column gets a row, empty tables too

Every per-column frame has one row per column, so the final joins are broadcasts whose size is
bounded by the column count, not by the data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.operators import frequencies as freq_ops
from fieldprofile.operators import metrics, topk
from fieldprofile.operators.ranks import pivot_quartiles, quartile_targets, select_ranks
from fieldprofile.options import ProfileOptions
from fieldprofile.report import BASE_COLUMNS, KEY, PROFILE_COLUMNS, REPORT_COLUMNS, REPORT_TYPES
from fieldprofile.session import bounded_tasks, materialize
from fieldprofile.sources.tables import ProfileSource

QUARTILE_COLUMNS = ("numeric_lower_quartile", "numeric_median", "numeric_upper_quartile")


class Profiler:
    """Builds every metric of one profiling run from one scan of each table.

    The described frequency table and the per-column statistics are written to the checkpoint folder
    the first time they are needed, so the report's branches read them instead of rescanning sources.
    """

    def __init__(self, source: ProfileSource, options: ProfileOptions | None = None):
        self.source = source
        self.options = options or ProfileOptions()

    @classmethod
    def from_frequencies(
        cls, source: ProfileSource, frequencies: DataFrame, options: ProfileOptions | None = None
    ) -> Profiler:
        """A profiler over an already counted frequency table (as frequency_table returns).

        Streaming runs add up the tables of their batches and profile the sum after every batch.
        """
        profiler = cls(source, options)
        with bounded_tasks(source.spark):
            profiler.__dict__["groups"] = materialize(freq_ops.describe_groups(frequencies))
        return profiler

    # ------------------------------------------------------------------ shared inputs
    @cached_property
    def cells(self) -> DataFrame:
        return self.source.cells()

    @cached_property
    def groups(self) -> DataFrame:
        """Described frequency table: one row per column and distinct whole value."""
        table = freq_ops.frequency_table(self.source.spread().cells(), self.options.max_char_length)
        with bounded_tasks(self.source.spark):
            return materialize(freq_ops.describe_groups(table))

    def _ranked_groups(self) -> DataFrame:
        return self.groups.where(F.col("filled")) if self.options.ignore_blanks else self.groups

    @cached_property
    def stats(self) -> DataFrame:
        return materialize(
            metrics.column_stats(self.groups, self.options.precision, self.options.ignore_blanks)
        )

    @cached_property
    def single_cells(self) -> DataFrame:
        """The described cells, uncounted: enough for metrics that need no distinct values."""
        return freq_ops.describe_groups(freq_ops.uncounted(self.cells, self.options.max_char_length))

    @cached_property
    def cell_stats(self) -> DataFrame:
        """Order-free metrics but for cardinality, added up by each task before one small shuffle."""
        stats = metrics.column_stats(self.single_cells, self.options.precision, self.options.ignore_blanks)
        return stats.drop("cardinality")

    # ------------------------------------------------------------------ metrics by cid
    def value_frequencies(self) -> DataFrame:
        return freq_ops.value_groups(self.groups)

    def pattern_frequencies(self) -> DataFrame:
        return freq_ops.pattern_groups(self.groups)

    def modes(self) -> DataFrame:
        return topk.modes(freq_ops.value_groups(self._ranked_groups()), self.options.max_modes)

    def popular_patterns(self) -> DataFrame:
        return topk.popular_patterns(
            freq_ops.pattern_groups(self._ranked_groups()), self.options.max_patterns
        )

    def rare_patterns(self) -> DataFrame:
        return topk.rare_patterns(
            freq_ops.pattern_groups(self._ranked_groups()), self.options.max_patterns
        )

    def moments(self) -> DataFrame:
        return metrics.numeric_moments(
            self.groups, self.stats, self.options.precision, self.options.ignore_blanks
        )

    def cell_moments(self) -> DataFrame:
        """As moments, from two passes over the cells instead of the frequency table."""
        return metrics.numeric_moments(
            self.single_cells, self.cell_stats, self.options.precision, self.options.ignore_blanks
        )

    def quartiles(self) -> DataFrame:
        """Exact quartiles of numeric columns at ranks round(N * j / 4), in numeric order."""
        numeric = self.stats.where(F.col("is_numeric") == 1).select("cid", F.col("_x_n").alias("N"))
        values = (
            self.groups.join(F.broadcast(numeric.select("cid")), "cid")
            .where(F.col("x").isNotNull())
            .select("cid", "x", "n")
        )
        if self.options.ignore_blanks:
            values = values.where(F.col("x").isNotNull())
        found = select_ranks(
            values,
            ["cid"],
            "x",
            "n",
            quartile_targets(numeric, ["cid"], "N"),
            partitions=self.options.rank_partitions,
        )
        return pivot_quartiles(found, ["cid"], QUARTILE_COLUMNS)

    # ------------------------------------------------------------------ report rows
    def metrics(self, cardinality: bool = True) -> DataFrame:
        """Order-free metrics of every profiled column with its key; empty tables give 0s.

        Without cardinality (then 0 everywhere) no value is shuffled.
        """
        cols = self.source.columns_frame()
        stats = self.stats if cardinality else self.cell_stats.withColumn("cardinality", F.lit(0))
        out = cols.join(stats, "cid", "left")
        return out.select(
            "cid",
            "table_schema",
            "table_name",
            "field",
            "ordinal_position",
            F.coalesce("rec_count", F.lit(0)).cast("long").alias("rec_count"),
            F.coalesce("fill_count", F.lit(0)).cast("long").alias("fill_count"),
            "fill_rate",
            F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
            "min_length",
            "max_length",
            "ave_length",
            F.coalesce("is_numeric", F.lit(0)).cast("int").alias("is_numeric"),
            F.coalesce("is_timestamp", F.lit(0)).cast("int").alias("is_timestamp"),
            "numeric_min",
            "numeric_max",
            "timestamp_min",
            "timestamp_max",
        )

    def keyed(self, frame: DataFrame) -> DataFrame:
        """Attach table_schema, table_name and field to a frame keyed by cid."""
        return self.source.with_keys(frame).drop("cid")

    def _assemble(self, with_moments: bool, with_quartiles: bool) -> DataFrame:
        cols = self.source.columns_frame()
        out = cols.join(self.stats, "cid", "left")
        out = out.join(F.broadcast(self.modes()), "cid", "left")
        out = out.join(F.broadcast(self.popular_patterns()), "cid", "left")
        out = out.join(F.broadcast(self.rare_patterns()), "cid", "left")
        if with_moments:
            out = out.join(F.broadcast(self.moments()), "cid", "left")
        if with_quartiles:
            out = out.join(F.broadcast(self.quartiles()), "cid", "left")
        return out.select(
            "cid",
            "table_schema",
            "table_name",
            "field",
            F.coalesce("rec_count", F.lit(0)).cast("long").alias("rec_count"),
            F.coalesce("fill_count", F.lit(0)).cast("long").alias("fill_count"),
            "fill_rate",
            F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
            "modes",
            "min_length",
            "max_length",
            "ave_length",
            F.coalesce("is_numeric", F.lit(0)).cast("int").alias("is_numeric"),
            F.coalesce("is_timestamp", F.lit(0)).cast("int").alias("is_timestamp"),
            "numeric_min",
            "numeric_max",
            *(["numeric_mean", "numeric_std_dev"] if with_moments else []),
            *(list(QUARTILE_COLUMNS) if with_quartiles else []),
            "timestamp_min",
            "timestamp_max",
            "popular_patterns",
            "rare_patterns",
        )

    def base_profile(self) -> DataFrame:
        """First-stage rows: every report field except extremes, moments and timestamp range."""
        out = self._assemble(with_moments=False, with_quartiles=True)
        return _typed(out, BASE_COLUMNS)

    def finish(self, first_stage: DataFrame) -> DataFrame:
        """The full report from stored first-stage rows.

        Only the columns flagged there as numeric or timestamp are read again, for their extremes,
        moments and time range.
        """
        flagged = first_stage.where("is_numeric = 1 OR is_timestamp = 1").select(*KEY).collect()
        typed = Profiler(self.source.only(tuple(row) for row in flagged), self.options)
        ranges = typed.cell_stats.select("cid", "numeric_min", "numeric_max", "timestamp_min", "timestamp_max")
        added = typed.keyed(ranges.join(typed.cell_moments(), "cid", "left"))
        rows = first_stage.join(added, list(KEY), "left").withColumn("ver", F.lit(self.options.version))
        return _typed(rows, REPORT_COLUMNS).orderBy(*KEY)

    def profile(self) -> DataFrame:
        """The 24 report columns after ver, one row per profiled column."""
        return _typed(self._assemble(with_moments=True, with_quartiles=True), PROFILE_COLUMNS)

    def profile_without_quartiles(self) -> DataFrame:
        """The exact report columns that need no ranks."""
        return self._assemble(with_moments=True, with_quartiles=False)

    def report(self) -> DataFrame:
        """The full 25-column report, stamped with the version and sorted by its key."""
        rows = self.profile().withColumn("ver", F.lit(self.options.version))
        return _typed(rows, REPORT_COLUMNS).orderBy("table_schema", "table_name", "field")


def _typed(frame: DataFrame, columns) -> DataFrame:
    return frame.select(*[F.col(c).cast(REPORT_TYPES[c]).alias(c) for c in columns])


def profile_source(source: ProfileSource, options: ProfileOptions | None = None) -> DataFrame:
    """The report of every column of a source."""
    return Profiler(source, options).report()
