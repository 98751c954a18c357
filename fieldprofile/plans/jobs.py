"""Profiling jobs over a folder of Parquet tables described by a column catalog.

The folder holds one `<table>.parquet` per table plus `catalog_columns.parquet` (the
information_schema.columns stand-in) and, where a job merges into an earlier report,
`stored_report.parquet`. Every job takes (spark, base_dir) and returns a DataFrame. Jobs that
store a report keep it under the session's checkpoint folder and return what a reader sees
after the run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldprofile.operators import (
    analysis, approx, checks, collation, daily, dependencies, formats, misspellings, orders, overlaps, topk
)
from fieldprofile.operators.frequencies import add_frequencies, cell_patterns, frequency_table, truncated_values
from fieldprofile.operators.keys import foreign_keys
from fieldprofile.operators.metrics import numeric_moments as numeric_moments_of_columns
from fieldprofile.operators.quartiles import positional_quartiles as positional_quartile_values
from fieldprofile.options import ProfileOptions
from fieldprofile.plans.profile import Profiler
from fieldprofile.plans.resumable import ResumableRun, catalog_tables
from fieldprofile.plans.store import ReportStore
from fieldprofile.report import KEY
from fieldprofile.session import materialize, run_dir, work_dir
from fieldprofile.sources.catalog import read_catalog, select_columns as catalog_select_columns
from fieldprofile.sources.catalog import select_table as catalog_select_table
from fieldprofile.sources.tables import ProfileSource, parquet_table_loader

# The operational schemas profiled by default; schema archive lists tables without data.
PROFILED_SCHEMAS = ("staff", "store")
CATALOG_TABLE = "catalog_columns"
STORED_REPORT_TABLE = "stored_report"

# Identifying column of each table, checked for repeated values.
IDENTIFYING_COLUMNS = (
    ("departments", "dept_no"),
    ("staff_members", "emp_no"),
    ("rentals", "rental_id"),
    ("payments", "payment_id"),
)

KEY_COLS = list(KEY)

# The shared tables of a test folder besides the operational schemas: a star schema, an event
# stream, documents, embeddings, web pages and chat turns (63 columns).
SHARED_TABLES = (
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
    "documents", "embeddings", "pages", "benchmark", "labels", "conversations",
)


# ---------------------------------------------------------------------- shared inputs
def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_catalog(spark, f"{base_dir.rstrip('/')}/{CATALOG_TABLE}.parquet")


def stored_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{STORED_REPORT_TABLE}.parquet")


def source(
    spark: SparkSession,
    base_dir: str,
    schemas: str | Iterable[str] = PROFILED_SCHEMAS,
    table_name: str = "",
    table_columns: str | Iterable[str] | None = None,
) -> ProfileSource:
    """The catalog-selected tables of the folder, each read whole with its stored types."""
    return ProfileSource.from_catalog(
        spark,
        catalog(spark, base_dir),
        parquet_table_loader(spark, base_dir),
        schemas,
        table_name,
        table_columns,
    )


def profiler(spark: SparkSession, base_dir: str, options: ProfileOptions | None = None, **selection) -> Profiler:
    return Profiler(source(spark, base_dir, **selection), options)


def _metric(spark: SparkSession, base_dir: str, *cols: str, where=None) -> DataFrame:
    metrics = profiler(spark, base_dir).metrics(cardinality="cardinality" in cols)
    if where is not None:
        metrics = metrics.where(where)
    return metrics.select(*KEY_COLS, *cols)


def parquet_tables(
    spark: SparkSession, base_dir: str, table_names: Iterable[str], table_schema: str = "files"
) -> ProfileSource:
    """Every column of the named `<table>.parquet` files of a folder, without a catalog."""
    load = parquet_table_loader(spark, base_dir)
    return ProfileSource.from_frames(spark, {(table_schema, t): load(table_schema, t) for t in table_names})


# ---------------------------------------------------------------------- single metrics
def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each profiled column's table, NULL cells and repeated rows included."""
    return _metric(spark, base_dir, "rec_count")


def fill_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells per column whose text is neither NULL nor ''."""
    return _metric(spark, base_dir, "fill_count")


def fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """fill_count / rec_count, rounded half up to four decimals."""
    return _metric(spark, base_dir, "fill_rate")


def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-NULL whole values per column, compared binary."""
    return _metric(spark, base_dir, "cardinality")


def length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest, largest and average UTF-8 byte length of each column's values."""
    return _metric(spark, base_dir, "min_length", "max_length", "ave_length")


def infer_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when every cell of the column reads as a plain decimal number."""
    return _metric(spark, base_dir, "is_numeric")


def infer_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the column's only pattern is the whole-second date-time shape."""
    return _metric(spark, base_dir, "is_timestamp")


def numeric_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least and greatest number of every numeric column, compared as numbers."""
    return _metric(spark, base_dir, "numeric_min", "numeric_max", where=F.col("is_numeric") == 1)


def timestamp_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest real date-time of every timestamp column."""
    return _metric(
        spark, base_dir, "timestamp_min", "timestamp_max", where=F.col("is_timestamp") == 1
    )


def numeric_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population standard deviation of every numeric column."""
    p = profiler(spark, base_dir)
    return p.keyed(p.cell_moments()).select(*KEY_COLS, "numeric_mean", "numeric_std_dev")


def numeric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of every numeric column at ranks round(N * j / 4) in numeric order."""
    p = profiler(spark, base_dir)
    return p.keyed(p.quartiles()).select(
        *KEY_COLS, "numeric_lower_quartile", "numeric_median", "numeric_upper_quartile"
    )


def column_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent truncated values of each column."""
    p = profiler(spark, base_dir)
    return p.source.columns_frame().join(p.modes(), "cid", "left").select(*KEY_COLS, "modes")


def popular_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent character patterns of each column."""
    p = profiler(spark, base_dir)
    lists = p.source.columns_frame().join(p.popular_patterns(), "cid", "left")
    return lists.select(*KEY_COLS, "popular_patterns")


def rare_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five least frequent character patterns of each column."""
    p = profiler(spark, base_dir)
    lists = p.source.columns_frame().join(p.rare_patterns(), "cid", "left")
    return lists.select(*KEY_COLS, "rare_patterns")


def profile_ignore_blanks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types and lists inferred over filled cells only."""
    p = profiler(spark, base_dir, ProfileOptions(ignore_blanks=True))
    out = p.source.columns_frame().join(p.stats, "cid", "left")
    out = out.join(p.modes(), "cid", "left")
    out = out.join(p.popular_patterns(), "cid", "left").join(p.rare_patterns(), "cid", "left")
    return out.select(
        *KEY_COLS,
        F.coalesce("is_numeric", F.lit(0)).cast("int").alias("is_numeric"),
        F.coalesce("is_timestamp", F.lit(0)).cast("int").alias("is_timestamp"),
        "modes",
        "popular_patterns",
        "rare_patterns",
    )


def positional_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of numeric columns of staff_members and departments in first-column order."""
    tables = source(spark, base_dir, "staff").tables
    src = ProfileSource(spark, [t for t in tables if t.table_name in ("staff_members", "departments")])
    p = Profiler(src)
    flags = {r.cid: r.is_numeric for r in p.metrics(cardinality=False).select("cid", "is_numeric").collect()}
    parts = []
    for tid, table in enumerate(src.tables):
        fields = [(c.cid, c.field) for c in src.table_columns(tid) if flags.get(c.cid) == 1]
        if fields:
            parts.append(positional_quartile_values(table.frame, table.fields[0], fields))
    if not parts:
        return spark.createDataFrame([], "table_schema string, table_name string, field string, lower double, median double, upper double")
    return p.keyed(checks.union_all(parts)).select(*KEY_COLS, "lower", "median", "upper")


def collated_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cardinality, modes and patterns with text compared blind to case and accents."""
    p = profiler(spark, base_dir)
    out = p.source.columns_frame().join(collation.collated_profile(p.cells), "cid", "left")
    return out.select(
        *KEY_COLS,
        F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
        "modes",
        "popular_patterns",
        "rare_patterns",
    )


# ---------------------------------------------------------------------- cells and frequencies
def text_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of every profiled column in its text form."""
    p = profiler(spark, base_dir)
    return p.keyed(p.cells).select(*KEY_COLS, "v")


def truncate_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell cut to 100 characters, marked when over 100 bytes."""
    p = profiler(spark, base_dir)
    return p.keyed(truncated_values(p.cells, p.options.max_char_length)).select(*KEY_COLS, "value")


def mask_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell's character pattern, cut like its truncated value."""
    p = profiler(spark, base_dir)
    return p.keyed(cell_patterns(p.cells, p.options.max_char_length)).select(*KEY_COLS, "pattern")


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per column and truncated value, NULL as its own group."""
    p = profiler(spark, base_dir)
    return p.keyed(p.value_frequencies()).select(*KEY_COLS, "value", F.col("n").cast("long"))


def pattern_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per column and character pattern, NULL as its own group."""
    p = profiler(spark, base_dir)
    return p.keyed(p.pattern_frequencies()).select(*KEY_COLS, "pattern", F.col("n").cast("long"))


def cardinality_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full value distribution of every column with at most 20 distinct values."""
    p = profiler(spark, base_dir)
    rows = analysis.cardinality_breakdown(p.value_frequencies(), p.metrics())
    return p.keyed(rows).select(*KEY_COLS, "value", "n", "share")


# ---------------------------------------------------------------------- catalog and sources
def scan_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of schema staff from the catalog, with the type each is stored under."""
    src = source(spark, base_dir, "staff")
    rows = []
    for table in src.tables:
        types = table.stored_types()
        for name, ordinal in zip(table.fields, table.ordinals):
            rows.append((table.table_schema, table.table_name, name, ordinal, types[name]))
    return spark.createDataFrame(
        rows,
        "table_schema string, table_name string, column_name string, ordinal_position int, stored_type string",
    )


def select_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog columns of store.payments: the run restricted to one table."""
    return catalog_select_table(catalog(spark, base_dir), "store", "payments").select(
        "table_schema", "table_name", "column_name"
    )


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog columns of schema staff named emp_no or dept_no, in whichever tables have them."""
    return catalog_select_columns(catalog(spark, base_dir), "staff", "emp_no, dept_no").select(
        "table_schema", "table_name", "column_name"
    )


def catalog_file_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns listed in the catalog or present in the stored data, and where each was found."""
    cat = catalog_select_table(catalog(spark, base_dir), list(PROFILED_SCHEMAS))
    tables = cat.select("table_schema", "table_name").distinct().collect()
    load = parquet_table_loader(spark, base_dir)
    rows = []
    for t in tables:
        try:
            fields = load(t.table_schema, t.table_name).schema.fields
        except AnalysisException:
            fields = []
        rows += [(t.table_schema, t.table_name, f.name, f.dataType.simpleString()) for f in fields]
    data = spark.createDataFrame(
        rows, "table_schema string, table_name string, column_name string, stored_type string"
    )
    listed = cat.select("table_schema", "table_name", "column_name", "data_type").withColumn(
        "_in_catalog", F.lit(True)
    )
    joined = listed.join(
        data.withColumn("_in_data", F.lit(True)), ["table_schema", "table_name", "column_name"], "full"
    )
    return joined.select(
        "table_schema",
        "table_name",
        "column_name",
        F.coalesce("_in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("_in_data", F.lit(False)).alias("in_data"),
        "data_type",
        "stored_type",
    )


# ---------------------------------------------------------------------- checks
def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated values of each table's identifying column, with their counts."""
    load = parquet_table_loader(spark, base_dir)
    parts = [
        checks.check_unique(load("", table), column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"
        )
        for table, column in IDENTIFYING_COLUMNS
    ]
    return checks.union_all(parts)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cells of every column the catalog declares not nullable."""
    cat = catalog_select_table(catalog(spark, base_dir), list(PROFILED_SCHEMAS))
    declared = cat.where(F.col("is_nullable") == "NO").select(
        "table_schema", "table_name", "column_name", "ordinal_position"
    ).collect()
    by_table: dict[tuple[str, str], list[str]] = {}
    for r in sorted(declared, key=lambda r: (r.table_schema, r.table_name, r.ordinal_position)):
        by_table.setdefault((r.table_schema, r.table_name), []).append(r.column_name)
    load = parquet_table_loader(spark, base_dir)
    parts = [
        checks.null_counts(load(schema, table), columns).select(
            F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "column_name", "null_rows"
        )
        for (schema, table), columns in by_table.items()
    ]
    return checks.union_all(parts)


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key tuples of the stored report held by more than one row."""
    return checks.check_unique_combination(stored_report(spark, base_dir), KEY_COLS).select(
        *KEY_COLS, F.col("n").cast("long")
    )


def validate_stored_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored report's three declared assertions, each passed, failed or unrunnable."""
    return checks.run_report_assertions(spark, stored_report(spark, base_dir), KEY_COLS)


def repeated_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data table: rows, distinct rows and row values that occur more than once."""
    src = source(spark, base_dir)
    parts = [
        checks.repeated_rows(table.frame).select(
            F.lit(table.table_schema).alias("table_schema"), F.lit(table.table_name).alias("table_name"), "*"
        )
        for table in src.tables
    ]
    return checks.union_all(parts)


def unique_combination_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal sets of up to three columns that identify every row of each table.

    Distinct counts from the profile prune sets that cannot be unique before any shuffle.
    """
    src = source(spark, base_dir)
    p = Profiler(src)
    # One small row per column.
    counts = {
        r.cid: (r.cardinality + (1 if r.null_count else 0), r.rec_count)
        for r in p.stats.select("cid", "cardinality", "null_count", "rec_count").collect()
    }
    rows = []
    for tid, table in enumerate(src.tables):
        cols = src.table_columns(tid)
        distinct = [counts.get(c.cid, (0, 0))[0] for c in cols]
        n = max((counts.get(c.cid, (0, 0))[1] for c in cols), default=0)
        for combo in checks.minimal_unique_sets(table.frame, table.fields, 3, distinct, n):
            rows.append((table.table_schema, table.table_name, list(combo)))
    return spark.createDataFrame(rows, "table_schema string, table_name string, columns array<string>")


# ---------------------------------------------------------------------- analyses
def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column classed as empty, key, constant or other from its counts."""
    metrics = profiler(spark, base_dir).metrics()
    return analysis.column_roles(metrics).select(
        *KEY_COLS, "rec_count", "fill_count", "cardinality", "role"
    )


def declared_type_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose declared type disagrees with the type their values show."""
    metrics = profiler(spark, base_dir).metrics(cardinality=False)
    return analysis.declared_type_mismatch(metrics, catalog(spark, base_dir))


def completeness_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill summary per table."""
    return analysis.completeness_by_table(profiler(spark, base_dir).metrics(cardinality=False))


def type_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patterns of the cells that keep mostly numeric or mostly timestamp columns from their type."""
    p = profiler(spark, base_dir)
    found = analysis.type_exceptions(p.cells, p.options.max_char_length)
    return p.keyed(found).select(*KEY_COLS, "shown_type", "pattern", "n", "example")


def foreign_key_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose values nearly all occur in a key column of another table, with their orphans.

    A column is a key when all its cells are filled and it has as many values as its table has
    different rows.
    """
    p = profiler(spark, base_dir)
    different = [checks.repeated_rows(table.frame).first().distinct_rows for table in p.source.tables]
    tids = {c.cid: c.tid for c in p.source.columns}
    keys = [
        r.cid
        for r in p.metrics().collect()
        if 0 < r.rec_count == r.fill_count and r.cardinality == different[tids[r.cid]]
    ]
    columns = p.source.columns_frame()
    referred = columns.select("cid", *KEY_COLS).toDF("ref_cid", "ref_schema", "ref_table", "ref_field")
    found = foreign_keys(p.groups, columns, keys).join(F.broadcast(referred), "ref_cid")
    return p.keyed(found).select(
        *KEY_COLS, "ref_schema", "ref_table", "ref_field", "filled_rows", "orphan_rows"
    )


def numeric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric columns within each table."""
    src = source(spark, base_dir)
    p = Profiler(src)
    flags = {r.cid: r.is_numeric for r in p.metrics(cardinality=False).select("cid", "is_numeric").collect()}
    parts = []
    for tid, table in enumerate(src.tables):
        fields = [c.field for c in src.table_columns(tid) if flags.get(c.cid) == 1]
        if len(fields) >= 2:
            parts.append(
                analysis.numeric_correlations(table.frame, fields).select(
                    F.lit(table.table_schema).alias("table_schema"),
                    F.lit(table.table_name).alias("table_name"),
                    "field_a",
                    "field_b",
                    "corr",
                )
            )
    if not parts:
        return spark.createDataFrame(
            [], "table_schema string, table_name string, field_a string, field_b string, corr double"
        )
    return checks.union_all(parts)


def stale_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored report rows whose column the catalog no longer lists."""
    return analysis.stale_report_rows(stored_report(spark, base_dir), catalog(spark, base_dir))


def report_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a fresh profile of both schemas shows changed since the stored report."""
    stored = stored_report(spark, base_dir).where(F.col("table_schema").isin(*PROFILED_SCHEMAS))
    return analysis.report_drift(profiler(spark, base_dir).report(), stored)


# ---------------------------------------------------------------------- approximate
def approx_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct counts estimated in one pass with mergeable sketches."""
    p = profiler(spark, base_dir)
    est = approx.approx_cardinality(p.cells)
    out = p.source.columns_frame().join(est, "cid", "left")
    return out.select(*KEY_COLS, F.coalesce("approx_cardinality", F.lit(0)).cast("long").alias("approx_cardinality"))


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of numeric columns estimated within 0.01 of N in rank."""
    p = profiler(spark, base_dir)
    return p.keyed(approx.approx_quartiles(p.cells)).select(*KEY_COLS, "lower", "median", "upper")


def approx_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent values of rentals and payments, estimated with one sketch per column."""
    p = profiler(spark, base_dir, schemas="store")
    return p.keyed(approx.approx_modes(p.cells)).select(*KEY_COLS, "modes", "estimated_counts")


# ---------------------------------------------------------------------- reports
def base_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-stage profile of both schemas, stored as an intermediate table and read back."""
    p = profiler(spark, base_dir)
    path = work_dir(spark, "base_profile")
    p.base_profile().write.parquet(path)
    return spark.read.parquet(path)


def profile_from_first_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finish the report of both schemas from the stored first-stage table and store it."""
    first_stage = base_profile(spark, base_dir)
    store = _stored(spark, base_dir, "profile_from_first_stage")
    store.replace(profiler(spark, base_dir).finish(first_stage))
    return store.read().orderBy(*KEY_COLS)


def profile_history_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of store.payments as it stood after each yearly load, kept as a history.

    Each load is counted once and added to the counts of the loads before it, so no run reads
    earlier rows again although its report covers them all.
    """
    whole = source(spark, base_dir, "store", "payments")
    table = whole.tables[0]
    years = [r.y for r in table.frame.select(F.year("paid_at").alias("y")).distinct().orderBy("y").collect()]
    options = ProfileOptions()
    history = work_dir(spark, "profile_history")
    counted = None
    for year in years:
        load = table.frame.where(F.year("paid_at") == year)
        cells = ProfileSource(spark, [replace(table, frame=load)]).cells()
        counts = frequency_table(cells, options.max_char_length)
        counted = materialize(add_frequencies(counted, counts) if counted else counts)
        report = Profiler.from_frequencies(whole, counted, options).profile()
        report.select(F.lit(year).alias("load_year"), "*").write.mode("append").parquet(history)
    if not years:
        return Profiler(whole, options).profile().select(F.lit(0).alias("load_year"), "*").limit(0)
    return spark.read.parquet(history)


def profile_shared_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report of every column of the folder's shared tables, without a catalog."""
    return Profiler(parquet_tables(spark, base_dir, SHARED_TABLES)).report()


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 report columns of every column of staff.pay_records."""
    return profiler(spark, base_dir, schemas="staff", table_name="pay_records").profile()


def profile_with_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """staff.staff_members profiled with L = 20, 3 modes, 8 patterns and 2 decimals."""
    options = ProfileOptions(max_char_length=20, max_modes=3, max_patterns=8, precision=2)
    return profiler(spark, base_dir, options, schemas="staff", table_name="staff_members").profile()


def _stored(spark: SparkSession, base_dir: str, name: str, seed: bool = True) -> ReportStore:
    """A fresh report store for one run, starting as the folder's stored report."""
    store = ReportStore(spark, work_dir(spark, name))
    if seed:
        store.publish(stored_report(spark, base_dir))
    return store


def _run_and_store(store: ReportStore, p: Profiler, mode: str) -> DataFrame:
    report = p.report()
    if mode == "replace":
        store.replace(report)
    elif mode == "upsert":
        store.upsert(report)
    else:
        store.append(report)
    return store.read()


def profile_schema_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile schema store and replace the stored report with the result."""
    store = _stored(spark, base_dir, "profile_schema_replace")
    out = _run_and_store(store, profiler(spark, base_dir, schemas="store"), "replace")
    return out.orderBy(*KEY_COLS)


def profile_all_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile both schemas in one run and store the combined report."""
    store = _stored(spark, base_dir, "profile_all_schemas")
    out = _run_and_store(store, profiler(spark, base_dir), "replace")
    return out.orderBy(*KEY_COLS)


def profile_schema_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile schema staff and upsert its rows into the stored report."""
    store = _stored(spark, base_dir, "profile_schema_incremental")
    return _run_and_store(store, profiler(spark, base_dir, schemas="staff"), "upsert")


def refresh_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-profile store.payments only and upsert its rows."""
    store = _stored(spark, base_dir, "refresh_table_profile")
    p = profiler(spark, base_dir, schemas="store", table_name="payments")
    return _run_and_store(store, p, "upsert")


def refresh_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-profile emp_no, hire_date and notes wherever schema staff has them, and upsert."""
    store = _stored(spark, base_dir, "refresh_column_profile")
    p = profiler(spark, base_dir, schemas="staff", table_columns="emp_no, hire_date, notes")
    return _run_and_store(store, p, "upsert")


def append_profile_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile store.rentals and append its rows to the stored report."""
    store = _stored(spark, base_dir, "append_profile_runs")
    p = profiler(spark, base_dir, schemas="store", table_name="rentals")
    return _run_and_store(store, p, "append")


def approx_profile_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile schema store with sketched cardinality and quartiles; replace the stored report."""
    store = _stored(spark, base_dir, "approx_profile_schema")
    p = profiler(spark, base_dir, schemas="store")
    report = approximate_report(p)
    store.replace(report)
    return store.read().orderBy(*KEY_COLS)


def approximate_report(p: Profiler) -> DataFrame:
    """A report whose cardinality and quartiles come from one sketch pass over the cells.

    No ranks are selected, so numeric values are neither shuffled by range nor sorted; every other
    field is exact.
    """
    exact = p.profile_without_quartiles().drop("cardinality", "cid")
    return _sketched_report(p, exact.join(p.keyed(approx.sketched_profile(p.cells)), KEY_COLS, "left"))


def approx_profile_fast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile both schemas from small summaries and replace the stored report.

    Lists, cardinality and quartiles are estimated within stated bounds, the rest is exact. No value is
    shuffled, so the cost is that of reading the tables three times, however many values they hold.
    """
    store = _stored(spark, base_dir, "approx_profile_fast")
    store.replace(summary_report(profiler(spark, base_dir)))
    return store.read().orderBy(*KEY_COLS)


def summary_report(p: Profiler) -> DataFrame:
    """A report made without counting distinct values; see approx.summaries for the bounds."""
    stats = materialize(p.cell_stats)
    found = materialize(approx.summaries(p.cells, p.options.max_char_length))
    values, patterns = (approx.listed_groups(found, name, stats) for name in ("values", "patterns"))
    # Cells of other columns are left out before they are read as numbers.
    numeric = p.single_cells.join(F.broadcast(stats.where("is_numeric = 1").select("cid")), "cid", "left_semi")
    rows = p.source.columns_frame()
    for part in (
        stats,
        numeric_moments_of_columns(numeric, stats, p.options.precision),
        found.select("cid", "approx_cardinality", "lower", "median", "upper"),
        topk.ranked_list(values, "item", p.options.max_modes, False, "modes"),
        topk.ranked_list(patterns, "item", p.options.max_patterns, False, "popular_patterns"),
        topk.ranked_list(patterns, "item", p.options.max_patterns, True, "rare_patterns"),
    ):
        # One row per column of the tables.
        rows = rows.join(F.broadcast(part), "cid", "left")
    return _sketched_report(p, rows.fillna(0, ["rec_count", "fill_count", "is_numeric", "is_timestamp"]))


def _sketched_report(p: Profiler, rows: DataFrame) -> DataFrame:
    numeric = F.col("is_numeric") == 1
    return rows.select(
        F.lit(p.options.version).alias("ver"),
        *KEY_COLS,
        "rec_count",
        "fill_count",
        "fill_rate",
        F.coalesce("approx_cardinality", F.lit(0)).cast("long").alias("cardinality"),
        "modes",
        "min_length",
        "max_length",
        "ave_length",
        "is_numeric",
        "is_timestamp",
        "numeric_min",
        "numeric_max",
        "numeric_mean",
        "numeric_std_dev",
        F.when(numeric, F.col("lower")).alias("numeric_lower_quartile"),
        F.when(numeric, F.col("median")).alias("numeric_median"),
        F.when(numeric, F.col("upper")).alias("numeric_upper_quartile"),
        "timestamp_min",
        "timestamp_max",
        "popular_patterns",
        "rare_patterns",
    ).orderBy(*KEY_COLS)


def functional_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of each table of staff and store are determined by up to three others."""
    found = dependencies.functional_dependencies(source(spark, base_dir))
    return found.orderBy("table_schema", "table_name", "field", "determinant")


def report_read_by_name(spark: SparkSession, base_dir: str, name: str = "profile") -> DataFrame:
    """The stored report as readers of one lasting name see it after each of three runs.

    Schema staff replaces what is stored, schema store is added by key, and a run of one table only
    replaces everything again.
    """
    store = ReportStore(spark, work_dir(spark, "report_read_by_name"), view=name)
    store.publish(spark.createDataFrame([], store.schema))
    runs = (
        (store.replace, {"schemas": "staff"}),
        (store.upsert, {"schemas": "store"}),
        (store.replace, {"schemas": "staff", "table_name": "departments"}),
    )
    readings = []
    for number, (write, selection) in enumerate(runs, start=1):
        write(profiler(spark, base_dir, **selection).report())
        readings.append(spark.table(name).select(F.lit(number).alias("run"), "*"))
    return readings[0].unionByName(readings[1]).unionByName(readings[2]).orderBy("run", *KEY_COLS)


def column_grammar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expressions that describe the formats of every text column, usable as validation rules."""
    chosen = _text_columns(source(spark, base_dir))
    found = chosen.with_keys(formats.column_formats(chosen.cells()))
    return found.select(*KEY_COLS, "expression", "matched_rows", "share").orderBy(*KEY_COLS, "expression")


def _text_columns(tables: ProfileSource) -> ProfileSource:
    """The same tables with only the columns stored as text."""
    return tables.only(
        (c.table_schema, c.table_name, c.field)
        for c in tables.columns
        if tables.tables[c.tid].stored_types()[c.field] == "string"
    )


def value_misspellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rare values of text columns that are one typing error away from a common one, with that one."""
    chosen = _text_columns(source(spark, base_dir))
    found = chosen.with_keys(misspellings.misspellings(chosen.cells()))
    return found.drop("cid").orderBy(*KEY_COLS, "value")


def joinable_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of columns of staff and store that share at least half of their values, by estimate."""
    tables = source(spark, base_dir)
    found = overlaps.overlapping_columns(tables.cells())
    keys = tables.columns_frame().select("cid", F.struct(*KEY_COLS).alias("key"))
    for side in "ab":
        # One row per column of the tables.
        found = found.join(F.broadcast(keys.toDF(f"cid_{side}", f"key_{side}")), f"cid_{side}")
    first, second = F.least("key_a", "key_b"), F.greatest("key_a", "key_b")
    names = [(f"{short}_{side}", key[column])
             for side, key in (("a", first), ("b", second))
             for short, column in zip(("schema", "table", "field"), KEY_COLS, strict=True)]
    return found.select(*(value.alias(name) for name, value in names), "overlap").orderBy(*(name for name, _ in names))


def order_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each table that rise whenever another one rises, but for at most 5% of the rows."""
    return orders.order_dependencies(source(spark, base_dir)).orderBy("table_schema", "table_name", "field_a", "field_b")


def rolling_profile_from_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the last 90 days of payments at every month's end, from one stored summary a day and column."""
    stored = f"{work_dir(spark, 'daily_summaries')}/payments"
    daily.daily_summaries(spark.read.parquet(f"{base_dir}/payments.parquet"), "paid_at").write.parquet(stored)
    return daily.rolling_profile(spark.read.parquet(stored)).orderBy("range_end", "field")


def screen_latest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside rows of the latest year's load of pay_records that do not look like earlier ones.

    Accepted rows and rows set aside are written to a table each; the latter are returned, with the names
    of the columns concerned.
    """
    rows = spark.read.parquet(f"{base_dir}/pay_records.parquet")
    latest = rows.agg(F.date_trunc("year", F.max("loaded_at")).cast(rows.schema["loaded_at"].dataType)).first()[0]
    accepted, aside = screen_load(rows.where(F.col("loaded_at") >= latest), rows.where(F.col("loaded_at") < latest))
    root = work_dir(spark, "screen_latest_load")
    accepted.write.parquet(f"{root}/accepted")
    aside.write.parquet(f"{root}/set_aside")
    return spark.read.parquet(f"{root}/set_aside")


def screen_load(load: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a load that look like the history, and the others with their unusual_fields."""
    judged = formats.unusual_fields(load, history)
    unusual = F.size("unusual_fields") > 0
    return judged.where(~unusual).drop("unusual_fields"), judged.where(unusual)


def resumable_schema_profile(
    spark: SparkSession, base_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Profile schemas staff and store table by table into the stored report, resumably.

    A call after a stopped one goes on with the tables that are left; a call after a complete one
    profiles all tables anew.
    """
    tables = catalog_tables(catalog(spark, base_dir), PROFILED_SCHEMAS)
    number = 0
    while True:
        root = run_dir(spark, f"resumable_schema_profile-{number}", base_dir)
        store = ReportStore(spark, f"{root}/report")
        run = ResumableRun(spark, store, f"{root}/progress")
        if run.finished() != set(tables):
            break
        number += 1
    if store.current_path() is None:
        store.publish(stored_report(spark, base_dir))
    run.run(tables, lambda schema, table: source(spark, base_dir, schema, table), stop_after=stop_after)
    return store.read()
