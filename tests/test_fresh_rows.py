"""Every run reads its tables anew, and resuming jobs do only what is left."""

import os
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldprofile.operators.approx import approx_modes, approx_quartiles
from fieldprofile.plans import jobs
from fieldprofile.plans.resumable import StopRequested
from fieldprofile.sources.catalog import EmptySelectionError
from fieldprofile.sources.jdbc import quoter, split_options
from fieldprofile.streaming import jobs as stream_jobs

TABLES = ("catalog_columns", "stored_report", "departments", "staff_members", "pay_records", "rentals", "payments")


@pytest.fixture
def growing(data_root, tmp_path):
    """A copy of the tables in which each is a folder of part files."""
    for name in TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet" / "part-0.parquet")
    return tmp_path


def add_part(folder, table, number=1):
    """A further file, written without Spark's knowledge."""
    parts = folder / f"{table}.parquet"
    shutil.copy(parts / "part-0.parquet", parts / f"part-{number}.parquet")


def one(frame, table, field, column):
    return frame.where((F.col("table_name") == table) & (F.col("field") == field)).first()[column]


def test_later_runs_see_new_rows(spark, growing):
    base = str(growing)
    before = one(jobs.record_count(spark, base), "payments", "payment_id", "rec_count")
    jobs.refresh_table_profile(spark, base).collect()
    add_part(growing, "payments")
    assert one(jobs.record_count(spark, base), "payments", "payment_id", "rec_count") == 2 * before
    report = jobs.refresh_table_profile(spark, base)
    assert one(report, "payments", "payment_id", "rec_count") == 2 * before
    assert one(report, "payments", "payment_id", "numeric_upper_quartile") is not None


def test_streams_go_on_with_new_part_files(spark, growing):
    base = str(growing)
    before = one(stream_jobs.stream_table_profile(spark, base), "rentals", "rental_id", "rec_count")
    assert before == one(jobs.record_count(spark, base), "rentals", "rental_id", "rec_count")
    add_part(growing, "rentals")
    after = stream_jobs.stream_table_profile(spark, base)
    assert one(after, "rentals", "rental_id", "rec_count") == 2 * before


def test_stopped_run_goes_on_where_it_stopped(spark, growing):
    base = str(growing)
    with pytest.raises(StopRequested):
        jobs.resumable_schema_profile(spark, base, stop_after=3)
    # The tables that were finished first are not read again: their new rows do not show.
    before = one(jobs.record_count(spark, base), "departments", "dept_no", "rec_count")
    add_part(growing, "departments")
    assert one(jobs.resumable_schema_profile(spark, base), "departments", "dept_no", "rec_count") == before
    assert one(jobs.resumable_schema_profile(spark, base), "departments", "dept_no", "rec_count") == 2 * before


def test_mistyped_table_is_refused(spark, growing):
    with pytest.raises(EmptySelectionError):
        jobs.profiler(spark, str(growing), schemas="store", table_name="paymnets")


def test_mode_spread_thinly_over_tasks_is_found(spark):
    rows = spark.range(0, 4000, 1, 40).select(
        F.lit(0).alias("cid"),
        F.when(F.col("id") % 100 == 0, "often").otherwise(F.concat(F.lit("v"), F.floor(F.col("id") / 3))).alias("v"),
    )
    found = approx_modes(rows).first()
    assert found.modes.split(", ")[0] == "often" and found.estimated_counts.split(", ")[0] == "40"


@pytest.mark.parametrize("n", range(1, 11))
def test_estimated_quartiles_of_short_columns_are_exact(spark, n):
    rows = spark.createDataFrame([(0, str(i)) for i in range(1, n + 1)], "cid int, v string")
    ranks = [(j * n + 2) // 4 for j in (1, 2, 3)]
    assert list(approx_quartiles(rows).first())[1:] == [r or None for r in ranks]


def test_pattern_lists_are_limited_before_the_shuffle(spark, growing):
    for job in (jobs.popular_patterns, jobs.rare_patterns):
        assert "WindowGroupLimit" in job(spark, str(growing))._jdf.queryExecution().toString()


def test_plain_counts_shuffle_no_values(spark, growing):
    plan = jobs.record_count(spark, str(growing))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges and not any("head" in line for line in exchanges)


def test_names_are_quoted_as_the_database_does(spark):
    assert quoter(spark, "jdbc:mysql://host/db")("a b") == "`a b`"
    assert quoter(spark, "jdbc:postgresql://host/db")("a b") == '"a b"'
    assert split_options("d", date(2024, 1, 2), date(2024, 3, 4), 4)["lowerBound"] == "2024-01-02"
