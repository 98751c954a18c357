"""Plan shape: one scan per table, no Python in the report plan, partial aggregation."""

import re

import pytest
from pyspark.sql import functions as F

from fieldprofile.operators.frequencies import frequency_table
from fieldprofile.plans import jobs
from fieldprofile.plans.profile import Profiler
from fieldprofile.session import COUNTING_TASK_BYTES, bounded_tasks, settings
from fieldprofile.sources.tables import ProfileSource


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frequency_table_scans_each_table_once(spark, sf001):
    src = jobs.source(spark, sf001)
    plan = plan_text(frequency_table(src.cells(), 100))
    assert plan.count("FileScan parquet") == len(src.tables)
    assert "Expand" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # A partial aggregation runs before the shuffle.
    assert plan.count("HashAggregate") >= 2


def test_scan_reads_only_selected_columns(spark, sf001):
    src = jobs.source(spark, sf001, schemas="staff", table_columns="emp_no")
    plan = plan_text(frequency_table(src.cells(), 100))
    for line in plan.splitlines():
        if "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "emp_no" in schema and "salary" not in schema and "notes" not in schema


def test_selected_table_is_the_only_one_read(spark, sf001):
    src = jobs.source(spark, sf001, schemas="store", table_name="payments")
    plan = plan_text(frequency_table(src.cells(), 100))
    assert "payments.parquet" in plan and "rentals.parquet" not in plan


@pytest.mark.parametrize("name", ["truncate_values", "mask_patterns", "text_values", "value_frequencies"])
def test_cells_are_named_without_a_shuffle(spark, tmp_path, name):
    rows = spark.range(50).selectExpr("id AS emp_no", "IF(id % 3 = 0, NULL, 'x') AS note")
    rows.write.parquet(f"{tmp_path}/members.parquet")
    listed = [("staff", "members", "emp_no", 1), ("staff", "members", "note", 2)]
    catalog = spark.createDataFrame(
        listed, "table_schema string, table_name string, column_name string, ordinal_position int"
    )
    catalog.write.parquet(f"{tmp_path}/catalog_columns.parquet")
    plan = plan_text(getattr(jobs, name)(spark, str(tmp_path)))
    assert "BroadcastHashJoin" in plan
    # Long values that share their first characters are regrouped by column and value; nothing goes by column alone.
    assert "SortMergeJoin" not in plan and not re.search(r"hashpartitioning\(cid#\d+, \d+\)", plan)


def test_counting_reads_files_in_small_parts(spark):
    before = {key: spark.conf.get(key) for key in COUNTING_TASK_BYTES}
    with bounded_tasks(spark):
        assert {key: int(spark.conf.get(key)) for key in COUNTING_TASK_BYTES} == COUNTING_TASK_BYTES
    assert {key: spark.conf.get(key) for key in COUNTING_TASK_BYTES} == before


def test_a_task_that_counts_takes_few_rows_of_a_large_file(spark, tmp_path):
    rows = spark.range(400_000).selectExpr("sha2(string(id), 256) AS v").coalesce(1)
    rows.write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/t")
    # Otherwise a small table is split by the number of cores.
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}), bounded_tasks(spark):
        sizes = spark.read.parquet(f"{tmp_path}/t").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 3 and max(r["count"] for r in sizes) < 200_000


def test_counted_values_fill_more_parts_than_the_session_shuffles_into(spark):
    cells = spark.range(50_000).selectExpr("sha2(string(id), 256) AS v")
    small = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    with settings(spark, small):
        groups = Profiler(ProfileSource.from_frames(spark, {("s", "t"): cells})).groups
        assert groups.rdd.getNumPartitions() > 10


def test_rows_of_one_row_group_are_counted_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000).selectExpr("sha2(string(id), 256) AS v").coalesce(1)
    rows.write.parquet(f"{tmp_path}/t")
    source = ProfileSource.from_frames(spark, {("s", "t"): spark.read.parquet(f"{tmp_path}/t")})
    with bounded_tasks(spark):
        rows = source.spread().tables[0].frame
        # Reading the values keeps Spark from leaving them out of the shuffle.
        sizes = [r.n for r in rows.groupBy(F.spark_partition_id()).agg(F.count("v").alias("n"), F.max("v")).collect()]
    assert sum(sizes) == 400_000
    assert len(sizes) >= 3 and max(sizes) < 200_000
