"""Streams resume from their checkpoints and end equal to the batch profile."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fieldprofile import ProfileSource, Profiler
from fieldprofile.operators.frequencies import value_groups
from fieldprofile.plans.resumable import ResumableRun, StopRequested
from fieldprofile.plans.store import ReportStore, SnapshotStore
from fieldprofile.report import REPORT_SCHEMA
from fieldprofile.session import work_dir
from fieldprofile.streaming import jobs as stream_jobs
from fieldprofile.streaming.profile_stream import (
    STREAM_PROFILE_COLUMNS,
    stream_profile,
    stream_report_upserts,
    stream_source,
    stream_value_counts,
    table_stream,
)

SCHEMA = "id long, name string, amount double, ts timestamp_ntz"


def made_up_rows(spark, start, stop):
    # Made-up rows with NULLs, blanks, repeats and long texts.
    return spark.range(start, stop).select(
        (F.col("id") % 97).alias("id"),
        F.when(F.col("id") % 5 == 0, None)
        .when(F.col("id") % 7 == 0, "")
        .otherwise(F.concat(F.lit("n"), (F.col("id") % 13).cast("string"), F.when(F.col("id") % 11 == 0, F.lit("x" * 120)).otherwise(F.lit(""))))
        .alias("name"),
        (F.col("id") / 8).alias("amount"),
        F.to_timestamp_ntz(F.concat(F.lit("2024-01-0"), (F.col("id") % 9 + 1).cast("string"), F.lit(" 10:00:00"))).alias("ts"),
    )


@pytest.fixture()
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, (a, b) in enumerate([(0, 300), (300, 650), (650, 1000)]):
        made_up_rows(spark, a, b).coalesce(1).write.parquet(f"{path}/part{part}")
    return path


def add_batch(spark, folder, part, dest):
    spark.read.parquet(f"{folder}/part{part}").coalesce(1).write.mode("append").parquet(dest)


def streamed(spark, dest):
    stream = table_stream(spark, dest, "*.parquet", spark.read.parquet(dest).schema)
    return stream_source(spark, stream, "s", "t", ["id", "name", "amount", "ts"])


def batch_profile(spark, dest):
    src = ProfileSource.from_frames(spark, {("s", "t"): spark.read.parquet(dest)})
    p = Profiler(src)
    return p, sorted((tuple(r) for r in p.metrics().join(p.moments(), "cid", "left").select(*STREAM_PROFILE_COLUMNS).collect()), key=repr)


def test_stream_profile_resumes_and_matches_batch(spark, folder):
    root = work_dir(spark, "stream_test")
    dest = f"{root}/input"
    sink = SnapshotStore(spark, f"{root}/out")
    add_batch(spark, folder, 0, dest)
    add_batch(spark, folder, 1, dest)
    stream_profile(streamed(spark, dest), f"{root}/ck", sink).awaitTermination()
    first = len(sink.snapshots())
    add_batch(spark, folder, 2, dest)
    stream_profile(streamed(spark, dest), f"{root}/ck", sink).awaitTermination()
    assert len(sink.snapshots()) > first
    got = sorted((tuple(r) for r in sink.read().select(*STREAM_PROFILE_COLUMNS).collect()), key=repr)
    _, expected = batch_profile(spark, dest)
    assert got == expected


def test_stream_value_counts_match_batch(spark, folder):
    root = work_dir(spark, "stream_counts")
    dest = f"{root}/input"
    sink = SnapshotStore(spark, f"{root}/out")
    add_batch(spark, folder, 0, dest)
    stream_value_counts(streamed(spark, dest), f"{root}/ck", sink).awaitTermination()
    add_batch(spark, folder, 1, dest)
    add_batch(spark, folder, 2, dest)
    stream_value_counts(streamed(spark, dest), f"{root}/ck", sink).awaitTermination()
    got = sorted(((r.field, r.value, r.n) for r in sink.read().collect()), key=repr)
    p, _ = batch_profile(spark, dest)
    expected = sorted(
        ((r.field, r.value, r.n) for r in p.keyed(value_groups(p.groups)).collect()), key=repr
    )
    assert got == expected


def test_stream_upserts_leave_other_rows(spark, folder):
    root = work_dir(spark, "stream_upserts")
    dest = f"{root}/input"
    store = ReportStore(spark, f"{root}/report")
    add_batch(spark, folder, 0, dest)
    src = ProfileSource.from_frames(spark, {("other", "u"): spark.read.parquet(dest).select("id")})
    store.publish(Profiler(src).report())
    stream_report_upserts(streamed(spark, dest), f"{root}/ck", store).awaitTermination()
    add_batch(spark, folder, 1, dest)
    stream_report_upserts(streamed(spark, dest), f"{root}/ck", store).awaitTermination()
    rows = store.read().collect()
    assert sorted((r.table_schema, r.field) for r in rows) == [
        ("other", "id"), ("s", "amount"), ("s", "id"), ("s", "name"), ("s", "ts"),
    ]
    assert {r.rec_count for r in rows if r.table_schema == "s"} == {650}


def test_resumable_run_skips_finished_tables(spark, folder):
    frames = {("s", f"t{i}"): spark.read.parquet(f"{folder}/part{i}") for i in range(3)}
    tables = sorted(frames)

    def source_for(schema, table):
        return ProfileSource.from_frames(spark, {(schema, table): frames[(schema, table)]})

    root = work_dir(spark, "resume")
    run = ResumableRun(spark, ReportStore(spark, f"{root}/report"), f"{root}/progress")
    with pytest.raises(StopRequested):
        run.run(tables, source_for, stop_after=2)
    assert run.finished() == set(tables[:2])
    assert run.run(tables, source_for) == [tables[2]]
    one = ResumableRun(spark, ReportStore(spark, f"{root}/one"), f"{root}/one_progress")
    one.run(tables, source_for)
    assert sorted(run.store.read().collect(), key=repr) == sorted(one.store.read().collect(), key=repr)


@pytest.mark.parametrize(
    ("job", "schema", "table", "output"),
    [
        ("stream_table_profile", "store", "rentals", "profile"),
        ("stream_upsert_report", "staff", "pay_records", "report"),
        ("stream_value_frequencies", "store", "payments", "frequencies"),
    ],
)
def test_many_files_make_few_batches(spark, tmp_path, job, schema, table, output):
    # Each batch ends with a profile of all rows so far.
    made_up_rows(spark, 0, 900).repartition(9).write.parquet(f"{tmp_path}/{table}.parquet")
    columns = [(schema, table, name, i) for i, name in enumerate(["id", "name", "amount", "ts"], 1)]
    spark.createDataFrame(
        columns, "table_schema string, table_name string, column_name string, ordinal_position int"
    ).write.parquet(f"{tmp_path}/catalog_columns.parquet")
    spark.createDataFrame([], REPORT_SCHEMA).write.parquet(f"{tmp_path}/stored_report.parquet")
    rows = getattr(stream_jobs, job)(spark, str(tmp_path)).where("field = 'id'")
    assert rows.agg(F.sum("n" if "n" in rows.columns else "rec_count")).first()[0] == 900
    published = SnapshotStore(spark, f"{stream_jobs._progress(spark, job, str(tmp_path), table)}/{output}").snapshots()
    assert 1 < len(published) <= 5
