from pyspark.sql import functions as F

from fieldprofile.plans.store import ReportStore
from fieldprofile.report import REPORT_COLUMNS, REPORT_SCHEMA
from fieldprofile.session import work_dir


def report_rows(spark, keys, rec_count):
    # Made-up report rows for the test.
    rows = []
    for table, field in keys:
        row = {c: None for c in REPORT_COLUMNS}
        row.update(ver="1.0.0", table_schema="s", table_name=table, field=field, rec_count=rec_count,
                   fill_count=0, is_numeric=0, is_timestamp=0)
        rows.append(tuple(row[c] for c in REPORT_COLUMNS))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def stored(spark, name):
    store = ReportStore(spark, work_dir(spark, name))
    store.publish(report_rows(spark, [("t", "a"), ("t", "b"), ("u", "a")], 1))
    return store


def test_upsert_replaces_only_refreshed_keys(spark):
    store = stored(spark, "upsert")
    store.upsert(report_rows(spark, [("t", "a")], 2))
    got = {(r.table_name, r.field): r.rec_count for r in store.read().collect()}
    assert got == {("t", "a"): 2, ("t", "b"): 1, ("u", "a"): 1}


def test_upsert_twice_equals_once(spark):
    store = stored(spark, "upsert_twice")
    new = report_rows(spark, [("t", "a"), ("v", "z")], 5)
    store.upsert(new)
    once = sorted(store.read().collect())
    store.upsert(new)
    assert sorted(store.read().collect()) == once


def test_append_and_replace(spark):
    store = stored(spark, "append")
    store.append(report_rows(spark, [("t", "a")], 2))
    assert store.read().count() == 4
    store.replace(report_rows(spark, [("t", "a")], 3))
    assert [r.rec_count for r in store.read().collect()] == [3]


def test_upsert_removes_every_stored_duplicate_of_a_key(spark):
    store = ReportStore(spark, work_dir(spark, "dups"))
    store.publish(report_rows(spark, [("t", "a"), ("t", "a"), ("u", "a")], 1))
    store.upsert(report_rows(spark, [("t", "a")], 9))
    got = sorted((r.table_name, r.rec_count) for r in store.read().collect())
    assert got == [("t", 9), ("u", 1)]


def test_unpublished_store_reads_empty(spark):
    store = ReportStore(spark, work_dir(spark, "empty"))
    assert store.read().count() == 0
    assert store.read().columns == list(REPORT_COLUMNS)
    assert store.read().where(F.col("rec_count") > 0).count() == 0
