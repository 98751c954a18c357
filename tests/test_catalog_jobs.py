"""Columns found from the catalog, and correlations, against the files read without Spark."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fieldprofile.plans import jobs


def test_scan_lists_the_stored_columns_of_the_schema(spark, sf001):
    got = {}
    for r in jobs.scan_schema(spark, sf001).collect():
        got.setdefault(r.table_name, set()).add(r.column_name)
    assert got == {t: set(pq.read_schema(f"{sf001}/{t}.parquet").names) for t in ("departments", "staff_members", "pay_records")}


def test_catalog_and_files_are_compared_by_column(spark, sf001):
    rows = jobs.catalog_file_reconcile(spark, sf001).collect()
    listed = pd.read_parquet(f"{sf001}/catalog_columns.parquet")
    listed = listed[listed.table_schema.isin(["staff", "store"])]
    assert {(r.table_name, r.column_name) for r in rows if r.in_catalog} == set(zip(listed.table_name, listed.column_name))
    for r in rows:
        assert r.in_data == (r.column_name in pq.read_schema(f"{sf001}/{r.table_name}.parquet").names)


def test_correlations_match_pandas(spark, sf001):
    rows = [r for r in jobs.numeric_correlations(spark, sf001).collect() if r["corr"] is not None]
    assert rows
    for r in rows:
        table = pd.read_parquet(f"{sf001}/{r.table_name}.parquet")
        expected = table[r.field_a].astype(float).corr(table[r.field_b].astype(float))
        assert r["corr"] == pytest.approx(expected, abs=1e-3)
