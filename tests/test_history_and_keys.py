"""Reports finished from a stored stage, kept per load or compared; foreign keys and type exceptions."""

from pyspark.sql import functions as F

from fieldprofile.operators.analysis import report_drift
from fieldprofile.plans import jobs
from fieldprofile.report import KEY, PROFILE_COLUMNS


def rows(frame, columns=PROFILE_COLUMNS):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_report_from_first_stage_equals_the_report_in_one_go(spark, sf001):
    whole = jobs.profile_all_schemas(spark, sf001)
    assert rows(jobs.profile_from_first_stage(spark, sf001)) == rows(whole)


def test_last_load_covers_the_whole_table(spark, sf001):
    history = jobs.profile_history_by_load(spark, sf001).cache()
    years = [r.load_year for r in history.select("load_year").distinct().orderBy("load_year").collect()]
    whole = jobs.profiler(spark, sf001, schemas="store", table_name="payments").profile()
    assert rows(history.where(F.col("load_year") == years[-1])) == rows(whole)
    counts = [history.where((F.col("load_year") == y) & (F.col("field") == "amount")).first().rec_count for y in years]
    assert len(years) > 1 and counts == sorted(set(counts))


def test_drift_names_what_changed(spark, sf001):
    fresh = jobs.profiler(spark, sf001, schemas="staff", table_name="departments").report().cache()
    fields = sorted(r.field for r in fresh.collect())
    stored = fresh.where(F.col("field") != fields[0]).withColumn(
        "rec_count", F.when(F.col("field") == fields[1], F.col("rec_count") - 2).otherwise(F.col("rec_count"))
    )
    gone = stored.where(F.col("field") == fields[1]).withColumn("field", F.lit("gone"))
    got = {r.field: r for r in report_drift(fresh, stored.unionByName(gone)).collect()}
    assert (got[fields[0]].status, got[fields[0]].changed_metrics) == ("new", None)
    assert (got[fields[1]].changed_metrics, got[fields[1]].rec_count_change) == (["rec_count"], 2)
    assert (got["gone"].status, got["gone"].rec_count_change) == ("dropped", None)
    assert all((got[f].status, got[f].changed_metrics) == ("same", []) for f in fields[2:])


def test_foreign_keys_match_brute_force(spark, sf001):
    found = {tuple(r) for r in jobs.foreign_key_discovery(spark, sf001).collect()}
    cells, tables = {}, {}
    for table in jobs.source(spark, sf001).tables:
        tables[table.table_name] = table.frame.distinct().count()
    for r in jobs.text_values(spark, sf001).collect():
        cells.setdefault(tuple(r[k] for k in KEY), []).append(r.v)
    keys = {k: set(v) for k, v in cells.items() if all(v) and len(set(v)) == tables[k[1]]}
    expected = set()
    for column, values in cells.items():
        filled = [v for v in values if v]
        for key, known in keys.items():
            orphans = sum(v not in known for v in filled)
            if filled and key[:2] != column[:2] and orphans * 20 <= len(filled):
                expected.add((*column, *key, len(filled), orphans))
    assert found == expected and found
