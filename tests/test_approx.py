"""Approximate metrics stay within their stated bounds of the exact ones."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from fieldprofile.operators import approx
from fieldprofile.plans import jobs
from fieldprofile.session import settings
from fieldprofile.sources.tables import ProfileSource


def test_approx_cardinality_bound(spark, sf001):
    exact = {(r.table_name, r.field): r.cardinality for r in jobs.column_cardinality(spark, sf001).collect()}
    for r in jobs.approx_cardinality(spark, sf001).collect():
        true = exact[(r.table_name, r.field)]
        if true <= 100:
            assert r.approx_cardinality == true
        else:
            assert abs(r.approx_cardinality - true) <= 0.05 * true


def test_approx_quartiles_rank_bound(spark, sf001):
    p = jobs.profiler(spark, sf001)
    values = {}
    # Sorted numbers of each numeric column, gathered per column to check ranks exactly.
    numeric = p.stats.where(F.col("is_numeric") == 1).select("cid")
    rows = p.cells.join(numeric, "cid").select("cid", F.col("v").try_cast("double").alias("x")).collect()
    for r in rows:
        values.setdefault(r.cid, []).append(r.x)
    approx = {(r.table_name, r.field): r for r in jobs.approx_quartiles(spark, sf001).collect()}
    keys = {c.cid: (c.table_name, c.field) for c in p.source.columns}
    assert {keys[c] for c in values} == set(approx)
    for cid, xs in values.items():
        xs.sort()
        n = len(xs)
        got = approx[keys[cid]]
        assert got.lower <= got.median <= got.upper
        for j, value in zip((1, 2, 3), (got.lower, got.median, got.upper)):
            exact_rank = (j * n + 2) // 4
            lo, hi = bisect_left(xs, value) + 1, bisect_right(xs, value)
            assert lo <= hi, "estimate must be a value of the column"
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_approx_profile_matches_exact_elsewhere(spark, sf001):
    exact = {(r.table_name, r.field): r for r in jobs.profile_schema_replace(spark, sf001).collect()}
    approx = {(r.table_name, r.field): r for r in jobs.approx_profile_schema(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        for col in ("rec_count", "fill_count", "modes", "min_length", "max_length", "is_numeric",
                    "is_timestamp", "numeric_min", "numeric_max", "popular_patterns", "rare_patterns"):
            assert getattr(a, col) == getattr(e, col), (key, col)


def test_summaries_run_as_generated_code(spark):
    rooms = spark.range(1000).selectExpr(
        "concat('Room ', id) AS room", "id AS a", "id AS b", "id AS c", "CAST(id AS decimal(7,2)) AS d",
        "IF(id % 3 = 0, 'x', NULL) AS e", "CAST(timestamp_seconds(id) AS timestamp_ntz) AS f",
        "CAST(timestamp_seconds(id) AS timestamp_ntz) AS g",
    )
    cells = ProfileSource.from_frames(spark, {("s", "rooms"): rooms}).cells()
    # Without this setting Spark goes on, much more slowly, when its generated code does not compile.
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        row = approx.summaries(cells).where("cid = 0").first()
    assert {g["item"]: g["count"] for g in row.patterns} == {"Aaaa 9": 10, "Aaaa 99": 90, "Aaaa 999": 900}
