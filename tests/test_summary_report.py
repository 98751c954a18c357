"""A report from summaries against exact counts, within its bounds."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fieldprofile.functions.text import truncated_pattern
from fieldprofile.plans import jobs
from fieldprofile.plans.profile import Profiler
from fieldprofile.sources.tables import ProfileSource

EXACT = ["rec_count", "fill_count", "fill_rate", "min_length", "max_length", "ave_length", "is_numeric", "is_timestamp",
         "numeric_min", "numeric_max", "numeric_mean", "numeric_std_dev", "timestamp_min", "timestamp_max"]


def texts(rng, n):
    """Letters and digits mixed at random: as many patterns as values."""
    return ["".join(rng.choice("aA1-") for _ in range(12)) for _ in range(n)]


def test_summary_report_within_bounds(spark):
    rng = random.Random(4)
    n = 30_000
    flat, skewed = texts(rng, n), rng.choices(["top", "Next", "3rd", None, "fifth one", "x1"], [30, 20, 10, 9, 8, 7], k=n)
    rows = [
        (i, flat[i], skewed[i] if rng.random() < 0.7 else flat[i], rng.choice([None, "", "a", "B", "1"]))
        for i in range(n)
    ]
    frame = spark.createDataFrame(rows, "id int, flat string, skewed string, few string").repartition(6)
    source = ProfileSource.from_frames(spark, {("s", "t"): frame, ("s", "none"): frame.limit(0)})
    got = {(r.table_name, r.field): r for r in jobs.summary_report(Profiler(source)).collect()}
    want = {(r.table_name, r.field): r for r in Profiler(source).report().collect()}
    assert got.keys() == want.keys() and len(got) == 8
    for key, row in got.items():
        exact = want[key]
        assert [row[c] for c in EXACT] == [exact[c] for c in EXACT], key
        assert abs(row.cardinality - exact.cardinality) <= 0.05 * exact.cardinality
    for name in ("modes", "popular_patterns", "rare_patterns"):
        assert got["t", "few"][name] == want["t", "few"][name]
    patterns = frame.select(*(truncated_pattern(F.col(c), 100).alias(c) for c in ("flat", "skewed"))).collect()
    for field, column in (("flat", 1), ("skewed", 2)):
        for name, groups in (
            ("modes", Counter(r[column] for r in rows)), ("popular_patterns", Counter(r[field] for r in patterns))
        ):
            counts = sorted(groups.values(), reverse=True)
            shown = got["t", field][name].split(", ")
            assert len(set(shown)) == len(shown) == (4 if None in dict(groups.most_common(5)) else 5)
            assert all(groups[g] >= counts[4] - 0.01 * n for g in shown)
            assert all(g in (None, *shown) for g, m in groups.items() if m > counts[4] + 0.01 * n)
        groups = Counter(r[field] for r in patterns)
        rare = got["t", field].rare_patterns.split(", ")
        assert len(set(rare)) == 5 and all(groups[g] <= min(groups.values()) + 0.01 * n for g in rare)


def test_no_value_is_shuffled(spark):
    frame = spark.createDataFrame([(1, "a")], "id int, v string")
    source = ProfileSource.from_frames(spark, {("s", "t"): frame})
    plan = jobs.approx.summaries(source.cells())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(cid" in plan
