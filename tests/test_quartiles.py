import random

import pytest
from pyspark.sql import functions as F

from fieldprofile import ProfileSource, Profiler
from fieldprofile.operators.ranks import select_ranks


@pytest.mark.parametrize(
    "n,expected",
    [(1, (None, 1, 1)), (2, (1, 1, 2)), (5, (1, 3, 4)), (7, (2, 4, 5))],
)
def test_ranks_round_half_up(spark, n, expected):
    df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "x int")
    r = Profiler(ProfileSource.from_frames(spark, {("t", "q"): df})).report().first()
    assert (r.numeric_lower_quartile, r.numeric_median, r.numeric_upper_quartile) == expected


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_select_ranks_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    rows = []
    for g in range(4):
        for _ in range(rng.randint(1, 60)):
            # Heavy duplicates: few distinct values with large weights.
            rows.append((g, float(rng.randint(-5, 5)), rng.randint(1, 40)))
    values = spark.createDataFrame(rows, "g int, x double, w long")
    expected = {}
    targets = []
    for g in range(4):
        expanded = sorted(x for gg, x, w in rows if gg == g for _ in range(w))
        for t, r in enumerate([1, len(expanded) // 3, len(expanded)]):
            if r >= 1:
                targets.append((g, t, r))
                expected[(g, t)] = expanded[r - 1]
    target_df = spark.createDataFrame(targets, "g int, target int, rank long")
    found = select_ranks(values, ["g"], "x", "w", target_df, partitions=partitions).collect()
    assert {(r.g, r.target): r.value for r in found} == expected


def test_quartiles_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 1000).alias("x"))
    first = Profiler(ProfileSource.from_frames(spark, {("t", "a"): df})).report().first()
    again = Profiler(ProfileSource.from_frames(spark, {("t", "a"): df.repartition(13)})).report().first()
    assert (first.numeric_lower_quartile, first.numeric_median, first.numeric_upper_quartile) == (
        again.numeric_lower_quartile, again.numeric_median, again.numeric_upper_quartile,
    )
