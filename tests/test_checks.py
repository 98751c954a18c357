import itertools
import random

from fieldprofile.operators import checks


def test_repeated_rows_treat_null_and_nan_as_equal(spark):
    # Made-up rows for the test.
    nan = float("nan")
    rows = [(1, None, nan), (1, None, nan), (2, "a", 0.0), (2, "a", -0.0), (3, "b", 1.0)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    r = checks.repeated_rows(df).first()
    assert (r.rec_count, r.distinct_rows, r.repeated_groups) == (5, 3, 2)


def brute_minimal_sets(rows, ncols, max_size=3):
    unique = []
    for size in range(1, max_size + 1):
        for combo in itertools.combinations(range(ncols), size):
            if any(set(u) <= set(combo) for u in unique):
                continue
            keys = [tuple(r[i] for i in combo) for r in rows]
            if len(set(keys)) == len(keys):
                unique.append(combo)
    return unique


def test_minimal_unique_sets_match_brute_force(spark):
    # Made-up random rows for the test.
    rng = random.Random(7)
    rows = list({(i, rng.randint(0, 3), rng.choice(["x", "y", None]), rng.randint(0, 1), i % 5) for i in range(40)})
    cols = ["id", "a", "b", "c", "d"]
    df = spark.createDataFrame(rows, "id int, a int, b string, c int, d int")
    got = checks.minimal_unique_sets(df, cols, 3)
    expected = [tuple(cols[i] for i in combo) for combo in brute_minimal_sets(rows, 5)]
    assert sorted(got) == sorted(expected)


def test_table_with_repeated_rows_has_no_unique_set(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "x int, y string")
    assert checks.minimal_unique_sets(df, ["x", "y"]) == []


def test_null_counts_and_unique_values(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (2, None)], "k int, v string")
    counts = {r.column_name: r.null_rows for r in checks.null_counts(df, ["k", "v"]).collect()}
    assert counts == {"k": 0, "v": 2}
    assert [(r.value, r.n) for r in checks.check_unique(df, "k").collect()] == [("1", 2)]


def test_report_assertions_without_id_column(spark):
    df = spark.createDataFrame(
        [("s", "t", "a"), ("s", "t", "a"), ("s", "t", "b")], "table_schema string, table_name string, field string"
    )
    got = {r.test_name: (r.status, r.failures) for r in checks.run_report_assertions(spark, df, ["table_schema", "table_name", "field"]).collect()}
    assert got == {
        "unique_id": ("error", None),
        "not_null_id": ("error", None),
        "unique_combination_table_schema_table_name_field": ("fail", 1),
    }
