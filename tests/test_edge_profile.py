"""The eight hand-made rows of the edge fixture and their expected profile."""

import datetime as dt

import pytest

from fieldprofile import ProfileSource, Profiler

EDGE_SCHEMA = (
    "id int, num_text string, num_null int, code string, name string, ts_text string, day date, "
    "all_null string, long_text string"
)


@pytest.fixture(scope="module")
def edge_report(spark):
    # Made-up rows for the test: names, codes and texts are invented.
    long_text = ["é" * 60, "x" * 101, "x" * 100 + "y", "x" * 100, "a", "a", "a", "b"]
    num_text = ["10", "9", "-2.5", "+7", "100", "9", "3", "0"]
    num_null = [1, 2, None, 4, 5, 6, 7, 8]
    code = ["12-34", "56-78", "1e5", "12:30", "1,000", "12-34", "7", "8"]
    name = ["Ann", "ann", "Änn", "", None, None, "Bob", " "]
    rows = [
        (
            i + 1, num_text[i], num_null[i], code[i], name[i],
            f"2024-01-0{i + 1} 10:00:00", dt.date(2024, 1, i + 1), None, long_text[i],
        )
        for i in range(8)
    ]
    df = spark.createDataFrame(rows, EDGE_SCHEMA)
    source = ProfileSource.from_frames(spark, {("t", "edge"): df})
    return {r.field: r for r in Profiler(source).report().collect()}


COUNTS = {
    # field: rec_count, fill_count, cardinality, min_length, max_length, ave_length, is_numeric, is_timestamp
    "id": (8, 8, 8, 1, 1, 1.0, 1, 0),
    "num_text": (8, 8, 7, 1, 4, 1.875, 1, 0),
    "num_null": (8, 7, 7, 1, 1, 1.0, 0, 0),
    "code": (8, 8, 7, 1, 5, 3.75, 0, 0),
    "name": (8, 5, 6, 0, 4, 2.3333, 0, 0),
    "ts_text": (8, 8, 8, 19, 19, 19.0, 0, 1),
    "day": (8, 8, 8, 10, 10, 10.0, 0, 0),
    "all_null": (8, 0, 0, None, None, None, 0, 0),
    "long_text": (8, 8, 6, 1, 120, 53.25, 0, 0),
}


@pytest.mark.parametrize("field", sorted(COUNTS))
def test_counts_and_flags(edge_report, field):
    r = edge_report[field]
    got = (
        r.rec_count, r.fill_count, r.cardinality, r.min_length, r.max_length,
        r.ave_length, r.is_numeric, r.is_timestamp,
    )
    assert got == COUNTS[field]


def test_numeric_statistics(edge_report):
    r = edge_report["id"]
    assert (r.numeric_min, r.numeric_max, r.numeric_mean, r.numeric_std_dev) == (1, 8, 4.5, 2.2913)
    assert (r.numeric_lower_quartile, r.numeric_median, r.numeric_upper_quartile) == (2, 4, 6)
    r = edge_report["num_text"]
    assert (r.numeric_min, r.numeric_max, r.numeric_mean, r.numeric_std_dev) == (-2.5, 100, 16.9375, 31.6844)
    assert (r.numeric_lower_quartile, r.numeric_median, r.numeric_upper_quartile) == (0, 7, 9)
    assert edge_report["code"].numeric_min is None


def test_lists(edge_report):
    assert edge_report["num_text"].modes == "9, +7, -2.5, 0, 10"
    assert edge_report["num_text"].popular_patterns == "9, +9, -9.9, 99, 999"
    assert edge_report["num_text"].rare_patterns == "+9, -9.9, 99, 999, 9"
    assert edge_report["num_null"].modes == "1, 2, 4, 5"
    assert edge_report["code"].modes == "12-34, 1,000, 12:30, 1e5, 56-78"
    assert edge_report["code"].popular_patterns == "99-99, 9, 9,999, 99:99, 9a9"
    assert edge_report["name"].modes == ",  , Ann, Bob"
    assert edge_report["name"].popular_patterns == "Aaa, ,  , aaa"
    assert edge_report["name"].rare_patterns == ",  , aaa, Äaa"
    assert edge_report["all_null"].modes is None
    assert edge_report["all_null"].popular_patterns is None
    x100 = "x" * 100
    assert edge_report["long_text"].modes == f"a, {x100}..., b, {x100}, {'é' * 60}..."
    a100 = "a" * 100
    assert edge_report["long_text"].popular_patterns == f"a, {a100}..., {a100}, {'é' * 60}..."
    assert edge_report["long_text"].rare_patterns == f"{a100}, {'é' * 60}..., {a100}..., a"


def test_timestamp_range(edge_report):
    r = edge_report["ts_text"]
    assert (r.timestamp_min, r.timestamp_max) == (
        dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 8, 10, 0),
    )
    assert edge_report["day"].timestamp_min is None


def test_empty_table_keeps_one_row_per_column(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = Profiler(ProfileSource.from_frames(spark, {("t", "empty"): df})).report().collect()
    assert [(r.field, r.rec_count, r.fill_count, r.cardinality, r.is_numeric, r.modes) for r in rows] == [
        ("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None),
    ]


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, field int, a_dummy_id int")
    rows = Profiler(ProfileSource.from_frames(spark, {("t", "odd names"): df})).report().collect()
    assert sorted(r.field for r in rows) == ["a.b", "a_dummy_id", "field"]


def test_exponent_doubles_are_numeric(spark):
    df = spark.createDataFrame([(1e7,), (1e-4,)], "d double")
    r = Profiler(ProfileSource.from_frames(spark, {("t", "d"): df})).report().first()
    assert r.is_numeric == 1 and r.modes == "0.0001, 10000000.0"


def test_trailing_newline_is_not_numeric(spark):
    # Made-up text with a trailing newline.
    df = spark.createDataFrame([("12\n",)], "v string")
    assert Profiler(ProfileSource.from_frames(spark, {("t", "v"): df})).report().first().is_numeric == 0


def test_impossible_date_keeps_flag_but_no_range(spark):
    df = spark.createDataFrame([("2024-13-45 99:00:00",)], "v string")
    r = Profiler(ProfileSource.from_frames(spark, {("t", "v"): df})).report().first()
    assert (r.is_timestamp, r.timestamp_min, r.timestamp_max) == (1, None, None)
