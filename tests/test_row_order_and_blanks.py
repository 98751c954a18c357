"""Quartiles in row order and types without blank cells, against values worked out by hand."""

from fieldprofile import ProfileOptions, Profiler
from fieldprofile.operators.quartiles import positional_quartiles
from fieldprofile.sources.tables import ProfileSource


def test_quartiles_are_the_values_found_at_ranks_in_key_order(spark):
    # In key order the values are 50, 10, 40, 20, 30; the ranks of five rows are 1, 3 and 4.
    rows = [(3, 40), (1, 50), (5, 30), (2, 10), (4, 20)]
    table = spark.createDataFrame(rows, "key long, v long").repartition(3)
    assert [tuple(r) for r in positional_quartiles(table, "key", [(7, "v")]).collect()] == [(7, 50.0, 40.0, 20.0)]


def test_a_single_row_has_no_lower_quartile(spark):
    table = spark.createDataFrame([(1, 9)], "key long, v long")
    assert [tuple(r) for r in positional_quartiles(table, "key", [(0, "v")]).collect()] == [(0, None, 9.0, 9.0)]


def test_blank_cells_hide_a_numeric_column_unless_ignored(spark):
    table = spark.createDataFrame([("12",), ("",), ("7",), (None,)], "v string")
    source = ProfileSource.from_frames(spark, {("made", "up"): table})
    assert Profiler(source).report().first().is_numeric == 0
    assert Profiler(source, ProfileOptions(ignore_blanks=True)).report().first().is_numeric == 1
