from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldprofile.functions.text import mask_pattern, ratio_half_up, text_form, truncate_text


def texts(spark, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], f"c {ddl}")
    dtype = df.schema["c"].dataType
    return [r.t for r in df.select(text_form(F.col("c"), dtype).alias("t")).collect()]


def test_double_text_has_no_exponent(spark):
    values = [1e-05, 1e7, 12.0, -0.0, float("nan"), 0.1, 123456789.123, -1.25e-4, None]
    assert texts(spark, values, "double") == [
        "0.00001", "10000000.0", "12.0", "0.0", "NaN", "0.1", "123456789.123", "-0.000125", None,
    ]


def test_boolean_decimal_date_timestamp_text(spark):
    assert texts(spark, [True, False, None], "boolean") == ["1", "0", None]
    from decimal import Decimal

    assert texts(spark, [Decimal("4.25"), Decimal("-3.10"), Decimal("0.00")], "decimal(7,2)") == [
        "4.25", "-3.10", "0.00",
    ]
    import datetime as dt

    assert texts(spark, [dt.date(2024, 1, 2)], "date") == ["2024-01-02"]
    stamps = [dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 0, 0, 500000)]
    assert texts(spark, stamps, "timestamp_ntz") == ["2024-01-01 10:00:00", "2024-01-01 10:00:00.5"]


def test_truncation_counts_characters_and_marks_by_bytes(spark):
    df = spark.createDataFrame([("é" * 60,), ("x" * 100,), ("x" * 101,), ("",), (None,)], "v string")
    got = [r.t for r in df.select(truncate_text(F.col("v"), 100).alias("t")).collect()]
    assert got == ["é" * 60 + "...", "x" * 100, "x" * 100 + "...", "", None]


def test_mask_keeps_other_characters(spark):
    df = spark.createDataFrame([("Card ",), ("555-0123",), ("Mérzo",)], "v string")
    got = [r.m for r in df.select(mask_pattern(F.col("v")).alias("m")).collect()]
    assert got == ["Aaaa ", "999-9999", "Aéaaa"]


def test_ratio_rounds_half_up_exactly(spark):
    row = spark.range(1).select(
        ratio_half_up(F.lit(3), F.lit(7), 4).alias("a"),
        ratio_half_up(F.lit(15), F.lit(100000), 4).alias("b"),
        ratio_half_up(F.lit(1), F.lit(0), 4).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (0.4286, 0.0002, None)
    assert isinstance(T.DoubleType(), T.DoubleType)
