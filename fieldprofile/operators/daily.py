"""Profile any run of days from small summaries, one for each day and column, without reading rows again.

A summary holds counts, extremes and sums that add up exactly, and two sketches that merge: a theta sketch of
the different values and a KLL sketch of the numbers. Its size does not depend on how many rows a day has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import (
    NUMERIC_REGEX, TIMESTAMP_PATTERN, mask_pattern, qcol, ratio_half_up, text_form, timestamp_value
)
from fieldprofile.operators.approx import POINTS, THETA_LG_ENTRIES

#: Size of the sketch of numbers; ranks are off by well under half a percent of the rows.
KLL_SIZE = 2000
#: Days that a rolling profile looks back on, its last day included.
RANGE_DAYS = 90


def daily_summaries(rows: DataFrame, time_col: str) -> DataFrame:
    """One summary for each day of time_col and column (field) of a table. Rows without a time have no day."""
    texts = [text_form(qcol(f.name), f.dataType).alias(str(i)) for i, f in enumerate(rows.schema.fields)]
    names = F.array(*map(F.lit, rows.columns))
    dated = rows.select(F.to_date(qcol(time_col)).alias("day"), *texts).where("day IS NOT NULL")
    v = F.col("v")
    number = F.when(v.rlike(NUMERIC_REGEX), v.try_cast("double"))
    time = F.when(mask_pattern(v) == TIMESTAMP_PATTERN, timestamp_value(v))
    cells = dated.unpivot("day", dated.columns[1:], "cid", "v").select(
        "day", F.get(names, F.col("cid").cast("int")).alias("field"), "v", number.alias("x"), time.alias("time"),
        F.octet_length("v").cast("long").alias("length"),
    )
    return cells.groupBy("day", "field").agg(
        F.count("*").alias("rec_count"),
        F.count("v").alias("not_null"),
        F.count_if(v != "").alias("fill_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.sum("length").alias("sum_length"),
        F.min(F.coalesce(v.rlike(NUMERIC_REGEX), F.lit(False)).cast("int")).alias("is_numeric"),
        F.min(F.coalesce(mask_pattern(v) == TIMESTAMP_PATTERN, F.lit(False)).cast("int")).alias("is_timestamp"),
        F.min("x").alias("least"),
        F.max("x").alias("greatest"),
        F.count("x").alias("numbers"),
        F.avg("x").alias("mean"),
        F.var_pop("x").alias("variance"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        # The sketch leaves out empty texts, which are values here.
        F.theta_sketch_agg(F.concat(F.lit("#"), v), THETA_LG_ENTRIES).alias("different"),
        F.kll_sketch_agg_double("x", KLL_SIZE).alias("ranks"),
    )


def rolling_profile(summaries: DataFrame, days: int = RANGE_DAYS) -> DataFrame:
    """A profile of the last `days` days at the end of every month that has rows: range_end, field and metrics.

    All is exact but cardinality (exact up to 2 ** THETA_LG_ENTRIES values, then within about 1%) and the
    quartiles, which are values of the column close to the exact rank.
    """
    months = summaries.select(F.last_day("day").alias("range_end")).distinct()
    last = F.date_add("day", days - 1)
    ends = F.transform(F.sequence(F.trunc("day", "month"), last, F.expr("INTERVAL 1 MONTH")), F.last_day)
    placed = summaries.withColumn("range_end", F.explode(ends)).where(F.col("range_end") <= last)
    # One row for each day of the range.
    part = F.struct("numbers", "mean", "variance")
    merged = placed.join(months, "range_end", "left_semi").groupBy("range_end", "field").agg(
        *(F.sum(name).alias(name) for name in ("rec_count", "not_null", "fill_count", "sum_length")),
        *(F.min(name).alias(name) for name in ("min_length", "is_numeric", "is_timestamp", "least", "first_time")),
        *(F.max(name).alias(name) for name in ("max_length", "greatest", "last_time")),
        F.collect_list(F.when(F.col("numbers") > 0, part)).alias("parts"),
        F.theta_union_agg("different", THETA_LG_ENTRIES).alias("different"),
        F.kll_merge_agg_double("ranks", KLL_SIZE).alias("ranks"),
    )
    numeric, timestamp = F.col("is_numeric") == 1, F.col("is_timestamp") == 1
    n = F.col("rec_count")
    mean = _total("parts", lambda p: p["numbers"] * p["mean"]) / n
    # Variance within the days and between them.
    spread = _total("parts", lambda p: p["numbers"] * (p["variance"] + F.pow(p["mean"] - F.col("centre"), F.lit(2)))) / n

    def quartile(j: int) -> Column:
        rank = F.floor((j * n + 2) / 4)
        return F.when(rank > 0, F.get("points", F.floor(POINTS * rank / n).cast("int") - 1))

    # A sketch gives values at fixed shares of the rows only, so the nearest of many is taken.
    shares = F.array(*(F.lit((i - 0.5) / POINTS) for i in range(1, POINTS + 1)))
    points = F.when(numeric, F.kll_sketch_get_quantile_double("ranks", shares))
    return merged.withColumns({"centre": F.when(numeric, mean), "points": points}).select(
        "range_end",
        "field",
        "rec_count",
        "fill_count",
        ratio_half_up(F.col("fill_count"), n, 4).alias("fill_rate"),
        F.theta_sketch_estimate("different").alias("cardinality"),
        "min_length",
        "max_length",
        ratio_half_up(F.col("sum_length"), F.col("not_null"), 4).alias("ave_length"),
        "is_numeric",
        "is_timestamp",
        F.when(numeric, F.col("least")).alias("numeric_min"),
        F.when(numeric, F.col("greatest")).alias("numeric_max"),
        F.round("centre", 4).alias("numeric_mean"),
        F.when(numeric, F.round(F.sqrt(spread), 4)).alias("numeric_std_dev"),
        quartile(1).alias("numeric_lower_quartile"),
        quartile(2).alias("numeric_median"),
        quartile(3).alias("numeric_upper_quartile"),
        F.when(timestamp, F.col("first_time")).alias("timestamp_min"),
        F.when(timestamp, F.col("last_time")).alias("timestamp_max"),
    )


def _total(parts: str, value) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda total, p: total + value(p))
