"""Per-column metrics computed from the described frequency table.

Each function groups by cid only, so Spark's partial aggregation reduces every map task to one
row per column before the (tiny) shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import TIMESTAMP_PATTERN, ratio_half_up


def _included(ignore_blanks: bool):
    return F.col("filled") if ignore_blanks else F.lit(True)


def column_stats(
    groups: DataFrame, precision: int = 4, ignore_blanks: bool = False, keys: Sequence[str] = ("cid",)
) -> DataFrame:
    """Order-free metrics of every column that has at least one row.

    rec_count, fill_count, fill_rate, cardinality, min/max/ave_length, is_numeric,
    is_timestamp, numeric_min/max, the raw sums behind the mean, and the timestamp range.
    Type inference reads every group, the NULL group included, unless ignore_blanks.
    """
    inc = _included(ignore_blanks)
    numeric_vote = F.when(inc, F.col("num_ok").cast("int"))
    ts_vote = F.when(inc, F.coalesce((F.col("pattern") == TIMESTAMP_PATTERN), F.lit(False)).cast("int"))
    agg = groups.groupBy(*keys).agg(
        F.sum("n").alias("rec_count"),
        F.sum(F.when(F.col("filled"), F.col("n")).otherwise(F.lit(0))).alias("fill_count"),
        F.count("head").alias("cardinality"),
        F.sum(F.when(F.col("head").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("_nonnull"),
        F.min("len").alias("min_length"),
        F.max("len").alias("max_length"),
        F.sum(F.col("len").cast("long") * F.col("n")).alias("_len_sum"),
        F.coalesce(F.min(numeric_vote), F.lit(0)).alias("is_numeric"),
        F.coalesce(F.min(ts_vote), F.lit(0)).alias("is_timestamp"),
        F.min(F.when(inc, F.col("x"))).alias("_x_min"),
        F.max(F.when(inc, F.col("x"))).alias("_x_max"),
        F.sum(F.when(inc, F.col("x") * F.col("n"))).alias("_x_sum"),
        F.sum(F.when(inc & F.col("x").isNotNull(), F.col("n"))).alias("_x_n"),
        F.min(F.when(inc, F.col("ts"))).alias("_ts_min"),
        F.max(F.when(inc, F.col("ts"))).alias("_ts_max"),
    )
    numeric = F.col("is_numeric") == 1
    timestamp = F.col("is_timestamp") == 1
    return agg.select(
        *keys,
        F.col("rec_count").cast("long").alias("rec_count"),
        F.col("fill_count").cast("long").alias("fill_count"),
        ratio_half_up(F.col("fill_count"), F.col("rec_count"), precision).alias("fill_rate"),
        F.col("cardinality").cast("long").alias("cardinality"),
        (F.col("rec_count") - F.col("_nonnull")).cast("long").alias("null_count"),
        F.col("min_length").cast("long").alias("min_length"),
        F.col("max_length").cast("long").alias("max_length"),
        ratio_half_up(F.col("_len_sum"), F.col("_nonnull"), precision).alias("ave_length"),
        F.col("is_numeric").cast("int").alias("is_numeric"),
        F.col("is_timestamp").cast("int").alias("is_timestamp"),
        F.when(numeric, F.col("_x_min")).alias("numeric_min"),
        F.when(numeric, F.col("_x_max")).alias("numeric_max"),
        F.when(numeric, F.try_divide(F.col("_x_sum"), F.col("_x_n"))).alias("_mean"),
        F.when(numeric, F.col("_x_n")).alias("_x_n"),
        F.when(timestamp, F.col("_ts_min")).alias("timestamp_min"),
        F.when(timestamp, F.col("_ts_max")).alias("timestamp_max"),
    )


def numeric_moments(groups: DataFrame, stats: DataFrame, precision: int = 4, ignore_blanks: bool = False) -> DataFrame:
    """Mean and population standard deviation of every numeric column, rounded half up.

    The deviation uses the centred second pass, sum(n * (x - mean)^2) / N, which does not
    cancel on large identifiers the way E[x^2] - E[x]^2 does.
    """
    inc = _included(ignore_blanks)
    means = stats.where(F.col("is_numeric") == 1).select("cid", "_mean", "_x_n")
    centred = (
        groups.where(inc & F.col("x").isNotNull())
        .join(F.broadcast(means), "cid")
        .groupBy("cid")
        .agg(
            F.sum(F.col("n") * (F.col("x") - F.col("_mean")) * (F.col("x") - F.col("_mean"))).alias("_m2"),
            F.max("_mean").alias("_mean"),
            F.max("_x_n").alias("_x_n"),
        )
    )
    return centred.select(
        "cid",
        F.round(F.col("_mean"), precision).alias("numeric_mean"),
        F.round(F.sqrt(F.try_divide(F.col("_m2"), F.col("_x_n"))), precision).alias("numeric_std_dev"),
    )
