"""Value and pattern frequency tables: the one large shuffle of a profile.

The frequency table holds one row per column and distinct whole value. Values up to the
truncation limit in bytes are grouped by their text; longer values are grouped by their first
max_char_length characters plus a SHA-256 digest of the whole text, so the shuffle never
carries more than the limit of any value while distinct counts stay exact. Counting is a hash
aggregation with a map-side partial phase, so a value held by a third of the rows reaches the
shuffle once per map task.

Everything else in a profile is derived from this table, most of it per distinct value rather
than per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import (
    NUMERIC_REGEX,
    TIMESTAMP_PATTERN,
    TRUNCATION_MARK,
    mask_pattern,
    timestamp_value,
    truncate_text,
    truncated_pattern,
)


def frequency_table(cells: DataFrame, max_char_length: int, keys: Sequence[str] = ("cid",)) -> DataFrame:
    """Count rows per column and distinct whole value; other keys than cid count each column in parts.

    Input: (cid, v). Output: cid, head (the value, or its first max_char_length characters
    when it is longer in bytes), digest (SHA-256 of a long value, NULL otherwise), n (rows),
    len (UTF-8 byte length), num_long and x_long (numeric test and value of a long value, read
    before truncation). The NULL cells of a column form one group with head NULL.
    """
    return uncounted(cells, max_char_length, keys).groupBy(*keys, "head", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("len").alias("len"),
        F.max("num_long").alias("num_long"),
        F.max("x_long").alias("x_long"),
    )


def add_frequencies(first: DataFrame, second: DataFrame) -> DataFrame:
    """The frequency table of two sets of rows together, from the table of each."""
    return sum_frequencies(first.unionByName(second))


def sum_frequencies(tables: DataFrame) -> DataFrame:
    """One frequency table from the rows of several."""
    return tables.groupBy("cid", "head", "digest").agg(
        F.sum("n").alias("n"),
        F.max("len").alias("len"),
        F.max("num_long").alias("num_long"),
        F.max("x_long").alias("x_long"),
    )


def uncounted(cells: DataFrame, max_char_length: int, keys: Sequence[str] = ("cid",)) -> DataFrame:
    """The columns of frequency_table for every cell, each a group of one row."""
    long_value = F.octet_length("v") > max_char_length
    return cells.select(
        *keys,
        F.when(long_value, F.substring("v", 1, max_char_length)).otherwise(F.col("v")).alias("head"),
        F.when(long_value, F.unhex(F.sha2("v", 256))).alias("digest"),
        F.octet_length("v").alias("len"),
        F.when(long_value, F.col("v").rlike(NUMERIC_REGEX)).alias("num_long"),
        F.when(long_value & F.col("v").rlike(NUMERIC_REGEX), F.col("v").try_cast("double")).alias(
            "x_long"
        ),
        F.lit(1).cast("long").alias("n"),
    )


def describe_groups(freq: DataFrame, keys: Sequence[str] = ("cid",)) -> DataFrame:
    """Add, per distinct value, what the metrics read from it.

    value: the truncated value shown in modes; pattern: its character pattern; filled: neither
    NULL nor ''; num_ok: the whole value is a plain decimal number; x: that number;
    ts: the value read as a date-time when its pattern is the whole-second shape.
    """
    is_long = F.col("digest").isNotNull()
    value = F.when(is_long, F.concat("head", F.lit(TRUNCATION_MARK))).otherwise(F.col("head"))
    pattern = F.when(is_long, F.concat(mask_pattern(F.col("head")), F.lit(TRUNCATION_MARK))).otherwise(
        mask_pattern(F.col("head"))
    )
    num_ok = F.coalesce(
        F.when(is_long, F.col("num_long")).otherwise(F.col("head").rlike(NUMERIC_REGEX)), F.lit(False)
    )
    return freq.select(
        *keys,
        "head",
        "digest",
        "n",
        "len",
        value.alias("value"),
        pattern.alias("pattern"),
        (F.col("head").isNotNull() & (F.col("head") != "")).alias("filled"),
        num_ok.alias("num_ok"),
        F.when(num_ok, F.when(is_long, F.col("x_long")).otherwise(F.col("head").try_cast("double"))).alias(
            "x"
        ),
        F.when(pattern == TIMESTAMP_PATTERN, timestamp_value(F.col("head"))).alias("ts"),
    )


def value_groups(groups: DataFrame) -> DataFrame:
    """Rows per column and truncated value: (cid, value, n), NULL as its own group.

    Values within the limit are already groups of their own; only long values that share
    their first characters merge, so only those are regrouped.
    """
    short = groups.where(F.col("digest").isNull()).select("cid", "value", "n")
    merged = (
        groups.where(F.col("digest").isNotNull())
        .groupBy("cid", "value")
        .agg(F.sum("n").alias("n"))
    )
    return short.unionByName(merged)


def pattern_groups(groups: DataFrame) -> DataFrame:
    """Rows per column and character pattern: (cid, pattern, n), NULL as its own group."""
    return groups.groupBy("cid", "pattern").agg(F.sum("n").alias("n"))


def truncated_values(cells: DataFrame, max_char_length: int) -> DataFrame:
    """Each cell cut to the limit, as (cid, value)."""
    return cells.select("cid", truncate_text(F.col("v"), max_char_length).alias("value"))


def cell_patterns(cells: DataFrame, max_char_length: int) -> DataFrame:
    """Each cell's character pattern, cut as its truncated value, as (cid, pattern)."""
    return cells.select("cid", truncated_pattern(F.col("v"), max_char_length).alias("pattern"))
