"""Ranked lists per column: modes and the most and least common patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def ranked_list(groups: DataFrame, item: str, k: int, ascending: bool, name: str) -> DataFrame:
    """The k first items of each column joined by ', ', as (cid, name).

    Items are ordered by count (descending unless ascending), then by the item in binary
    code-point order with NULL first. A NULL item takes its slot but is not shown; the list is
    NULL when no kept item is non-NULL. `row_number() <= k` plans a partial WindowGroupLimit
    before the shuffle, so each map task sends at most k rows per column.
    """
    count_order = F.col("n").asc() if ascending else F.col("n").desc()
    window = Window.partitionBy("cid").orderBy(count_order, F.col("_item").asc_nulls_first())
    top = groups.select("cid", F.col(item).alias("_item"), "n").withColumn(
        "_rank", F.row_number().over(window)
    ).where(F.col("_rank") <= k)
    return top.groupBy("cid").agg(
        F.expr(f"listagg(_item, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY _rank)").alias(name)
    )


def modes(values: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent truncated values of each column: (cid, modes)."""
    return ranked_list(values, "value", k, ascending=False, name="modes")


def popular_patterns(patterns: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent patterns of each column: (cid, popular_patterns)."""
    return ranked_list(patterns, "pattern", k, ascending=False, name="popular_patterns")


def rare_patterns(patterns: DataFrame, k: int = 5) -> DataFrame:
    """The k least frequent patterns of each column: (cid, rare_patterns)."""
    return ranked_list(patterns, "pattern", k, ascending=True, name="rare_patterns")
