"""Profiles that compare text blind to case and accents.

Spark's UNICODE_CI_AI collation is the Unicode Collation Algorithm at primary strength for the
root locale: 'Card', 'card' and 'CARD' are equal, 'Card ' is not. Grouping by a collated value
hashes its collation key, so it runs as an ordinary hash shuffle. Each group is shown by its
binary-smallest member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import truncated_pattern, truncate_text
from fieldprofile.operators.topk import LIST_SEPARATOR
from fieldprofile.session import bounded_tasks, materialize

COLLATION = "UNICODE_CI_AI"


def _ranked(groups: DataFrame, k: int, ascending: bool, name: str) -> DataFrame:
    from pyspark.sql import Window

    count_order = F.col("n").asc() if ascending else F.col("n").desc()
    window = Window.partitionBy("cid").orderBy(count_order, F.col("shown").asc_nulls_first())
    top = groups.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= k)
    return top.groupBy("cid").agg(
        F.expr(f"listagg(shown, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY _rank)").alias(name)
    )


def collated_groups(texts: DataFrame, collation: str = COLLATION) -> DataFrame:
    """Rows per column and group of equal texts, from (cid, text, n): cid, n, shown.

    Spark sorts collated texts to group them, with a slow comparison. Printable ASCII texts are equal under
    UNICODE_CI_AI exactly when they are in lower case, so they are grouped by that. Only in columns that also
    hold other texts, which may equal an ASCII one, are the groups compared under the collation.
    """
    text = F.col("text")
    other = text.rlike("[^ -~]") if collation == COLLATION else text.isNotNull()
    groups = texts.groupBy("cid", F.when(other, text).otherwise(F.lower(text)).alias("_g")).agg(
        F.sum("n").alias("n"), F.min("text").alias("shown"), F.max(other).alias("other")
    )
    groups = materialize(groups)
    # At most one row per column of the tables.
    mixed = F.broadcast(groups.where("other").select("cid").distinct())
    compared = groups.join(mixed, "cid", "left_semi").groupBy("cid", F.collate(F.col("shown"), collation).alias("_g"))
    return groups.join(mixed, "cid", "left_anti").select("cid", "n", "shown").unionByName(
        compared.agg(F.sum("n").alias("n"), F.min("shown").alias("shown")).select("cid", "n", "shown")
    )


def collated_profile(
    cells: DataFrame,
    max_char_length: int = 100,
    max_modes: int = 5,
    max_patterns: int = 5,
    collation: str = COLLATION,
) -> DataFrame:
    """Cardinality, modes and patterns with text compared under a collation.

    Input: (cid, v). Output: cid, cardinality, modes, popular_patterns, rare_patterns.
    Cells are first counted per binary value (map-side combined) and kept; the collated groups
    are then formed from those distinct values, so each collated regroup shuffles distinct
    values only and the source is scanned once.
    Patterns fold every ASCII letter to 'a' before they are compared.
    """
    with bounded_tasks(cells.sparkSession):
        distinct = materialize(cells.groupBy("cid", "v").agg(F.count(F.lit(1)).alias("n")))

    def groups(text: Column) -> DataFrame:
        return collated_groups(distinct.select("cid", text.alias("text"), "n"), collation)

    cardinality = groups(F.col("v")).where(F.col("shown").isNotNull()).groupBy("cid").agg(
        F.count(F.lit(1)).alias("cardinality")
    )
    values = groups(truncate_text(F.col("v"), max_char_length))
    patterns = groups(truncated_pattern(F.col("v"), max_char_length, fold_case=True))
    out = (
        distinct.select("cid").distinct()
        .join(cardinality, "cid", "left")
        .join(_ranked(values, max_modes, False, "modes"), "cid", "left")
        .join(_ranked(patterns, max_patterns, False, "popular_patterns"), "cid", "left")
        .join(_ranked(patterns, max_patterns, True, "rare_patterns"), "cid", "left")
    )
    return out.select(
        "cid",
        F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
        "modes",
        "popular_patterns",
        "rare_patterns",
    )
