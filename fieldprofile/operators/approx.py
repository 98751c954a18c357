"""Approximate metrics that avoid the large value shuffle.

Each is a per-column aggregation over the cell frame whose buffers are mergeable sketches, so
map tasks combine their rows before a shuffle of one small row per column and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import NUMERIC_REGEX, mask_pattern, truncate_text
from fieldprofile.operators.topk import LIST_SEPARATOR

# Theta sketch size, as log2 of its nominal entries (16384). The sketch is exact while a column
# has fewer distinct values than that, and its relative standard error beyond is about 0.8%.
THETA_LG_ENTRIES = 14

# percentile_approx accuracy: the rank error is at most N / accuracy.
PERCENTILE_ACCURACY = 10_000
# Evenly spaced points of a column's values from which quartiles are picked.
POINTS = 400
# Distinct values that the most-frequent sketch follows per column; it is exact up to about that many.
TRACKED_VALUES = 10_000
# Groups taken from that sketch. A column with more groups than this has rare ones among the last of
# them, since the last of so many holds less than half a percent of the rows.
LISTED_GROUPS = 256
# Groups picked at random among all different ones, for columns whose groups are all too rare to list.
PICKED_GROUPS = 8
# Only one hash in 16 is below this one. Among more groups than are listed one always is, but for a chance
# of 1 in 10 million, and the others need no comparing.
LOW_HASH = -(1 << 63) + (1 << 60)


def _cardinality(lg_entries: int) -> Column:
    # A '#' is prefixed because the sketch ignores empty strings, while '' is a value here.
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), F.col("v")), lg_entries)
    return F.theta_sketch_estimate(sketch).cast("long").alias("approx_cardinality")


def _with_numbers(cells: DataFrame) -> DataFrame:
    """The cells with _plain, whether a cell is a plain number, and _x, that number.

    Other text is never cast: each failed cast costs an exception, which takes longer than all the rest.
    """
    plain = F.coalesce(F.col("v").rlike(NUMERIC_REGEX), F.lit(False))
    return cells.withColumn("_plain", plain).withColumn("_x", F.when(F.col("_plain"), F.col("v").try_cast("double")))


def _points(accuracy: int) -> list[Column]:
    """What _quartiles reads, from the columns that _with_numbers adds."""
    fractions = [(i - 0.5) / POINTS for i in range(1, POINTS + 1)]
    return [
        F.min(F.col("_plain").cast("int")).alias("_numeric"),
        F.count("_x").alias("_n"),
        F.percentile_approx("_x", fractions, accuracy).alias("_points"),
    ]


def _quartiles() -> list[Column]:
    """The point nearest to each exact rank, floor((j * N + 2) / 4); a rank of 0 has no value."""
    columns = []
    for j, name in enumerate(("lower", "median", "upper"), start=1):
        rank = F.floor((j * F.col("_n") + 2) / 4)
        spot = F.floor(F.lit(POINTS) * rank / F.col("_n")).cast("int")
        value = F.when((F.col("_numeric") == 1) & (rank > 0), F.get("_points", spot - 1))
        columns.append(value.alias(name))
    return columns


def approx_cardinality(cells: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL values per column: (cid, approx_cardinality)."""
    return cells.groupBy("cid").agg(_cardinality(lg_entries))


def approx_quartiles(cells: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated quartiles of the columns whose every cell is a plain number.

    Returns (cid, lower, median, upper). Every value is one of the column's, and its rank is within
    0.01 * N of the exact one, for columns of any length.
    """
    return _with_numbers(cells).groupBy("cid").agg(*_points(accuracy)).where("_numeric = 1").select("cid", *_quartiles())


def sketched_profile(cells: DataFrame) -> DataFrame:
    """Estimated cardinality and quartiles in one pass: (cid, approx_cardinality, lower, median, upper)."""
    sketches = _with_numbers(cells).groupBy("cid").agg(_cardinality(THETA_LG_ENTRIES), *_points(PERCENTILE_ACCURACY))
    return sketches.select("cid", "approx_cardinality", *_quartiles())


def approx_modes(
    cells: DataFrame, max_char_length: int = 100, k: int = 5, tracked: int = TRACKED_VALUES
) -> DataFrame:
    """Estimated most frequent truncated values per column: (cid, modes, estimated_counts).

    One mergeable sketch per column follows up to `tracked` values; a value that holds a larger share of
    the rows than about 1 / tracked is never lost, however its rows are spread over tasks. NULL cells are
    not counted.
    """
    values = cells.select("cid", truncate_text(F.col("v"), max_char_length).alias("value")).where(
        F.col("value").isNotNull()
    )
    top = values.groupBy("cid").agg(F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("_top"))
    ranked = F.array_sort(F.transform("_top", lambda x: F.struct((-x["count"]).alias("n"), x["item"].alias("item"))))
    return top.select("cid", ranked.alias("_top")).select(
        "cid",
        F.array_join(F.transform("_top", lambda x: x["item"]), LIST_SEPARATOR).alias("modes"),
        F.array_join(F.transform("_top", lambda x: (-x["n"]).cast("string")), ", ").alias("estimated_counts"),
    )


def summaries(cells: DataFrame, max_char_length: int = 100) -> DataFrame:
    """One pass for everything in a report that may be estimated, one small row per column and task.

    Returns (cid, approx_cardinality, lower, median, upper, values, other_values, patterns, other_patterns).
    values and patterns list (item, count) for the most frequent truncated values and patterns, NULL left
    out. A list is complete and exact up to LISTED_GROUPS groups. Beyond, a count is within 0.001 of the
    column's rows, and groups rarer than that may be missing; the other lists hold a few of all groups.
    """

    def groups(name: str) -> list[Column]:
        top = f"approx_top_k(_{name}, {LISTED_GROUPS}, {TRACKED_VALUES}) FILTER (WHERE _{name} IS NOT NULL)"
        group = F.col(f"_{name}")
        # The least hash of a group does not depend on how many rows hold it.
        hashes = [F.xxhash64(F.lit(i), group) for i in range(PICKED_GROUPS)]
        picked = [
            F.min(F.when(group.isNotNull() & (h < LOW_HASH), F.struct(h.alias("hash"), group.alias("item"))))
            for h in hashes
        ]
        rest = F.array_distinct(F.array_compact(F.array(*(p["item"] for p in picked))))
        return [F.expr(top).alias(name), rest.alias(f"other_{name}")]

    values = _with_numbers(cells).withColumn("_values", truncate_text(F.col("v"), max_char_length))
    # The mask keeps the truncation mark, so this is the cell's truncated pattern.
    grouped = values.withColumn("_patterns", mask_pattern(F.col("_values"))).groupBy("cid")
    lists = [column for name in ("values", "patterns") for column in groups(name)]
    found = grouped.agg(_cardinality(THETA_LG_ENTRIES), *_points(PERCENTILE_ACCURACY), *lists)
    names = ("values", "other_values", "patterns", "other_patterns")
    return found.select("cid", "approx_cardinality", *_quartiles(), *names)


def listed_groups(found: DataFrame, name: str, null_counts: DataFrame) -> DataFrame:
    """One of the lists of summaries as (cid, item, n), with the NULL groups of (cid, null_count).

    Groups too rare for the list count as 0.
    """
    listed = found.select("cid", F.explode(name).alias("g")).select("cid", "g.item", F.col("g.count").alias("n"))
    unlisted = F.array_except(f"other_{name}", F.transform(name, lambda g: g["item"]))
    listed = listed.unionByName(found.select("cid", F.explode(unlisted).alias("item"), F.lit(0).cast("long").alias("n")))
    nulls = null_counts.where("null_count > 0").selectExpr("cid", "string(NULL) AS item", "null_count AS n")
    return listed.unionByName(nulls)
