"""Exact selection of the value at a given rank, per group, without one task per group.

A window partitioned by group alone would put every distinct value of a column into one task.
Instead the rows are range-partitioned on (group, order) by Spark's sampled range partitioner,
which balances partitions by row count. Per-partition weights give a small prefix-sum table
that locates the partition holding each wanted rank; only those partitions are then ordered
with a window, each of them holding about 1 / partitions of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldprofile.session import materialize


def select_ranks(
    values: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    targets: DataFrame,
    target_col: str = "target",
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """For each row (group..., target, rank) of targets, the order value at that 1-based rank.

    The rows of values are ordered within each group by order_col (NULLs must be filtered out
    before), each counting weight_col times. Targets whose rank is below 1 or above the
    group's total weight get no row. Returns (group..., target, value).
    """
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    ranged = materialize(
        values.select(*groups, order_col, weight_col)
        .repartitionByRange(parts, *groups, order_col)
        .withColumn("_pid", F.spark_partition_id())
    )
    per_part = ranged.groupBy("_pid", *groups).agg(F.sum(weight_col).alias("_w"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    rank = F.col(rank_col)
    hits = (
        targets.select(*groups, target_col, rank_col)
        .join(per_part, groups)
        .where((rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_w")))
        .select(*groups, target_col, "_pid", (rank - F.col("_before")).alias("_local"))
    )
    # hits has at most one row per target, a bound known before the run.
    wanted = hits.select("_pid", *groups).distinct()
    within = Window.partitionBy("_pid", *groups).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = (
        ranged.join(F.broadcast(wanted), ["_pid", *groups])
        .withColumn("_cum", F.sum(weight_col).over(within))
    )
    found = candidates.join(F.broadcast(hits), ["_pid", *groups]).where(
        (F.col("_cum") - F.col(weight_col) < F.col("_local")) & (F.col("_local") <= F.col("_cum"))
    )
    return found.select(*groups, target_col, F.col(order_col).alias("value"))


def quartile_targets(counts: DataFrame, group_cols: Sequence[str], count_col: str) -> DataFrame:
    """Ranks of the lower quartile, median and upper quartile: round half up of N * j / 4.

    That is floor((j * N + 2) / 4) for j = 1, 2, 3; a rank of 0 (N = 1, j = 1) gives no value.
    """
    j = F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("target")
    with_j = counts.select(*group_cols, count_col, j)
    return with_j.select(
        *group_cols,
        "target",
        F.floor((F.col("target") * F.col(count_col) + 2) / 4).cast("long").alias("rank"),
    ).where(F.col("rank") >= 1)


def pivot_quartiles(found: DataFrame, group_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn (group..., target, value) into one row per group with three named columns."""
    return found.groupBy(*group_cols).agg(
        *[
            F.max(F.when(F.col("target") == j, F.col("value"))).alias(name)
            for j, name in zip((1, 2, 3), names)
        ]
    )
