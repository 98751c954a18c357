"""Quartiles taken in stored row order.

Rows are numbered in stored order and the values at ranks round(N * j / 4) are read. Spark has
no stable scan order, so the caller names a unique ordering key that defines it.
The three wanted rows are located with the same range-partitioned rank selection as numeric
quartiles (weight 1 per row), then fetched with a broadcast semi-join of at most three keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import qcol, text_form
from fieldprofile.operators.ranks import pivot_quartiles, quartile_targets, select_ranks

POSITIONAL_COLUMNS = ("lower", "median", "upper")


def positional_quartiles(
    table: DataFrame,
    order_by: str,
    fields: Sequence[tuple[int, str]],
    partitions: int | None = None,
) -> DataFrame:
    """Values of each (cid, field) at the rows of ranks round(N * j / 4) in order_by order.

    order_by must be unique and non-NULL. Values are the fields' text forms read as numbers.
    Returns (cid, lower, median, upper); a rank of 0 gives NULL.
    """
    keys = table.select(qcol(order_by).alias("_key")).withColumn("_g", F.lit(0)).withColumn("_w", F.lit(1))
    counts = keys.groupBy("_g").agg(F.count(F.lit(1)).alias("N"))
    found = select_ranks(
        keys, ["_g"], "_key", "_w", quartile_targets(counts, ["_g"], "N"), partitions=partitions
    )
    rows = table.join(
        F.broadcast(found.select(F.col("value").alias("_key"), "target")),
        qcol(order_by) == F.col("_key"),
        "inner",
    )
    types = {f.name: f.dataType for f in table.schema.fields}
    values = rows.select(
        "target",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(cid).alias("cid"),
                        text_form(qcol(name), types[name]).try_cast("double").alias("value"),
                    )
                    for cid, name in fields
                ]
            )
        ).alias("p"),
    ).select("p.cid", "target", "p.value")
    return pivot_quartiles(values, ["cid"], POSITIONAL_COLUMNS)
