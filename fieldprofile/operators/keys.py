"""Candidate foreign keys: columns whose values nearly all occur in a key column of another table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At least this share (19 of 20) of a column's filled cells must hold a value of the key column.
SHARE_FOUND = (19, 20)


def foreign_keys(groups: DataFrame, columns: DataFrame, key_cids: Iterable[int]) -> DataFrame:
    """Pairs of a column and a key column that it may refer to: cid, ref_cid, filled_rows, orphan_rows.

    groups is the described frequency table and columns holds (cid, tid). Both sides of the join have
    one row per column and distinct value, so neither repeated rows nor a frequent value skew it.
    """
    digest = F.coalesce("digest", F.lit(b""))
    values = groups.where("filled").select("cid", "head", digest.alias("digest"), "n")
    values = values.join(F.broadcast(columns.select("cid", "tid")), "cid")
    keys = values.where(F.col("cid").isin(list(key_cids))).select(
        F.col("cid").alias("ref_cid"), F.col("tid").alias("ref_tid"), "head", "digest"
    )
    found = (
        values.join(keys, ["head", "digest"])
        .where(F.col("tid") != F.col("ref_tid"))
        .groupBy("cid", "ref_cid")
        .agg(F.sum("n").alias("found"))
    )
    filled = values.groupBy("cid").agg(F.sum("n").alias("filled_rows"))
    part, whole = SHARE_FOUND
    return (
        found.join(filled, "cid")
        .where(F.col("found") * whole >= F.col("filled_rows") * part)
        .select("cid", "ref_cid", "filled_rows", (F.col("filled_rows") - F.col("found")).alias("orphan_rows"))
    )
