"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """node, root for every node of links(a, b); root is the smallest node it can reach.

    Alternates two steps until nothing changes. The large step links every node's greater
    neighbours to the smallest one it knows, the small step does so for its smaller neighbours.
    Paths shorten by a constant factor each time, so a few passes do for any shape. Minima are
    partial aggregates with one row per node; a node with very many neighbours is split by
    adaptive skew joins. Each pass is written to the shared checkpoint folder, which ends its lineage.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    )
    links, before = materialize(links.distinct()), None
    while True:
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            both.join(least, "a")
            .where("b > a AND b <> low")
            .select(b.alias("a"), F.col("low").alias("b"))
        )
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(
                F.array(
                    F.struct(a.alias("a"), F.col("low").alias("b")),
                    F.struct(b.alias("a"), F.col("low").alias("b")),
                )
            ).alias("link")
        )
        links = materialize(small.select("link.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(a.alias("node"), b.alias("root")).union(
                links.select(b.alias("node"), b.alias("root")).distinct()
            )
        before = now
