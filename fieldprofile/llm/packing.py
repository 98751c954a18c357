"""Pack documents into training batches with as little padding as possible.

Texts longer than the longest sequence are split into consecutive pieces. Every piece is padded to
the upper limit of its length bucket. Which limits waste least is decided exactly, by dynamic
programming over the histogram of all lengths; the histogram has at most one row per possible
length, whatever the number of documents. Inside each bucket, pieces are numbered in a random but
repeatable order and cut into batches that hold as many as the token budget allows.

No bucket is ordered in one task, even if it holds most of the pieces: pieces are numbered within
slices, and the sizes of the slices give each slice's first number.

Defined results for odd rows: every document yields at least one piece, so empty and NULL texts
give a piece that holds only the end mark; rows without an id are packed too, with a NULL id; rows
that share an id are packed one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldprofile.session import materialize

#: Pieces that one task numbers at once.
SLICE_ROWS = 200_000


def byte_tokens(text_col: str) -> Column:
    """Tokens of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)) + 1


def pack(
    docs: DataFrame,
    tokens: Column,
    id_col: str = "doc_id",
    longest: int = 4096,
    buckets: int = 16,
    budget: int = 65536,
) -> DataFrame:
    """One row per piece: doc_id, part, first_token, n_tokens, padded_to, batch, slot.

    tokens gives a document's length. A batch is named by padded_to and batch together; its pieces,
    padded, hold at most `budget` tokens. slot is the piece's place in it.
    """
    if not 0 < longest <= budget:
        raise ValueError("longest must be positive and fit the budget")
    size = F.least(F.lit(longest), F.col("tokens") - F.col("part") * longest)
    pieces = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), tokens.cast("long").alias("tokens"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), ((F.col("tokens") - 1) / longest).cast("int"))))
        .select("doc_id", "part", size.cast("int").alias("n_tokens"))
    )
    pieces = materialize(pieces)
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    limits = best_limits(histogram.n_tokens.to_numpy(), histogram["count"].to_numpy(), buckets)
    slices = int(histogram["count"].sum()) // SLICE_ROWS + 1
    ceiling = F.array_min(F.filter(F.array(*map(F.lit, limits)), lambda x: x >= F.col("n_tokens")))
    order = F.xxhash64("doc_id", "part")
    place = pieces.select(
        "*", ceiling.alias("padded_to"), F.pmod(order, F.lit(slices)).alias("slice"), order.alias("order")
    )
    within = Window.partitionBy("padded_to", "slice")
    before = Window.partitionBy("padded_to").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        place.groupBy("padded_to", "slice")
        .count()
        .select("padded_to", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    number = F.col("offset") + F.col("row") - 1
    room = F.floor(F.lit(budget) / F.col("padded_to"))
    return (
        place.withColumn("row", F.row_number().over(within.orderBy("order", "doc_id", "part")))
        .join(offsets, ["padded_to", "slice"])
        .select(
            "doc_id",
            "part",
            (F.col("part").cast("long") * longest).alias("first_token"),
            "n_tokens",
            "padded_to",
            F.floor(number / room).alias("batch"),
            (number % room).cast("int").alias("slot"),
        )
    )


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket limits, ascending, for which padding every length up to its limit costs least.

    lengths are distinct and ascending. Among equally good choices the one with lower limits wins.
    """
    if not len(lengths):
        return [1]
    n = len(lengths)
    seen = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # cost[j]: least padded size of the j shortest lengths with the buckets used so far.
    cost, choices = np.where(np.arange(n + 1) > 0, np.inf, 0.0), []
    for _ in range(min(buckets, n)):
        new, choice = cost.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (seen[j] - seen[:j])
            i = int(np.argmin(total))
            if total[i] < new[j]:
                new[j], choice[j] = total[i], i
        cost = new
        choices.append(choice)
    limits, j = [], n
    for choice in reversed(choices):
        if choice[j] < j:
            limits.append(int(lengths[j - 1]))
            j = int(choice[j])
    return limits[::-1]
