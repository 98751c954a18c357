"""Find rare values that are one typing error away from a common value of the same column.

Two texts are one error apart when deleting the same position makes them equal, or when deleting one
position of the longer gives the shorter. So every value is filed under hashes of itself and of what is left
without each of its characters, and neighbours meet there; no two values are compared. Under each hash only
the most frequent value matters, since a rare value's neighbour must be much more frequent than it.

All hashes of a text come from running sums, so a long text costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldprofile.session import materialize

#: Shorter values are too alike by chance.
LEAST_CHARACTERS = 3
#: How many times as frequent the intended value must be.
FREQUENCY_RATIO = 20
#: Texts are hashed modulo this prime with each of the bases; together 124 bits.
PRIME = (1 << 31) - 1
BASES = (48_271, 69_621, 1_103_515_245, 1_664_525)
BATCH_ROWS = 1 << 16
#: Stands for no deletion.
WHOLE = -1


def misspellings(cells: DataFrame, ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """Values of (cid, v) with a neighbour at least `ratio` times as frequent: cid, value, n, likely_value, likely_n.

    likely_value is the most frequent neighbour, on a tie the first in binary order.
    """
    long_enough = cells.where(F.char_length("v") >= LEAST_CHARACTERS)
    counts = materialize(long_enough.groupBy("cid", "v").agg(F.count("*").alias("n")))
    # Ids rise with the text, so that they settle ties. They are kept, since a second run may deal them anew.
    values = materialize(
        _with_possible_neighbours(counts, ratio).orderBy("v", "cid").withColumn("id", F.monotonically_increasing_id())
    )
    filed = values.select("cid", "id", "n", "v").mapInArrow(
        _filed, "cid int, id long, n long, position int, h1 long, h2 long"
    )
    same = Window.partitionBy("cid", "position", "h1", "h2")
    whole = F.col("whole")
    entry = F.struct("n", (-F.col("id")).alias("rank"))
    found = (
        # Under a hash without a position, whole values meet longer ones that lost a character.
        filed.select("*", (F.col("position") == WHOLE).alias("whole"))
        .unionByName(filed.where(F.col("position") != WHOLE).select(
            "cid", "id", "n", F.lit(WHOLE).alias("position"), "h1", "h2", F.lit(False).alias("whole")
        ))
        .select(
            "id", "n", "position", "whole",
            F.max(F.when(whole, entry)).over(same).alias("as_whole"),
            F.max(F.when(~whole, entry)).over(same).alias("without_one"),
        )
        .select(
            "id", "n", F.when(whole | (F.col("position") != WHOLE), F.col("without_one")).otherwise(F.col("as_whole")).alias("best")
        )
        .where(F.col("best.n") >= ratio * F.col("n"))
        .groupBy("id")
        .agg(F.max("best").alias("best"))
        .select("id", (-F.col("best.rank")).alias("likely_id"))
    )
    likely = values.select(F.col("id").alias("likely_id"), F.col("v").alias("likely_value"), F.col("n").alias("likely_n"))
    return found.join(values, "id").join(likely, "likely_id").select(
        "cid", F.col("v").alias("value"), "n", "likely_value", "likely_n"
    )


def _with_possible_neighbours(counts: DataFrame, ratio: int) -> DataFrame:
    """Values that are common enough to be meant, or rare beside a common one of about their length."""
    size = F.char_length("v")
    common = counts.where(F.col("n") >= ratio)
    near = (
        common.select("cid", F.explode(F.array(size - 1, size, size + 1)).alias("size"), F.col("n").alias("most"))
        .groupBy("cid", "size")
        .agg(F.max("most").alias("most"))
    )
    rare = counts.where(F.col("n") < ratio).withColumn("size", size).join(near, ["cid", "size"])
    return common.unionByName(rare.where(F.col("most") >= ratio * F.col("n")).select(*counts.columns))


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value's hashes: of the whole, and without each of its characters."""
    names = ["cid", "id", "n", "position", "h1", "h2"]
    for batch in batches:
        parts, rows = [], 0
        for cid, key, n, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            hashes = deletion_hashes(text)
            size = len(hashes)
            fixed = [np.full(size, x, kind) for x, kind in ((cid, np.int32), (key, np.int64), (n, np.int64))]
            parts.append([*fixed, np.arange(WHOLE, size - 1, dtype=np.int32), *hashes.T])
            rows += size
            if rows >= BATCH_ROWS:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=names)
                parts, rows = [], 0
        if parts:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=names)


def deletion_hashes(text: str) -> np.ndarray:
    """Two numbers for the text and, in further rows, for the text without its first, second, ... character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    sums = []
    for base in BASES:
        powers = np.ones(1, np.int64)
        while len(powers) < len(points):
            powers = np.concatenate([powers, powers * pow(base, len(powers), PRIME) % PRIME])
        upto = np.append(0, np.cumsum(points * powers[: len(points)] % PRIME)) % PRIME
        # Characters behind the gap move up by one place.
        behind = (upto[-1] - upto[1:]) % PRIME * pow(base, -1, PRIME)
        sums.append(np.append(upto[-1], (upto[:-1] + behind) % PRIME))
    return np.stack([sums[0] << 31 | sums[1], sums[2] << 31 | sums[3]], axis=1)
