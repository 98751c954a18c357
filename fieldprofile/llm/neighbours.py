"""Nearest neighbours by inner product: a block matrix join on 8-bit vectors with error bounds.

Queries and vectors are dealt into blocks, and every query block meets every vector block in one
tile. A tile multiplies the vectors as 8-bit integers. How far such a product can be from the true
one is known from the rounding errors, so a pair is dropped only if it provably cannot be among a
query's nearest. The pairs that survive are computed again in double precision, and heaps merge the
winners of all tiles. The result is exact: the bounds save work, never answers.

Tiles have a fixed size, so memory does not depend on the number of vectors, and no tile depends on
how vectors cluster.

Defined results for odd rows: vectors that are NULL, zero, or hold a NULL or non-finite component
take no part, neither do rows without an id. Of rows that share an id, the smallest vector counts.
Vectors of different lengths are never compared. Equal scores rank by smaller id. Other columns are
ignored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k nearest other vectors of every query row."""
    value = F.col(vector_col)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(value, lambda x: x != 0)
    rows = (
        vectors.where(F.col(id_col).isNotNull() & usable)
        .select(F.col(id_col).cast("long").alias("id"), value.alias("v"), is_query.alias("q"))
        .groupBy("id")
        .agg(F.min("v").alias("v"), F.max("q").alias("q"))
    )
    total, asked = rows.agg(F.count("*"), F.coalesce(F.count_if("q"), F.lit(0))).first()
    across, down = -(-total // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    size, spread = F.size("v").alias("size"), F.xxhash64("id")

    def every(blocks: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    queries = rows.where("q").select(
        size, F.pmod(spread, F.lit(down)).cast("int").alias("down"), every(across, "across"), "id", "v"
    )
    others = rows.select(
        size, every(down, "down"), F.pmod(spread, F.lit(across)).cast("int").alias("across"), "id", "v"
    )
    tile = ["size", "down", "across"]

    def winners(left: pa.Table, right: pa.Table) -> pa.Table:
        return _tile(left, right, k)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge(batches, k)

    return (
        queries.groupBy(*tile)
        .cogroup(others.groupBy(*tile))
        .applyInArrow(winners, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
    )


def quantised(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, the scale of each, and the length of each rounding error."""
    scale = np.abs(v).max(axis=1) / 127
    small = np.rint(v / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(v - small * scale[:, None], axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.astype(np.float64).reshape(len(ids), -1)


def _tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    if left.num_rows and right.num_rows:
        out = tile_winners(*_matrix(left), *_matrix(right), k)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))


def tile_winners(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of each query within one tile: query ids, vector ids, scores."""
    a, scale_a, error_a = quantised(queries)
    b, scale_b, error_b = quantised(vectors)
    # Integer products are exact in single precision while their sums stay below 2**24.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    about = (a.astype(kind) @ b.astype(kind).T) * scale_a[:, None] * scale_b
    size_a, size_b = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    margin = size_a[:, None] * (error_b + 1e-9 * size_b) + error_a[:, None] * (size_b + error_b)
    low = np.where(query_ids[:, None] == ids, -np.inf, about - margin)
    rank = max(len(ids) - k, 0)
    bar = np.partition(low, rank, axis=1)[:, rank]
    row, column = np.nonzero((about + margin >= bar[:, None]) & (query_ids[:, None] != ids))
    score = np.concatenate(
        [np.zeros(0)]
        + [
            np.einsum("ij,ij->i", queries[row[i : i + 65536]], vectors[column[i : i + 65536]])
            for i in range(0, len(row), 65536)
        ]
    )
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = place < k
    return query_ids[row[best]], ids[column[best]], score[best]


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
    for batch in batches:
        for query, other, score in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            heap = heaps[query]
            if len(heap) < k:
                heapq.heappush(heap, (score, -other))
            else:
                heapq.heappushpop(heap, (score, -other))
    for query, heap in heaps.items():
        heap.sort(reverse=True)
        yield pa.record_batch(
            [
                pa.array([query] * len(heap), pa.int64()),
                pa.array(range(1, len(heap) + 1), pa.int32()),
                pa.array([-x for _, x in heap], pa.int64()),
                pa.array([x for x, _ in heap], pa.float64()),
            ],
            names=["query_id", "rank", "vec_id", "score"],
        )
