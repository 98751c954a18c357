"""Near-duplicate documents by SimHash fingerprints, matched through the words of a covering code.

Each document gets a 64-bit fingerprint: every bit is the majority vote of the hashes of its word
shingles. Two documents are linked when their fingerprints differ in at most three bits.

Finding the links without comparing all pairs: three differing bits leave at most one in one of
the two 32-bit halves. For each half, the 2^26 words of the [31, 26] Hamming code serve as anchors.
Every 31-bit value has an anchor within one bit (the covering radius), its home. A value one bit
away from it is therefore within two bits of that home. So each fingerprint is sent to all anchors
within radius plus threshold, 1 + 1 = 2 bits, of each half, sixteen at most, and compared there
with the fingerprints at home. The 32nd bit of a half only takes part in the comparison.

Equal fingerprints are merged first, so thousands of identical documents count as one. A task
reports what it found at its anchors as a forest, never as all pairs.

Defined results for odd rows: a text without words (NULL, empty, white space) has fingerprint 0,
which links like any other. Rows without an id are left out; rows that share an id are one
document's versions and share its component. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.llm.components import connected
from fieldprofile.session import materialize

SEED = 42
MAX_BITS = 3
#: Links held by a task before it reduces them to a forest.
LINK_BUFFER = 1 << 20


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """doc_id, fingerprint (long), component_id (smallest id reachable over links) per document."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(links(distinct)).withColumnsRenamed({"node": "fingerprint"})
    placed = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        ),
    )
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(named, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            values = np.array(prints, np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return texts.where("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority bits of the hashes of all word shingles, repeats included."""
    # On bytes, lower() changes only A to Z and split() cuts only at ASCII white space.
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
    votes = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 4096):
        part = hashes[low : low + 4096].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def links(distinct: DataFrame) -> DataFrame:
    """a, b: links that join the fingerprints at most MAX_BITS apart, directly or through others."""
    placed = distinct.select("fingerprint").mapInArrow(
        _to_anchors, "anchor long, fingerprint long, home boolean"
    )
    return (
        placed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "a long, b long")
    )


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words within two bits of 31-bit values: (index of the value, word, whether home)."""
    places = np.arange(1, 32)
    syndrome = np.zeros(len(half), np.int64)
    for i in places:
        syndrome ^= np.where(half >> (i - 1) & 1, i, 0)
    home = np.where(syndrome > 0, half ^ (1 << np.maximum(syndrome - 1, 0)), half)
    index, words = [np.arange(len(half))], [home]
    off = np.flatnonzero(syndrome)
    for i in places:
        # Flipping places i and j leads to a code word when i xor j is the syndrome.
        j = syndrome[off] ^ i
        pick = j > i
        index.append(off[pick])
        words.append(half[off[pick]] ^ (1 << (i - 1)) ^ (1 << (j[pick] - 1)))
    is_home = np.zeros(sum(map(len, index)), bool)
    is_home[: len(half)] = True
    return np.concatenate(index), np.concatenate(words), is_home


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy()
        for side in (0, 1):
            half = values >> (32 * side) & 0x7FFFFFFF
            index, words, home = anchors(half)
            yield pa.record_batch(
                [pa.array(words | side << 31), pa.array(values[index]), pa.array(home)],
                names=["anchor", "fingerprint", "home"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints that meet at an anchor; rows arrive in anchor order."""
    forest = _Forest()
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
    for batch in batches:
        rows = [x.to_numpy(zero_copy_only=False) for x in batch.columns]
        rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        _link_groups(*(x[:cut] for x in rows), forest)
        held = [x[cut:] for x in rows]
    _link_groups(*held, forest)
    nodes, roots = forest.reduced()
    yield pa.record_batch([pa.array(nodes), pa.array(roots)], names=["a", "b"])


def _link_groups(anchor: np.ndarray, value: np.ndarray, home: np.ndarray, forest: _Forest) -> None:
    shift = 1
    at = np.arange(len(anchor))
    while True:
        # Rows that still have a neighbour `shift` places on at the same anchor.
        at = at[at + shift < len(anchor)]
        at = at[anchor[at] == anchor[at + shift]]
        if not len(at):
            return
        other = at + shift
        near = np.bitwise_count(value[at] ^ value[other]) <= MAX_BITS
        near &= home[at] | home[other]
        forest.add(value[at[near]], value[other[near]])
        shift += 1


class _Forest:
    """Links reduced to one per node, towards the smallest node it is joined with."""

    def __init__(self) -> None:
        self.a, self.b, self.size = [], [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a.append(a)
        self.b.append(b)
        self.size += len(a)
        if self.size > LINK_BUFFER:
            a, b = self.reduced()
            # A forest may itself be large: count only what comes on top of it.
            self.a, self.b, self.size = [a], [b], 0

    def reduced(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.a, self.b))
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = ends[: len(a)], ends[len(a) :]
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            new = new[new]
            if np.array_equal(new, root):
                break
            root = new
        moved = root != np.arange(len(nodes))
        return nodes[moved], nodes[root[moved]]
