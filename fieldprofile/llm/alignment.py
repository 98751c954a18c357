"""Align the tokens of two tokenizers on the same texts, and count which ids mean the same.

Both tokenizers encode the whole text. Where a token of each ends at the same byte, the tokens before
are cut into groups: the smallest runs of tokens that cover the same bytes on both sides. Shared ends
before a token that begins with a space are anchors. They split the text into windows of a word or so,
and since words recur, a window is aligned once and looked up by its token ids from then on.

An id pair is linked in a document where both ids occur in one group. Every link is weighed by the number
of documents in which its pair is linked. Documents are gathered in blocks of bounded size with one list
of distinct pairs each; only these lists are counted and joined, so a pair that occurs in every document
is one row per block, and the counts of a block's pairs go back to it instead of to every document.

Defined results for odd rows: texts that are NULL or empty, or that a tokenizer does not give back byte
for byte (a text holding U+2581, say), have no tokens, no groups and counts of 0. Repeated rows are
documents of their own; rows without an id are aligned like others. Long texts are encoded whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldprofile.session import work_dir

#: How byte-level BPE splits a text into words before it merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space this long overflows the stack of the faster encoder.
LONG_SPACE = re.compile(r"\s{256}")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Stands between the ids of both sides in a window's key; no id is -1.
BETWEEN = b"\xff" * 4
#: Bytes of aligned windows that a task remembers.
REMEMBERED = 96 << 20
#: Links and tokens of the documents in one block.
BLOCK_LINKS = 1 << 20
#: What is stored of a document, and of an id pair of a block.
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, groups string"
DOCUMENT = f"block long, {COUNTED}, packed binary"
PAIR = "number int, link long, documents long"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """Encodes by a byte-level BPE vocabulary, token strings inside texts being plain text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        ids = self.tokenizer.get_vocab(with_added_tokens=False)
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        merged = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        self.values = [b""] * (max(ids.values()) + 1)
        for entry, i in ids.items():
            self.values[i] = bytes(alphabet[c] for c in entry)
        # Ids in the order of the merges are ranks, which the faster encoder needs.
        ranks = {value: i for i, value in enumerate(self.values)}
        self.by_rank = merged == sorted(merged) and tiktoken.Encoding(
            "ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> list[int]:
        if self.by_rank and not LONG_SPACE.search(text):
            return self.by_rank.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class PieceEncoder:
    """Encodes by a SentencePiece model."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.values = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = BYTE_PIECE.fullmatch(piece) if self.model.is_byte(i) else None
            self.values.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def __call__(self, text: str) -> list[int]:
        return self.model.encode(text)


class Windows(dict):
    """Alignments of windows by their token ids; a window is aligned when it is first looked up.

    A value is the window's groups as text, and its links as pairs of numbers: an id pair and how often
    its ids meet. An id pair may come more than once.
    """

    def __init__(self, sizes: tuple[list[int], list[int]]) -> None:
        super().__init__()
        self.sizes = sizes
        self.held = 0

    def forget(self) -> None:
        self.clear()
        self.held = 0

    def __missing__(self, ids: bytes) -> tuple[str, bytes]:
        both = array("i", ids).tolist()
        middle = both.index(-1)
        groups, links = [], []
        for a, b in _groups(both[:middle], both[middle + 1 :], *self.sizes):
            if len(a) == len(b) == 1:
                groups.append(f"{a[0]}|{b[0]}")
                links += a[0] << 32 | b[0], 1
                continue
            groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            if len(a) * len(b) < 64:
                for i in a:
                    for j in b:
                        links += i << 32 | j, 1
            else:
                times = Counter(b)
                for i, n in Counter(a).items():
                    for j, m in times.items():
                        links += i << 32 | j, n * m
        self[ids] = found = ";".join(groups), array("q", links).tobytes()
        # Python's own share of an entry is about 300 bytes.
        self.held += 300 + len(ids) + len(found[0]) + len(found[1])
        return found


def _groups(
    first: list[int], second: list[int], sizes_a: list[int], sizes_b: list[int]
) -> list[tuple[list[int], list[int]]]:
    """Cut two runs of tokens over the same bytes wherever both have an end."""
    found, low, ahead, j = [], 0, 0, 0
    a: list[int] = []
    for i in first:
        # ahead: by how many bytes the first side is further than the second.
        a.append(i)
        ahead += sizes_a[i]
        while ahead > 0:
            ahead -= sizes_b[second[j]]
            j += 1
        if not ahead:
            found.append((a, second[low:j]))
            a, low = [], j
    return found


class Aligner:
    def __init__(self, first: ByteLevelEncoder, second: PieceEncoder) -> None:
        self.encoders = first, second
        self.sizes = tuple(np.array([len(v) for v in e.values]) for e in self.encoders)
        self.spaced = np.array([v.startswith(b" ") for v in first.values])
        self.windows = Windows(tuple(s.tolist() for s in self.sizes))

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """n_a, n_b, n_groups, groups of a text, and its links: id pairs and how often each occurs."""
        whole = " " + text
        first, second = self.encoders[0](whole), self.encoders[1](text)
        data = whole.encode()
        for ids, encoder in zip((first, second), self.encoders, strict=True):
            if not text or b"".join(map(encoder.values.__getitem__, ids)) != data:
                return 0, 0, 0, "", np.zeros((2, 0), np.int64)
        a, b = np.array(first, np.int32), np.array(second, np.int32)
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b), strict=True))
        j = np.searchsorted(ends_b, ends_a)
        i = np.flatnonzero(ends_b[j] == ends_a)
        j = j[i]
        anchors = np.append(self.spaced[a[i[:-1] + 1]], True)
        to_a, to_b = (((at[anchors] + 1) * 4).tolist() for at in (i, j))
        a_bytes, b_bytes, windows = a.tobytes(), b.tobytes(), self.windows
        if windows.held > REMEMBERED:
            windows.forget()
        groups, links = zip(
            *[
                windows[a_bytes[p:q] + BETWEEN + b_bytes[r:s]]
                for p, q, r, s in zip([0, *to_a], to_a, [0, *to_b], to_b, strict=False)
            ],
            strict=True,
        )
        pairs, times = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2).T
        return len(a), len(b), len(i), ";".join(groups), _added_up(pairs, times)


def _added_up(pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return np.stack([pairs[first], np.add.reduceat(times[order], first)])


def align(
    docs: DataFrame,
    tokenizer_file: str,
    pieces_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    of_groups: Callable[[str], str] = str,
) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum of every document.

    tokenizer_file is a byte-level BPE tokenizer's .json file (side a), pieces_file a SentencePiece
    model that puts a space before a text (side b); so side a gets the text with a space before it.
    groups lists the ids of each group as a1,a2|b1;a3|b2,b3. It is several times as long as the text:
    of_groups may shorten it, to a digest for instance, before it leaves its task.

    A link is an occurrence of an id of each side in one group. Its count is the number of documents
    in which the pair is linked. n_best counts the links whose count no other pair with the same id on
    side a exceeds, count_sum adds up the counts of all links.
    """
    spark = docs.sparkSession
    # Both have the size of a vocabulary, whatever the number of documents.
    encoders = spark.sparkContext.broadcast((ByteLevelEncoder(tokenizer_file), PieceEncoder(pieces_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*encoders.value)
        block, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                *counts, groups, links = aligner.align(text.as_py() or "")
                rows.append((doc_id.as_py(), *counts, of_groups(groups), links))
                size += len(links[0]) + counts[0]
                if size >= BLOCK_LINKS:
                    yield from _packed(block, rows)
                    block, rows, size = block + 1, [], 0
        if rows:
            yield from _packed(block, rows)

    path = work_dir(spark, "links")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        run, f"{DOCUMENT}, {PAIR}"
    ).write.parquet(path)
    # Read twice, since Spark cannot group two selections of one frame together.
    documents, stored = (spark.read.schema(f"{DOCUMENT}, {PAIR}").parquet(path) for _ in range(2))
    pairs = stored.where("link IS NOT NULL").select("block", "number", "link", "documents")
    # One id of side a has at most as many pairs as side b has ids.
    same_a = Window.partitionBy(F.shiftright("link", 32))
    totals = (
        pairs.groupBy("link")
        .agg(F.sum("documents").alias("total"))
        .select("link", "total", (F.col("total") == F.max("total").over(same_a)).alias("best"))
    )
    known = pairs.join(totals, "link").select("block", "number", "total", "best")
    return (
        documents.where("link IS NULL")
        .drop("number", "link", "documents")
        .groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(_count, f"{COUNTED}, n_links long, n_best long, count_sum long")
    )


def _packed(block: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """A block's documents, whose links are numbers, and the id pairs that these stand for."""
    *columns, links = zip(*rows, strict=True)
    sizes = np.array([x.shape[1] for x in links])
    pairs, times = np.concatenate(links, axis=1)
    pairs, number = np.unique(pairs, return_inverse=True)
    # Numbers rise within a document, so their steps are small and compress well.
    steps, begins = np.diff(number, prepend=0), (np.cumsum(sizes) - sizes)[sizes > 0]
    steps[begins] = number[begins]
    parts = np.split(np.stack([steps, times]), np.cumsum(sizes)[:-1], axis=1)
    schema = pa.schema(
        [("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
         ("n_groups", pa.int64()), ("groups", pa.string()), ("packed", pa.binary()),
         ("number", pa.int32()), ("link", pa.int64()), ("documents", pa.int64())]
    )

    def batch(size: int, **given: object) -> pa.RecordBatch:
        given["block"] = np.full(size, block)
        columns = [pa.array(given[f.name], f.type) if f.name in given else pa.nulls(size, f.type) for f in schema]
        return pa.record_batch(columns, schema=schema)

    named = dict(zip(("doc_id", "n_a", "n_b", "n_groups", "groups"), columns, strict=True))
    yield batch(len(rows), **named, packed=[_planes(part) for part in parts])
    n = len(pairs)
    yield batch(n, number=np.arange(n), link=pairs, documents=np.bincount(number, minlength=n))


def _planes(numbers: np.ndarray) -> bytes:
    """Two rows of numbers, laid out by byte."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _count(documents: pa.Table, known: pa.Table) -> pa.Table:
    number = known.column("number").to_numpy()
    values = np.ones((3, len(number)), np.int64)
    values[1, number] = known.column("best").to_numpy()
    values[2, number] = known.column("total").to_numpy()
    sums = np.zeros((3, documents.num_rows), np.int64)
    for i, packed in enumerate(documents.column("packed")):
        planes = np.frombuffer(packed.as_py(), np.uint8).reshape(8, -1)
        steps, times = np.ascontiguousarray(planes.T).view(np.int64).reshape(2, -1)
        sums[:, i] = values[:, np.cumsum(steps)] @ times
    counted = documents.drop_columns(["block", "packed"])
    for name, column in zip(("n_links", "n_best", "count_sum"), sums, strict=True):
        counted = counted.append_column(name, pa.array(column))
    return counted
