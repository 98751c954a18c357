"""Encode texts into vocabulary pieces by the likeliest split, and decode them again.

A text is split so that the log probabilities of its pieces add up to the most (Viterbi over a
unigram model). The pieces lie in a double-array trie: two integer arrays in which following a byte
is one addition and one comparison, so one NumPy step moves many texts on at once. White space is
part of the pieces as the marker U+2581. A character that no piece covers falls back to the pieces of
its bytes, or to the unknown piece where the vocabulary has none. Decoding puts the bytes and the
spaces back.

No piece of the usual vocabularies continues after a word, so each distinct word of a group of
texts is split once; vocabularies with such pieces are handled by splitting whole texts instead.

Defined results for odd rows: NULL texts give NULL, empty texts no pieces; ids outside the vocabulary
decode to nothing; rows without an id are encoded like others. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Added to the lowest score of the vocabulary for a character that no piece covers.
UNKNOWN_PENALTY = 10.0
#: Characters whose words are split together.
GROUP = 4 << 20
#: Bytes of words on which one Viterbi pass works.
PASS_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """pieces by id, their log scores, and the ids that stand for no text of their own."""

    pieces: list[str]
    scores: np.ndarray
    special: frozenset[int]
    unknown: int
    add_space: bool = True


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a SentencePiece model file.

    Models that merge pairs store the rank of each merge as a negative whole number instead of a
    log probability. Ranks are turned into log probabilities by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.rint(scores)):
        scores = -np.log(np.maximum(-scores, 0) + 2.7)
        scores -= np.log(np.exp(scores).sum())
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, special, model.unk_id())


class Trie:
    """A double-array trie over the bytes of the pieces.

    From state s, byte c leads to t = base[s] + c + 1 if check[t] == s. piece[t] is the id of the
    piece that ends there, or -1.
    """

    def __init__(self, entries: dict[bytes, int]) -> None:
        size = 256 * 4 + 2 * sum(map(len, entries))
        self.base = np.zeros(size, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.piece = np.full(size, -1, np.int32)
        self.check[0] = 0
        children: dict[bytes, set[int]] = {b"": set()}
        for entry in entries:
            for i in range(len(entry)):
                children.setdefault(entry[:i], set()).add(entry[i])
        states = [(b"", 0)]
        # Where to look for room, by number of children: wide states leave gaps that narrow ones fill.
        first_free = [1] * 257
        for prefix, state in states:
            nexts = sorted(children.get(prefix, ()))
            if not nexts:
                continue
            places = np.array(nexts) + 1
            base = self._room(places, first_free)
            self.base[state] = base
            self.check[base + places] = state
            for byte in nexts:
                longer = prefix + bytes([byte])
                self.piece[base + byte + 1] = entries.get(longer, -1)
                states.append((longer, base + byte + 1))

    def _room(self, places: np.ndarray, first_free: list[int], window: int = 1024) -> int:
        """The first base found at which all places are free."""
        low = max(first_free[len(places)], int(places[0]))
        while True:
            if low + window + 257 > len(self.check):
                for name, filler in (("base", 0), ("check", -1), ("piece", -1)):
                    old = getattr(self, name)
                    setattr(self, name, np.concatenate([old, np.full(len(old), filler, np.int32)]))
            slots = low + np.flatnonzero(self.check[low : low + window] < 0) - places[0]
            fits = np.flatnonzero((self.check[slots[:, None] + places] < 0).all(axis=1))
            if len(fits):
                first_free[len(places)] = low
                return int(slots[fits[0]])
            low += window


class Splitter:
    """Splits texts into the pieces of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        entries = {p.encode(): i for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.special and p}
        self.trie = Trie(entries)
        self.longest = max(map(len, entries), default=0)
        ordinary = np.delete(vocabulary.scores, list(vocabulary.special))
        self.unknown_score = float(ordinary.min(initial=0.0)) - UNKNOWN_PENALTY
        found = ((BYTE_PIECE.fullmatch(p), i) for i, p in enumerate(vocabulary.pieces))
        self.bytes = {int(m[1], 16): i for m, i in found if m and i in vocabulary.special}
        values = {i: bytes([b]) for b, i in self.bytes.items()} | {vocabulary.unknown: " \u2047 ".encode()}
        texts = [
            values.get(i, b"") if i in vocabulary.special else p.encode()
            for i, p in enumerate(vocabulary.pieces)
        ]
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_begins = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        by_word = not any(inner.search(p) for p in vocabulary.pieces)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if by_word else r"(?s).+")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        # Numbers each distinct word when it is first looked up.
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        rows = []
        for text in texts:
            if text:
                text = (SPACE if self.vocabulary.add_space else "") + text.replace(" ", SPACE)
            rows.append(np.fromiter(map(known.__getitem__, self.parts.findall(text)), np.int64))
        sizes, ids = self._split(list(known))
        begins = np.cumsum(sizes) - sizes
        out = []
        for word in rows:
            size = sizes[word]
            at = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            out.append(ids[np.repeat(begins[word], size) + at])
        return out

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each word has, and all their ids end to end."""
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        encoded = [w.encode("utf-8", "replace") for w in words]
        low, held = 0, 0
        for i, word in enumerate(encoded):
            held += len(word)
            if held >= PASS_BYTES or i == len(encoded) - 1:
                size, part = self._viterbi(encoded[low : i + 1])
                sizes.append(size)
                ids.append(part)
                low, held = i + 1, 0
        return np.concatenate(sizes), np.concatenate(ids)

    def _viterbi(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        length = np.array([len(w) for w in words])
        order = np.argsort(-length, kind="stable")
        # Longest first: the words that reach offset t are always the first ones.
        data = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        size = length[order]
        # A word's bytes keep one place more, for the state after its last byte.
        begin = np.cumsum(size) - size
        node = begin + np.arange(len(size))
        best = np.full(len(data) + len(size), -np.inf)
        best[node] = 0
        piece = np.full(len(best), -1, np.int32)
        back = np.zeros(len(best), np.int32)
        starts = (data & 0xC0) != 0x80
        width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        scores, trie = self.vocabulary.scores, self.trie

        def relax(at: np.ndarray, span: int | np.ndarray, score: float | np.ndarray, ids: np.ndarray | int, source):
            better = source + score > best[at]
            at = at[better]
            best[at] = (source + score)[better]
            piece[at] = ids[better] if isinstance(ids, np.ndarray) else ids
            back[at] = span[better] if isinstance(span, np.ndarray) else span

        for t in range(int(size.max(initial=0))):
            word = np.arange(np.searchsorted(-size, -t))
            word = word[starts[begin[word] + t]]
            origin, source = begin[word] + t, best[node[word] + t]
            state, end, left = np.zeros(len(word), np.int64), node[word] + t, size[word] - t
            step = width[origin]
            relax(end + step, step, self.unknown_score, -2, source)
            for k in range(self.longest):
                alive = left > k
                if not alive.all():
                    origin, source, state, end, left = (x[alive] for x in (origin, source, state, end, left))
                next_ = trie.base[state] + data[origin + k] + 1
                on = trie.check[next_] == state
                origin, source, state, end, left = (x[on] for x in (origin, source, next_, end, left))
                if not len(origin):
                    break
                ids = trie.piece[state]
                hit = ids >= 0
                relax(end[hit] + k + 1, k + 1, scores[ids[hit]], ids[hit], source[hit])
        return self._walk_back(words, order, node + size, node, piece, back)

    def _walk_back(self, words, order, at, node, piece, back) -> tuple[np.ndarray, np.ndarray]:
        """Follow each word's best path from its end; unknown characters become their bytes."""
        found_word, found_end, found_piece = [], [], []
        live = np.arange(len(order))
        at = at.copy()
        while len(live := live[at[live] > node[live]]):
            here = at[live]
            ids, span = piece[here], back[here]
            unknown = np.flatnonzero(ids == -2)
            for i in unknown.tolist():
                end = int(here[i] - node[live[i]])
                text = words[order[live[i]]][end - span[i] : end]
                known = [self.bytes.get(b) for b in text]
                known = known if None not in known else [self.vocabulary.unknown]
                found_word.append(np.full(len(known), live[i]))
                found_end.append(here[i] - np.arange(len(known))[::-1] / 8)
                found_piece.append(np.array(known, np.int32))
            plain = ids != -2
            found_word.append(live[plain])
            found_end.append(here[plain])
            found_piece.append(ids[plain])
            at[live] = here - span
        if not found_word:
            return np.zeros(len(order), np.int64), np.zeros(0, np.int32)
        word, end, ids = (np.concatenate(x) for x in (found_word, found_end, found_piece))
        word = order[word]
        return np.bincount(word, minlength=len(order)), ids[np.lexsort((end, word))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of pieces."""
        ids = ids[(ids >= 0) & (ids < len(self.vocabulary.pieces))]
        size = self.text_sizes[ids]
        at = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        data = self.text_bytes[np.repeat(self.text_begins[ids], size) + at]
        text = data.tobytes().decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.vocabulary.add_space and text.startswith(" ") else text


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, pieces (array of ids) of every document."""
    splitter = docs.sparkSession.sparkContext.broadcast(Splitter(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in _groups(batch.column(1)):
                ids = splitter.value.encode([text or "" for text in texts])
                rows = [None if text is None else row for text, row in zip(texts, ids, strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(low, len(rows)), pa.array(rows, pa.list_(pa.int32()))],
                    names=["doc_id", "pieces"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, pieces array<int>"
    )


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    low, held, size = 0, [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= GROUP:
            yield low, held
            low, held, size = low + len(held), [], 0
    if held:
        yield low, held


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, pieces, text of every row of doc_id, pieces."""
    splitter = encoded.sparkSession.sparkContext.broadcast(Splitter(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                splitter.value.decode(row.values.to_numpy()) if row.is_valid else None
                for row in batch.column(1)
            ]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "pieces", "text"])

    schema = "doc_id long, pieces array<int>, text string"
    return encoded.select("doc_id", "pieces").mapInArrow(run, schema)
