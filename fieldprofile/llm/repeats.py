"""Remove byte passages that an earlier document already holds.

A passage counts as repeated when at least `length` consecutive bytes of a document also occur in
a document with a smaller id. Matches never cross documents, and every document is judged on its
original text, not on what is left of the others.

The work is a generalised suffix array cut into independent pieces:

1. A text that is an earlier one as a whole is one long repeat. Only the first of equal texts goes on.
2. Every window of `length` bytes is assigned to the smallest hash among the short grams inside
   it. Equal windows hold equal grams, so they get the same hash wherever they occur, and windows
   can be dealt out by that hash without separating two copies. Neighbouring windows mostly share
   their hash; such a run is a *segment*, about seventy bytes long.
3. Segments whose hash occurs once in the whole corpus cannot hold a repeated window. Only hashes
   travel to find that out, so the text of unrepeated passages is never sent anywhere.
4. The other segments meet in buckets. Each bucket sorts its windows into a suffix array with
   common-prefix lengths and scans it with a stack, which visits the nodes of the common-prefix
   interval tree. A group whose copies all have the same byte before them is part of a longer
   group and is skipped; the others are the maximal repeats, with all their occurrences.
5. Each occurrence outside the group's earliest document is a span to remove.

A passage shared by a third of all documents does not flood a bucket. In step 3, a hash that an
input batch holds more than twice is known to be repeated, so only two of its occurrences go where
that hash is counted. In step 4, every batch resolves its own copies first and sends one occurrence,
that of its smallest document.

Defined results for odd rows: a NULL text counts as empty; rows without an id are left out; rows
that share an id are treated as one document's versions and never count as earlier than each
other; texts shorter than `length` bytes are never touched; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldprofile.session import materialize

GRAM = 16
#: Bytes handled at once by the vectorised steps; bounds memory whatever the length of a text.
SLICE = 1 << 20
#: Bytes of corpus text that one bucket answers for; the number of buckets follows the corpus.
BUCKET_BYTES = 2 << 20

_SEGMENT_ROWS = "bucket int, known boolean, mark binary, doc binary, start binary, windows binary"
_REPEATED_ROWS = "doc_id long, start int, windows int, bucket int"
_TEXT_ROWS = "bucket int, body binary, doc binary, start binary, windows binary, spans binary"
_SPAN_ROWS = "doc_id long, start int, stop int"


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, kept: Sequence[str] = ()
) -> DataFrame:
    """One row per document: doc_id, text, kept, body, spans.

    body holds the bytes that stay, spans the removed stretches (start and stop, in bytes), and
    kept is a struct of the columns named in the argument, if any.
    """
    texts = _found_repeats(docs, id_col, text_col, length, kept)
    added = StructType.fromDDL("body binary, spans array<struct<start:int,stop:int>>")
    return texts.mapInArrow(_cut, StructType(texts.schema.fields[:-1] + added.fields))


def remaining_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, *, kept: Sequence[str]
) -> DataFrame:
    """As whole_characters(remove_repeats(...)), in one Python step, so that a task has one worker instead of two."""
    texts = _found_repeats(docs, id_col, text_col, length, kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches):
            yield _whole(batch.select(["doc_id", "kept", "text", "spans"]))

    return texts.mapInArrow(run, texts.select("doc_id", "kept", "text").schema)


def _found_repeats(docs: DataFrame, id_col: str, text_col: str, length: int, kept: Sequence[str]) -> DataFrame:
    """doc_id, text, kept, found: each document with its repeated passages, which may overlap."""
    texts = _texts(docs, id_col, text_col, kept)
    spans = (
        _spans(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    )
    return texts.join(spans, "doc_id", "left")


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """doc_id, start, stop of every repeated passage, in bytes; spans of a document may overlap."""
    return _spans(_texts(docs, id_col, text_col), length)


def _spans(texts: DataFrame, length: int) -> DataFrame:
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM} bytes")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // BUCKET_BYTES)

    def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _segment_batches(batch, length, buckets)

    def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _text_batches(batch, length)

    def scan(table: pa.Table) -> pa.Table:
        return _scan_bucket(table, length)

    whole = materialize(_whole_copies(texts))
    distinct = texts.join(whole, "doc_id", "left_anti")
    repeated = (
        distinct.mapInArrow(segment_rows, _SEGMENT_ROWS)
        .groupBy("bucket")
        .applyInArrow(_repeated_segments, _REPEATED_ROWS)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "bucket")).alias("found"))
    )
    parts = (
        distinct.join(repeated, "doc_id")
        .mapInArrow(text_rows, _TEXT_ROWS)
        .groupBy("bucket")
        .applyInArrow(scan, _SPAN_ROWS)
    )
    return parts.union(whole.where(F.col("size") >= length).select("doc_id", F.lit(0), "size"))


def _whole_copies(texts: DataFrame) -> DataFrame:
    """doc_id, size of the documents whose text is that of an earlier one."""
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return digests.join(first.where("n > 1"), "digest").where("doc_id > first").select("doc_id", "size")


def _texts(docs: DataFrame, id_col: str, text_col: str, kept: Sequence[str] = ()) -> DataFrame:
    # All joins with the texts read the same columns, so Spark moves the texts only once.
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        *([F.struct(*kept).alias("kept")] if kept else []),
    ).where("doc_id IS NOT NULL")


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and where each row begins."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """Runs of windows that share their smallest gram hash: (row, start in data, windows, hash)."""
    span = length - GRAM + 1
    for low in range(int(offsets[0]), int(offsets[-1]), SLICE):
        high = min(low + SLICE, int(offsets[-1]))
        part = data[low : min(high + length - 1, int(offsets[-1]))]
        if len(part) < length:
            continue
        smallest = _window_minimum(_gram_hashes(part), span)
        edges = offsets[(offsets > low) & (offsets < low + len(smallest))] - low
        begins = np.unique(
            np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, edges])
        )
        # A text that repeats itself keeps one hash for long; its runs are cut to bounded length.
        runs = np.diff(begins, append=len(smallest))
        pieces = -(-runs // span)
        step = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        stop = np.repeat(begins + runs, pieces)
        begins = np.repeat(begins, pieces) + step * span
        row = np.searchsorted(offsets, begins + low, side="right") - 1
        last = np.minimum(offsets[row + 1] - length + 1 - low, np.minimum(stop, begins + span))
        keep = last > begins
        begins, row, last = begins[keep], row[keep], last[keep]
        yield row, begins + low, last - begins, smallest[begins]


def _gram_hashes(part: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the `size` bytes that start at each position."""
    value, width = part.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        while width < size:
            # The last step may overlap: both parts together still tell all bytes.
            step = min(width, size - width)
            value = value[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + value[step:]
            width += step
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
    return value


def _window_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every `span` consecutive values."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (span - width)], values[span - width :])


def _segment_batches(batch: pa.RecordBatch, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The segments of a batch without their text, packed into one row for each bucket.

    A further row holds those known to be repeated, with their buckets in place of their hashes.
    """
    ids = batch.column(0).to_numpy()
    data, offsets = _bytes_of(batch.column(1))
    found = list(segments(data, offsets, length))
    if not found:
        return
    row, at, counts, mark = (np.concatenate(x) for x in zip(*found, strict=True))
    bucket = ((mark >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    known = _beyond_two(mark)
    # Half of the hash is enough here: a chance match only sends a segment on in vain.
    mark = np.where(known, bucket, mark.astype(np.uint32)).astype(np.uint32)
    bucket[known] = ids[0] % buckets
    order = np.lexsort((bucket, known))
    bucket, known, row, at, counts, mark = (x[order] for x in (bucket, known, row, at, counts, mark))
    new = (np.diff(bucket) != 0) | (known[1:] != known[:-1])
    cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(bucket)]])
    start = (at - offsets[row]).astype(np.int32)
    yield pa.record_batch(
        [
            pa.array(bucket[cuts[:-1]]),
            pa.array(known[cuts[:-1]]),
            _packed(mark, cuts),
            _packed(ids[row], cuts),
            _packed(start, cuts),
            _packed(counts.astype(np.uint16), cuts),
        ],
        names=["bucket", "known", "mark", "doc", "start", "windows"],
    )


def _beyond_two(values: np.ndarray) -> np.ndarray:
    """Whether each value has occurred at least twice before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    beyond = np.zeros(len(values), bool)
    beyond[order[2:]] = ordered[2:] == ordered[:-2]
    return beyond


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array between two cuts."""
    return pa.array([_planes(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then all second ones, and so on: far easier to compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    rows = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in table.column(name).to_pylist()]
    return np.ascontiguousarray(np.concatenate(rows)).view(kind).ravel()


def _repeated_segments(table: pa.Table) -> pa.Table:
    """The segments whose hash occurs more than once in the corpus."""
    counted, known = table.filter(pc.invert(table["known"])), table.filter(table["known"])
    parts = []
    if counted.num_rows:
        mark = _unpacked(counted, "mark", np.uint32)
        ordered = np.sort(mark)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        keep = np.zeros(len(mark), bool)
        if len(again):
            spot = np.minimum(np.searchsorted(again, mark), len(again) - 1)
            keep = again[spot] == mark
        bucket = np.full(int(keep.sum()), counted.column("bucket")[0].as_py(), np.int32)
        parts.append(_places(counted, keep, bucket))
    if known.num_rows:
        bucket = _unpacked(known, "mark", np.uint32).astype(np.int32)
        parts.append(_places(known, np.ones(len(bucket), bool), bucket))
    return pa.concat_tables(parts)


def _places(table: pa.Table, keep: np.ndarray, bucket: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "doc_id": _unpacked(table, "doc", np.int64)[keep],
            "start": _unpacked(table, "start", np.int32)[keep],
            "windows": _unpacked(table, "windows", np.uint16)[keep].astype(np.int32),
            "bucket": bucket,
        }
    )


def _text_batches(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Repeated segments with their text, each distinct text once, by its smallest document."""
    ids = batch.column(0).to_numpy()
    texts, found = batch.column("text"), batch.column("found")
    earliest: dict[bytes, int] = {}
    rows: dict[int, list] = {}
    done: list[tuple[int, int, int]] = []
    for i in np.argsort(ids, kind="stable").tolist():
        doc, text = int(ids[i]), texts[i].as_py().encode()
        known: list[tuple[int, int]] = []
        starts, windows, bucket = (x.to_numpy() for x in found[i].values.flatten())
        order = np.argsort(starts)
        for start, count, b in zip(
            starts[order].tolist(), windows[order].tolist(), bucket[order].tolist(), strict=True
        ):
            stop = start + count + length - 1
            body = text[start:stop]
            if earliest.setdefault(body, doc) != doc:
                if known and start <= known[-1][1]:
                    known[-1] = (known[-1][0], max(stop, known[-1][1]))
                else:
                    known.append((start, stop))
            else:
                rows.setdefault(b, []).append((body, doc, start, count))
        done += [(doc, *span) for span in known]
    if done:
        rows.setdefault(done[0][0] % 64, [])
    parts = {name: [] for name in ("bucket", "body", "doc", "start", "windows", "spans")}
    for b, items in rows.items():
        parts["bucket"].append(b)
        parts["body"].append(b"".join(x[0] for x in items))
        parts["doc"].append(_planes(np.array([x[1] for x in items], np.int64)))
        parts["start"].append(_planes(np.array([x[2] for x in items], np.int32)))
        parts["windows"].append(_planes(np.array([x[3] for x in items], np.uint16)))
        parts["spans"].append(b"")
    if done:
        parts["spans"][-1] = np.array(done, np.int64).tobytes()
    kinds = [pa.int32()] + [pa.binary()] * 5
    if rows:
        yield pa.record_batch(
            [pa.array(v, t) for v, t in zip(parts.values(), kinds, strict=True)], names=list(parts)
        )


def _scan_bucket(table: pa.Table, length: int) -> pa.Table:
    known = np.frombuffer(b"".join(table.column("spans").to_pylist()), np.int64).reshape(-1, 3)
    doc, start = _unpacked(table, "doc", np.int64), _unpacked(table, "start", np.int32)
    windows = _unpacked(table, "windows", np.uint16).astype(np.int64)
    which, first, size = [np.zeros(0, np.int64)] * 3
    if len(doc):
        body = _unpacked(table, "body", np.uint8)
        which, first, size = later_copies(body, windows + length - 1, doc, length)
    begin = start[which] + first
    return pa.table(
        {
            "doc_id": np.concatenate([known[:, 0], doc[which]]),
            "start": np.concatenate([known[:, 1], begin]).astype(np.int32),
            "stop": np.concatenate([known[:, 2], begin + size]).astype(np.int32),
        }
    )


def later_copies(
    body: np.ndarray, sizes: np.ndarray, doc: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of maximal repeats outside their earliest document.

    body holds segments of the given sizes end to end. Returns, for each occurrence, its segment,
    the offset in the segment and the number of repeated bytes.
    """
    at, segment, left = windows_of(body, sizes, length)
    open_ = _extendable(body, at, left, doc[segment], length)
    at, segment, left = at[open_], segment[open_], left[open_]
    order, prefix = suffix_array(body, at, np.cumsum(sizes)[segment])
    which, first, size = [], [], []
    begins = np.cumsum(sizes) - sizes
    for group in maximal_repeats(prefix, left[order], doc[segment[order]], length):
        for rank, shared in group:
            i = order[rank]
            which.append(segment[i])
            first.append(at[i] - begins[segment[i]])
            size.append(shared)
    return tuple(np.array(x, np.int64) for x in (which, first, size))


def windows_of(body: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, segment and preceding byte (-1 at a segment's start) of all windows."""
    windows = sizes - length + 1
    segment = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    first = at == 0
    at += (np.cumsum(sizes) - sizes)[segment]
    return at, segment, np.where(first, -1, body[np.maximum(at - 1, 0)].astype(np.int64))


def _extendable(body: np.ndarray, at: np.ndarray, left: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Windows that may begin a maximal repeat of several documents.

    Copies that all have the same byte before them belong to a longer repeat that begins there, so
    they need no place in the suffix array. Windows are grouped by hash: should two differing ones
    share it, they stay, and the suffix array tells them apart.
    """
    mark = _gram_hashes(body, length)[at]
    order = np.argsort(mark)
    begins = np.flatnonzero(np.append(True, np.diff(mark[order]) != 0))
    left, doc = left[order], doc[order]
    keep = _diverse(left, begins) & (np.minimum.reduceat(doc, begins) != np.maximum.reduceat(doc, begins))
    return order[np.repeat(keep, np.diff(begins, append=len(order)))]


def _diverse(left: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Left-extension diversity of each group: differing bytes before it, or an unknown one."""
    least = np.minimum.reduceat(left, begins)
    return (least != np.maximum.reduceat(left, begins)) | (least < 0)


def suffix_array(body: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text order of the suffixes from `at` to `end`, and the prefix each shares with the last."""
    room = end - at
    padded = np.concatenate([body, np.zeros(8, np.uint8)])
    words = np.zeros(len(body), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(body)]
    steps = -(-int(room.max(initial=0)) // 8)

    def word(i: np.ndarray, step: int) -> np.ndarray:
        """Bytes 8 * step and on of the suffixes i; bytes past a segment's end read as zero."""
        spare = np.clip(room[i] - 8 * step, 0, 8)
        value = words[np.minimum(at[i] + 8 * step, len(words) - 1)]
        cut = np.minimum((8 - spare) * 8, 63).astype(np.uint64)
        return np.where(spare > 0, value >> cut << cut, np.uint64(0))

    # Where one suffix is the beginning of another, the shorter comes first.
    order = np.argsort(room, kind="stable")
    group = np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for step in range(steps):
        if not len(tied):
            break
        key = word(order[tied], step)
        rank = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][rank], key[rank]
        new = np.ones(len(tied), bool)
        new[1:] = (key[1:] != key[:-1]) | (np.diff(group[tied]) != 0)
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        same = np.zeros(len(tied), bool)
        same[1:] = ~new[1:]
        same[:-1] |= ~new[1:]
        tied = tied[same]
    prefix = np.zeros(len(at), np.int64)
    going = np.arange(1, len(at))
    for step in range(steps):
        a, b = word(order[going], step), word(order[going - 1], step)
        differ = a ^ b
        for k in range(8):
            prefix[going] += differ < np.uint64(1 << 8 * k)
        going = going[differ == 0]
    prefix[1:] = np.minimum(prefix[1:], np.minimum(room[order[1:]], room[order[:-1]]))
    return order, prefix


def maximal_repeats(
    prefix: np.ndarray, left: np.ndarray, doc: np.ndarray, length: int
) -> Iterator[list[tuple[int, int]]]:
    """Scan the common-prefix interval tree; for each repeat, its later occurrences.

    The arrays are in suffix order. Yields lists of (rank, repeated bytes): the occurrences whose
    longest repeat that an earlier document holds has just been closed. Occurrences of the
    earliest document stay open and go to the enclosing, shorter repeat.
    """
    begins = np.flatnonzero(prefix < length)
    if not len(begins):
        return
    ends = np.append(begins[1:], len(prefix))
    several = np.minimum.reduceat(doc, begins) != np.maximum.reduceat(doc, begins)
    chosen = _diverse(left, begins) & several
    for low, high in zip(begins[chosen].tolist(), ends[chosen].tolist(), strict=True):
        ids, depths = doc[low:high].tolist(), [*prefix[low + 1 : high].tolist(), 0]
        # Open nodes of the tree from the root down: depth, smallest document, open occurrences.
        stack: list[tuple[int, int, list[int]]] = []
        for k, depth in enumerate(depths):
            smallest, open_ = ids[k], [k]
            while stack and stack[-1][0] >= depth:
                size, other, held = stack.pop()
                smallest, held = min(smallest, other), held + open_
                if size == depth:
                    open_ = held
                    break
                if later := [(low + x, size) for x in held if ids[x] != smallest]:
                    yield later
                open_ = [x for x in held if ids[x] == smallest]
            if depth:
                stack.append((depth, smallest, open_))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping spans and take them out of the texts."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        bodies, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            text, merged = text.as_py().encode(), []
            if found.is_valid:
                starts, stops = (x.to_numpy() for x in found.values.flatten())
                order = np.argsort(starts)
                starts, stops = starts[order], np.maximum.accumulate(stops[order])
                new = np.append(True, starts[1:] > stops[:-1])
                last = np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1)
                merged = list(zip(starts[new].tolist(), stops[last].tolist(), strict=True))
            edges = [0, *(x for span in merged for x in span), len(text)]
            bodies.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "stop": b} for a, b in merged])
        yield pa.record_batch(
            [*batch.columns[:-1], pa.array(bodies, pa.binary()), pa.array(spans, kind)],
            names=[*batch.schema.names[:-1], "body", "spans"],
        )


def whole_characters(removed: DataFrame) -> DataFrame:
    """doc_id, kept, text: what stays of each text, with every character that was cut in two whole."""
    rows = removed.select("doc_id", "kept", "text", "spans")
    return rows.mapInArrow(lambda batches: map(_whole, batches), StructType(rows.schema.fields[:3]))


def _whole(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = []
    for text, spans in zip(batch.column(2), batch.column(3), strict=True):
        data, at, parts = text.as_py().encode(), 0, []
        for span in spans.as_py():
            start, stop = span["start"], span["stop"]
            while start < stop and data[start] & 0xC0 == 0x80:
                start += 1
            while stop > start and stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop -= 1
            parts.append(data[at:start])
            at = stop
        texts.append(b"".join([*parts, data[at:]]).decode())
    return pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], names=["doc_id", "kept", "text"])
