"""Repair the structure of conversations with as few edits as possible.

A sound conversation may begin with a system turn, and then user and assistant take turns, the
assistant last; no turn is blank, said twice or cut off. Every turn is kept, given another role or
deleted, and empty turns are inserted where a speaker is missing. The cheapest way is found for each
conversation, with the letters of its edits (D, I, K, R) as an audit.

What matters of a turn is a symbol: the first letter of its role, and its fault. For a run of symbols a
table of 4 by 4 numbers says what it costs to get from each state of the rule above to each other one;
the table of two runs follows from theirs (the least sum over the state in between). Re-Pair replaces
the commonest pair of symbols by a new one, again and again, over all conversations of a task. Each new
symbol's table is worked out once and serves wherever the pair occurs. With it goes the state in between,
so the audit of a run is a rope whose parts are shared, too.

A conversation of any length is safe: turns are ordered by range, not by conversation, and one that
spreads over several tasks is handled in segments, whose tables are put together at the end. Texts take
no part in this; they join the turns that stay by digest.

Defined results for odd rows: turns come in the order of their number, those without one first, then by
role and text. Equal turns are repeats of the first. A NULL text counts as blank, a NULL role as none.
Rows without a conversation id are left out. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.session import materialize

#: Turns in one segment of a conversation.
SEGMENT = 1 << 16
#: Symbols on which one grammar works.
TOGETHER = 1 << 20
#: A pair of symbols gets a symbol of its own if it occurs this often.
LEAST_USES = 8
NEVER = 1 << 40

# States: nothing yet, after a system turn, after a user's, after an assistant's.
ROLES = "sua"
AFTER = {"s": 1, "u": 2, "a": 3}
#: Who speaks next where a turn is inserted or given another role.
NEXT = "uuau"
#: Empty turns that complete a conversation which ends in each state.
ENDING = np.array([0, 2, 1, 0])
KEYS = ["conv_id", "turn", "role", "head", "digest"]
#: Symbols: a turn that must go, or the role (s, u, a, another) of one that is whole or cut off.
MUST_GO = 8


class Repaired(NamedTuple):
    """turns: conv_id, place, step, role, text; place and step order the turns of a conversation.

    audits: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.
    """

    turns: DataFrame
    audits: DataFrame


def repair(turns: DataFrame) -> Repaired:
    """Repair conversations given as rows of conv_id, turn, role, text."""
    given = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")),
    )
    given = given.withColumns({"head": F.substring("text", 1, 100), "digest": F.sha2("text", 256)})
    marked = materialize(_marked(given))
    segments = materialize(
        marked.withColumn("part", F.explode(F.sequence(F.lit(0), F.expr(f"int((copies - 1) div {SEGMENT})"))))
        .withColumn("copies", F.least(F.col("copies") - F.col("part") * SEGMENT, F.lit(SEGMENT)))
        .withColumn("first", F.col("first") & (F.col("part") == 0))
        .repartitionByRange(*KEYS, "part")
        .sortWithinPartitions(*KEYS, "part")
        .select("conv_id", "turn", "role", "digest", "copies", _symbol().alias("symbol"), _initial().alias("initial"))
        .mapInArrow(_segments, SEGMENTS)
    )
    open_ones = segments.where("open").select("conv_id", "place", "costs", "ranks", "edge")
    ways = open_ones.groupBy("conv_id").applyInArrow(_joined, "conv_id long, place long, way int, illegal_edge long")
    # A way is where to start and end, and how many empty turns then complete the conversation.
    solved = materialize(
        segments.join(ways, ["conv_id", "place"], "left")
        .withColumn("way", F.coalesce("way", "only_way"))
        .select(
            "conv_id",
            "place",
            "turns",
            "way",
            (F.col("illegal") + F.coalesce("illegal_edge", F.lit(0))).alias("illegal"),
            F.expr("costs[way % 16] + way div 16 * 2").alias("cost"),
            F.expr("audits[way % 16]").alias("audit"),
        )
    )
    parts = F.array_sort(F.collect_list(F.struct("place", F.expr("audit || repeat('I', int(way div 16))").alias("part"))))
    edits = solved.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(parts["part"], "").alias("audit"),
    )
    left = solved.select("conv_id", "place", "turns", "way", "audit").mapInArrow(
        _edited, "conv_id long, place long, step int, turn long, old_role string, digest string, role string"
    )
    texts = given.groupBy("conv_id", "turn", "role", "digest").agg(F.first("text").alias("text"))
    texts = texts.withColumnsRenamed({"conv_id": "id", "turn": "number", "role": "speaker", "digest": "sha"})
    same = F.expr("conv_id = id AND turn <=> number AND old_role = speaker AND digest = sha")
    repaired = left.join(texts, same, "left").select(
        "conv_id", "place", "step", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return Repaired(repaired, _faults(marked).join(edits, "conv_id"))


def _marked(given: DataFrame) -> DataFrame:
    """Different turns with their number of copies, their fault, and whether they are the first of their text.

    Grouped twice instead of joined, so that a text said over and over in one conversation meets nowhere.
    """
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    rows = given.select(*KEYS, fault.alias("fault"))
    counted = rows.groupBy(*KEYS, "fault").agg(F.count("*").alias("copies"))
    earliest = (
        counted.groupBy(*(k for k in KEYS if k != "turn"), "fault")
        .agg(F.min(F.struct("turn")).alias("least"))
        .select("conv_id", F.col("least.turn").alias("turn"), "role", "head", "digest", "fault")
    )
    return (
        counted.withColumn("first", F.lit(False))
        .unionByName(earliest.withColumns({"copies": F.lit(0).cast("long"), "first": F.lit(True)}))
        .groupBy(*KEYS, "fault")
        .agg(F.sum("copies").alias("copies"), F.max("first").alias("first"))
    )


def _faults(marked: DataFrame) -> DataFrame:
    fresh = F.col("first").cast("long")
    blank, truncated = F.col("fault") == "blank", F.col("fault") == "truncated"
    counts = {
        "blank": F.when(blank, F.col("copies")).otherwise(0),
        "duplicate": F.when(blank, 0).otherwise(F.col("copies") - fresh),
        "truncated": F.when(truncated, fresh).otherwise(0),
    }
    by_turn = marked.groupBy("conv_id", "turn").agg(*(F.sum(c).alias(name) for name, c in counts.items()))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return by_turn.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in counts)
    )


def _initial() -> Column:
    letter = F.substring("role", 1, 1)
    return F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)


def _symbol() -> Column:
    whole = F.when(F.col("fault") == "truncated", _initial() + 4).otherwise(_initial())
    return F.when(F.col("first") & (F.col("fault") != "blank"), whole).otherwise(MUST_GO)


def _table(symbol: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Costs, order and audits of the ways past one turn, from each state to each other."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, ahead = start, 0
        # More than two empty turns in a row lead nowhere new.
        while ahead < 3:
            edits = [(state, 3, "D")]
            if symbol != MUST_GO:
                cut, role = divmod(symbol, 4)
                edits.append((AFTER[NEXT[state]], 2 + cut, "R"))
                if role < 3 and (ROLES[role] == NEXT[state] or role == state == 0):
                    edits.append((AFTER[ROLES[role]], cut, "K"))
            for end, cost, letter in edits:
                way = (cost + 2 * ahead, "I" * ahead + letter)
                best[start, end] = min(best.get((start, end), way), way)
            state, ahead = AFTER[NEXT[state]], ahead + 1
    ways = [[best.get((p, q), (NEVER, "~")) for q in range(4)] for p in range(4)]
    costs = np.array([[cost for cost, _ in row] for row in ways])
    # No way is the beginning of another with the same start, so this order decides between ties.
    ranks = np.array([np.argsort(np.argsort([audit for _, audit in row], kind="stable")) for row in ways])
    return costs, ranks, [audit for row in ways for _, audit in row]


class Grammar:
    """Tables of the nine symbols and of all pairs that got a symbol of their own."""

    def __init__(self) -> None:
        costs, ranks, self.audits = zip(*map(_table, range(9)), strict=True)
        self.costs, self.ranks = list(costs), list(ranks)
        self.parts: list[tuple[int, int, np.ndarray] | None] = [None] * 9
        self.audit = lru_cache(1 << 16)(self._audit)

    def join(self, left: int, right: int) -> int:
        """A new symbol for two in a row."""
        sums = self.costs[left][:, :, None] + self.costs[right]
        middle = np.argmin(sums * 4 + self.ranks[left][:, :, None], axis=1)
        start, end = np.indices((4, 4))
        order = self.ranks[left][start, middle] * 4 + self.ranks[right][middle, end]
        self.costs.append(np.minimum(sums.min(axis=1), NEVER))
        self.ranks.append(np.argsort(np.argsort(order, axis=1, kind="stable"), axis=1))
        self.parts.append((left, right, middle))
        return len(self.parts) - 1

    def _audit(self, symbol: int, start: int, end: int) -> str:
        if symbol <= MUST_GO:
            return self.audits[symbol][start * 4 + end]
        left, right, middle = self.parts[symbol]
        state = int(middle[start, end])
        return self.audit(left, start, state) + self.audit(right, state, end)

    def fold(self, symbols: list[int]) -> int:
        """One symbol for a run, joined in pairs so that no audit nests deeply."""
        while len(symbols) > 1:
            pairs = [self.join(*symbols[i : i + 2]) for i in range(0, len(symbols) - 1, 2)]
            symbols = pairs + symbols[len(pairs) * 2 :]
        return symbols[0]


def compress(grammar: Grammar, runs: list[bytes]) -> list[list[int]]:
    """Replace the commonest pair of symbols by a new symbol until none is common."""
    flat = np.frombuffer(b"\xff".join(runs), np.uint8).astype(np.int64)
    flat[flat == 255] = -1
    while len(flat) > 1:
        left, right = flat[:-1], flat[1:]
        codes = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        pairs, counts = np.unique(codes[codes >= 0], return_counts=True)
        if not len(pairs) or counts.max() < LEAST_USES:
            break
        pair = int(pairs[np.argmax(counts)])
        at = np.flatnonzero(codes == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:
            # In a run of one symbol every second pair counts.
            begin = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(at - np.repeat(at[begin], np.diff(begin, append=len(at)))) % 2 == 0]
        flat[at] = grammar.join(pair >> 32, pair & 0xFFFFFFFF)
        flat = np.delete(flat, at + 1)
    return [part[part >= 0].tolist() for part in np.split(flat, np.flatnonzero(flat < 0))]


TURNS = "array<struct<turn: long, role: string, digest: string, copies: long>>"
SEGMENTS = (
    "conv_id long, place long, open boolean, only_way int, illegal long, edge array<int>, "
    f"costs array<long>, ranks array<int>, audits array<string>, turns {TURNS}"
)
TURN_TYPE = pa.struct(
    [("turn", pa.int64()), ("role", pa.string()), ("digest", pa.string()), ("copies", pa.int64())]
)
SEGMENT_TYPE = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("open", pa.bool_()), ("only_way", pa.int32()),
     ("illegal", pa.int64()), ("edge", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())),
     ("ranks", pa.list_(pa.int32())), ("audits", pa.list_(pa.string())), ("turns", pa.list_(TURN_TYPE))]
)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of the conversations in a task's ordered turns, with their tables."""
    place, held, size, length = TaskContext.get().partitionId() << 32, [], 0, 0
    for row in _rows(batches):
        if not held or row["conv_id"] != held[-1][0]["conv_id"] or length + row["copies"] > SEGMENT:
            if size >= TOGETHER:
                yield _solved(place, held)
                place, held, size = place + len(held), [], 0
            held.append([])
            length = 0
        held[-1].append(row)
        length += row["copies"]
        size += row["copies"]
    if held:
        yield _solved(place, held)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            yield from batch.slice(low, 1000).to_pylist()


def _solved(place: int, segments: list[list[dict]]) -> pa.RecordBatch:
    runs, edges, illegal = [], [], []
    for segment in segments:
        copies = np.array([row["copies"] for row in segment])
        symbols = np.repeat(np.array([row["symbol"] for row in segment], np.uint8), copies)
        # Only the first copy of a turn can stay.
        again = np.ones(len(symbols), bool)
        again[np.cumsum(copies) - copies] = False
        symbols[again] = MUST_GO
        runs.append(symbols.tobytes())
        initials = np.repeat([row["initial"] for row in segment], copies)
        illegal.append(int((~_follows(initials[:-1], initials[1:])).sum()))
        edges.append([int(initials[0]), int(initials[-1])])
    grammar = Grammar()
    different = list(dict.fromkeys(runs))
    whole = {run: grammar.fold(part) for run, part in zip(different, compress(grammar, different), strict=True)}
    ids = [segment[0]["conv_id"] for segment in segments]
    out = []
    for i, (segment, run) in enumerate(zip(segments, runs, strict=True)):
        symbol = whole[run]
        costs, ranks = grammar.costs[symbol], grammar.ranks[symbol]
        # The first and the last conversation may go on elsewhere.
        is_open = ids[i] in (ids[0], ids[-1], *ids[i + 1 : i + 2], *ids[max(i - 1, 0) : i])
        way = _way(costs, ranks, 2 * ENDING)[0]
        wanted = range(16) if is_open else (way,)
        out.append(
            {
                "conv_id": ids[i],
                "place": place + i,
                "open": is_open,
                "only_way": way + 16 * int(ENDING[way]),
                "illegal": illegal[i],
                "edge": edges[i],
                "costs": costs.ravel().tolist(),
                "ranks": ranks.ravel().tolist(),
                "audits": [grammar.audit(symbol, *divmod(w, 4)) if w in wanted else None for w in range(16)],
                "turns": [{k: row[k] for k in ("turn", "role", "digest", "copies")} for row in segment],
            }
        )
    return pa.RecordBatch.from_pylist(out, SEGMENT_TYPE)


def _way(costs: np.ndarray, ranks: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The state to end in for each state to start from, when rest is what each end costs later."""
    return np.argmin((costs + rest) * 4 + ranks, axis=1)


def _follows(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether a turn by the second may come right after one by the first."""
    return ((second == 1) & ((first == 0) | (first == 2))) | ((second == 2) & (first == 1))


def _joined(segments: pa.Table) -> pa.Table:
    """The way through each segment of one conversation that is cheapest for the whole."""
    rows = sorted(segments.to_pylist(), key=lambda row: row["place"])
    tables = [(np.reshape(row["costs"], (4, 4)), np.reshape(row["ranks"], (4, 4))) for row in rows]
    rest, ends = 2 * ENDING, []
    for costs, ranks in reversed(tables):
        ends.append(_way(costs, ranks, rest))
        rest = (costs + rest)[np.arange(4), ends[-1]]
    state, ways = 0, []
    for end in reversed(ends):
        ways.append(state * 4 + int(end[state]))
        state = int(end[state])
    ways[-1] += 16 * int(ENDING[state])
    edges = np.array([row["edge"] for row in rows])
    illegal = np.append(0, ~_follows(edges[:-1, 1], edges[1:, 0])).astype(np.int64)
    columns = [segments.column("conv_id"), [row["place"] for row in rows], pa.array(ways, pa.int32()), illegal]
    return pa.table(columns, names=["conv_id", "place", "way", "illegal_edge"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each segment after its edits; those that were there before keep their key."""
    for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
        out, state = [], row["way"] % 16 // 4
        turns = (turn for turn in row["turns"] for _ in range(turn["copies"]))
        for letter in row["audit"] + "I" * (row["way"] // 16):
            turn = next(turns) if letter != "I" else {}
            if letter == "D":
                continue
            role = turn["role"] if letter == "K" else {"u": "user", "a": "assistant"}[NEXT[state]]
            state = AFTER[role[0]]
            out.append((len(out), turn.get("turn"), turn.get("role"), turn.get("digest"), role))
        if out:
            step, number, old_role, digest, role = zip(*out, strict=True)
            yield pa.record_batch(
                [
                    pa.array([row["conv_id"]] * len(out), pa.int64()), pa.array([row["place"]] * len(out), pa.int64()),
                    pa.array(step, pa.int32()), pa.array(number, pa.int64()),
                    *(pa.array(x, pa.string()) for x in (old_role, digest, role)),
                ],
                names=["conv_id", "place", "step", "turn", "old_role", "digest", "role"],
            )
