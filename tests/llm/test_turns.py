"""Repaired conversations against a search over all edits. The turns are made up for these tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from fieldprofile.llm import turns
from fieldprofile.llm.queries import repaired_conversations


def cheapest(rows):
    """Cost, audit and turns of the best repair, by Dijkstra's search over places and roles so far."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in seen:
            continue
        seen.add((at, last))
        follower = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follower]
        heapq.heappush(heap, (cost + 2, audit + "I", at, follower, (*out, f"{name}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, follower, (*out, f"{name}:{text}")))
                if role[:1] == follower or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
    raise AssertionError


def expected(given):
    rows, seen, faults = [], set(), defaultdict(int)
    for _, role, text in sorted(given, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", (r[2] or "").encode())):
        role, text = role or "", text or ""
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        rows.append((role, text, fault))
    letters = [role[:1] for role, _, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:], strict=False))
    numbers = {t for t, _, _ in given if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, out = cheapest(rows)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def made_up(rng, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hi.", "Yes!", "and so", " \n", None, "What?", "é", "ok. ", "No."]
    return [
        (rng.choice([None, *range(length)]) if rng.random() < 0.2 else i, rng.choice(roles),
         rng.choice(texts) if rng.random() < 0.6 else f"Turn {rng.random()}.")
        for i in range(length)
    ]


@pytest.mark.parametrize("segment", [3, turns.SEGMENT])
def test_repairs_equal_a_full_search(spark, monkeypatch, segment):
    monkeypatch.setattr(turns, "SEGMENT", segment)
    monkeypatch.setattr(turns, "TOGETHER", 40)
    monkeypatch.setattr(turns, "LEAST_USES", 2)
    rng = random.Random(11)
    given = {i: made_up(rng, rng.randint(1, 9)) for i in range(150)}
    given[500] = made_up(rng, 400)
    given[501] = [(1, "user", "Same.")] * 50 + [(2, "assistant", "x" * 100_000 + ".")]
    rows = [(i, *row, "x") for i, conversation in given.items() for row in conversation]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string")
    ids = spark.createDataFrame([(i,) for i in [*given, 900]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(frame, ids).collect()}
    assert got.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    wrong = {i: (got[i], expected(rows), rows) for i, rows in given.items() if got[i] != expected(rows)}
    assert not wrong, list(wrong.items())[:2]


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.repair(none).audits.count() == turns.repair(none).turns.count() == 0
