"""Removed passages against a direct search of every fixed-length byte string."""

import random

import numpy as np
import pytest

from fieldprofile.llm.repeats import maximal_repeats, remove_repeats, suffix_array, windows_of

SCHEMA = "doc_id long, text string, spans string"


def expected(rows, length):
    """Spans to remove, found by looking up every window of every document."""
    first = {}
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p : p + length], i)
    out = {}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < i:
                gone[p : p + length] = True
        out[i] = bytes(b for b, g in zip(text, gone, strict=True) if not g), int(gone.sum())
    return out


def check(spark, rows, length=50):
    frame = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA).repartition(3)
    got = {
        r.doc_id: (bytes(r.body), sum(s.stop - s.start for s in r.spans))
        for r in remove_repeats(frame, length=length).collect()
    }
    assert got == expected(rows, length)
    return got


def test_random_texts_with_shared_passages(spark):
    """Made-up texts over few letters, with passages copied whole, in part and edited."""
    rng = random.Random(7)
    passages = ["".join(rng.choice("abé ") for _ in range(rng.randint(30, 200))) for _ in range(12)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 6)):
            text = rng.choice(passages)
            cut = rng.randrange(len(text))
            parts.append(rng.choice([text, text[cut:], text[:cut], text[:cut] + "x" + text[cut:]]))
        rows.append((i, "".join(parts)))
    got = check(spark, rows)
    assert any(removed for _, removed in got.values())


def test_odd_rows(spark):
    """NULL, empty, short, NUL bytes, texts that repeat themselves, and identical texts."""
    rows = [
        (5, None),
        (1, ""),
        (2, "short"),
        (3, "ab" * 400),
        (4, "ab" * 90 + "c" + "ab" * 30),
        (6, "x" * 49),
        (7, "x" * 50),
        (8, "x" * 50),
        (9, "\0" * 70 + "end"),
        (10, "\0" * 60),
        (11, "word " * 20000),
        (12, "word " * 20),
        (None, "ab" * 400),
    ]
    check(spark, rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_length_is_refused(spark):
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame([], SCHEMA), length=4)


def test_repeat_groups_hold_every_occurrence():
    body = np.frombuffer(b"1a longer passage;2a longer passage;3a longer pass!!!", np.uint8)
    sizes = np.array([18, 18, 17])
    at, segment, left = windows_of(body, sizes, 10)
    order, prefix = suffix_array(body, at, np.cumsum(sizes)[segment])
    doc = segment[order] + 1
    found = {
        (int(doc[rank]), int(at[order[rank]]) % 18, size)
        for group in maximal_repeats(prefix, left[order], doc, 10)
        for rank, size in group
    }
    assert found == {(2, 1, 17), (3, 1, 13)}
