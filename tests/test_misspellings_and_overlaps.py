"""Misspelt values against edit distances of all pairs, and column overlaps against exact ones."""

import random
from collections import Counter
from itertools import combinations

from fieldprofile.operators.misspellings import deletion_hashes, misspellings
from fieldprofile.operators.overlaps import overlapping_columns


def one_error_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(cells):
    counts, found = Counter(c for c in cells if c[1] is not None and len(c[1]) >= 3), []
    for (cid, value), n in counts.items():
        near = [(-m, w) for (other, w), m in counts.items() if other == cid and m >= 20 * n and one_error_apart(value, w)]
        if near:
            found.append((cid, value, n, min(near)[1], -min(near)[0]))
    return sorted(found)


def test_misspellings_equal_all_pairs(spark):
    rng, cells = random.Random(4), []
    for cid in (0, 1):
        common = ["".join(rng.choice("abé😀") for _ in range(rng.randint(3, 5))) for _ in range(12)]
        cells += [(cid, v) for v in common for _ in range(rng.choice([20, 40, 40, 60]))]
        cells += [(cid, "".join(rng.choice("abé😀") for _ in range(rng.randint(2, 6)))) for _ in range(150)]
    cells += [(0, None), (0, ""), (1, "x" * 5000 + "y")] + [(1, "x" * 5000)] * 20
    expected = brute_force(cells)
    assert len(expected) > 40
    got = misspellings(spark.createDataFrame(cells, "cid int, v string")).collect()
    assert sorted(map(tuple, got)) == expected
    assert misspellings(spark.createDataFrame([], "cid int, v string")).count() == 0


def test_deletion_hashes_are_those_of_the_shortened_texts():
    for text in ("", "a", "aab", "é😀xyzé"):
        hashes = deletion_hashes(text)
        assert len(hashes) == len(text) + 1
        for i in range(len(text)):
            assert (hashes[i + 1] == deletion_hashes(text[:i] + text[i + 1 :])[0]).all()


def test_overlaps_of_small_and_large_columns(spark):
    ranges = [(0, 1), (0, 2), (0, 3), (5, 9), (0, 40_000), (10_000, 41_000), (20_000, 60_000), (100, 300), (150, 310)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(ranges)], "cid int, a int, b int")
    cells = frame.selectExpr("cid", "explode(sequence(a, b - 1)) AS x").selectExpr("cid", "string(x) AS v")
    odd = spark.createDataFrame([(20, None), (20, ""), (21, ""), (0, ""), (0, "0")], "cid int, v string")
    got = {(r.cid_a, r.cid_b): r.overlap for r in overlapping_columns(cells.unionByName(odd)).collect()}
    for a, b in combinations(range(len(ranges)), 2):
        x, y = set(range(*ranges[a])), set(range(*ranges[b]))
        exact = len(x & y) / len(x | y)
        assert ((a, b) in got) == (exact >= 0.5), (a, b, exact)
        if (a, b) in got:
            assert abs(got.pop((a, b)) - exact) <= (0 if len(x | y) < 16_000 else 0.02)
    assert not got
