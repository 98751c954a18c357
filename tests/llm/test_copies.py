"""Exact and near copies against direct comparison of all rows."""

import hashlib
import random
import re

import numpy as np
import xxhash

from fieldprofile.llm import exact_copies
from fieldprofile.llm.components import connected
from fieldprofile.llm.exact_copies import copy_groups
from fieldprofile.llm.simhash import anchors, fingerprint, links, near_copies

# "kept" and "size" clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, kept string, size int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, 1) for i, t in rows], SCHEMA).repartition(3)


ODD = [(4, "a b  c"), (2, "ab c"), (9, "abc"), (7, "a\tb c"), (1, None), (3, ""), (5, " \n"), (6, "x y"),
       (8, "xy"), (10, "ab" * 60000), (11, "ab " * 60000), (12, "abd"), (13, "abd"), (13, "abd"), (None, "abc")]


def test_exact_copies(spark):
    got = copy_groups(frame(spark, ODD), digest_all=True).collect()
    rows = [(i, t or "") for i, t in ODD if i is not None]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i))
    want = [
        (i, min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items()
        for _, i in g
    ]
    assert sorted(map(tuple, got)) == sorted(want)
    some = {r.doc_id: r for r in copy_groups(frame(spark, ODD)).collect()}
    assert some[6].text_sha256 is None and some[6].kept and some[10].keep_id == 11


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  brown FOX\tjumps É the quick brown fox"
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint("One") == xxhash.xxh64_intdigest(b"one", 42)
    assert fingerprint(" \n") == 0


def test_every_value_has_a_home_and_all_anchors_within_two_bits():
    half = np.random.default_rng(1).integers(0, 1 << 31, 200)
    index, words, home = anchors(half)
    distance = np.bitwise_count(half[index] ^ words)
    assert home.sum() == 200 and (distance[home] <= 1).all() and (distance <= 2).all()
    near = half ^ 1 << np.arange(200) % 31
    other, other_words, _ = anchors(near)
    seen = set(zip(other.tolist(), other_words.tolist(), strict=True))
    assert all((i, w) in seen for i, w in zip(index[home].tolist(), words[home].tolist(), strict=True))


def test_links_join_all_fingerprints_within_three_bits(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(3):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in values}
    values = [int(np.uint64(v).astype(np.int64)) for v in values]
    given = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected(links(given)).collect()}
    data = np.array(values)
    close = np.bitwise_count(data[:, None] ^ data) <= 3
    label = np.arange(len(data))
    for _ in range(len(data)):
        label = np.array([label[row].min() for row in close])
    got = [roots.get(v, v) for v in values]
    assert len(set(got)) == len(set(label.tolist())) == len(set(zip(got, label.tolist(), strict=True)))


def test_near_copies_of_odd_rows(spark):
    got = {r.doc_id: r for r in near_copies(frame(spark, ODD)).collect()}
    assert {got[i].component_id for i in (1, 3, 5)} == {1}
    assert got[13].component_id == 12
    assert near_copies(frame(spark, [])).count() == copy_groups(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 501), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {500: 500, 501: 500}


def test_exact_copies_with_shared_bits_and_groups_of_both_sizes(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BITMAP_BITS", 8)
    monkeypatch.setattr(exact_copies, "LARGE_GROUPS", 3)
    texts = {i: f"{i % 40} " + "word " * (i % 5) for i in range(160)} | dict.fromkeys(range(160, 400), "one text")
    texts[400] = "alone"
    members = {}
    for i, text in texts.items():
        members.setdefault(text.replace(" ", ""), []).append(i)
    assert {len(m) for m in members.values()} >= {1, 240} and any(1 < len(m) < 100 for m in members.values())
    found = copy_groups(frame(spark, list(texts.items()))).collect()
    want = [(i, min(m), len(m), i == min(m)) for m in members.values() for i in m]
    assert sorted(tuple(r)[:4] for r in found) == sorted(want)
