"""Alignments of two tokenizers against groups and counts found one text at a time."""

import os
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldprofile.llm import alignment

TEXTS = ["The cat sat on the mat.", "the cat  sat\non\tthe mat 中文 the end", "", None, "a▁b", "<|endoftext|> <s> é 👩‍👧",
         " leading and trailing ", "The cat sat on the mat.", "x" * 3000, "-" * 5000, " " * 3000 + "z", "\x00\x01 ok <0x41>",
         "and and and and unbelievably tokenizations of tokenizations"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def ends(ids, value):
    place, found = 0, []
    for i in ids:
        place += len(value(i))
        found.append(place)
    return found


def brute_force(texts, files):
    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()

    def a_value(i):
        return bytes(alphabet[c] for c in a_side.id_to_token(i))

    def b_value(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(map(a_value, a)) != data or b"".join(map(b_value, b)) != data:
            rows.append((0, 0, ""))
            links.append(Counter())
            continue
        a_ends, b_ends = ends(a, a_value), ends(b, b_value)
        cuts = sorted(set(a_ends) & set(b_ends))
        parts = [([], []) for _ in cuts]
        for side, (ids, places) in enumerate(((a, a_ends), (b, b_ends))):
            group = 0
            for i, place in zip(ids, places, strict=True):
                group += place > cuts[group]
                parts[group][side].append(i)
        rows.append((len(a), len(b), ";".join("|".join(",".join(map(str, s)) for s in p) for p in parts)))
        links.append(Counter(pair for p in parts for pair in product(*p)))
    documents = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [
        (*row, sum(found.values()), sum(n for p, n in found.items() if documents[p] == best[p[0]]),
         sum(n * documents[p] for p, n in found.items()))
        for row, found in zip(rows, links, strict=True)
    ]


@pytest.mark.parametrize("links_in_block", [20, alignment.BLOCK_LINKS])
def test_alignment_of_odd_texts(spark, files, monkeypatch, links_in_block):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", links_in_block)
    docs = spark.createDataFrame(
        [(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links int, kept string"
    ).repartition(2)
    got = {r.doc_id: r for r in alignment.align(docs, *files).collect()}
    for i, want in enumerate(brute_force(TEXTS, files)):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) == want, TEXTS[i]
        assert r.n_groups == (r.groups.count(";") + 1 if r.groups else 0)


def test_alignment_of_documents(spark, files, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(150)
    texts = [r.text for r in docs.collect()]
    got = alignment.align(docs, *files).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got] == brute_force(texts, files)


def test_no_documents_and_no_ids(spark, files):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, None)], "doc_id long, text string")
    got = alignment.align(rows, *files).orderBy(F.col("n_a")).collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in got] == [(7, 0, 0), (None, 2, 4), (None, 2, 4)]
    assert alignment.align(rows.limit(0), *files).count() == 0
