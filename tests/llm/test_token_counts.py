"""Token counts against the library's own encoder."""

import os
import random

import pytest
from tokenizers import Tokenizer

from fieldprofile.llm.queries import counted_tokens
from fieldprofile.llm.token_counts import TokenCounter, token_counts, whole_tokens

PARTS = ["the", "The", "don't", "running", "Ωσ", "ΣΑΣ", "é", "é", "́", "İstanbul", "K", "12", "3.5", "!!", "'s", "''s",
         "<|endoftext|>", "<|startoftext|>", "<|end", " ", " ", "\x1c", "\x85", "中文", "👩‍👩‍👧", "한글", "H̱", "가"]
GAPS = ["", "", " ", " ", "  ", "\n", "\t", " \n ", "\r\n"]


def library(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_encoder(name):
    tokenizer = Tokenizer.from_file(library(name))
    counter = TokenCounter(tokenizer)
    assert counter.by_word == name.startswith("word")
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) + rng.choice(GAPS) for _ in range(rng.randint(0, 9)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_whole_tokens_encode_alone():
    tokenizer = Tokenizer.from_file(library("word_bpe_49k.json"))
    whole = whole_tokens(tokenizer)
    assert "the" in whole and "running" in whole and "xqzzy" not in whole
    plain = sorted(word for word in whole if word.isascii() and word.isalpha())[::200]
    assert len(plain) > 100
    assert all(len(tokenizer.encode(word, add_special_tokens=False).ids) == 1 for word in plain)


def test_odd_rows(spark):
    long = "word " * 300_000 + "x" * 300_000
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "a"), (4, long)]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, n_bytes string, whole int")
    got = token_counts(docs, library("word_bpe_49k.json")).collect()
    tokenizer = Tokenizer.from_file(library("word_bpe_49k.json"))
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts(docs.limit(0), library("word_bpe_49k.json")).count() == 0


def test_limit_of_the_query(spark, sf001):
    got = counted_tokens(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got) and any(r.over_limit for r in got)
