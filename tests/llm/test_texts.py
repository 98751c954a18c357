"""Pages, pieces, packing, quotes and neighbours on small made-up rows."""

import itertools
import os
import time
from datetime import datetime

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fieldprofile.llm import queries
from fieldprofile.llm.main_text import default_tree, extract, main_text
from fieldprofile.llm.neighbours import nearest
from fieldprofile.llm.packing import best_limits, byte_tokens, pack
from fieldprofile.llm.pieces import SPACE, Splitter, Vocabulary, decode, encode, read_vocabulary
from fieldprofile.llm.quotes import conversations

# A made-up page with every part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body><header><a href="/">Site</a></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">This site uses cookies for reasons explained at some length elsewhere.</div>
<div class="ad">Buy this thing that you do not need, at a price you will not like.</div><!-- <p>no</p> -->
<article><h1>A title</h1><p>Fish &amp; chips,<b>hot</b>\n and\tfresh.<br>Yes.<p>So.</p>
<section id="comments"><p>A reader says that this is a very fine article about fish.</p></section></article>
<aside>More to read on other pages of this site, if you like.</aside><form>Name <input></form>
<footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("part", ['<a "', "<a '>", "<!", "<svg ", "<div>", "<div></b>", "<script ", "&", "<p class=\"x", "</"])
def test_long_malformed_pages_end_soon(part):
    """Time grows with the length of a page, not with its square."""
    tree, begin = default_tree(), time.monotonic()
    extract("<article><p>Some words.</p></article>" + part * (1_000_000 // len(part)), tree)
    assert time.monotonic() - begin < 30


def test_pictures_do_not_split_words_and_broken_tags_end():
    tree = default_tree()
    assert extract("<article><p>A wo<img src=x>rd.</p></article>", tree) == "A word."
    assert extract("<article><p>One.</p><p title='>Two.</p><p>Three.</p></article>", tree) == "One. Two. Three."


def test_main_text(spark):
    tree = default_tree()
    assert extract(PAGE, tree) == "A title Fish & chips,hot and fresh. Yes. So."
    assert extract("<script>never closed", tree) == extract(None, tree) == ""
    assert extract("<article>" + "<div>" * 5000 + "deep", tree) == "deep"
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, None, None), (None, "", "y")], "id int, html string, text2 string")
    assert sorted(len(r.text) for r in main_text(pages, "html", "id", "text2").collect()) == [0, 0, 44]
    assert main_text(pages.limit(0), "html", "id").count() == 0


def test_names_around_the_article_do_not_hide_it():
    tree, text = default_tree(), "word " * 40 + "end."
    for name in ("layout has-sidebar", "no-comments", "page widget"):
        assert extract(f"<div class='{name}'><article><p>{text}</p></article></div>", tree) == text
    assert extract(f"<div class='has-sidebar'><p>{text}</p></div>", tree) == text
    assert extract(f"<p>{text}</p><svg class='x'/><p>{text}</p>", tree) == f"{text} {text}"
    # Comments and hidden parts stay out, also where they are marked up as articles.
    comment = f"<article><p>{text}</p></article>"
    assert extract(f"<article><p>Yes, {text}</p></article><div id='comments'>{comment}</div>", tree) == f"Yes, {text}"
    assert extract(f"<p>Yes, {text}</p><div id='comments'>{comment}</div>", tree) == f"Yes, {text}"
    assert extract(f"<div hidden>{comment}</div>", tree) == ""


def field(number, value):
    """One field of a protocol buffer message."""
    if isinstance(value, int):
        return bytes([number << 3 & 127 | (128 if number > 15 else 0), *([number >> 4] if number > 15 else []), value])
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + np.float32(value).tobytes()
    return bytes([number << 3 | 2, len(value)]) + value


def test_pieces_equal_those_of_the_sentencepiece_library():
    words = ["the", "th", "he", "cat", "ca", "at", "t", "h", "e", "c", "a", "é", "éa", f"{SPACE}the", f"{SPACE}c", SPACE]
    scores = [float(np.float32(-1.3 - 0.37 * i)) for i in range(len(words))]
    special = [("<unk>", 0.0, 2), ("<s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    rows = special + [(w, s, 1) for w, s in zip(words, scores, strict=True)]
    model = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in rows)
    model += field(2, field(3, 1) + field(35, 1))
    model += field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    ours = Splitter(
        Vocabulary([p for p, *_ in rows], np.array([s for _, s, _ in rows]), frozenset(range(len(special))), 0)
    )
    rng = np.random.default_rng(5)
    texts = ["", "the cat", " the  cat ", "日x", "éa at", "thethe"] + [
        "".join(rng.choice(list("thecaé zñ"), rng.integers(1, 30))) for _ in range(300)
    ]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids.tolist() == theirs.encode(text), text
        assert ours.decode(ids) == text


def test_pieces_round_trip(spark):
    known = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " a  b\n", "日本 \U0001f600", "x" * 30000, "\0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in decode(encode(docs, known), known).collect()}
    assert got == dict(enumerate(texts))


def test_packing(spark):
    rows = [(i, "x" * (i * 7 % 50)) for i in range(200)] + [(None, None), (3, ""), (3, ""), (900, "y" * 1000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int")
    got = pack(docs, byte_tokens("text"), longest=64, buckets=4, budget=256).toPandas()
    assert got.n_tokens.sum() == sum(len(t or "") + 1 for _, t in rows)
    assert (got.n_tokens <= got.padded_to).all() and not got.duplicated(["padded_to", "batch", "slot"]).any()
    assert got.groupby(["padded_to", "batch"]).padded_to.sum().max() <= 256
    for _, bucket in got.groupby("padded_to"):
        assert bucket.batch.nunique() == -(-len(bucket) // (256 // bucket.padded_to.iloc[0]))
    assert pack(docs.limit(0), byte_tokens("text")).count() == 0


def test_bucket_limits_waste_least():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths, counts = np.sort(rng.choice(40, 8, replace=False)) + 1, rng.integers(1, 9, 8)

        def cost(limits, lengths=lengths, counts=counts):
            return sum(n * min(x for x in limits if x >= size) for size, n in zip(lengths, counts, strict=True))

        best = min(cost([*some, lengths[-1]]) for some in itertools.combinations(lengths[:-1], 2))
        assert cost(best_limits(lengths, counts, 3)) == best


def test_conversations(spark):
    """Made-up messages; ids do not tell the order, quotes do."""
    at = [datetime(2024, 1, 1, 0, i) for i in range(9)]
    rows = [
        ("m", 50, at[0], "a", "Shall we meet?\nOn Monday?"),
        ("m", 20, at[1], "b", "> Shall we  MEET?\r\n> On Monday?\r\n\r\nYes."),
        ("m", 30, at[2], "a", ">> Shall we meet?\n> > On Monday?\n> Yes.\n\nGood > bad."),
        ("m", 31, at[3], "c", "> Shall we meet?\n\nNot me."),
        ("m", 40, at[4], "d", "> Nobody wrote this.\n\nHm."),
        ("n", 50, at[5], "e", "> Yes.\nAnother mailbox."),
        ("m", 41, None, None, None),
        (None, 1, at[0], "x", "y"),
    ]
    given = spark.createDataFrame(rows + rows[:2], "mailbox string, message_id long, sent timestamp, role string, text string")
    got = {(r.mailbox, r.message_id): (r.conversation_id, r.depth, r.reply_to, r.text) for r in conversations(given).collect()}
    assert got == {
        ("m", 50): (50, 0, None, "Shall we meet?\nOn Monday?"),
        ("m", 20): (50, 1, 50, "Yes."),
        ("m", 30): (50, 2, 20, "Good > bad."),
        ("m", 31): (50, 1, 50, "Not me."),
        ("m", 40): (40, 0, None, "Hm."),
        ("n", 50): (50, 0, None, "Another mailbox."),
        ("m", 41): (41, 0, None, ""),
    }
    assert conversations(given.limit(0)).count() == 0


def test_same_words_in_several_conversations(spark):
    """Made-up messages that begin and go on alike; only time and the deeper quotes tell them apart."""
    turns = {
        10: ["Hello", "Which day?", "Yes, please", "Done"],
        20: ["Hello", "Which colour?", "Yes, please", "Sent"],
        30: ["Hello", "Which colour?", "No", "Yes, please", "Hello", "Bye"],
    }
    rows, expected = [], {}
    for start, texts in turns.items():
        for i, text in enumerate(texts):
            quotes = [f"{'> ' * by}{texts[i - by]}" for by in (2, 1) if i >= by]
            # The second conversation begins before the first ends.
            sent = datetime(2024, 1, 1, start // 30, 2 * i + (3 if start == 20 else 0))
            rows.append(("m", start + i, sent, "a", "\n".join([*quotes, "", text])))
            expected[start + i] = (start, i, start + i - 1 if i else None)
    given = spark.createDataFrame(rows, "mailbox string, message_id long, sent timestamp, role string, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.reply_to) for r in conversations(given).collect()}
    assert got == expected


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    given = spark.createDataFrame(rows + odd + [(None, [1.0] * 8), (905, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = nearest(given, F.col("vec_id") % 20 == 0, k=5).toPandas().sort_values(["query_id", "rank"])
    for i, found in got.groupby("query_id"):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(300), -np.round(score, 9))) if j != i][:5]
        assert found.score.tolist() == pytest.approx(score[order].tolist())
        assert set(found.vec_id) <= {j for j in range(300) if score[j] >= score[order[-1]] - 1e-9}
        # Of equal vectors, those with the smallest ids are found, and they come in that order.
        equal = [j for j in found.vec_id if 50 <= j < 60]
        assert equal == [j for j in range(50, 60) if j != i][: len(equal)]
    assert got.query_id.nunique() == 15
    assert nearest(given.limit(0), F.lit(True)).count() == 0


def test_encoding_is_over_before_decoding_begins(spark, sf001):
    plan = queries.encoded_documents(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
