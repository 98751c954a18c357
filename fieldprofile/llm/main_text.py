"""The main text of web pages: flat text blocks judged by a decision tree.

A page is cut into blocks of text at the tags that start a new line or box. Each block is described
by its own word count and link density, by those of the blocks before and after it, and by whether
it lies in an article or in a part that is not content (navigation, footer, advert, comments and the
like, by tag or by the words of its class, id or role). A small decision tree, trained on the
labelled blocks in EXAMPLES, decides which blocks stay.

Scripts, styles and comments are never text. Character references are decoded, white space inside
a block becomes one space, and the blocks that stay are joined by one space.

Defined results for odd rows: a NULL or empty page, and one without content, give an empty text;
tags that are never closed end where their container ends; a comment or script that is never closed
runs to the end of the page; rows are never merged or dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "words",
    "link_density",
    "words_before",
    "link_density_before",
    "words_after",
    "link_density_after",
    "in_article",
    "in_other_part",
)

# Labelled blocks: the values of FEATURES, then 1 for main text.
EXAMPLES = """
6 0.00  0 0.00 58 0.02 1 0 1
58 0.02  6 0.00 71 0.00 1 0 1
71 0.00 58 0.02  2 0.00 1 0 1
2 0.00 71 0.00 33 0.00 1 0 1
1 0.00 33 0.00 12 1.00 1 0 1
4 1.00 40 0.00 35 0.10 1 0 1
9 0.55 64 0.00 12 0.00 1 0 1
12 0.00  1 1.00 4 0.00 1 0 1
140 0.01 3 0.00 0 0.00 1 0 1
3 0.00  5 1.00 6 0.00 1 0 1
5 0.00  0 0.00 4 0.00 1 0 1
4 0.00  5 0.00 1 0.00 1 0 1
1 0.00  4 0.00 2 0.00 1 0 1
2 0.00  1 0.00 3 0.00 1 0 1
3 0.00  2 0.00 0 0.00 1 0 1
1 0.00  0 0.00 0 0.00 1 0 1
2 1.00  3 0.00 2 0.00 1 0 1
2 0.00  2 1.00 5 0.00 1 0 1
6 1.00 22 0.00 3 0.00 1 0 1
8 0.00  0 0.00 52 0.00 0 0 1
52 0.00  8 0.00 47 0.04 0 0 1
47 0.04 52 0.00 90 0.00 0 0 1
90 0.00 47 0.04 3 1.00 0 0 1
14 0.00 61 0.00 38 0.00 0 0 1
5 0.00 44 0.00 67 0.00 0 0 1
25 0.12  7 0.00 31 0.00 0 0 1
31 0.00 25 0.12 6 1.00 0 0 1
2 0.00 38 0.00 41 0.00 0 0 1
3 0.00  0 0.00 45 0.00 0 0 1
2 0.00 21 0.00 17 0.00 0 0 1
1 0.00 30 0.00 26 0.00 0 0 1
220 0.03 4 1.00 5 1.00 0 0 1
18 0.00  2 1.00 80 0.00 0 0 1
1 1.00  0 0.00 1 1.00 0 1 0
1 1.00  1 1.00 1 1.00 0 1 0
2 1.00  1 1.00 9 0.00 0 1 0
9 0.00  1 1.00 7 0.00 0 1 0
12 0.00 64 0.00 0 0.00 0 1 0
45 0.00 30 0.00 28 0.00 0 1 0
120 0.02 9 0.00 4 0.00 0 1 0
28 0.00 45 0.00 3 1.00 0 1 0
7 0.40 51 0.00 2 1.00 0 1 0
16 0.00 60 0.00 55 0.00 1 1 0
40 0.00 75 0.00 22 0.00 1 1 0
3 1.00 33 0.00 3 1.00 1 1 0
85 0.00 12 0.00 40 0.00 1 1 0
1 1.00  0 0.00 1 1.00 0 0 0
2 1.00  1 1.00 2 1.00 0 0 0
4 1.00  3 1.00 40 0.00 0 0 0
6 0.90 52 0.00 5 1.00 0 0 0
18 0.85 7 1.00 60 0.00 0 0 0
30 0.95 4 1.00 3 1.00 0 0 0
3 0.00  2 1.00 2 1.00 0 0 0
4 0.00  1 1.00 5 0.20 0 0 0
5 0.20  4 0.00 2 0.00 0 0 0
2 0.00  5 0.20 0 0.00 0 0 0
"""

# Tags that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Tags without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose contents are not text of the page.
UNSEEN = "script|style|noscript|template|textarea|title|svg|iframe|object|select"
# Tags of parts that are not content, wherever they stand.
OTHER_PARTS = frozenset("nav footer aside form menu dialog button".split())
# Words that mark such parts in a class, id or role.
OTHER_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert author-box banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer "
    "discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination pager popup promo promotion recommended related replies "
    "reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags "
    "toolbar widget widgets".split()
)

# Beginnings of names that tell what a page has or lacks, such as has-sidebar; they mark no part.
ABOUT = frozenset("has no with without".split())
# Those of OTHER_WORDS whose parts often hold articles of their own.
WITH_ARTICLES = frozenset("comment comments discussion disqus recommended related replies reply respond".split())
# Why a part is not content: only by its names, which an article in it overrules, or for good.
BY_NAME, BY_KIND = 1, 2

# A tag without an end reaches to the end of the page, and one whose quote is never closed to the next >.
# So every tag that begins also matches, and no stretch of a page is searched again for each of its tags.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z|["'][^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


@dataclass
class Block:
    text: str
    linked: int
    in_article: bool
    in_other_part: bool

    @property
    def words(self) -> int:
        return len(self.text.split(" "))


@dataclass
class _Place:
    """The open tags around a point of the page, and the text since the last break."""

    open_: list[tuple[str, bool, int]] = field(default_factory=list)
    count: Counter[str] = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    in_link: bool = False

    def block(self) -> Iterator[Block]:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text:
            _, article, other = self.open_[-1] if self.open_ else ("", False, 0)
            linked = len(html.unescape(" ".join(self.links)).split())
            yield Block(text, linked, article, other > 0)
        self.pieces, self.links = [], []


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page, in order."""
    place, at = _Place(), 0
    # Several articles may be comments or teasers; a single one is what the page is about.
    central = ("main", "article") if len(re.findall(r"<article\b", page, re.IGNORECASE)) == 1 else ("main",)
    for token in TOKEN.finditer(page):
        _add(place, page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag == "a":
            place.in_link = not closing
        if tag == "br":
            place.pieces.append(" ")
        names = "" if closing else token[4]
        if tag in INLINE and not (names and _other_part(tag, names, False)):
            if not closing or not place.count[tag]:
                continue
        yield from place.block()
        if closing:
            _close(place, tag)
        elif tag not in EMPTY and not names.endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                # These end where the next one of their kind begins.
                if place.open_ and place.open_[-1][0] == tag:
                    _close(place, tag)
            _, article, other = place.open_[-1] if place.open_ else ("", False, 0)
            if tag in central and other == BY_NAME and not article:
                other = 0
            other = max(other, _other_part(tag, names, article))
            place.open_.append((tag, article or tag in ("article", "main"), other))
            place.count[tag] += 1
    _add(place, page[at:])
    yield from place.block()


def _add(place: _Place, text: str) -> None:
    if text:
        place.pieces.append(text)
        if place.in_link:
            place.links.append(text)


def _close(place: _Place, tag: str) -> None:
    """Close the innermost open tag of this name, and all tags in it."""
    ended = None if place.count[tag] else tag
    while ended != tag:
        ended = place.open_.pop()[0]
        place.count[ended] -= 1


def _other_part(tag: str, attributes: str, in_article: bool) -> int:
    """BY_KIND or BY_NAME if the tag begins a part that is not content, else 0."""
    if tag in OTHER_PARTS or tag == "header" and not in_article:
        return BY_KIND
    if tag in ("html", "body", "article", "main") or not attributes.strip():
        return 0
    if HIDDEN.search(attributes):
        return BY_KIND
    for value in NAMES.findall(attributes):
        for word in "".join(value).lower().replace("_", "-").split():
            parts = word.split("-")
            if word in OTHER_WORDS or parts[0] not in ABOUT and OTHER_WORDS.intersection(parts):
                return BY_KIND if WITH_ARTICLES.intersection(parts) else BY_NAME
    return 0


def features(found: list[Block]) -> np.ndarray:
    """The values of FEATURES for the blocks of one page."""
    own = np.array([(b.words, min(b.linked / b.words, 1)) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b.in_article, b.in_other_part) for b in found], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place])


def train_tree(rows: np.ndarray, labels: np.ndarray, least: int = 1) -> tuple | float:
    """A decision tree: (feature, limit, tree up to the limit, tree above it) or a share of ones."""
    share = float(labels.mean())
    best, split = share * (1 - share) * len(labels) - 1e-9, None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            if min(low.sum(), (~low).sum()) >= least:
                spread = sum(labels[x].var() * x.sum() for x in (low, ~low))
                if spread < best:
                    best, split = spread, (f, float(limit), low)
    if split is None:
        return share
    f, limit, low = split
    return f, limit, train_tree(rows[low], labels[low], least), train_tree(rows[~low], labels[~low], least)


def judge(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """The tree's share of ones for each row."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    f, limit, low, high = tree
    return np.where(rows[:, f] <= limit, judge(low, rows), judge(high, rows))


def default_tree() -> tuple | float:
    table = np.array([line.split() for line in EXAMPLES.split("\n") if line], float)
    return train_tree(table[:, :-1], table[:, -1])


def extract(page: str | None, tree: tuple | float) -> str:
    found = list(blocks(page or ""))
    stay = judge(tree, features(found)) >= 0.5
    return " ".join(b.text for b, keep in zip(found, stay, strict=True) if keep)


def main_text(pages: DataFrame, html_col: str = "html", *kept: str) -> DataFrame:
    """The columns named in kept, and text, for every page."""
    tree = default_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(page.as_py(), tree) for page in batch.column(0)], pa.string())
            yield pa.record_batch([*batch.columns[1:], texts], names=[*kept, "text"])

    rows = pages.select(F.col(html_col).cast("string"), *kept)
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), "text string"])
    return rows.mapInArrow(run, schema)
