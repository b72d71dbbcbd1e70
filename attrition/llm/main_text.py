"""Extracts the article from web pages.

A page is cut into flat blocks of text at its block-level tags.  Each block is
described by its number of words and its link density (the share of its words
inside links), by those of its neighbours, and by what its place in the markup
says.  A small decision tree, trained on a table of labelled blocks, tells which
blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag that isn't closed before the next one begins is text, so that no search goes far.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<skip>script|style|noscript|template|title|iframe|textarea)\b[^<>]*>.*?(?:</(?P=skip)\s*>|\Z)"""
    r"""|<(?P<closed>svg|select|button)\b[^<>]*>(?:(?!<(?P=closed)\b).)*?</(?P=closed)\s*>"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^<>"']++|<(?![a-zA-Z/!?])|"[^"]*"|'[^']*')*+)>|<[!?][^<>]*>""",
    re.DOTALL | re.IGNORECASE,
)
#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose text is not shown as such.  Where the end tag is missing, the next of ``BLOCKS`` ends them.
CONTROLS = frozenset("svg select button".split())
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td th tr ul""".split()
)
#: Tags that hold other blocks, and so are followed until their end tag.
HOLDERS = frozenset("article aside div dl fieldset figure footer form header li main nav ol section table td ul".split())
#: Tags and words of ``class``, ``id`` and ``role`` that say a block is not the article.
OUTSIDE_TAGS = frozenset("aside footer form nav".split())
OUTSIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget""".split()
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


class Block(NamedTuple):
    """``place``: -1 outside the article by its markup, 1 in an article, 0 unknown."""

    text: str
    words: int
    linked: int
    place: int


#: Labelled blocks: words, link density, the same of the block before and of the
#: block after (0, 0 at the ends), place, and whether it belongs to the article.
LABELLED = """
42 0.00 12 0.00 55 0.00 1 1;  3 0.00  0 0.00 60 0.00 1 1;  1 0.00 30 0.00 25 0.00 1 1;  2 0.00  1 0.00  1 0.00 1 1
18 0.05 40 0.00 22 0.10 1 1;  9 0.00  0 0.00  0 0.00 1 1;  5 1.00 35 0.00 41 0.00 1 1; 80 0.20 10 0.00  7 0.00 1 1
10 1.00  3 0.00  2 0.00 1 1;  2 1.00  2 1.00  5 1.00 1 1;  6 0.90  0 0.00 14 0.00 1 1;  1 1.00 20 0.00  1 1.00 1 1
 3 0.00  2 0.00  1 0.00 1 1;  2 0.00  3 1.00  4 0.00 1 1;  1 0.00  2 1.00  0 0.00 1 1;  7 0.80  9 0.00  3 1.00 1 1
 5 0.00  8 0.00  2 1.00 1 1;  3 1.00  1 1.00  2 0.00 1 1;  4 0.00  4 0.00  4 0.00 1 1; 12 1.00  0 0.00  3 0.00 1 1
120 0.0  6 1.00  4 1.00 1 1;  4 0.50 50 0.00 48 0.02 1 1;  6 0.00 90 0.00  8 0.00 1 1; 15 1.00 44 0.00 12 0.00 1 1
 1 1.00  0 0.00  1 1.00 -1 0;  1 1.00  1 1.00  1 1.00 -1 0; 12 0.00  1 1.00  9 0.00 -1 0; 40 0.00  5 0.00 30 0.00 -1 0
 8 0.00 70 0.00  0 0.00 -1 0; 65 0.00 20 0.00 22 0.00 -1 0;  3 0.30  4 1.00 12 0.00 -1 0; 25 0.10 30 0.00 28 0.00 -1 0
 2 0.00 50 0.00 45 0.00 -1 0; 90 0.02  0 0.00 80 0.00 -1 0; 14 0.00  0 0.00  0 0.00 -1 0;  5 1.00 60 0.00 55 0.00 -1 0
45 0.00 10 0.00 50 0.00 0 1; 30 0.05 42 0.00 38 0.00 0 1; 22 0.00 60 0.10 19 0.00 0 1; 16 0.00 25 0.00 33 0.00 0 1
 7 0.00  2 1.00 48 0.00 0 1;  5 0.00 35 0.00 52 0.00 0 1; 11 0.00 44 0.00 29 0.00 0 1; 60 0.25 20 0.00 70 0.00 0 1
 3 0.00 66 0.00 40 0.00 0 1;  8 0.00 28 0.00 64 0.00 0 1; 95 0.00  1 1.00  3 1.00 0 1; 35 0.00  0 0.00  0 0.00 0 1
55 0.00  1 0.00  2 1.00 0 1; 20 0.00  1 0.00  3 1.00 0 1; 18 0.00  2 0.00  2 0.00 0 1;  2 0.00  2 1.00 20 0.00 0 1
24 0.10  2 0.00  4 1.00 0 1; 38 0.00  3 0.00  0 0.00 0 1;  1 0.00 20 0.00 19 0.00 0 1;  9 0.00 31 0.00  3 1.00 0 1
 2 1.00  0 0.00  2 0.00 0 0;  3 1.00  0 0.00 25 0.00 0 0;  3 0.66 19 0.00  0 0.00 0 0;  5 0.60 44 0.00  0 0.00 0 0
 1 1.00  1 1.00  2 1.00 0 0;  4 1.00 30 0.00  3 1.00 0 0;  6 0.80  5 1.00  4 0.90 0 0; 20 0.90  8 1.00 12 1.00 0 0
 3 0.00  2 1.00  1 1.00 0 0;  5 0.00  0 0.00  3 1.00 0 0;  4 0.00  6 1.00  0 0.00 0 0; 12 0.70 40 0.00 10 0.80 0 0
 2 1.00 50 0.00 60 0.00 0 0; 40 0.95  5 1.00  6 1.00 0 0;  6 0.00  3 0.00  2 0.00 0 0;  2 0.00  4 0.00  5 1.00 0 0
"""


class Tree:
    """A binary decision tree for 0/1 labels, grown on the Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 5):
        self.chance, self.column = float(labels.mean()), None
        best = self._impurity(labels) - 1e-9
        for column in range(rows.shape[1]) if depth else []:
            values = np.unique(rows[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, column] <= cut
                left = self._impurity(labels[low]) + self._impurity(labels[~low])
                if left < best:
                    best, self.column, self.cut = left, column, float(cut)
        if self.column is not None:
            low = rows[:, self.column] <= self.cut
            self.low, self.high = Tree(rows[low], labels[low], depth - 1), Tree(rows[~low], labels[~low], depth - 1)

    @staticmethod
    def _impurity(labels: np.ndarray) -> float:
        return float(2 * labels.mean() * (1 - labels.mean()) * len(labels))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.chance)
        low = rows[:, self.column] <= self.cut
        return np.where(low, self.low.predict(rows), self.high.predict(rows))


@lru_cache(maxsize=4)
def block_tree(table: str = LABELLED) -> Tree:
    rows = np.array([[float(x) for x in row.split()] for line in table.strip().splitlines() for row in line.split(";")])
    return Tree(rows[:, :-1], rows[:, -1])


def _place(name: str, rest: str, above: int) -> int:
    if above == -1:
        return -1
    if name in OUTSIDE_TAGS:
        return -1
    words = {w for m in _NAMES.finditer(rest) for w in re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", m.group(1)).lower())} if "=" in rest else set()
    if words & OUTSIDE_WORDS and not words & {"has", "with", "no", "without"}:
        return -1
    if name == "header":
        return above or -1  # a page's header, unless the article has it
    return 1 if name in ("article", "main") else above


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in order."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    holders: list[tuple[str, int]] = []
    at, link, hidden = 0, False, False

    def close() -> None:
        texts = [(html.unescape(t), a) for t, a in parts]
        text = " ".join("".join(t for t, _ in texts).split())
        if text:
            linked = sum(len(t.split()) for t, a in texts if a)
            found.append(Block(text, text.count(" ") + 1, linked, holders[-1][1] if holders else 0))
        parts.clear()

    for tag in _TAG.finditer(page):
        if tag.start() > at and not hidden:
            parts.append((page[at : tag.start()], link))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            link = not tag["end"]
        if name in CONTROLS:
            hidden = not tag["end"] and not tag["rest"].endswith("/")
        elif name in BLOCKS:
            hidden = False
        if not name or name in INLINE:
            continue
        close()
        if name in HOLDERS and not tag["end"]:
            if not tag["rest"].endswith("/"):
                holders.append((name, _place(name, tag["rest"], holders[-1][1] if holders else 0)))
        elif name in HOLDERS:
            for k in range(len(holders) - 1, -1, -1):
                if holders[k][0] == name:
                    del holders[k:]
                    break
    if at < len(page) and not hidden:
        parts.append((page[at:], link))
    close()
    return found


def article_text(page: str | None, tree: Tree) -> str:
    """The blocks of the article, joined by spaces."""
    found = blocks(page) if page else []
    if not found:
        return ""
    own = np.array([[b.words, min(1.0, b.linked / b.words)] for b in found])
    edge = np.zeros((1, 2))
    rows = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.array([[b.place] for b in found])])
    return " ".join(b.text for b, p in zip(found, tree.predict(rows).tolist(), strict=True) if p >= 0.5)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",), labelled: str = LABELLED) -> DataFrame:
    """(id, kept columns, text, n_chars) for every row.  Character references
    are decoded, white space inside a block is one space.  A null or empty page,
    and one without an article, has an empty text.  ``labelled`` trains the tree."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tree = block_tree(labelled)
        for column in batches:
            yield column.map(lambda page: article_text(page, tree))

    return pages.select(id_col, *keep, text(F.col(html_col)).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
