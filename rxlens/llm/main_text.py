"""Extract the main text of web pages from flat text blocks.

A page is read as a sequence of text blocks without nesting. Each block is described by its
number of words and the share of them inside links, by the same figures of its neighbours,
by its kind, and by whether it lies in an article or in a part set aside for something else. A decision tree
grown on a small labelled table tells text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled blocks, written by hand after common page layouts: words and link share of the
#: block, of the one before and of the one after; 1 if set aside; 1 if in an article; 1 if main text;
#: then the kinds of block this holds for, if not for all. In an article, headings, paragraphs and numbered
#: references are text even if all of it is a link, as is any longer block; a few linked words in a plain list or box are not.
_LABELLED = """
1 1.0 0 0.0 1 1.0 1 0 0 | 2 1.0 1 1.0 1 1.0 1 0 0 | 3 1.0 2 1.0 14 0.0 1 0 0 | 14 0.0 3 1.0 8 0.0 1 0 0
40 0.0 2 1.0 60 0.0 1 0 0 | 60 0.0 40 0.0 35 0.0 1 0 0 | 9 0.2 50 0.0 0 0.0 1 0 0 | 25 0.1 30 0.0 30 0.0 1 1 0
12 0.0 80 0.0 20 0.0 1 1 0 | 90 0.0 12 0.0 5 0.0 1 1 0 | 5 0.4 90 0.0 4 1.0 1 0 0 | 30 0.0 0 0.0 1 1.0 1 0 0
8 0.0 14 0.0 50 0.0 0 1 1 | 50 0.0 8 0.0 70 0.0 0 1 1 | 70 0.05 50 0.0 2 0.0 0 1 1 | 2 0.0 70 0.0 40 0.1 0 1 1
1 0.0 40 0.0 8 0.0 0 1 1 | 40 0.3 2 0.0 30 0.0 0 1 1 | 3 0.0 1 1.0 2 0.0 0 1 1 | 15 0.5 60 0.0 40 0.0 0 1 1
3 1.0 60 0.0 4 1.0 0 1 0 01 | 4 1.0 3 1.0 5 1.0 0 1 0 01 | 6 0.9 4 1.0 12 0.2 0 1 0 01 | 2 1.0 30 0.0 2 1.0 0 1 0 01
7 0.0 2 1.0 55 0.0 0 0 1 | 55 0.0 7 0.0 80 0.1 0 0 1 | 80 0.1 55 0.0 45 0.0 0 0 1 | 45 0.0 80 0.1 3 1.0 0 0 1
20 0.0 45 0.0 30 0.0 0 0 1 | 30 0.15 20 0.0 60 0.0 0 0 1 | 9 0.0 60 0.0 70 0.0 0 0 1 | 18 0.0 0 0.0 0 0.0 0 0 1
1 1.0 1 1.0 1 1.0 0 0 0 | 2 1.0 1 1.0 3 1.0 0 0 0 | 5 0.8 3 1.0 6 1.0 0 0 0 | 12 0.7 5 1.0 9 0.8 0 0 0
3 0.0 2 1.0 2 1.0 0 0 0 | 4 0.0 3 1.0 0 0.0 0 0 0 | 25 0.6 4 1.0 3 1.0 0 0 0 | 2 0.0 0 0.0 1 1.0 0 0 0
2 1.0 3 1.0 45 0.0 0 0 0 | 1 1.0 2 1.0 80 0.0 0 0 0 | 6 0.8 50 0.0 70 0.0 0 0 0 | 3 1.0 40 0.0 60 0.0 0 1 0 01
3 1.0 60 0.0 4 1.0 0 1 1 234 | 4 1.0 3 1.0 5 1.0 0 1 1 234 | 6 0.9 4 1.0 12 0.2 0 1 1 234 | 2 1.0 30 0.0 2 1.0 0 1 1 234
3 1.0 40 0.0 60 0.0 0 1 1 234 | 9 1.0 60 0.0 4 1.0 0 1 1 | 9 1.0 3 1.0 5 1.0 0 1 1 | 9 0.9 4 1.0 12 0.2 0 1 1
9 1.0 30 0.0 2 1.0 0 1 1 | 9 1.0 40 0.0 60 0.0 0 1 1 | 40 1.0 9 1.0 9 1.0 0 1 1 | 7 1.0 0 0.0 50 0.0 0 1 1 234
3 1.0 60 0.0 4 1.0 1 1 0 | 9 1.0 3 1.0 5 1.0 1 1 0 | 30 1.0 40 0.0 60 0.0 1 1 0 | 9 1.0 60 0.0 4 1.0 0 0 0
9 1.0 3 1.0 5 1.0 0 0 0 | 7 1.0 0 0.0 50 0.0 0 0 0 0123 | 30 1.0 40 0.0 60 0.0 0 0 0 | 6 0.5 60 0.0 12 0.0 0 1 1
4 0.5 40 0.0 30 0.1 0 0 1 | 15 0.5 60 0.0 40 0.0 0 0 1 | 2 0.0 70 0.0 40 0.0 0 0 1 | 5 0.0 45 0.0 3 1.0 0 0 1
12 0.5 30 0.0 1 1.0 0 0 1 | 1 0.0 2 1.0 3 0.0 0 0 1 | 3 0.5 2 1.0 8 1.0 0 0 1 | 11 0.5 2 1.0 2 1.0 0 0 1 | 10 0.0 3 1.0 2 1.0 0 0 0
7 1.0 0 0.0 50 0.0 0 0 1 4 | 3 1.0 2 1.0 1 0.0 0 0 1 4 | 3 1.0 0 0.0 12 0.0 0 0 1 4 | 1 0.0 3 1.0 12 0.0 0 0 1 3 | 1 0.0 7 0.0 50 0.0 0 0 1 3
2 1.0 3 1.0 0 0.0 0 0 0 4 | 2 1.0 60 0.0 0 0.0 0 0 0 4 | 4 1.0 60 0.0 3 1.0 0 0 0 4
"""
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?\Z""", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_NESTING = _ASIDE_TAGS | _ARTICLE_TAGS | frozenset("div section ul ol table td figure span p".split())
#: Whole names in class, id and role that mark parts set aside. Longer ones count only in these forms: "with-sidebar"
#: or "comments-open" tell how the text itself is laid out.
_ASIDE_NAMES = re.compile(r"""(?:(?!(?:no|not|with|without|has|is|hide|show)[-_])[a-z]+[-_])?(?:adverts?|comments?|replies|newsletter|breadcrumbs?|cookies?)"""
                          r"""(?:[-_]?(?:area|box|form|list|section|thread|wrapper))?|"""
                          r"""(?:(?:site|global|main)[-_])?(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav(?:igation|bar)?|menu|"""
                          r"""breadcrumbs?|sidebar|side-bar|footer|header|masthead|comments?|disqus|replies|cookies?|consent|notice|newsletter|subscribe|"""
                          r"""related|share|social|popup|modal|widget|complementary|contentinfo)"""
                          r"""(?:[-_](?:area|banner|bar|box|buttons?|form|links?|list|menu|notice|posts|section|slot|unit))?""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_WORD = re.compile(r"\S+")
_LINK = re.compile(r"\bhref\b", re.I)
#: What stands around or makes up a page's text. A form that holds any of it is wrapped around the page and no form to fill in.
_PAGE_PARTS = frozenset("article main nav header footer aside h1".split())
#: Kinds of block by tag: 1 for list entries, 2 for those of numbered lists, 3 for paragraphs, 4 for headings, 0 for others.
_KINDS = {"li": 1, "dd": 1, "dt": 1, "p": 3, "blockquote": 3, "figcaption": 3} | {f"h{k}": 4 for k in range(1, 7)}


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    aside: bool
    article: bool
    kind: int


def _named_aside(attributes: str, in_article: bool) -> bool:
    """Whether a tag's names set it aside; a header inside an article belongs to the article."""
    names = (n for key, *value in _ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role") for n in "".join(value).split())
    return any(_ASIDE_NAMES.fullmatch(n) and not (in_article and n.lower() == "header") for n in names)


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, titles and comments are no text."""
    blocks, pieces, linked = [], [], 0
    open_, link, at, kind = [], False, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            # A form can still turn out to hold the page.
            blocks.append((Block(text, words, min(1.0, linked / words), False, any(o[2] for o in open_), kind), list(open_)))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if link:
            linked += len(_WORD.findall(text))

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        name, ends = token[3].lower(), bool(token[2])
        if name == "a":
            link = not ends and bool(_LINK.search(token[4]))  # without a target it only names a place
        elif name == "br":
            pieces.append(" ")
        if name in _PAGE_PARTS and not ends:
            for o in open_:
                o[1] = o[1] and o[0] != "form"
        in_article = any(o[2] for o in open_)
        named = not ends and name in _NESTING and name not in _ARTICLE_TAGS and _named_aside(token[4], in_article)
        if name not in _INLINE or named:
            close()
        if name in _KINDS:
            kind = 0 if ends else _KINDS[name]
            if kind == 1 and next((o[0] for o in reversed(open_) if o[0] in ("ul", "ol")), "") == "ol":
                kind = 2
        elif kind == 3 and name not in _INLINE:  # ends a paragraph left open
            kind = 0
        if name not in _NESTING or token[4].endswith("/"):
            continue
        if ends:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    if open_[k][1]:
                        close()
                    del open_[k:]
                    break
        elif name not in ("p", "span") or named:  # often left open, and of no account without a name
            open_.append([name, named or name in _ASIDE_TAGS and not (name == "header" and in_article), name in _ARTICLE_TAGS])
    add(html[at:])
    close()
    return [block._replace(aside=any(o[1] for o in around)) for block, around in blocks]


def _features(blocks: list[Block]) -> np.ndarray:
    own = np.array([(b.words, b.linked) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    marks = np.array([(b.aside, b.article, b.kind) for b in blocks], float).reshape(-1, 3)
    return np.concatenate([own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge]), marks], 1)


def _grow(x: np.ndarray, y: np.ndarray):
    """A decision tree by Gini impurity, grown until its leaves are pure: a label, or (feature, limit, below, above)."""
    if y.min() == y.max():
        return int(y[0])
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            best = min(best, (impurity, -feature, limit))
    if best[0] == np.inf:
        return int(y.mean() >= 0.5)
    _, feature, limit = best
    low = x[:, -feature] < limit
    return -feature, limit, _grow(x[low], y[low]), _grow(x[~low], y[~low])


@cache
def block_tree():
    """The tree for the labelled table."""
    rows = [row.split() for line in _LABELLED.strip().splitlines() for row in line.split("|")]
    table = np.array([[*row[:8], kind, row[8]] for row in rows for kind in (row[9] if len(row) > 9 else "01234")], float)
    return _grow(table[:, :-1], table[:, -1])


def _decide(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), bool(tree))
    feature, limit, below, above = tree
    return np.where(x[:, feature] < limit, _decide(below, x), _decide(above, x))


def main_text(html: str) -> str:
    """The blocks of a page that are main text, joined by empty lines."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, keep in zip(blocks, _decide(block_tree(), _features(blocks)), strict=True) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with its HTML column replaced by ``text``, the main text of each whole page.

    Missing and empty pages, and pages without main text, get an empty text. Rows, repeats and other columns stay.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    packed = pages.select(pages[f"`{html}`"].cast("string").alias("html"),
                          F.struct(F.lit(0).alias("_"), *[pages[f"`{c}`"] for c in kept]).alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([main_text(h) if h else "" for h in part.column(0).to_pylist()], pa.string())], ["record", "text"])

    schema = packed.select("record").schema.simpleString()[len("struct<record:"):-1]
    return packed.mapInArrow(run, f"record {schema}, text string").select(*[F.col(f"record.`{c}`") for c in kept], F.col("text").alias(text))
