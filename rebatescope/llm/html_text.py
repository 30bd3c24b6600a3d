"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut at its block-level tags into flat text blocks. Each block is
described by its word count, its link density (share of words inside links),
the same two figures of its neighbours, and the kind of container around it:
inside a menu, footer, advert, comment list and the like, inside the article
element, or neither. Class, id and role words tell containers apart; where they
may only describe the layout ("no-sidebar", or a wrapper around the whole page),
an article or main element starts the article anyway. A decision tree, trained on the labelled table below when
the job starts, keeps or drops each block. Pages are independent, so the work
is one pass without a shuffle.

Defined results: a null or empty page, or one without article text, gives an
empty string. Broken markup never fails: unclosed tags end with their
container, unknown tags are ignored, an unclosed script hides the rest.
Formulas keep their symbols. Repeated rows are read each.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: One token of markup: a comment, an element whose content is never text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|annotation)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(?P<skip>script|style|noscript|template|svg|annotation-xml|annotation|iframe|object|textarea|select|button|title)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
CUE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table fieldset dialog menu".split())
BLOCKS = CONTAINERS | frozenset(
    "html p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre figure figcaption hr address "
    "details summary center option".split())
#: Elements, and words in class, id and role values, that mark what is not the article.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent dialog disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promoted recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())

#: Of these, the words for containers whose article elements are comments or teasers.
TEASER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus newsletter promo promoted recommended related sponsor "
    "sponsored widget".split())
#: Class names such as "has-sidebar", which say what stands beside the content.
LAYOUT_NAME = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]*")

FORM_END = re.compile(r"</form\b", re.IGNORECASE)

#: Kinds of container. LAYOUT counts as ASIDE until an article element opens in it.
INSIDE, UNKNOWN, ASIDE, LAYOUT = 1, 0, -1, -2


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    region: int


def _region(tag: str, attrs: str, around: int, in_article: bool) -> int:
    """Kind of container that a tag opens, given the kind around it and whether an article element is open."""
    if tag == "main":
        return INSIDE
    if tag == "article" and around != ASIDE and not in_article:
        return INSIDE
    if tag in ("html", "body"):
        return around
    if around == ASIDE or tag in ASIDE_TAGS or (tag == "header" and around != INSIDE):
        return ASIDE
    names = " ".join(a or b or c for a, b, c in CUE.findall(attrs)).lower() if attrs else ""
    cues = re.split(r"[^a-z]+", LAYOUT_NAME.sub(" ", names)) if names else ()
    if not ASIDE_WORDS.isdisjoint(cues):
        return ASIDE if in_article or not TEASER_WORDS.isdisjoint(cues) else LAYOUT
    return around


def _wraps_page(page: str, start: int) -> bool:
    """Whether a form that opens at ``start`` holds most of the page, as some frameworks write it; it then says nothing about the text."""
    end = FORM_END.search(page, start)
    return 2 * ((end.start() if end else len(page)) - start) > len(page)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with white space collapsed and character references decoded."""
    out: list[Block] = []
    open_tags: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = at = 0
    own, in_link = UNKNOWN, False

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            out.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), max(own, ASIDE)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for token in MARKUP.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "form" and not token["end"] and _wraps_page(page, at):
            tag = "div"
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        elif tag in BLOCKS:
            close()
            around, in_article = open_tags[-1][1:] if open_tags else (UNKNOWN, False)
            if tag not in CONTAINERS:
                own = around if token["end"] else _region(tag, token["attrs"], around, in_article)
                continue
            if not token["end"]:
                open_tags.append((tag, _region(tag, token["attrs"], around, in_article), in_article or tag == "article"))
            elif any(opened[0] == tag for opened in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            own, in_link = open_tags[-1][1] if open_tags else UNKNOWN, False
    add(page[at:])
    close()
    return out


def features(page: list[Block]) -> np.ndarray:
    """Per block: words, link density, both for the previous and the next block, and the region."""
    own = np.array([(b.words, b.link_density) for b in page], float).reshape(-1, 2)
    edge = np.array([[0.0, 0.0]])
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    return np.column_stack([own, before, after, [b.region for b in page]])


#: Labelled blocks: words, link density, the same of the previous and next block, region, and whether it is article text.
LABELLED = np.array([
    # inside an article: headlines, long and very short paragraphs, quotes, a paragraph full of references
    (9, 0, 1, 1, 120, 0, 1, 1), (120, 0, 9, 0, 45, 0, 1, 1), (2, 0, 80, 0, 60, 0, 1, 1), (1, 0, 2, 0, 1, 0, 1, 1),
    (60, 0.1, 2, 0, 3, 0, 1, 1), (14, 0.5, 70, 0, 30, 0, 1, 1), (3, 0, 60, 0, 0, 0, 1, 1), (6, 1, 40, 0, 55, 0, 1, 1),
    (300, 0, 12, 0, 9, 0, 1, 1), (5, 0, 0, 0, 200, 0, 1, 1), (50, 0, 70, 0, 2, 1, 1, 1), (4, 0, 2, 1, 2, 1, 1, 1),
    (2, 1, 3, 1, 40, 0, 1, 1), (7, 0, 90, 0, 3, 1, 1, 1), (2, 0, 3, 0, 2, 0.5, 1, 1), (12, 0.9, 10, 0.9, 11, 0.8, 1, 1),
    # menus, footers, adverts, forms and reader comments, short and long
    (1, 1, 1, 1, 1, 1, -1, 0), (2, 1, 0, 0, 1, 1, -1, 0), (9, 0, 1, 1, 10, 0, -1, 0), (12, 0, 80, 0, 0, 0, -1, 0),
    (45, 0, 50, 0, 60, 0, -1, 0), (110, 0, 0, 0, 0, 0, -1, 0), (22, 0, 6, 0, 5, 0, -1, 0), (3, 0, 40, 0, 45, 0, -1, 0),
    (70, 0, 8, 0, 90, 0, -1, 0), (150, 0, 60, 0, 40, 0, -1, 0), (25, 0.2, 3, 0, 30, 0, -1, 0), (4, 0, 20, 0, 6, 0.5, -1, 0),
    # pages without an article element: prose and what stands close to it, against link lists and scraps
    (45, 0, 50, 0, 60, 0, 0, 1), (80, 0.05, 4, 0, 70, 0, 0, 1), (30, 0.1, 1, 1, 60, 0, 0, 1), (8, 0, 3, 1, 70, 0, 0, 1),
    (50, 0, 70, 0, 2, 1, 0, 1), (35, 0, 2, 1, 1, 1, 0, 1), (5, 0, 60, 0, 50, 0, 0, 1), (3, 0, 40, 0, 45, 0, 0, 1), (22, 0, 6, 0, 5, 0, 0, 1), (110, 0, 0, 0, 0, 0, 0, 1),
    (2, 1, 2, 1, 2, 1, 0, 0), (3, 1, 50, 0, 2, 1, 0, 0), (12, 0.9, 10, 0.9, 11, 0.8, 0, 0), (30, 0.8, 4, 1, 5, 1, 0, 0),
    (4, 0, 2, 1, 3, 1, 0, 0), (6, 0, 3, 0, 2, 0.5, 0, 0), (7, 0, 5, 0.4, 0, 0, 0, 0), (2, 0, 0, 0, 3, 1, 0, 0),
], float)


def neighbourhoods() -> np.ndarray:
    """More labelled blocks: links, paragraphs and short lines, each between every two kinds of neighbours."""
    beside = [(0, 0), (1, 1), (3, 1), (6, 0.5), (2, 0), (5, 0), (12, 0), (70, 0)]
    own = [((1, 1), 0), ((4, 0.8), 0), ((14, 0.9), 0), ((40, 0.8), 0), ((12, 0), 1), ((20, 0.1), 1), ((33, 0), 1), ((90, 0.2), 1)]
    rows = []
    for before in beside:
        for after in beside:
            rows += [(*block, *before, *after, region, keep if region == UNKNOWN else region == INSIDE)
                     for block, keep in own for region in (INSIDE, UNKNOWN, ASIDE)]
            prose = [words for words, links in (before, after) if words and not links]
            if len(prose) != 1 or prose[0] >= 12:  # a short line belongs to the prose around it, or to the links
                rows += [(words, 0, *before, *after, UNKNOWN, bool(prose)) for words in (1, 3, 8)]
    return np.array(rows, float)


LABELLED = np.vstack([LABELLED, neighbourhoods()])


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """Decision tree by Gini impurity, grown until its leaves are pure: ``(feature, limit, below, above)`` or a leaf's label."""
    if len(set(labels)) == 1:
        return float(labels[0])
    best = None
    # The region comes first among equals: it is the strongest sign that carries over to unseen layouts.
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] < limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (left, ~left))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit)
    if best is None:
        return float(labels.mean() >= 0.5)
    _, feature, limit = best
    left = rows[:, feature] < limit
    return feature, limit, train_tree(rows[left], labels[left]), train_tree(rows[~left], labels[~left])


def classify(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each row, as booleans."""
    if isinstance(tree, float):
        return np.full(len(rows), tree >= 0.5)
    feature, limit, below, above = tree
    left = rows[:, feature] < limit
    out = np.empty(len(rows), bool)
    out[left], out[~left] = classify(below, rows[left]), classify(above, rows[~left])
    return out


def main_text(page: str | None, tree: tuple | float) -> str:
    """The article of one page, one block a line."""
    found = blocks(page or "")
    if not found:
        return ""
    return "\n".join(b.text for b, keep in zip(found, classify(tree, features(found))) if keep)


def extract(pages: DataFrame, html_col: str = "html", labelled: np.ndarray = LABELLED) -> DataFrame:
    """``pages`` with the page source replaced by ``text``, its main text."""
    tree = train_tree(labelled[:, :-1], labelled[:, -1])
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(text=[main_text(page, tree) for page in batch[html_col]])

    schema = pages.select(kept).schema.add("text", "string")
    return pages.mapInPandas(extracted, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
