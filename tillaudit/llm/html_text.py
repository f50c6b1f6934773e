"""Main text of web pages from shallow features of flat text blocks.

A page is cut into flat blocks of text. Each block is described by its own and its
neighbours' word counts and link densities and by the kind of page region around it. A
decision tree, grown from the small labelled table below, keeps or drops it.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "article", "aside", "comments")

# Typical blocks: the features above, then 1 for main text. Link densities are shares of
# words; article, aside and comments tell whether the block stands in a region marked as such.
LABELLED_BLOCKS = np.array([
    # articles in marked regions: headings, long and very short paragraphs, linked sources
    [9, 0.0, 7, 0.0, 80, 0.0, 1, 0, 0, 1], [85, 0.0, 9, 0.0, 60, 0.0, 1, 0, 0, 1], [1, 0.0, 85, 0.0, 2, 0.0, 1, 0, 0, 1],
    [3, 0.0, 1, 1.0, 50, 0.0, 1, 0, 0, 1], [12, 0.0, 2, 1.0, 1, 0.0, 1, 0, 0, 1], [4, 0.0, 30, 0.0, 2, 1.0, 1, 0, 0, 1],
    [9, 1.0, 1, 1.0, 50, 0.0, 1, 0, 0, 1], [4, 1.0, 20, 0.0, 30, 0.0, 1, 0, 0, 1], [3, 0.6, 5, 0.0, 5, 0.0, 1, 0, 0, 1],
    [6, 0.0, 1, 1.0, 1, 1.0, 1, 0, 0, 1], [1, 0.0, 4, 1.0, 0, 0.0, 1, 0, 0, 1], [2, 0.0, 1, 0.0, 40, 0.1, 1, 0, 0, 1], [40, 0.1, 2, 0.0, 5, 1.0, 1, 0, 0, 1], [5, 1.0, 40, 0.1, 0, 0.0, 1, 0, 0, 1],
    # link lists inside articles: their links stand side by side
    [3, 1.0, 3, 1.0, 3, 1.0, 1, 0, 0, 0], [5, 1.0, 2, 1.0, 6, 1.0, 1, 0, 0, 0], [4, 1.0, 8, 1.0, 5, 1.0, 1, 0, 0, 0],
    [2, 1.0, 60, 0.0, 3, 1.0, 1, 0, 0, 0], [6, 1.0, 35, 0.0, 5, 1.0, 1, 0, 0, 0], [4, 1.0, 3, 1.0, 0, 0.0, 1, 0, 0, 0],
    [4, 1.0, 0, 0.0, 60, 0.0, 1, 0, 0, 1], [3, 1.0, 0, 0.0, 25, 0.0, 1, 0, 0, 1],
    # menus, adverts, side columns, notices, forms and footers in marked regions
    [1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0, 0], [6, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0, 0], [40, 0.0, 60, 0.0, 55, 0.0, 0, 1, 0, 0],
    [12, 0.2, 90, 0.0, 0, 0.0, 0, 1, 0, 0], [3, 0.0, 2, 0.0, 4, 0.0, 0, 1, 0, 0], [45, 0.1, 3, 0.5, 8, 1.0, 0, 1, 0, 0],
    # long running text that stands in such a region all the same
    [80, 0.0, 60, 0.0, 55, 0.0, 0, 1, 0, 1], [120, 0.0, 3, 0.0, 8, 1.0, 0, 1, 0, 1], [95, 0.1, 2, 1.0, 0, 0.0, 0, 1, 0, 1],
    [90, 0.8, 4, 1.0, 60, 0.0, 0, 1, 0, 0], [35, 0.0, 2, 1.0, 70, 0.0, 0, 1, 0, 0], [20, 0.0, 80, 0.0, 90, 0.0, 0, 1, 0, 0],
    # comments of readers, however long
    [70, 0.0, 60, 0.0, 55, 0.0, 0, 0, 1, 0], [150, 0.0, 2, 1.0, 90, 0.0, 0, 0, 1, 0], [4, 0.0, 2, 1.0, 30, 0.0, 0, 0, 1, 0],
    [12, 0.0, 40, 0.0, 9, 0.0, 0, 0, 1, 0], [300, 0.0, 3, 0.5, 0, 0.0, 0, 0, 1, 0], [25, 0.1, 8, 0.0, 3, 1.0, 0, 0, 1, 0],
    [90, 0.0, 5, 0.0, 100, 0.0, 0, 0, 1, 0], [2, 1.0, 60, 0.0, 45, 0.0, 0, 0, 1, 0], [50, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1, 0],
    # pages without marked regions: running text and the short lines inside it
    [60, 0.0, 8, 0.0, 75, 0.0, 0, 0, 0, 1], [75, 0.1, 60, 0.0, 30, 0.0, 0, 0, 0, 1], [30, 0.0, 75, 0.1, 4, 0.8, 0, 0, 0, 1],
    [8, 0.0, 3, 1.0, 60, 0.0, 0, 0, 0, 1], [4, 0.0, 55, 0.0, 48, 0.0, 0, 0, 0, 1], [6, 0.0, 62, 0.0, 0, 0.0, 0, 0, 0, 1],
    [14, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1], [2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1], [3, 0.0, 12, 0.0, 9, 0.0, 0, 0, 0, 1], [25, 0.2, 12, 0.0, 18, 0.0, 0, 0, 0, 1],
    [20, 0.6, 30, 0.0, 40, 0.0, 0, 0, 0, 1], [45, 0.0, 3, 1.0, 30, 0.0, 0, 0, 0, 1], [20, 0.0, 2, 1.0, 5, 0.0, 0, 0, 0, 1], [90, 0.0, 4, 1.0, 2, 1.0, 0, 0, 0, 1],
    # pages without marked regions: link lists and the odd words between them
    [2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0], [5, 1.0, 30, 0.0, 3, 1.0, 0, 0, 0, 0], [3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0],
    [9, 0.7, 4, 0.9, 5, 1.0, 0, 0, 0, 0], [30, 0.9, 3, 1.0, 60, 0.0, 0, 0, 0, 0], [4, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0, 0],
    [4, 1.0, 63, 0.0, 0, 0.0, 0, 0, 0, 0], [6, 1.0, 20, 0.0, 0, 0.0, 0, 0, 0, 0], [4, 1.0, 0, 0.0, 60, 0.0, 0, 0, 0, 0],
])

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split())
_REGION_TAGS = frozenset(
    "article aside body button center details dialog div dl fieldset figure footer form head header html main menu nav ol "
    "section select table td tr ul".split())
_ASIDE_TAGS = frozenset("aside button dialog footer head menu nav select".split())
# Class, id and role words that mark regions around the main text.
_ASIDE_WORDS = re.compile(
    r"(?<![^\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|"
    r"foot|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|recommended|"
    r"related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|teaser|toolbar|widget)(?![^\s_-])", re.I)
_COMMENT_WORDS = frozenset("comment comments disqus replies".split())
# Articles in regions marked so only point to other pages.
_TEASER_WORDS = frozenset("recommended related teaser".split())
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>=]+|=)*+)(?:>|\Z)|([^<]+|<)""", re.I | re.S)


class Region(NamedTuple):
    """Where a block stands: in an article or not, and the marks of regions around the main text.

    ``marks`` are those that count, ``around`` those of all elements around the block.
    """

    article: bool = False
    marks: frozenset[str] = frozenset()
    around: frozenset[str] = frozenset()

    def inside(self, tag: str, attributes: str) -> "Region":
        """The region of an element that stands in this one."""
        own = set()
        if tag not in ("body", "html", "main"):
            own.update(w.lower() for m in _MARKS.findall(attributes) for x in m for w in _ASIDE_WORDS.findall(x))
        if tag in ("article", "main"):
            # The main text may stand in any region but those with comments or teasers.
            marks = (self.marks | own) & (_COMMENT_WORDS | _TEASER_WORDS)
            return Region(True, marks, self.around | marks)
        if tag in _ASIDE_TAGS or (tag == "header" and not self.article):
            own.add("<aside>")
        elif tag == "form":
            own.add("<form>")
        return Region(self.article, self.marks | own, self.around | own) if own else self


def _page_wide_marks(blocks: list[tuple[str, int, int, Region]]) -> set[str]:
    """Marks that say nothing on this page, as the regions marked so hold most of its text.

    The text is that of the articles, or of the whole page if it has none, without comments.
    """
    text = [(words - linked, r) for _, words, linked, r in blocks if not r.marks & _COMMENT_WORDS and "<aside>" not in r.marks]
    text = [(n, r) for n, r in text if r.article and not r.marks & _TEASER_WORDS] or text
    held = Counter()
    for n, region in text:
        held.update(dict.fromkeys(region.around, n))
    return {mark for mark, n in held.items() if 2 * n > sum(n for n, _ in text)} - _COMMENT_WORDS - {"<aside>"}


def _region_name(region: Region, page_wide: set[str]) -> str:
    """'article', 'aside', 'comments' or ''."""
    marks = region.marks - page_wide
    if marks:
        return "comments" if marks & _COMMENT_WORDS else "aside"
    return "article" if region.article else ""


def text_blocks(page: str | None) -> list[tuple[str, int, int, str]]:
    """The flat text blocks of a page in order: (text, words, linked words, region).

    Scripts, styles, comments and markup are left out, character references are decoded
    and white space becomes single spaces. Unclosed elements end with the one around them.
    """
    blocks, pieces, linked = [], [], []
    open_regions: list[tuple[str, Region]] = []
    in_link = False

    def close_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            words = text.count(" ") + 1
            region = open_regions[-1][1] if open_regions else Region()
            blocks.append((text, words, min(words, len("".join(linked).split())), region))
        pieces.clear()
        linked.clear()

    for part in _PARTS.finditer(page or ""):
        closing, tag, attributes, text = part.group(2), (part.group(3) or "").lower(), part.group(4), part.group(5)
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if in_link:
                linked.append(text)
        elif tag == "a":
            in_link = not closing
            linked.append(" ")
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BLOCK_TAGS:
            close_block()
            if tag not in _REGION_TAGS:
                continue
            if not closing:
                open_regions.append((tag, (open_regions[-1][1] if open_regions else Region()).inside(tag, attributes)))
            elif any(name == tag for name, _ in open_regions):
                while open_regions.pop()[0] != tag:
                    pass
    close_block()
    page_wide = _page_wide_marks(blocks)
    return [(text, words, linked, _region_name(region, page_wide)) for text, words, linked, region in blocks]


def grow_tree(rows: np.ndarray, depth: int = 6) -> tuple | int:
    """A binary decision tree over labelled rows (features, then 0 or 1), split by Gini impurity."""
    labels = rows[:, -1]
    if depth == 0 or len(set(labels)) == 1:
        return int(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(cut), low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, cut, low = best
    return feature, cut, grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)


@cache
def block_classifier() -> tuple | int:
    """The tree that tells main text from the rest."""
    return grow_tree(LABELLED_BLOCKS)


def extract_text(page: str | None, tree: tuple | int) -> str:
    """The main text of a page: its kept blocks in order, one line each; empty if none."""
    blocks = text_blocks(page)
    density = [(words, linked / words) for _, words, linked, _ in blocks]
    around = [(0, 0.0), *density, (0, 0.0)]
    kept = []
    for i, (text, _, _, region) in enumerate(blocks):
        features = (*density[i], *around[i], *around[i + 2], *(region == name for name in FEATURES[6:]))
        node = tree
        while not isinstance(node, int):
            feature, cut, low, high = node
            node = low if features[feature] <= cut else high
        if node:
            kept.append(text)
    return "\n".join(kept)


def main_text(page: Column) -> Column:
    """The main text of whole HTML pages; a null page gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tree = block_classifier()
        for batch in batches:
            yield pd.Series([extract_text(p, tree) for p in batch], dtype="object")

    return extract(page)
