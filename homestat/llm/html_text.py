"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's events into lines: the text of one block with the
number of tags in it. The ratio of text to tags is smoothed over neighbouring lines, and lines
above the threshold are taken for content. They tell which element holds the article. Of that
element everything is kept, short lines as well, but for parts that name themselves as something
else: menus, notices, adverts, forms, comments and the like. A name does not count where the element
holds the article itself, as a layout wrapper named after its sidebar or a form around the whole page does,
nor for links and spans inside a sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var img wbr br".split())
#: Elements without article text, and words in class, id or role that say the same of any element.
SKIPPED = set("script style noscript template nav aside footer button select textarea dialog iframe object svg canvas head menu".split())
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead complementary contentinfo cookie cookies consent gdpr notice notices alert "
    "popup modal newsletter subscribe subscription signup login share sharing social related recommended recommendations "
    "comment comments disqus replies respond pagination pager toolbar widget widgets search skip hidden".split()
)
HEADERS = {"header"}
#: Blocks of running text. Elsewhere, a line that is nothing but links or spans named as something else is dropped.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre td dd figcaption".split())
ARTICLE = {"article", "main"}
_NAME = re.compile(r"[A-Za-z]+")


KEPT, ASIDE, LEFT_OUT = range(3)


class _Lines(HTMLParser):
    """Collects (text, tags, block) per line; blocks are numbered in page order, and `parents` leads out of each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = [("", 0, KEPT)]
        self.open_tags = Counter()
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags, self.plain = 1, False
        self.names, self.parents = [""], [0]
        self.aside: set[int] = set()  # forms, and blocks whose class, id or role has a word of SKIPPED_NAMES
        self.articles: set[int] = set()

    def _end_line(self) -> None:
        text, block = " ".join("".join(self.parts).split()), self.open[-1][1]
        if text and (self.plain or self.names[block] in PROSE):
            self.lines.append((text, self.tags, block))
            self.tags = 1
        self.parts, self.plain = [], False

    def _skips(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        if tag in ("html", "body", *ARTICLE):
            return KEPT
        if tag in SKIPPED or tag in HEADERS and not any(self.open_tags[name] for name in ARTICLE):
            return LEFT_OUT
        if any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attributes):
            return LEFT_OUT
        return ASIDE if tag in INLINE and self._named_aside(attributes) else KEPT

    @staticmethod
    def _named_aside(attributes: list[tuple[str, str | None]]) -> bool:
        values = (value.lower() for key, value in attributes if key in ("class", "id", "role") and value)
        return any(not SKIPPED_NAMES.isdisjoint(_NAME.findall(value)) for value in values)

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            if tag in VOID:
                return
        else:
            self._end_line()
            if tag in VOID:
                return
            if tag == "p":
                self._close("p", {"article", "main", "div", "section", "td", "li", "blockquote", "body"})
        block, skips = self.open[-1][1:]
        own = self._skips(tag, attrs)
        if tag not in INLINE:
            self.parents.append(block)
            self.names.append(tag)
            block = len(self.names) - 1
            if tag == "form" or tag not in ("html", "body") and self._named_aside(attrs):
                if tag not in ARTICLE:
                    self.aside.add(block)
            elif tag in ARTICLE and skips < LEFT_OUT:
                self.articles.add(block)
        self.open.append((tag, block, max(skips, own)))
        self.open_tags[tag] += 1

    def _close(self, tag: str, within: set[str] = frozenset()) -> None:
        if not self.open_tags[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.open_tags.subtract(name for name, _, _ in self.open[k:])
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        self._close(tag)

    def handle_data(self, data):
        skips = self.open[-1][2]
        if skips < LEFT_OUT:
            self.parts.append(data)
            self.plain |= skips == KEPT and not data.isspace()

    def sums(self, values: dict[int, float]) -> list[float]:
        """For each block the sum of the values of all blocks in it, itself included."""
        total = [values.get(block, 0) for block in range(len(self.parents))]
        for block in range(len(total) - 1, 0, -1):
            total[self.parents[block]] += total[block]
        return total

    def around(self, blocks: set[int]) -> list[int]:
        """How many of `blocks` each block lies in, itself included."""
        count = [0]
        for block in range(1, len(self.parents)):
            count.append(count[self.parents[block]] + (block in blocks))
        return count


def _smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * sigma**2))
    padded = np.pad(values, 3, mode="edge")
    return np.convolve(padded, weights / weights.sum(), "valid")


def _content(lines: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each line, and whether its smoothed ratio of text to tags is that of content."""
    lengths = np.array([len(text) for text, _, _ in lines], float)
    ratios = _smooth(lengths / [tags for _, tags, _ in lines])
    return lengths, ratios >= min(ratios.std(), ratios.max())


def _held(parser: _Lines, lines: list[tuple[str, int, int]], lengths: np.ndarray) -> list[float]:
    """The length of the lines in each block."""
    own: dict[int, float] = {}
    for (_, _, block), length in zip(lines, lengths.tolist(), strict=True):
        own[block] = own.get(block, 0) + length
    return parser.sums(own)


def _without_asides(parser: _Lines) -> list[tuple[str, int, int]]:
    """The lines outside forms and blocks named as something else, but for those that hold the article."""
    if not parser.lines or not parser.aside:
        return parser.lines
    lengths, content = _content(parser.lines)
    filled, held = _held(parser, parser.lines, lengths), _held(parser, parser.lines, lengths * content)
    # Articles outside all such blocks are the page's own; those inside may be comments or teasers.
    in_aside = parser.around(parser.aside)
    free = {article for article in parser.articles if not in_aside[article] and filled[article]}
    articles, in_free = parser.sums(dict.fromkeys(parser.articles, 1)), parser.around(free)
    kept = {
        e for e in parser.aside
        if articles[e] and not free or held[e] > held[0] / 2 and in_free[e] == len(free)
    }
    dropped, lines, tags = parser.around(parser.aside - kept), [], 0
    for text, own, block in parser.lines:
        if not dropped[block]:
            lines.append((text, own + tags, block))
            tags = 0
        else:
            tags += own - 1
    return lines


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line feeds; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    lines = _without_asides(parser)
    if not lines:
        return ""
    lengths, content = _content(lines)
    held = _held(parser, lines, lengths * content)
    # An element named as the article wins; else the innermost one with all of the content.
    named = [e for e, name in enumerate(parser.names) if name in ARTICLE and held[e]]
    whole = [e for e, name in enumerate(parser.names) if held[e] == held[0] and name not in ("p", "pre", "h1", "h2", "h3", "li")]
    article = max(named, key=lambda e: (held[e], e)) if named else max(whole)
    inside = parser.around({article})
    return "\n".join(text for text, _, block in lines if not article or inside[block])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with the main text of each row's html in `text_col`, never null.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by one line feed. Null, empty and textless html give an empty text. All rows and
    the other columns stay as they are; a column named `text_col` is replaced.
    """

    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    extract.__annotations__ = {"html": pd.Series, "return": pd.Series}
    return pages.withColumn(text_col, F.pandas_udf(extract, "string")(F.col(html_col)))
