"""Main text of web pages by two passes of block rules.

A page is read as a sequence of text blocks. The first pass decides each block from its length, the
density of stop words (in languages that have a list), the density of links and the part of the page it stands in. Blocks that stay
open (short ones, and wordy ones inside an article that read like no prose) then take the label of
the nearest decided block of the same section; a section without any takes its own default.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.stopwords import STOP_WORDS

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title"}
# Elements read as plain characters up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe"}
# Parts of a page that surround the article.
CHROME = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
# Parts that hold the article.
CONTENT = {"article", "main"}
# Elements inside a line of text; any other tag ends a block.
INLINE = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words that name a part around the article; a class, id or role does so if it holds one and otherwise only PLAIN_WORDS.
CHROME_WORDS = re.compile(
    r"""ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|gdpr|masthead|menu|
    modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|
    sponsor\w*|subscribe|widgets?|contentinfo|complementary|search""",
    re.X,
)
PLAIN_WORDS = set(
    """area bar block body bottom box button buttons column container desktop dfp entry fixed form global google group
    icon icons inner item items js left link links list main message mobile outer overlay page panel post primary right
    row secondary section site slot sticky text title top unit wp wrap wrapper""".split()
)
# Parts that may hold articles of their own, such as comments and teasers, beside the page's article.
OTHERS = {"nav", "footer", "aside", "menu"}
OTHERS_WORDS = {"comment", "comments", "disqus", "related", "replies", "respond"}

# Quotes enclose a value only right after the equals sign; one that is never closed, or stands elsewhere, is a plain character.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)|[^>=]+)*+)(?:>|\Z)""", re.S
)
# A slash that ends an unquoted value doesn't close the element.
CLOSED = re.compile(r"""(?<!\S)/$|["']/$|^/$""")
NAMES = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A run of letters; two characters of a script that puts no spaces between words count as one.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[{UNSPACED}]{{1,2}}|[^\W\d_]+")
PAGE_LANGUAGE = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", re.I)
#: Languages with stop words.
LISTED = {"en", "fr", "de", "es"}

GOOD, BAD, OPEN = 1, 0, -1
#: A shorter block (in words) is decided by its neighbours.
SHORT_WORDS = 12
#: Share of stop words from which a block reads as prose.
PROSE_DENSITY = 0.15
#: Share of a block's characters inside links from which it reads as navigation.
LINK_DENSITY = 0.5


@lru_cache(maxsize=1 << 14)
def names_chrome(token: str) -> tuple[bool, bool]:
    """Whether a whole class, id or role names a part around the article, and one with articles of its own."""
    words = [w.rstrip("0123456789") for w in re.split(r"[^a-z0-9]+", token.lower()) if w and not w[0].isdigit()]
    found = [w for w in words if CHROME_WORDS.fullmatch(w)]
    chrome = bool(found) and all(w in PLAIN_WORDS for w in words if w not in found)
    return chrome, chrome and not OTHERS_WORDS.isdisjoint(found)


class Marks:
    """Elements that look like page chrome, each with the marked one around it; 0 stands for none."""

    def __init__(self):
        self.around, self.others = [0], [False]
        self.articles: list[tuple[str, int]] = []

    def add(self, around: int, others: bool) -> int:
        self.around.append(around)
        self.others.append(others or self.others[around])
        return len(self.around) - 1

    def chrome(self) -> list[bool]:
        """Whether each mark, or one around it, stands.

        No mark on or around ``main`` does, nor on or around the page's article: the ``article`` elements
        inside the fewest marks, unless they are comments or teasers.
        """
        lifted = [True] + [False] * (len(self.around) - 1)

        def lift(mark: int) -> None:
            while not lifted[mark]:
                lifted[mark] = True
                mark = self.around[mark]

        def depths() -> list[int]:
            out = [0]
            for mark in range(1, len(lifted)):
                out.append(out[self.around[mark]] + (not lifted[mark]))
            return out

        for name, mark in self.articles:
            if name == "main":
                lift(mark)
        depth = depths()
        inside = [(depth[mark], mark) for name, mark in self.articles if name == "article" and (not depth[mark] or not self.others[mark])]
        least = min(inside, default=(0, 0))[0]
        for d, mark in inside:
            if d == least:
                lift(mark)
        return [d > 0 for d in depths()]


def blocks(html: str) -> list[tuple[str, float, bool, int]]:
    """The page's text blocks in order: text, link density, inside page chrome, number of the article (0: none)."""
    stack: list[tuple[str, int, int]] = []  # with the innermost mark outside each element, and the place of the innermost block
    opened: Counter[str] = Counter()
    found: list[tuple[str, float, int, int]] = []
    marks = Marks()
    parts: list[str] = []
    linked = mark = links = 0
    section, sections, open_sections = 0, 0, []
    at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, min(1.0, linked / len(text)), mark, section))
        parts.clear()
        linked = 0

    while True:
        tag = TAG.search(html, at)
        piece = html[at : tag.start()] if tag else html[at:]
        if piece:
            parts.append(piece)
            linked += len(piece.strip()) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            if not opened[name]:
                continue
            while stack:
                top, mark, _ = stack.pop()
                opened[top] -= 1
                links -= top == "a"
                if top in CONTENT:
                    open_sections.pop()
                    section = open_sections[-1] if open_sections else 0
                if top == name:
                    break
        elif name in HIDDEN:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            if name in RAW or end:
                at = end.end() if end else len(html)
        elif name not in VOID and not CLOSED.search(tag[3]):
            block = stack[-1][2] if stack else -1
            if name not in INLINE:
                if block >= 0 and stack[block][0] in ("p", name if name == "li" else "p"):
                    mark = stack[block][1]  # a paragraph or list item ends where the next block begins
                    links -= sum(ended == "a" for ended, *_ in stack[block:])
                    opened.subtract(ended for ended, *_ in stack[block:])
                    del stack[block:]
                block = len(stack)
            stack.append((name, mark, block))
            opened[name] += 1
            named = []
            if "=" in tag[3] and name not in ("html", "body"):  # an article's label is its title
                values = (" ".join(m[1:]) for m in NAMES.findall(tag[3]) if name not in CONTENT or m[0].lower() != "aria-label")
                named = [names_chrome(token) for value in values for token in value.split()]
            if name in CHROME and not (name == "header" and section) or any(chrome for chrome, _ in named):
                mark = marks.add(mark, name in OTHERS or any(others for _, others in named))
            if name in CONTENT:
                sections += 1
                section = sections
                open_sections.append(section)
                marks.articles.append((name, mark))
            links += name == "a"
    close()
    chrome = marks.chrome()
    return [(text, density, chrome[own], inside) for text, density, own, inside in found]


def first_labels(found: list[tuple[str, float, bool, int]], language: str | None = None) -> list[int]:
    """First pass: each block is good, bad, or open for the second pass.

    Stop words tell prose only in a language that has a list. A page that declares another ``language``,
    or where no block reads as prose, is decided by length and links alone.
    """
    labels, wordy = [], []
    for i, (text, link_density, chrome, section) in enumerate(found):
        if chrome or link_density >= LINK_DENSITY:
            labels.append(BAD)
            continue
        words = WORD.findall(text.lower())
        if len(words) < SHORT_WORDS:
            labels.append(OPEN)
        elif sum(w in STOP_WORDS for w in words) >= PROSE_DENSITY * len(words):
            labels.append(GOOD)
        else:
            labels.append(OPEN if section else BAD)
            wordy.append(i)
    if GOOD not in labels or language and language.lower() not in LISTED:
        for i in wordy:
            labels[i] = GOOD
    return labels


def inherit(labels: list[int], sections: list[int]) -> list[int]:
    """Second pass: open blocks take the label of the nearest decided block of their section.

    A good one wins a tie. Bad blocks inside an article are islands (an advert, a share bar)
    and say nothing about its text, so only good ones count there; an article without any is good
    as a whole, and a page part outside articles without any decided block is bad.
    """
    before: list[tuple[int, int] | None] = []
    last: dict[int, tuple[int, int]] = {}
    counts = [label == GOOD or (label == BAD and not s) for label, s in zip(labels, sections, strict=True)]
    for i, s in enumerate(sections):
        if counts[i]:
            last[s] = (i, labels[i])
        before.append(last.get(s))
    last = {}
    out = list(labels)
    for i in range(len(labels) - 1, -1, -1):
        s = sections[i]
        if counts[i]:
            last[s] = (i, labels[i])
        if labels[i] == OPEN:
            near = [x for x in (before[i], last.get(s)) if x]
            out[i] = min(near, key=lambda x: (abs(x[0] - i), -x[1]))[1] if near else (GOOD if s else BAD)
    return out


def main_text(html: str | None) -> str:
    """The article's text: its blocks in page order, joined by one space."""
    found = blocks(html or "")
    language = PAGE_LANGUAGE.search(html or "")
    labels = inherit(first_labels(found, language and language[1]), [b[3] for b in found])
    return " ".join(b[0] for b, label in zip(found, labels, strict=True) if label == GOOD)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``pages`` with the main text of each page and its length in code points.

    A null or empty page, and one without an article, has the empty text. Existing columns of these
    names are replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(F.col(html_col))).withColumn(length_col, F.char_length(text_col).cast("bigint"))
