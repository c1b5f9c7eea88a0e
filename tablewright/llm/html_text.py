"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block element. A menu, header, footer, side column,
notice, advert, form or reader comment leaves one blank line. Sums of the text lengths over a
sliding window of lines rise where the article begins (the surge) and fall to nothing where
it ends (the dive); the region with most text is kept whole, short lines included, and so is
the text of other regions inside the element that holds it, as lists of links or adverts can
split an article. Where a page marks its article as such, lines outside it count as blank and
all regions are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.schemas import extended
from tablewright.session import read_table

WINDOW = 3
# What stands in a tag: values may hold any sign in quotes; a quote without a partner is an ordinary
# sign. Nothing is tried twice, so the time to read a page grows with its length only.
_INSIDE = r"(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)|[\"'])*+"
_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)"
                     rf"|<(script|style|noscript|template|svg|iframe|textarea|title)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)({_INSIDE})>|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+")
_UNFINISHED = re.compile(r"<[a-zA-Z/!?].*", re.S)  # a tag that the page breaks off in
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_FURNITURE = frozenset("nav header footer aside head button select dialog menu".split())
_NEVER_BY_NAME = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# A form with one of these is wrapped around a whole page.
_PAGE_PARTS = frozenset("h1 nav header footer".split())
# Blocks of an article whose text counts even if it is all link.
_TEXT_BLOCKS = frozenset("p h1 h2".split())
_TITLE_NAMES = frozenset("header masthead banner".split())
_LIST_NAMES = frozenset("comment comments respond replies disqus related recommended".split())
_FURNITURE_NAMES = _TITLE_NAMES | _LIST_NAMES | frozenset(
    "ad ads advert adverts advertisement sponsored promo nav navbar navigation menu breadcrumb breadcrumbs footer sidebar "
    "complementary contentinfo cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login search "
    "share sharing social widget".split())
_BESIDE_NAMES = frozenset("site bar box slot links list buttons form posts".split())  # as in site-footer or share-buttons
_PAGE = frozenset(["", "html", "body"])
# Elements that are a part of an article and never hold all of it.
_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption section".split())


class Element:
    """An open block element, and what holds for the text in it."""

    def __init__(self, name: str, around: Element | None = None, furniture: bool = False, named: bool = False) -> None:
        self.name = name
        self.around = around
        self.depth = around.depth + 1 if around else 0
        self.holds_blocks = False
        if around:
            around.holds_blocks = True
        self.furniture = furniture or around is not None and around.furniture
        self.in_article = name in ("article", "main") or around is not None and around.in_article
        self.holds_article = False
        self.holds_title = False
        # The innermost form or element that only its name makes furniture: it is none if it holds an article.
        self.named: Element | None = self if named else around and around.named

    @property
    def dropped(self) -> bool:
        return self.furniture or self.named is not None and not self.named.holds_article

    @property
    def can_hold_all(self) -> bool:
        """Whether this can hold a whole article: a lone text inside another element is only a paragraph of it."""
        return self.name not in _PARTS and (self.holds_blocks or self.around is None or self.around.name in _PAGE)


class Line(NamedTuple):
    text: str
    length: int  # what the line adds to the distribution: nothing if it is all links outside an article
    in_article: bool
    element: Element


BLANK = Line("", 0, False, Element(""))


def attributes(inside: str) -> dict[str, str]:
    """Names and values of what stands in a tag; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(inside):
        found.setdefault(name.lower(), value.strip(value[0]) if value[:1] in ("'", '"') else value)
    return found


def is_hidden(given: dict[str, str]) -> bool:
    style = "".join(given.get("style", "").lower().split())
    return "hidden" in given or "display:none" in style or given.get("aria-hidden", "").lower() == "true"


def furniture_names(given: dict[str, str]) -> set[str]:
    """The names of furniture among the class, id and role of an element.

    A name counts as a whole: site-footer is a footer, but with-sidebar is no sidebar.
    """
    found: set[str] = set()
    for value in (given.get("class", ""), given.get("id", ""), given.get("role", "")):
        for name in value.lower().split():
            parts = {part for part in re.split("[-_]+", name) if not part.isdigit()}
            if parts <= _FURNITURE_NAMES | _BESIDE_NAMES:
                found |= parts & _FURNITURE_NAMES
    return found


def lines_of(page: str) -> list[Line]:
    """One line for each block of the page, in order, and a blank one for each piece of furniture
    outside an article (an advert between two paragraphs doesn't end the article).

    Names never make furniture of a heading, an article or what holds one, nor of the title's
    header in an article. Only lists of comments or related pages, whose items can be articles
    themselves, are furniture all the same once the article has begun."""
    lines: list[Line] = []
    parts: list[str] = []
    plain = 0
    in_link = False
    open_tags = [Element("")]
    begun = False

    def add(piece: str) -> None:
        nonlocal plain
        parts.append(piece)
        plain += 0 if in_link else len(piece.strip())

    def finish() -> None:
        nonlocal plain, begun
        text = " ".join(html.unescape("".join(parts)).split())
        element = open_tags[-1]
        if text and not element.furniture:
            counts = plain or element.in_article or element.name in _TEXT_BLOCKS
            lines.append(Line(text, len(text) if counts else 0, element.in_article, element))
            begun = begun or element.in_article and not element.dropped
        parts.clear()
        plain = 0

    at = 0
    last = page.rfind(">") + 1
    for token in _TOKENS.finditer(page, 0, last):
        add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        if not name or name in _INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            continue
        finish()
        in_link = False
        if token[2]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i].name == name), len(open_tags))
            outside = open_tags[depth - 1]
            if any(tag.dropped for tag in open_tags[depth:]) and not outside.dropped and not outside.in_article:
                lines.append(BLANK)
            del open_tags[depth:]
            continue
        if name in _CLOSED_BY_NEXT and open_tags[-1].name == name:
            open_tags.pop()
        if name in _VOID or token[4].endswith("/"):
            continue
        around = open_tags[-1]
        title = around.in_article and name == "header"
        given = attributes(token[4])
        names = set() if title or name in _NEVER_BY_NAME else furniture_names(given)
        if around.in_article:
            names -= _TITLE_NAMES
        own = name in _FURNITURE and not title or is_hidden(given) or begun and bool(names & _LIST_NAMES)
        open_tags.append(Element(name, around, own, bool(names) or name == "form"))
        if name in ("article", "main"):
            holder = around.named
            while holder and not holder.holds_article:
                holder.holds_article = True
                holder = holder.around and holder.around.named
        elif name in _PAGE_PARTS:
            holder = around.named
            while holder and not (holder.holds_title if name == "h1" else holder.holds_article):
                holder.holds_article = holder.holds_article or holder.name == "form"
                holder.holds_title = holder.holds_title or name == "h1"
                holder = holder.around and holder.around.named
    add(_UNFINISHED.sub("", page[at:]))
    finish()
    kept = [line for line in lines if not line.element.dropped]
    if not any(line.length for line in kept):
        # Names can mislead: where they leave nothing, what stands with a main heading is the article.
        kept = [line for line in lines if not line.element.dropped or line.element.named and line.element.named.holds_title]
    return kept


def inside_article(lines: list[Line], region: slice) -> set[Element]:
    """The innermost element that holds four fifths of the text of a region, and all elements inside it."""
    elements: set[Element] = set()
    for line in lines:
        element: Element | None = line.element
        while element and element not in elements:
            elements.add(element)
            element = element.around
    outermost_first = sorted(elements, key=lambda element: element.depth)
    text = dict.fromkeys(elements, 0)
    for line in lines[region]:
        text[line.element] += line.length
    total = sum(text.values())
    for element in reversed(outermost_first):
        if element.can_hold_all and 5 * text[element] >= 4 * total:
            break
        if element.around:
            text[element.around] += text[element]
    inside = {element}
    inside.update(other for other in outermost_first if other.around in inside)
    return inside


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by an empty line; empty if it has none."""
    lines = lines_of(page or "")
    marked = any(line.in_article for line in lines)
    if marked:
        lines = [line if line.in_article else BLANK for line in lines]
    sums = [sum(line.length for line in lines[i:i + WINDOW]) for i in range(len(lines))]
    regions, surge = [], None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            regions.append(slice(surge, i))
            surge = None
    parts = [lines[region] for region in regions]
    if len(regions) > 1 and not marked:
        best = max(regions, key=lambda region: sum(sums[region]))
        inside = inside_article(lines, best)
        parts = [part if region is best else [line for line in part if line.element in inside]
                 for region, part in zip(regions, parts)]
    for part in parts:
        while part and not part[0].length:
            part.pop(0)
        while part and not part[-1].length:
            part.pop()
    return "\n\n".join(line.text for part in parts for line in part if line.text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with its html replaced by text (the article) and n_chars (its code points).

    A NULL or empty page has an empty text. Columns named text or n_chars are replaced.
    """
    pages = pages.drop("text", "n_chars")
    others = [c for c in pages.columns if c != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*others, "text", "n_chars"])

    return pages.mapInArrow(run, extended(pages.select(others), "text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
