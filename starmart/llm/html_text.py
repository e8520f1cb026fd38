"""Main text of web pages by the distribution of text over line blocks.

A page becomes lines, one for each block of text.  The length of a line
counts only text that can be content: no links, and nothing inside menus,
footers, forms, adverts and the like.  The lengths are summed over a sliding
window of lines.  Where the sum surges from zero a passage starts, and where it
dives to zero it ends.  The passages of the main text are kept, with all other
blocks of the article or container that holds them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines with text that are summed together: a passage may have gaps of fewer lines than this.
WINDOW = 4
# Text in an article counts so many times when passages are compared.
ARTICLE_WEIGHT = 2
# An article with less than this part of the longest one's text is a teaser for another page.
TEASER = 4

# No tag goes on past the next "<" outside quotes, so unclosed tags are read once.
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<svg\b" + _ATTRIBUTES + r"(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|object)\b" + _ATTRIBUTES
    + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>" + _ATTRIBUTES + r")>"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)

# Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end an open paragraph where they start.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section "
    "summary table ul".split())
_CELLS = frozenset(("td", "th", "caption"))
_ROWS = _CELLS | {"tr"}
_TABLE_PARTS = _ROWS | {"thead", "tbody", "tfoot", "colgroup"}
# What the start of an element ends besides, and what an end can't reach out of.
_ENDED = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELLS, "th": _CELLS, "tr": _ROWS,
    "thead": _TABLE_PARTS, "tbody": _TABLE_PARTS, "tfoot": _TABLE_PARTS}
_TABLE = frozenset(("table",))
_ITEM_BOUNDS = (BLOCKS | _CELLS) - {"address", "div", "p", "li", "dt", "dd"}
_PARAGRAPH_BOUNDS = (BLOCKS | _CELLS) - {"p"}
_END_BOUNDS = _CELLS | _TABLE
_PARAGRAPH, _HEAD = frozenset(("p",)), frozenset(("head",))
_IN_HEAD = frozenset("title base link meta".split())
# Elements that never hold the main text.
ASIDE = frozenset("head title nav footer aside form button select dialog menu".split())
# Class tokens, ids and roles that mark page furniture and reader comments: such a word, alone
# or joined with words for places and parts of a page.
_ADVERT = r"(?:ads?|adsbygoogle|adsense|advert[a-z]*|sponsor[a-z]*)"
_COMMENT = r"(?:comments?|comment-?list|replies|respond|disqus)"
_WORD = (rf"(?:{_ADVERT}|{_COMMENT}|promo[a-z]*|banner|menu|nav|navbar|navigation|sidebar|"
         r"breadcrumbs?|footer|cookies?|consent|notice|popup|modal|newsletter|signup|"
         r"subscribe|share|sharing|social|related|search|login|complementary|contentinfo)")
_PART = (r"(?:site|page|top|bottom|left|right|primary|secondary|bar|box|list|area|section|links?|"
         r"buttons?|icons?|form|posts?|articles?|stories|unit|slot|widget|container|wrapper|"
         r"user|reader|body|content|item|warning|privacy|\d+(?:x\d+)?)")
_FURNITURE = re.compile(rf"(?:{_PART}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_PART}))*", re.IGNORECASE)
_COMMENTS = re.compile(rf"(?:(?:user|reader|post|article)[_-]+)?{_COMMENT}(?![a-z])", re.IGNORECASE)
_ADVERTS = re.compile(rf"{_ADVERT}(?:[_-]+{_PART})*", re.IGNORECASE)
# Headers of the site, and those that hold the title of a text.
_SITE_HEADER = re.compile(
    r"(?:(?:site|top|main|global)[_-]+)*(?:header|masthead|topbar)"
    r"(?:[_-]+(?:wrapper|container|inner|bar|top))*", re.IGNORECASE)
_TITLE_HEADER = re.compile(r"(?:entry|post|article|story|content)[_-]+header", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold a single block, and those that hold the whole page.
_SINGLE = _HEADINGS | {"p", "pre", "li", "td", "th", "dt", "dd", "blockquote", "figcaption"}
_PAGE = frozenset(("", "html", "body"))
_NAMES = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)


class _Element:
    __slots__ = ("tag", "attributes", "parent", "ended", "article", "dropped", "length", "articles",
                 "around", "at", "end")
    # ``article``: the outermost article that holds the element.
    # ``at`` and ``end``: places of the element and of the last one inside it.
    # ``dropped``: "whole" in furniture, "open" in furniture that lacks its end tag.

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.ended = False
        self.article: _Element | None = None
        self.dropped = ""
        self.length = self.articles = self.around = self.at = self.end = 0

    def holds(self, other: _Element) -> bool:
        return self.at <= other.at <= self.end


class _Line:
    __slots__ = ("parts", "length", "element")

    def __init__(self, element: _Element):
        self.parts: list[str] = []
        self.length = 0
        self.element = element


def _is_furniture(tag: str, attributes: str, inside: bool, most: bool = False,
                  in_main: bool = False) -> bool:
    """Whether an element is furniture by its tag, its names or because it is hidden.

    Ids of headings, and inside articles all ids but those of reader comments and adverts,
    are targets of links into the text and say nothing.  Neither tag nor names count for
    an element with ``most`` of the page's text, but for comments on an article.  A header
    inside an article or the main part of the page (``in_main``) holds a title.
    """
    if not most and tag in ASIDE:
        return True
    outside = not (most or inside or in_main or tag in _HEADINGS)
    if outside and tag == "header":
        names = " ".join(value.strip("\"'") for _, value in _NAMES.findall(attributes)).split()
        return not any(_TITLE_HEADER.fullmatch(name) for name in names)
    if not attributes or tag in ("html", "body", "main"):
        return False
    for kind, value in _NAMES.findall(attributes):
        names = value.strip("\"'").split()
        if kind.lower() == "id" and tag in _HEADINGS:
            continue
        if most or inside and kind.lower() == "id":
            names = [name for name in names if inside and (
                _COMMENTS.match(name) or not most and _ADVERTS.fullmatch(name))]
        if any(_FURNITURE.fullmatch(name) or outside and _SITE_HEADER.fullmatch(name)
               for name in names):
            return True
    return bool(_HIDDEN.search(attributes))


def _nearest(opened: list[_Element], tags: Container[str],
             bounds: Container[str]) -> int:
    """Place of the innermost open element among ``tags`` within ``bounds``, or 0."""
    for at in range(len(opened) - 1, 0, -1):
        if opened[at].tag in tags:
            return at
        if opened[at].tag in bounds:
            break
    return 0


def _parse(page: str) -> tuple[list[_Element], list[_Line]]:
    """Elements and lines of a page, in order.

    Elements whose end tag is left out end where a browser ends them.  Inline
    elements are listed only if they are furniture; the line goes on after them.
    """
    opened = [_Element("", "", None)]
    elements, lines = opened[:], [_Line(opened[0])]
    counts: dict[str, int] = defaultdict(int)
    resumed: dict[_Element, _Line] = {}
    line, link = lines[0], False

    def end(at: int) -> None:
        for element in opened[at:]:
            counts[element.tag] -= 1
        del opened[at:]

    for token in _TOKEN.finditer(page):
        tag = (token["tag"] or "").lower()
        if not tag:
            if token["text"]:
                text = html.unescape(token["text"])
                line.parts.append(text)
                if not link:
                    line.length += len(text.strip())
            continue
        inline = tag in INLINE
        if tag == "a":
            link = not token["close"]
        elif tag == "br":
            line.parts.append(" ")
        elif not inline:
            link = False
        if token["close"]:
            at = counts[tag] > 0 and _nearest(
                opened, (tag,), _TABLE if tag in _TABLE_PARTS else _END_BOUNDS)
            if at:
                element = opened[at]
                element.ended = True
                end(at)
                line = resumed.get(element, line)
        else:
            if tag in ("html", "body"):
                end(1)
            elif counts["head"] and tag not in _IN_HEAD:
                end(_nearest(opened, _HEAD, ()))
            if tag in BLOCKS and counts["p"]:
                end(_nearest(opened, _PARAGRAPH, _PARAGRAPH_BOUNDS) or len(opened))
            while tag in _ENDED:
                at = _nearest(opened, _ENDED[tag], _TABLE if tag in _TABLE_PARTS else _ITEM_BOUNDS)
                if not at:
                    break
                end(at)
            if tag not in VOID and not (inline and not _is_furniture(tag, token["attributes"], True)):
                element = _Element(tag, token["attributes"], opened[-1])
                element.at = element.end = len(elements)
                opened.append(element)
                elements.append(element)
                counts[tag] += 1
                if inline:
                    resumed[element] = line
                    line = _Line(element)
                    lines.append(line)
        if not inline:
            line = _Line(opened[-1])
            lines.append(line)
    return elements, lines


def _measure(elements: list[_Element], lines: list[_Line]) -> None:
    """Count the text without links and the articles in each element."""
    for line in lines:
        line.element.length += line.length
    for element in reversed(elements[1:]):
        if element.tag in ASIDE and element.tag != "form" and element.ended:
            element.length = element.articles = 0
        elif element.tag in ("article", "main") and not _is_furniture(
                element.tag, element.attributes, False):
            element.articles += 1
        element.parent.end = max(element.parent.end, element.end)
        element.parent.length += element.length
        element.parent.articles += element.articles


def _drop_furniture(elements: list[_Element]) -> None:
    """Mark the elements inside articles and those in furniture.

    Furniture without its end tag ends where an article starts.  A block with most
    of the page's text is no furniture, unless there is an article elsewhere.
    """
    page = elements[0]
    for element in elements[1:]:
        parent = element.parent
        element.article = parent.article
        element.dropped = parent.dropped
        if element.dropped == "open" and element.tag in ("article", "main"):
            element.dropped = ""
        element.around = parent.around + (parent.tag in ("article", "main"))
        most = (element.length * 2 > page.length and element.tag not in INLINE
                and element.articles + element.around >= page.articles)
        if not element.dropped and _is_furniture(
                element.tag, element.attributes, element.article is not None, most,
                element.around > 0):
            element.dropped = "whole" if element.ended or element.tag in _ENDED or (
                element.tag == "p") else "open"
        if element.tag == "article" and not element.dropped and not element.article:
            element.article = element


class _Row(NamedTuple):
    text: str
    length: int
    element: _Element


def split_rows(page: str) -> list[_Row]:
    """The lines of a page that have text, in order; furniture is left blank, of length zero."""
    elements, lines = _parse(page)
    _measure(elements, lines)
    _drop_furniture(elements)
    rows = []
    for line in lines:
        text = " ".join("".join(line.parts).split())
        if text and line.element.dropped:
            rows.append(_Row("", 0, line.element))
        elif text:
            rows.append(_Row(text, line.length, line.element))
    return rows


def _ancestors(element: _Element | None) -> Iterator[_Element]:
    """An element and all elements around it, from the inside."""
    while element:
        yield element
        element = element.parent


def _container(passage: list[int], rows: list[_Row]) -> _Element:
    """The innermost element that holds a whole passage and can hold several blocks."""
    elements = sorted({rows[at].element for at in passage}, key=lambda element: element.at)
    return next(element for element in _ancestors(elements[0]) if element.holds(elements[-1])
                and not (element is elements[0] and element.tag in _SINGLE))


def _alike(one: _Element, other: _Element) -> bool:
    """Whether two elements are parts of one sequence, such as sections or rows."""
    if one.tag != other.tag:
        return False
    names = [{kind.lower(): value.strip("\"'") for kind, value in _NAMES.findall(
        element.attributes)} for element in (one, other)]
    return names[0].get("class") == names[1].get("class") and not (
        one.tag == "div" and ("id" in names[0] or "id" in names[1]))


def _region(container: _Element, rows: list[_Row]) -> _Element:
    """The element that holds the main text: ``main``, or all that continues the container."""
    for element in _ancestors(container):
        if element.tag == "main":
            return element
    children = {}
    for row in rows:
        if row.length:
            for element in _ancestors(row.element):
                if not element.parent or element in children.setdefault(element.parent, {}):
                    break
                children[element.parent][element] = None
    region = container
    while region.parent and region.tag not in _PAGE:
        others = [child for child in children[region.parent] if child is not region]
        if others and not any(_alike(region, child) for child in others):
            break
        region = region.parent
    return region


def _passages(rows: list[_Row]) -> list[list[int]]:
    """Places of the rows with a length, parted where a whole window of rows sums to zero.

    An article is one passage of its own.
    """
    passages, last, article = [], -WINDOW - 1, None
    for at, row in enumerate(rows):
        if row.length:
            if row.element.article is not article or not article and at - last > WINDOW or (
                    not passages):
                passages.append([])
            passages[-1].append(at)
            last, article = at, row.element.article
    return passages


def _continued(best: list[int], passages: list[list[int]], rows: list[_Row]) -> set[int]:
    """Places of a passage outside articles and of all that belongs to the same text.

    An article in the midst of the text belongs to it; one beside it, such as a teaser, doesn't.
    """
    container = _container(best, rows)
    region = _region(container, rows)
    within = [passage for passage in passages if passage is best or any(
        region.holds(rows[at].element) for at in passage) and not rows[passage[0]].element.article]
    first, last = within[0][0], within[-1][-1]
    if region.tag in _PAGE:
        kept = {at for passage in within for at in range(passage[0], passage[-1] + 1)}
    else:
        kept = set(range(first, last + 1))
    # Blocks that are wholly links have no length; those of the same container belong to the text.
    longest = max(best, key=lambda at: rows[at].length)
    for holder in (_container([first, last], rows), _container([longest], rows)):
        if holder.tag not in _PAGE:
            kept.update(at for at, row in enumerate(rows) if holder.holds(row.element))
    kept = {at for at in kept if not rows[at].element.article}
    kept.update(_linked_ends(min(kept), max(kept), rows))
    return kept | {at for at in range(first, last + 1) if rows[at].element.article
                   and container.holds(rows[at].element.article)}


def _linked_ends(first: int, last: int, rows: list[_Row]) -> Iterator[int]:
    """Places of headings and paragraphs right before and after a text, in elements around it."""
    for edge, places in ((first, range(first - 1, -1, -1)), (last, range(last + 1, len(rows)))):
        inner = rows[edge].element
        for at in places:
            element = rows[at].element
            around = element.parent
            if (element.tag not in _HEADINGS and element.tag != "p" or element.article
                    or not around.holds(inner) or around.tag in _PAGE and around is not inner.parent):
                break
            yield at


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by line feeds.

    Character references are decoded and white space in a block becomes one
    space.  The passage with the most text decides: if it is an ``article``, it is kept with
    all others but teasers, which have far less text; otherwise all passages in the same
    part of the page are.  Null, empty and text-free pages give an empty text.
    """
    rows = split_rows(page or "")
    passages = _passages(rows)
    if not passages:
        return ""
    best = max(passages, key=lambda passage: sum(rows[at].length for at in passage) * (
        ARTICLE_WEIGHT if rows[passage[0]].element.article else 1))
    if rows[best[0]].element.article:
        sizes: dict[_Element, int] = defaultdict(int)
        for passage in passages:
            if article := rows[passage[0]].element.article:
                sizes[article] += sum(rows[at].length for at in passage)
        articles = {article for article, size in sizes.items()
                    if size * TEASER >= max(sizes.values())}
        kept = {at for at, row in enumerate(rows)
                if row.element.article and row.element.article in articles}
    else:
        kept = _continued(best, passages, rows)
    return "\n".join(rows[at].text for at in sorted(kept) if rows[at].text)


def extract_main_text(page: Column) -> Column:
    """The main text of an html column; empty where there is none."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype="object")
    return extract.asNondeterministic()(page)
