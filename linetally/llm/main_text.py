"""The main text of web pages, without what surrounds it.

The standard library's parser streams through the page.  Its text comes in lines,
one for each block element, and every line has a ratio of text outside links to
tags.  The ratios are smoothed over neighbouring lines by a Gaussian.  Lines above
the threshold lie in content regions; they tell which element of the page holds the
article.  All lines of that element are kept, short ones too, except those of
elements whose name, role or class says that they are something else.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that start and end a line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold the main text.
BARRED = set(
    "applet aside audio button canvas datalist dialog embed footer form frameset head iframe input map math menu nav noframes noscript "
    "object script search select style svg template textarea title video".split()
)
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
# Elements that a new one of the given kind ends, if they are still open.
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Words in a class, id or role that name something other than the main text.
BARRED_WORDS = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "promoted recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget".split()
)
# They name the main text itself when they follow one of these, as in has-sidebar.
NOT_BARRED_AFTER = {"has", "no", "with", "without"}
PAGE_HEADERS = {"header", "masthead", "topbar"}

# Standard deviation of the Gaussian, in lines.
SMOOTHING = 1.0
# Content lines have at least this share of the page's highest smoothed ratio.
THRESHOLD = 0.5
# The article's element holds at least this share of the text in content lines.
MOST = 0.8

_TAG_START = re.compile("<[A-Za-z/!?]")
# Many marks in a row that open a tag, with none that ends one.
_UNENDED = re.compile("(?:<[^<>]*+){50,}+")
_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An element that is open; ``barred`` says that its text, or that around it, is not the main text."""

    name: str
    parent: int
    barred: bool
    article: int  # the innermost article or main element around, itself included; -1 if none


@dataclass
class Line:
    """The text of one block, with its element and what its ratio is made of."""

    element: int
    tags: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def names_something_else(name: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's class, id or role tells that it is not the main text."""
    words = BARRED_WORDS if in_article else BARRED_WORDS | PAGE_HEADERS
    for key, value in attributes:
        if key in ("class", "id", "role") and value:
            for label in value.split():
                parts = [w.lower() for w in _WORDS.findall(label)]
                if name in ("html", "body", "main", "article"):
                    # Such elements list what the page has; only a whole label counts.
                    if name != "body" and name != "html" and len(parts) == 1 and parts[0] in words:
                        return True
                elif parts and parts[0] not in NOT_BARRED_AFTER and (parts[0] in words or parts[-1] in words):
                    return True
    return False


class PageLines(HTMLParser):
    """Cuts a page into lines as its tags and texts come by."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, False, -1)]
        self.open = [0]
        self.names: Counter[str] = Counter()
        self.in_link = False
        self.lines = [Line(0)]

    def _end_line(self) -> None:
        line = self.lines[-1]
        if line.parts:
            line.text = " ".join("".join(line.parts).split())
            line.parts.clear()
        if line.text:
            self.lines.append(Line(self.open[-1]))
        else:
            line.element = self.open[-1]

    def _close(self, name: str) -> None:
        while self.names[name]:
            last = self.elements[self.open.pop()].name
            self.names[last] -= 1
            if last == name:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.lines[-1].parts.append("\n")
        if tag in BLOCKS:
            self.in_link = False
            if tag not in ("html", "body"):
                self._close("p")
            if self.elements[self.open[-1]].name in ENDED_BY.get(tag, ()):
                self._close(self.elements[self.open[-1]].name)
        if tag in VOID:
            if tag in BLOCKS:
                self._end_line()
        elif tag in BLOCKS or tag in BARRED:
            around = self.elements[self.open[-1]]
            barred = around.barred or tag in BARRED or tag == "header" and around.article < 0 or names_something_else(tag, attrs, around.article >= 0)
            own = tag in ("article", "main")
            self.elements.append(Element(tag, self.open[-1], barred, len(self.elements) if own else around.article))
            self.open.append(len(self.elements) - 1)
            self.names[tag] += 1
            self._end_line()
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS or tag in BARRED:
            self._close(tag)
            self._end_line()

    def parse_html_declaration(self, i: int) -> int:
        """Step over a comment or declaration; anything else that starts like one ends at the next ``>``."""
        mark = "-->" if self.rawdata.startswith("<!--", i) else ">"
        end = self.rawdata.find(mark, i + 2)
        return end + len(mark) if end >= 0 else -1

    def handle_data(self, data: str) -> None:
        line = self.lines[-1]
        line.parts.append(data)
        if self.in_link:
            line.linked += len(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Flags the lines whose ratio, smoothed over their neighbours, is above the threshold."""
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    kernel = np.exp(-(reach / SMOOTHING) ** 2 / 2)
    # Lines beyond the ends count like none, not like empty ones.
    smooth = np.convolve(ratios, kernel, "full")[len(reach) // 2:][:len(ratios)] / np.convolve(np.ones(len(ratios)), kernel, "full")[len(reach) // 2:][:len(ratios)]
    return (smooth >= THRESHOLD * smooth.max()) & (ratios > 0)


def without_broken_tags(html: str) -> str:
    """The page without tags and comments that never end, which the parser would search for again and again."""
    # A comment without an end would hide the rest of the page, so only its mark goes.
    ended = html.rfind("-->") + 3 if "-->" in html else 0
    html = html[:ended] + html[ended:].replace("<!--", "")
    ended = html.rfind(">") + 1
    html = html[:ended] + _TAG_START.split(html[ended:], 1)[0].replace("<", "&lt;")
    return _UNENDED.sub(lambda run: "&lt;".join(run[0].split("<")[:-1]) + "<" + run[0].rpartition("<")[2], html)


def page_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    page = PageLines()
    page.feed(without_broken_tags(html or ""))
    page.close()
    page._end_line()
    elements = page.elements
    lines = [line for line in page.lines if line.text]
    usable = np.array([not elements[line.element].barred for line in lines], bool)
    if not usable.any():
        return ""
    # Where the page has an article, or else a main element, only its lines come into question.
    for kind in ("article", "main"):
        inside = np.array([_within(elements, line.element, kind) for line in lines]) & usable
        if inside.any():
            usable = inside
            break

    ratios = np.array([np.log1p(max(0, len(line.text) - line.linked) / max(1, line.tags)) for line in lines]) * usable
    chosen = content_lines(ratios) if ratios.any() else usable
    sizes = Counter()
    for line in (lines[i] for i in np.flatnonzero(chosen)):
        sizes[line.element] += len(line.text)
    # Children come after their parents, so one pass from the end adds up all subtrees.
    total, root = sum(sizes.values()), 0
    for i in range(len(elements) - 1, 0, -1):
        if sizes[i] >= MOST * total:
            root = i
            break
        sizes[elements[i].parent] += sizes[i]
    root = max(root if elements[root].article < 0 else elements[root].article, 0)
    while elements[root].name in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre"):
        root = elements[root].parent  # one long paragraph is not the whole article

    # Blocks beside the text that have no content line themselves are left out,
    # unless the article's own element holds them.
    part = np.zeros(len(elements), np.int64)  # the child of the root that each element is in
    for i in range(1, len(elements)):
        parent = elements[i].parent
        part[i] = i if parent == root else part[parent]
    at = np.array([line.element for line in lines])
    inside = usable & ((at == root) | (part[at] > 0))
    if elements[root].article != root:
        with_content = set(part[at[chosen]].tolist())
        flow = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
        inside &= np.array([p in with_content or p == 0 or elements[p].name in flow for p in part[at].tolist()])
    return "\n".join(lines[i].text for i in np.flatnonzero(inside))


def _within(elements: list[Element], i: int, kind: str) -> bool:
    i = elements[i].article
    while i > 0:
        if elements[i].name == kind:
            return True
        i = elements[elements[i].parent].article
    return False


def main_text(html: str | Column) -> Column:
    """The main text of each whole page as a string column.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order.  Pages that are NULL,
    empty or without text give an empty string.  Tags that are never closed, end tags
    of nothing and text outside any element do no harm.
    """

    @F.arrow_udf("STRING")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py()) for page in column], pa.string())

    return extracted(html)
