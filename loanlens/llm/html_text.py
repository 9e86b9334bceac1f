"""Main text of web pages by composite text density.

Menus, footers, sidebars, scripts, styles and hidden parts are left out while the page is
parsed. So are headers, unless they belong to an article or hold the page's only main
heading. So are forms and parts whose names speak of notices, adverts, comments and the
like, unless they hold most of the text: then the name belongs to a wrapper of the article. Every other element gets a density:
its characters per tag, lowered where links hold much of the text. The element whose
children's densities add up to the most holds the article; it is widened to the
highest element around it that is at least as dense as the body, so that headings
beside the paragraphs stay in. Other parts of the article beside that element are added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from html import unescape
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
LEFT_OUT = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template"
    " textarea".split()
)
# Words in class, id or role that mark a part of the page as no article text, if the article is elsewhere.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that end when one of their kind begins.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPES = frozenset("table ul ol dl article section div form body html".split())
# Deeper elements become siblings, as in browsers; no real page nests so far.
DEEPEST = 256


class Element:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "skipped", "marked", "comments", "density", "child_sum", "depth", "in_article")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, marked: bool = False, comments: bool = False):
        self.tag, self.parent, self.skipped, self.marked, self.comments = tag, parent, skipped, marked, comments
        self.parts: list[str | Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.child_sum = 0.0
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)


class Page(HTMLParser):
    """Tree of the elements that may hold article text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.body = self.root
        self.elements = [self.root]
        self.headers: list[Element] = []
        self.open: Counter[str] = Counter()
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        self.handle_data(unescape(html[end:]))  # no tag can end here

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in INLINE:
            self.end_open({"p"} | SIBLINGS.get(tag, set()))
        if tag in VOID:
            if tag not in ("img", "wbr"):
                self.at.parts.append(" ")
            return
        skipped = self.at.skipped or tag in LEFT_OUT or hidden(attrs)
        # Headings have ids made from their text.
        naming = ("class", "id", "role") if tag not in HEADINGS and tag != "p" else ("class",) if tag == "p" else ()
        names = [n for k, v in attrs if k in naming and v for n in v.lower().split()]
        words = {word for n in names for word in re.split(r"[^a-z]+", n)}
        marked = tag == "form" or not MARKS.isdisjoint(words)
        if tag == "body":
            while self.at.parent:  # a head left open ends here
                self.leave(self.at)
            skipped = marked = False
        elif self.at.depth == DEEPEST:
            self.leave(self.at)
        element = Element(tag, self.at, skipped, marked, marked and any(n.startswith(("comment", "disqus")) for n in names))
        if not skipped:
            self.at.parts.append(element)
            self.elements.append(element)
            if not element.in_article and tag != "body" and (tag == "header" or "header" in words):
                self.headers.append(element)
        if tag == "body":
            self.body = element
        self.at = element
        self.open[tag] += 1

    def leave(self, element: Element) -> None:
        """End an open element and all inside it."""
        last = element.parent
        while self.at is not last:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        element = self.at
        while element.tag != tag:
            element = element.parent
        self.leave(element)

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.at.parts.append(data)

    def end_open(self, tags: set[str]) -> None:
        """End the nearest open element of these tags, unless a container stands between."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        while element.parent and element.tag not in tags:
            if element.tag in SCOPES or element.tag in LEFT_OUT:
                return
            element = element.parent
        if element.parent:
            self.leave(element)


def hidden(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def drop_skipped(page: Page) -> None:
    """Take elements marked as skipped, and all inside them, out of the tree."""
    for x in page.elements[1:]:
        x.skipped |= x.parent.skipped
    page.elements = [x for x in page.elements if not x.skipped]
    for x in page.elements:
        x.parts = [p for p in x.parts if isinstance(p, str) or not p.skipped]


def leave_out_headers(page: Page) -> None:
    """Take out headers that stand outside an article, but for one with the only main heading.

    A heading that is all link names the site, not the page.
    """
    if not page.headers:
        return
    headers = set(page.headers)
    header: dict[Element, Element | None] = {page.root: None}  # outermost one around each element
    titled, linked = set(), set()
    for x in page.elements[1:]:
        header[x] = header[x.parent] or (x if x in headers else None)
        if x.tag == "a" or x.parent in linked:
            linked.add(x)
        elif x.tag == "h1" or x.parent in titled:
            titled.add(x)
    found = set()
    for x in titled:
        if any(isinstance(p, str) and not p.isspace() for p in x.parts):
            found.add(header[x])
    for x in headers:
        x.skipped = header[x] is x and found != {x}
    drop_skipped(page)


def articles_around(element: Element, plain: dict[Element, int]) -> int:
    """How many article and main elements with text of their own hold the element."""
    count = 0
    while element := element.parent:
        count += element.tag in ("article", "main") and plain[element] > 0
    return count


def leave_out_marked(page: Page) -> None:
    """Take marked elements out of the tree, but for those with more link-free text than the rest of the page.

    Adverts and comments may well be longer than the article. Without a main heading or
    part in them, marked elements stay out where an article stands beside them, and
    comments also where a paragraph does.
    """
    if not any(x.marked for x in page.elements):
        return
    text = dict.fromkeys(page.elements, 0)  # link-free characters
    plain = dict.fromkeys(page.elements, 0)  # those outside marked elements further down
    articles = dict.fromkeys(page.elements, 0)  # article and main elements with such text
    paragraphs = dict.fromkeys(page.elements, 0)
    main = dict.fromkeys(page.elements, False)
    inner: dict[Element, list[Element]] = {x: [] for x in page.elements}
    for x in reversed(page.elements):  # children come after their parents
        if x.tag == "a":
            text[x] = plain[x] = articles[x] = paragraphs[x] = 0
        own = 0 if x.tag == "a" else sum(len(p) - p.count(" ") for p in x.parts if isinstance(p, str) and not p.isspace())
        text[x] += own
        plain[x] += own
        articles[x] += x.tag in ("article", "main") and plain[x] > 0
        paragraphs[x] += x.tag == "p" and plain[x] > 0
        main[x] |= x.tag in ("h1", "main") or (x.tag == "article" and not x.comments)
        if up := x.parent:
            text[up] += text[x]
            main[up] |= main[x]
            if x.marked:
                inner[up].append(x)
            else:
                plain[up] += plain[x]
                articles[up] += articles[x]
                paragraphs[up] += paragraphs[x]
                inner[up] += inner[x]
    place = {x: i for i, x in enumerate(page.elements)}
    rest = n_articles = n_paragraphs = 0
    todo: list[tuple[bool, int, int]] = []

    def keep(x: Element) -> None:
        nonlocal rest, n_articles, n_paragraphs
        rest, n_articles, n_paragraphs = rest + plain[x], n_articles + articles[x], n_paragraphs + paragraphs[x]
        for y in inner[x]:
            heappush(todo, (y.comments and not main[y], -text[y], place[y]))

    keep(page.root)
    while todo:
        x = page.elements[heappop(todo)[2]]
        if text[x] > rest and (main[x] or not (n_articles > articles_around(x, plain) or (x.comments and n_paragraphs))):
            keep(x)
        else:
            x.skipped = True
    drop_skipped(page)


def measure(page: Page) -> None:
    """Sizes, densities and sums of child densities of all elements."""
    for element in reversed(page.elements):  # children come after their parents
        element.chars += sum(len(p) - p.count(" ") for p in element.parts if isinstance(p, str))
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if parent := element.parent:
            parent.chars += element.chars
            parent.tags += element.tags + 1
            parent.link_chars += element.link_chars
            parent.link_tags += element.link_tags
    link_share = page.body.link_chars / max(page.body.chars, 1)
    for element in reversed(page.elements):
        chars, tags = element.chars, max(element.tags, 1)
        element.density = chars / tags
        if link_share and chars:
            base = log(chars / max(chars - element.link_chars, 1) * element.link_chars + link_share * chars + e)
            element.density *= log(max(chars / max(element.link_chars, 1) * tags / max(element.link_tags, 1), 1)) / log(base)
        if element.parent:
            element.parent.child_sum += element.density


def add_parts_beside(page: Page, best: Element) -> Element:
    """Join the article's other parts to its densest one; gives the element around them all.

    On the way up to the body, a part belongs to the article if it is as dense as the
    thinnest element on that way, or consists of paragraphs with no more links than the
    page has on average. So do the main heading, headings just above, and what stands
    between parts of the article, if not rich in links.
    """
    path = [best]
    while path[-1] is not page.body and path[-1].parent:
        path.append(path[-1].parent)
    least = min(x.density for x in path)
    in_paragraphs = dict.fromkeys(page.elements, 0)
    titled = set()
    for x in reversed(page.elements) if len(path) > 1 else ():
        if x.tag == "p":
            in_paragraphs[x] = x.chars
        if x.tag == "h1" and x.chars > x.link_chars:
            titled.add(x)
        if x.parent:
            in_paragraphs[x.parent] += in_paragraphs[x]
            if x in titled:
                titled.add(x.parent)

    for inside, around in zip(path, path[1:]):
        runs: list[list[str | Element]] = []  # a block, or text and inline elements in a row
        for part in around.parts:
            inline = part is not inside and (isinstance(part, str) or part.tag in INLINE)
            if not (inline and runs and runs[-1][0] is not inside and (isinstance(runs[-1][0], str) or runs[-1][0].tag in INLINE)):
                runs.append([])
            runs[-1].append(part)
        chosen, few_links = [], []
        for run in runs:
            elements = [x for x in run if not isinstance(x, str)]
            block = elements[0] if len(run) == 1 and elements else None
            chars = sum(x.chars for x in elements) + sum(len(x) - x.count(" ") for x in run if isinstance(x, str) and not x.isspace())
            links = sum(x.link_chars for x in elements)
            few_links.append(links * page.body.chars <= page.body.link_chars * chars)
            if block and block.tag not in INLINE:
                dense = block.density >= least or block in titled or (few_links[-1] and 2 * in_paragraphs[block] > chars)
            else:
                dense = few_links[-1] and chars >= least * max(sum(x.tags + 1 for x in elements), 1)
            chosen.append(block is inside or (chars > 0 and dense))
        first, last = chosen.index(True), len(chosen) - 1 - chosen[::-1].index(True)
        while first and few_links[first - 1] and all(x.isspace() if isinstance(x, str) else x.tag in HEADINGS for x in runs[first - 1]):
            first -= 1
        around.parts = [x for i, run in enumerate(runs) if chosen[i] or (first <= i <= last and few_links[i]) for x in run]
    return path[-1]


def blocks(top: Element) -> Iterator[str]:
    """Text of the blocks below an element, in page order."""
    line: list[str] = []
    todo: list[str | Element | None] = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None or part.tag not in INLINE:
            if text := " ".join("".join(line).split()):
                yield text
            line = []
            if part:
                todo += [None, *reversed(part.parts)]
        else:
            todo += reversed(part.parts)
    if text := " ".join("".join(line).split()):
        yield text


def main_text(html: str) -> str:
    """The article's blocks joined by line feeds; empty if the page has none."""
    page = Page(html)
    leave_out_headers(page)
    leave_out_marked(page)
    measure(page)
    best = max(page.elements, key=lambda x: x.child_sum)
    if not best.child_sum:
        best = page.body
    wider = best
    while wider.parent and wider is not page.body:
        if wider.density >= page.body.density:
            best = wider
        wider = wider.parent
    return "\n".join(blocks(add_parts_beside(page, best)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page.

    A null or empty page gives an empty text. Other columns stay, but for one named
    ``text``, which is replaced. Nothing is shuffled.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(texts, pa.string())], [*others, "text"])

    schema = T.StructType([*pages.select(*others).schema.fields, T.StructField("text", T.StringType())])
    return pages.select(*others, "html").mapInArrow(rows, schema)
