"""Main text of web pages: paragraphs give points to the elements around them.

A page becomes a tree. Every block of text passes points for its length and its commas to
its parent, half to the next element up, a third to the one above. An element's points are
discounted by the share of its text that lies in links. The best element marks the
article: the whole ``article`` or ``main`` around it is kept, or where the page has none,
all that stands beside it and isn't mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a line of text.
BLOCKS = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul br".split())
#: Elements that never hold an article's text.
DROPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg canvas object dialog menu title".split())
#: Words in class, id or role that name something other than the article.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header login menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Of these, names of readers' comments, which stay out even if they hold most of a page's text.
COMMENT_NAMES = frozenset("comment comments reply replies respond".split())
#: With one of these, a name says what surrounds the article or whether it may, as in ``with-sidebar`` or ``comments-open``.
MODIFIERS = frozenset("closed disabled enabled has no not off on open with without".split())
#: Open elements that end where one of the given kind starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A search for an element to end stops at these.
SCOPES = frozenset("html body article section main div td th table ul ol dl blockquote".split())


#: The beginning of a tag, comment or declaration.
UNFINISHED = re.compile(r"<[A-Za-z/!?]")


class _Element:
    __slots__ = ("tag", "parent", "parts", "points", "chars", "linked", "dropped", "doubtful")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list[_Element | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.doubtful = False  # dropped unless the article lies in it


class _Tree(HTMLParser):
    """Builds the tree; a tag that closes nothing is ignored, and open elements end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = _Element("html", None)
        self.open: Counter[str] = Counter()

    def _end(self, tags: frozenset[str] | set[str], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element with one of the tags, unless one of the scopes lies within."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.here
        while element.tag not in tags:
            if element.tag in scopes:
                return
            element = element.parent
        while self.here is not element.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def parse_marked_section(self, i, report=1):
        """Marks such as ``<![if]>`` have no text."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def read(self, html: str) -> None:
        """Parse a whole page; a mark that the page's end cuts off is none of its text."""
        self.feed(html)
        if UNFINISHED.match(self.rawdata):
            self.rawdata = ""
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS and tag != "br":
            self._end({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self._end(CLOSED_BY[tag], frozenset({"ul", "ol", "dl", "table", "tr", "select"}) - CLOSED_BY[tag])
        if tag != "head" and self.here.tag == "head" and tag in BLOCKS:
            self._end({"head"})
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()} if tag not in ("article", "main") else set()
        hidden = any(k == "hidden" for k, _ in attrs)
        element = _Element(tag, self.here, tag in DROPPED or hidden or bool(names & DROPPED_NAMES) or (tag == "header" and not self.open["article"]))
        parts = [p for n in names if not (p := set(n.replace("_", "-").split("-"))) & MODIFIERS]
        element.dropped |= any(p & COMMENT_NAMES for p in parts)
        element.doubtful = any(p & DROPPED_NAMES for p in parts)
        self.here.parts.append(element)
        if tag not in VOID:
            self.here = element
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag})

    def handle_data(self, data):
        self.here.parts.append(data)


def _walk(root: _Element) -> Iterator[tuple[_Element, str | None, bool]]:
    """Elements (at their start and end) and texts in page order, without what is dropped."""
    stack: list = [(root, None, True)]
    while stack:
        element, text, start = stack.pop()
        yield element, text, start
        if text is None and start:
            stack.append((element, None, False))
            for part in reversed(element.parts):
                if isinstance(part, str):
                    stack.append((element, part, True))
                elif not part.dropped:
                    stack.append((part, None, True))


def _drop_doubtful(elements: list[_Element], best: _Element) -> bool:
    """Drop what a part of its name tells to be no article, but for what the best element lies in; whether there was any."""
    around, found = set(), False
    element: _Element | None = best
    while element is not None:
        around.add(id(element))
        element = element.parent
    for element in elements:
        if element.doubtful and id(element) not in around:
            element.dropped = found = True
    return found


def _blocks(root: _Element) -> Iterator[tuple[_Element, str]]:
    """The page's blocks of text with the element that holds each."""
    words: list[str] = []
    holder = root
    for element, text, _ in _walk(root):
        if text is not None:
            words.append(text)
        elif element.tag in BLOCKS:
            if block := " ".join("".join(words).split()):
                yield holder, block
            words = []
            holder = element if _ else element.parent or element
    if block := " ".join("".join(words).split()):
        yield root, block


def _score(root: _Element) -> list[_Element]:
    """Give every element its points; the elements, outermost first."""
    elements = []
    for element, text, start in _walk(root):
        if text is not None:
            element.chars += len(text.strip())
        elif start:
            element.points, element.chars, element.linked = 0.0, 0, 0
            elements.append(element)
    for element in reversed(elements):
        if element.tag == "a":
            element.linked = element.chars
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    for holder, block in _blocks(root):
        points = 1 + block.count(",") + min(len(block) / 100, 3)
        target = holder.parent if holder.tag in ("p", "pre", "li", "td", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6") and holder.parent else holder
        for share in (1, 2, 3):
            if target is None:
                break
            target.points += points / share
            target = target.parent
    for element in elements:
        element.points *= 1 - element.linked / max(element.chars, 1)
    return elements


def _article(best: _Element) -> list[_Element]:
    """What belongs to the best element's article, in page order."""
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        if whole := [e for e in around if e.tag == tag]:
            return whole[-1:]
    if best.parent is None:
        return [best]
    kept, line = [], None
    for part in best.parent.parts:
        if isinstance(part, _Element) and part.dropped:
            continue
        block = isinstance(part, _Element) and part.tag in BLOCKS
        if line is None or block:  # text and inline elements between two blocks are one line
            line = _Element("div", None)
            kept.append(line)
        line.parts.append(part)
        line.chars += len(part.strip()) if isinstance(part, str) else part.chars
        line.linked += 0 if isinstance(part, str) else part.linked
        line = None if block else line
    return [e for e in kept if best in e.parts or 2 * e.linked < e.chars]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by single spaces; empty if the page has none."""
    tree = _Tree()
    tree.read(html or "")
    elements = _score(tree.root)
    best = max(elements, key=lambda e: e.points)
    if _drop_doubtful(elements, best):
        best = max(_score(tree.root), key=lambda e: e.points)
    return " ".join(block for element in _article(best) for _, block in _blocks(element))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The rows of ``pages`` without ``html``, with ``text`` and its length ``n_chars`` in code points.

    A null or empty page has an empty text. Columns named like the results are replaced.
    """

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in column], pa.string())

    rows = pages.select(*(c for c in pages.columns if c.lower() not in (html.lower(), "text", "n_chars")), text_of(html).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
