"""The main text of web pages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.tables import annotate

#: Elements whose text is no part of an article.
SKIPPED = frozenset("""aside button canvas datalist dialog embed footer head iframe input label map menu nav noscript
object option script select style svg template textarea title video audio""".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others end the line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
#: Elements that hold a region of the page.
REGIONS = frozenset("article body div main section table td".split())
#: Words in the class, id or role of elements that are no part of an article.
BOILERPLATE = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice notices
popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored
subscribe subscription toolbar widget""".split())
#: Of these, words for what readers or the law add to a page; they seldom name a layout.
ADDED = frozenset("comment comments consent cookie cookies disqus replies reply respond".split())
#: Words that only say which part of a layout an element is.
LAYOUT = frozenset("""area bar block box button buttons card cards container content form group heading icon icons inner item
items link links list module outer panel post posts row section slot story stories title top bottom left right unit wrap
wrapper""".split())
#: An element whose end tag may be left out ends where one of these starts, unless one of the others is open inside it.
ENDS = {"p": ("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
              "hr main menu nav ol p pre section table ul", "button td th caption"),
        "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th tr tbody tfoot", "table"),
        "th": ("td th tr tbody tfoot", "table"), "tr": ("tr tbody tfoot", "table")}
#: For each start tag, the elements that it ends and those that keep it from looking further out.
ENDED_BY = {tag: ({e for e, (starts, _) in ENDS.items() if tag in starts.split()},
                  {b for _, (starts, around) in ENDS.items() if tag in starts.split() for b in around.split()})
            for starts, _ in ENDS.values() for tag in starts.split()}
#: Elements whose id is a place to link to and says nothing about their part in the page.
ANCHORS = frozenset("a h1 h2 h3 h4 h5 h6 p".split())
#: Characters outside links that make a line a paragraph.
PARAGRAPH = 80
_NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+(?![a-z])")
#: Standard deviation, in lines, of the smoothing.
SMOOTHING = 1.0


@dataclass
class Element:
    """A block element: what holds it, its region, and the words of its names that mark boilerplate."""

    parent: int
    region: int
    kind: tuple[str, str | None, str | None]  # tag, class, id
    named: set[str]
    surely: bool = False  # whether a name has no other words than those of boilerplate and layout


@dataclass
class Line:
    """A block of text with the tags that came with it and the element that holds it."""

    element: int
    text: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events, without elements that never hold an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, whether its text is skipped, its block element, in a link
        self.times_open: Counter[str] = Counter()
        self.elements = [Element(0, 0, ("", None, None), set())]
        self.article_regions: set[int] = set()
        self.lines = [Line(0)]

    def _state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def _close(self, first: int) -> None:
        """Close the open elements from number ``first`` on."""
        self.times_open.subtract(tag for tag, *_ in self.open[first:])
        del self.open[first:]

    def _end_before(self, tag: str) -> None:
        """Close what a start tag ends without an end tag."""
        ended, around = ENDED_BY.get(tag, ((), ()))
        while any(self.times_open[e] for e in ended):
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in ended or self.open[i][0] in around)
            if self.open[at][0] in around:
                break
            self._close(at)

    def _end_line(self) -> None:
        self.lines.append(Line(self._state()[1]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_before(tag)
        skipped, element, linked = self._state()
        if tag not in INLINE:
            self._end_line()
        self.lines[-1].tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        names = [{word.lower() for word in _NAME.findall(name)} for key, value in attrs
                 if key in ("class", "role") or key == "id" and tag not in ANCHORS for name in (value or "").split()]
        if tag == "form":
            names.append({"reply"})  # a form counts like one that is named so
        named = set().union(*names) & BOILERPLATE
        if tag in ("html", "body", "main") or tag == "article" and "comment" not in named:
            named = set()
        region = self.elements[element].region
        inside_article = region in self.article_regions
        skipped = (skipped or tag in SKIPPED or tag == "header" and not inside_article or tag in INLINE and bool(named)
                   or tag == "article" and bool(named) or any(key == "hidden" for key, _ in attrs))
        if tag not in INLINE:
            given = dict(attrs)
            parent, element = element, len(self.elements)
            if tag in REGIONS and not (inside_article and tag != "article"):
                region = element
                if tag in ("article", "main"):
                    self.article_regions.add(region)
            surely = any(words & BOILERPLATE and words <= BOILERPLATE | LAYOUT for words in names)
            self.elements.append(Element(parent, region, (tag, given.get("class"), given.get("id")), named, surely))
            self.lines[-1].element = element
        self.open.append((tag, skipped, element, linked or tag == "a"))
        self.times_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.times_open[tag]:
            self._close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))
        if tag not in INLINE:
            self._end_line()
        self.lines[-1].tags += 1

    def handle_data(self, data: str) -> None:
        skipped, _, linked = self._state()
        if not skipped:
            self.lines[-1].text.append(data)
            if linked:
                self.lines[-1].linked += len(data)


def holders(elements: list[Element], element: int) -> list[int]:
    """The element and all that hold it, from the inside to the page."""
    found = [element]
    while element:
        element = elements[element].parent
        found.append(element)
    return found


def boilerplate(page: PageLines, kept: list[tuple[Line, str]]) -> list[bool]:
    """For each element, whether it or one that holds it is no part of the article by its names.

    A name alone drops no element that holds the marked article, or most of the
    text of the article or page around it: layouts are named after their parts. A
    name with words of its own, such as related-work, drops no paragraphs either.
    """
    elements = page.elements
    dropped = [False] * len(elements)
    if not any(e.named for e in elements):
        return dropped
    size, paragraphs = [0] * len(elements), [0] * len(elements)
    for line, text in kept:
        plain = max(0, len(text) - line.linked)
        size[line.element] += plain
        paragraphs[line.element] += plain >= PARAGRAPH
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
        paragraphs[elements[i].parent] += paragraphs[i]
    article = max(page.article_regions, key=lambda i: (size[i], -i), default=0)
    around = set(holders(elements, article))
    inside = [not article] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        inside[i] = inside[element.parent] or i == article
        most = inside[i] and 2 * size[i] > size[article] and not (
            element.named & ADDED and paragraphs[i] < paragraphs[article])
        named = bool(element.named) and (element.surely or bool(element.named & ADDED) or not paragraphs[i])
        dropped[i] = dropped[element.parent] or named and i not in around and not most
    return dropped


def content_regions(lines: list[Line], regions: list[int], lengths: np.ndarray) -> set[int]:
    """Regions that hold a line of high text-to-tag ratio, after smoothing over the lines around it."""
    ratio = np.array([max(0, n - line.linked) / max(1, line.tags) for n, line in zip(lengths, lines)])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, 3), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two clusters on a line: the threshold lies between their means
        threshold = (low + high) / 2
        upper = smooth > threshold
        if not upper.any() or upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    weight: Counter[int] = Counter()
    for line, region, n, value in zip(lines, regions, lengths, smooth):
        if value >= threshold:
            weight[region] += n - line.linked
    most = max(weight.values(), default=0)
    return {region for region, n in weight.items() if n >= 0.2 * most}


def common_holder(elements: list[Element], regions: set[int]) -> int:
    """The innermost element that holds all regions and the pieces of text that they are cut from.

    A section is always a piece of what holds it; another element is one if an
    element beside it has the same tag and class, and neither has an id.
    """
    paths = [holders(elements, region) for region in regions]
    shared = set(paths[0]).intersection(*paths[1:])
    holder = max(shared)  # elements are numbered from the outside to the inside
    kinds = Counter((e.parent, e.kind) for e in elements[1:])
    while holder:
        element = elements[holder]
        tag, _, name = element.kind
        if tag != "section" and (tag in ("html", "body") or name is not None or kinds[element.parent, element.kind] < 2):
            break
        holder = element.parent
    return holder


def menus(elements: list[Element], kept: list[tuple[Line, str]]) -> set[int]:
    """Regions with three lines or more that are all links."""
    lines, linked = Counter(), Counter()
    for line, text in kept:
        region = elements[line.element].region
        lines[region] += 1
        linked[region] += line.linked >= len(text)
    return {region for region, n in lines.items() if n >= 3 and linked[region] == n}


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, white space inside each made one space, joined by one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out by element or by name. All that remains around the
    regions where text is dense is kept, short paragraphs included, except for lists
    of links: in all that the page marks as its article, or else in the element that
    holds the dense regions.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    elements = page.elements
    texts = [" ".join("".join(line.text).split()) for line in page.lines]
    kept = [(line, text) for line, text in zip(page.lines, texts) if text]
    dropped = boilerplate(page, kept)
    kept = [(line, text) for line, text in kept if not dropped[line.element]]
    marked = [(line, text) for line, text in kept if elements[line.element].region in page.article_regions]
    kept = marked or kept
    if not kept:
        return ""
    owners = [elements[line.element].region for line, _ in kept]
    regions = content_regions([line for line, _ in kept], owners, np.array([len(text) for _, text in kept]))
    if regions:
        holder, links = 0 if marked else common_holder(elements, regions), menus(elements, kept)
        within = [holder == 0] * len(elements)
        for i, element in enumerate(elements[1:], 1):
            within[i] = within[element.parent] or i == holder
        regions |= {r for line, r in zip((line for line, _ in kept), owners) if within[line.element] and r not in links}
    return " ".join(text for (_, text), region in zip(kept, owners) if region in regions)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with main_text, empty where a page has none; null html counts as empty.

    A column of ``pages`` called main_text is replaced.
    """
    def extract(pages_html: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages_html:
            texts = [main_text(str(html, "utf-8")) if html else "" for html in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(texts, pa.string())], names=["main_text"])

    return annotate(pages, html_col, "main_text string", extract)
