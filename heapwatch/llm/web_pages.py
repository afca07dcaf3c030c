"""Extract the main text of web pages.

The page is read as a stream of parser events, which are gathered into lines: the
text of one block (a paragraph, heading, list item or cell) and the tags in it.
Content has much text for few tags; menus and lists of links have the reverse.

1. Elements that never hold content are passed over: scripts, forms, navigation.
2. Each remaining line gets its text-to-tag ratio. Ratios are smoothed over the
   neighbouring lines by a Gaussian, so that a short paragraph between long ones
   counts as what is around it.
3. Lines in one container form a region. Regions are clustered by a threshold on their
   mean ratio, weighted by text, and those near the best one are kept whole.

What a page says about its elements is a hint and no more, as authors use class names
for many ends. In an element whose class or id calls it an advert, a notice, a sidebar or
comments, ratios count for a tenth. If the page marks an article, text outside it needs
twice the mass to be the best region, and whichever side of the mark that one is on,
regions on the other side count for a fifth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text.
INLINE = frozenset(
    "a abbr audio b bdi bdo big br button canvas cite code data del dfn em font i img input ins kbd label mark noscript object q s samp script select small "
    "span strike strong style sub sup svg template textarea time tt u var video wbr".split()
)
CONTAINERS = frozenset("article aside body details div figure main section table td".split())
ARTICLE = frozenset(("article", "main"))
#: Elements without main text, whatever they are called.
APART = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form iframe map menu nav noscript object script select style svg template textarea title video".split()
)
#: Words in a class or an id that make an element unlikely to be part of the main text.
LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice notices notification popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: What these begin says what the element has, lacks or is filed under.
ABOUT = re.compile(r"\b(?:has|have|no|with|without|category|tag|tagged|topic|is|not)[-_][\w-]*")
#: They hold the whole page or its main part, whatever they are called.
WHOLE = frozenset(("html", "body", "main"))
LABELLED = 0.1
NOT_IN_ARTICLE = 0.5
OTHER_SIDE = 0.2
SPREAD = 1.5
NEAR_BEST = 0.3


class Element(NamedTuple):
    name: str = ""
    apart: bool = False
    region: int = 0
    article: bool = False
    labelled: bool = False


class Line(NamedTuple):
    text: str
    tags: int
    within: Element


class Lines(HTMLParser):
    """Gathers the lines of a page with their tags and the element they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element()]
        self.regions = self.tags = 0
        self.words: list[str] = []
        self.lines: list[Line] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1]))
        if self.words:
            self.words, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            # A paragraph or list item that was not closed ends where the next block begins.
            if tag == "li" or tag not in VOID:
                self.leave("li" if tag == "li" else "p", CONTAINERS | {"ul", "ol"})
        self.tags += 1
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        _, apart, region, article, labelled = self.open[-1]
        label = tag not in WHOLE and self.has_label(attrs)
        if tag in CONTAINERS and not article or label and not labelled:
            self.regions += 1
            region = self.regions
        # Within a line there is nothing to weigh.
        apart = apart or tag in APART or (tag == "header" and not article) or self.has_role(attrs) or (label and tag in INLINE)
        self.open.append(Element(tag, apart, region, article or tag in ARTICLE, labelled or label))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self.leave(tag, () if tag in CONTAINERS or tag in APART else CONTAINERS)

    def leave(self, tag: str, within: frozenset | tuple) -> None:
        """Close the innermost ``tag``, unless it lies outside an element of ``within``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == tag:
                del self.open[i:]
                return
            if self.open[i].name in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].apart:
            self.words.append(data)

    @staticmethod
    def has_label(attrs: list[tuple[str, str | None]]) -> bool:
        names = " ".join(value for name, value in attrs if name in ("class", "id") and value).lower()
        return not LABELS.isdisjoint(re.split(r"[^a-z]+", ABOUT.sub("", names)))

    @staticmethod
    def has_role(attrs: list[tuple[str, str | None]]) -> bool:
        return any(name == "hidden" or name == "role" and value in ROLES for name, value in attrs)


def main_text(html: str) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    if not lines:
        return ""
    length = np.array([len(line.text) for line in lines], float)
    ratio = length / np.array([max(1, line.tags) for line in lines])
    reach = min(len(lines), round(3 * SPREAD))
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(ratio, bell)[reach : reach + len(lines)] / np.convolve(np.ones(len(lines)), bell)[reach : reach + len(lines)]
    smooth *= np.where([line.within.labelled for line in lines], LABELLED, 1)
    _, first, region = np.unique([line.within.region for line in lines], return_index=True, return_inverse=True)
    article = np.array([lines[i].within.article for i in first])
    mass = np.bincount(region, smooth * length)
    best = (mass * np.where(article | ~article.any(), 1, NOT_IN_ARTICLE)).argmax()
    mean = mass / np.bincount(region, length) * np.where(article == article[best], 1, OTHER_SIDE)
    keep = mean >= NEAR_BEST * mean[best]
    return "\n".join(line.text for line, r in zip(lines, region) if keep[r])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py() or "") for html in batch.column(0)], pa.string())
        yield pa.RecordBatch.from_arrays([texts, *batch.columns[1:]], ["main_text", *batch.schema.names[1:]])


def extract_main_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of each page.

    White space within a block becomes one space, and blocks are joined by a line feed.
    Character references are decoded.

    Returns one row for each row of ``pages``: ``main_text`` and the columns ``keep``. A
    null or empty page has an empty text. Other columns are ignored.
    """
    rows = pages.select(html_col, *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
    return rows.mapInArrow(_extract, f"main_text string{schema and ', '}{schema}")
