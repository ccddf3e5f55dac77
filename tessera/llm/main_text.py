"""The main text of web pages: the article without menus, notices, adverts and comments.

A page is read as a stream of parser events. Each block of text is a line, and its ratio of
text to tags tells prose from menus. The ratios are smoothed with a Gaussian, since an
article's lines stand together, and parted by the threshold that best divides them into two
clusters. The smallest part of the page that holds most of the upper cluster's text is the
article, and all of its blocks are returned, short ones too.

Parts that say by their tag, role, class or id that they are something else, such as a menu
or an advert, are left out wherever they stand. A null, empty or textless page has an empty
text. Tags may be left open or closed twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.words import pieces

#: Tags that stand within a line of text.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr
""".split())
#: Tags that stand within a line and whose content isn't part of it.
UNSEEN = frozenset("audio button canvas iframe noscript object script select style svg template textarea video".split())
#: Tags without content.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
OTHER = UNSEEN | frozenset("aside dialog footer form head menu nav title".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in a class or id that name something else than an article.
NAMES = re.compile(r"""(?x) (?<![^\s_-]) (?:
    ads? | adverts? | advertisements? | adsense | sponsor(?:ed|s)? | promos? | banners? | popups? | modals?
  | nav | navbar | navigation | menus? | breadcrumbs? | pagination | sidebars? | footers?
  | cookies? | consent | gdpr | notices? | newsletter | subscribe
  | comments? | disqus | respond | replies | related | recommended | share | sharing | social
) (?![^\s_-])""")
#: Such words also tell what a page has or lacks elsewhere, as in has-sidebar.
ELSEWHERE = re.compile(r"(?:has|with|without|no)[_-][^\s_-]+")
#: Elements of text, which are never the whole article.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tr td th".split())
#: Lines over which ratios are smoothed, and the share of the upper cluster's text that an article holds.
REACH = 2
MOST = 0.8


class Blocks(HTMLParser):
    """Collects a page's blocks of text, with their tags and the elements they stand in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, whether it is left out
        self.kinds, self.parents = [""], [0]
        self.text: list[str] = []
        self.tags, self.linked, self.link = 0, 0, False
        self.blocks: list[tuple[str, int, int, int]] = []  # text, element, tags, characters in links
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.open[-1][1], self.tags, self.linked))
            self.tags = 0
        self.text, self.linked, self.link = [], 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in INLINE:
            self.link = tag == "a" or self.link
            if tag == "br":
                self.text.append(" ")
            return
        if tag not in UNSEEN:
            self.end_block()
            # A paragraph ends where another block starts, an item where the next one does.
            if self.open[-1][0] == "p" or self.open[-1][0] == tag and tag in TEXTUAL:
                self.open.pop()
        if tag in EMPTY:
            return
        _, parent, out = self.open[-1]
        self.open.append((tag, len(self.kinds), out or self.is_other(tag, dict(attrs))))
        self.kinds.append(tag)
        self.parents.append(parent)

    def is_other(self, tag: str, given: dict) -> bool:
        if tag in ("html", "body"):
            return False
        named = ELSEWHERE.sub("", f"{given.get('class') or ''} {given.get('id') or ''}".lower())
        if tag == "header" or "header" in named.split():
            # It names an article where it stands in one, and the site elsewhere.
            return not any(kind in ("article", "main") for kind, _, _ in self.open)
        hidden = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "")
        return tag in OTHER or hidden or (given.get("role") or "").lower() in ROLES or bool(NAMES.search(named))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            self.link = self.link and tag != "a"
            return
        if tag not in UNSEEN:
            self.end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            self.linked += len(data) * self.link


def smoothed(ratios: np.ndarray, reach: int = REACH) -> np.ndarray:
    """The ratios, each mixed with its neighbours by a Gaussian of that deviation."""
    weights = np.exp(-0.5 * (np.arange(-3 * reach, 3 * reach + 1) / reach) ** 2)
    near = lambda x: np.convolve(x, weights)[3 * reach :][: len(ratios)]
    return near(ratios) / near(np.ones(len(ratios)))


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Whether each value lies above the threshold that leaves two clusters the least variance."""
    ordered = np.sort(values)
    if ordered[0] == ordered[-1]:
        return np.ones(len(values), bool)
    size, total = np.arange(1, len(values)), np.cumsum(ordered)
    between = total[:-1] ** 2 / size + (total[-1] - total[:-1]) ** 2 / (len(values) - size)
    return values > ordered[between.argmax()]


def find_article(page: Blocks, prose: np.ndarray) -> tuple[int, np.ndarray]:
    """The element that is the article, and for each element whether it lies within."""
    parents, kinds = page.parents, page.kinds
    text, headed = np.zeros(len(kinds)), np.array([kind == "h1" for kind in kinds])
    np.add.at(text, [element for _, element, _, _ in page.blocks], prose)
    wanted = MOST * text.sum()
    # Elements have higher numbers than those they stand in.
    for number in range(len(kinds) - 1, 0, -1):
        text[parents[number]] += text[number]
        headed[parents[number]] |= headed[number]
    best = int(np.flatnonzero(text >= wanted)[-1])
    while kinds[best] in TEXTUAL:
        best = parents[best]
    # An element around it that is marked as the article, or else has the heading, is meant.
    around = [best]
    while around[-1]:
        around.append(parents[around[-1]])
    marked = [x for x in around if kinds[x] == "article"] or [x for x in around if kinds[x] == "main"]
    best = next(iter(marked or [x for x in around if headed[x] and kinds[x] not in ("", "html", "body")]), best)
    inside = np.arange(len(kinds)) == best
    for number in range(best + 1, len(kinds)):
        inside[number] = inside[parents[number]]
    return best, inside


def main_text(html: str | None) -> str:
    """The article's blocks, one a line."""
    page = Blocks(html or "")
    if not page.blocks:
        return ""
    sizes, tags, linked = (np.array(x) for x in zip(*((len(b[0]), b[2], b[3]) for b in page.blocks), strict=True))
    prose = upper_cluster(smoothed(np.maximum(sizes - linked, 0) / np.maximum(tags, 1)))
    best, inside = find_article(page, np.where(prose, sizes, 0))
    # Where nothing marks the article, menus may stand in it.
    menu = (2 * linked > sizes) & (page.kinds[best] not in ("article", "main"))
    return "\n".join(text for (text, element, _, _), skip in zip(page.blocks, menu, strict=True) if inside[element] and not skip)


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """pages with the main text of each; a column named like text is replaced."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, html):
            found = pa.array([main_text(page) for page in batch[html].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, text])

    pages = pages.drop(text)
    return pages.mapInArrow(read, T.StructType([*pages.schema.fields, T.StructField(text, T.StringType())]))
