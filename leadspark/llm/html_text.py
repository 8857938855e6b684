"""Main text of web pages.

A page is read once as a stream of parser events.  Each block of text becomes
a line with the number of tags it took; the ratio of text to tags is smoothed
over neighbouring lines (Gaussian), and lines above a threshold form the
content regions.  A region extends over the whole article it lies in, or else
the element that holds its blocks, so headlines and short paragraphs stay.
Blocks inside menus, headers, footers, sidebars, notices, adverts, forms and
comments are not content.  Where only a class or id says so, an element that
holds most of the page's text is content all the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.functions.markup import ENDED_BY, MarkupReader

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split()
)
#: Elements without content of their own.
APART = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas audio video dialog menu".split())
#: Roles that mark such elements.
APART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words that name such elements in a class or id, as the last word of a name
#: ("site-footer") but for words of layout ("related-posts", "sidebar-left").
APART_WORDS = frozenset(
    """ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices nav navbar
    navigation menu menus breadcrumb breadcrumbs sidebar footer comment comments reply replies disqus newsletter subscribe signup login share sharing
    social related recommended popup modal overlay skip pagination pager widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons center column container content form group header icons inner item items left link links
    list main outer panel posts right row section slot stories text thread title top unit wrap wrapper""".split()
)
#: First words of names that tell what stands in or beside an element.
ABOUT_OTHERS = frozenset("has have with without no is hide show".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold the blocks of a text side by side.
HOLDERS = frozenset("body div section article main td".split())
REGIONS = frozenset(("article", "main"))
#: Elements that end an open paragraph.
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SPACE = re.compile(r"\s+")


@lru_cache(maxsize=10_000)
def names_apart(names: str) -> bool:
    """Whether a class or id names an element without content of its own."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[\W\d_]+", name) if w]
        if words and words[0] in ABOUT_OTHERS:
            continue
        while len(words) > 1 and words[-1] in LAYOUT_WORDS:
            words.pop()
        if words and words[-1] in APART_WORDS:
            return True
    return False


class Block(NamedTuple):
    text: str
    tags: int
    region: int
    #: The element that holds it, and the innermost one around it that is apart by name (0: none).
    holder: int
    named: int


class Element(NamedTuple):
    tag: str
    region: int
    apart: bool
    holder: int
    named: int


class BlockReader(MarkupReader):
    """Collects the blocks of a page outside the elements that are apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", 0, False, 0, 0)]
        self._counts: Counter[str] = Counter()
        #: Elements that are apart by name, each with the next such element around it.
        self.around: dict[int, int] = {}
        self._text: list[str] = []
        self._tags = self._regions = self._elements = 0

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            _, region, apart, holder, named = self._open[-1]
            if not apart:
                self.blocks.append(Block(text, self._tags, region, holder, named))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in CLOSES_P:
            self._close("p")
        while self._open[-1].tag in ENDED_BY.get(tag, ()):
            self._close(self._open[-1].tag)
        _, region, apart, holder, named = self._open[-1]
        self._elements += 1
        if tag in HOLDERS:
            holder = self._elements
        if tag in REGIONS and not apart:
            self._regions += 1
            region = self._regions
        own = dict(attrs)
        apart = apart or tag in APART or tag == "header" and not region or (own.get("role") or "").lower() in APART_ROLES or "hidden" in own
        if not apart and tag not in ("html", "body", "article", "main") and tag not in HEADINGS and any(names_apart(own.get(k) or "") for k in ("class", "id")):
            self.around[self._elements] = named
            named = self._elements
        self._open.append(Element(tag, region, apart, holder, named))
        self._counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._tags += 1
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Leave ``tag`` and what is still open inside it; a paragraph or an
        inline element only within the block that holds it."""
        for at in range(len(self._open) - 1, 0, -1) if self._counts[tag] else ():
            name = self._open[at].tag
            if name == tag:
                if tag not in INLINE:
                    self._end_block()
                self._counts.subtract(element.tag for element in self._open[at:])
                del self._open[at:]
                return
            if (tag == "p" or tag in INLINE) and name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def smoothed(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian mean of each value and its neighbours."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]
    return np.convolve(values, kernel)[reach : reach + len(values)] / weights


def _without_named(blocks: list[Block], around: dict[int, int]) -> list[Block]:
    """The blocks outside elements that are apart by name.  Such an element
    counts as content if it holds most of the text and no article is outside."""
    sizes: Counter[int] = Counter()
    articles: Counter[int] = Counter()
    for block in blocks:
        sizes[block.named] += len(block.text)
        articles[block.named] += block.region > 0
    for element in sorted(around, reverse=True):  # inner elements have larger numbers
        sizes[around[element]] += sizes[element]
        articles[around[element]] += articles[element]
    content = {0: True}
    for element in sorted(around):
        content[element] = content[around[element]] and 2 * sizes[element] > sizes[0] and articles[element] == articles[0]
    return [b for b in blocks if content[b.named]]


def main_text(html: str | None) -> str:
    """The blocks of a page's content regions, joined by blank lines; empty
    for a null page or one without text."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = _without_named(reader.blocks, reader.around)
    if not blocks:
        return ""
    ratios = np.array([len(b.text) / max(1, b.tags) for b in blocks], dtype=float)
    smooth = smoothed(ratios)
    dense = smooth >= min(smooth.mean(), smooth.std()) if len(blocks) > 1 else np.ones(1, dtype=bool)
    regions = np.array([b.region for b in blocks])
    inside = np.isin(regions, regions[dense & (regions > 0)])
    if not inside.any():
        holders = np.array([b.holder for b in blocks])
        at = np.flatnonzero(np.isin(holders, holders[dense]))
        inside[at[0] : at[-1] + 1] = True
    return "\n\n".join(blocks[i].text for i in np.flatnonzero(inside))


def extract(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: the columns ``keep``, the main ``text``
    (empty if there is none) and its length ``n_chars``."""
    fields = [pages.schema[c] for c in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["text string", "n_chars long"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["_html"]]
            yield batch[list(keep)].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select(*keep, F.col(html_col).alias("_html")).mapInPandas(read, schema)
