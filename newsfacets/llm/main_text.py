"""Main text of web pages from text-to-tag ratios.

A page streams through the standard library's HTML parser once.  Every block of text is a
line with its text-to-tag ratio; the ratios are smoothed with a Gaussian, and lines above a
threshold are content.  The text is that of the articles, of the main element or of the page,
whichever is the first to hold half of the content.  Articles and the main element are taken
whole; of a page without them, all from the first to the last line of content is taken except
lines of links below the threshold, so short headings and paragraphs between long ones are kept.

Elements that never hold the article (menus, forms, scripts) are left out by their tag.  Blocks
whose class, id or role names an advert, a side bar, reader comments or the like are weighed
once the page is read: a block that the name describes is left out unless it surrounds the
article, one that only mentions such a thing ("with-sidebar") if it holds little text for its
tags or mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.sources.tables import table_path

# Elements without article text.
NO_TEXT = frozenset("head title script style noscript template nav footer aside form button select option textarea "
                    "input iframe svg canvas object embed audio video map menu dialog".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not end the block of text that they stand in.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold a region of the page, those made for the article first.
REGIONS = {"article": 0, "main": 1, "section": 2, "div": 2, "td": 2, "body": 2}
# Words in the class, id or role of a block that say it may not be part of the article.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu menubar modal "
                        "nav navbar navigation newsletter notice notices notification pagination pager popup promo promotion "
                        "related replies respond search share sharing sidebar signup social sponsor sponsored sponsors "
                        "subscribe subscription teaser toolbar widget".split())
# Those for what readers write, which can be longer than the article.
READER_WORDS = frozenset("comment comments disqus replies respond".split())
# Words for the article; they also mark a header as its own.
ARTICLE_WORDS = frozenset("article content entry post story".split())
# Words that leave the meaning of the name they are part of as it is ("comment-list", "ad-slot").
PLAIN_WORDS = ARTICLE_WORDS | frozenset("area bar block body bottom box button buttons container form inner item items left "
                                        "links list main page posts right section site slot thread top unit wrapper".split())
# Elements that may stand in the head of a page; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())

SMOOTH = np.exp(-0.5 * np.arange(-2, 3) ** 2)
# Part of the mean smoothed ratio that a line of content reaches.
CONTENT_SHARE = 0.5
# Part of a page's content that the articles, the main element or a block around the article hold.
TEXT_SHARE = 0.5


@dataclass
class _Named:
    """A block named like something other than the article."""

    described: bool  # the name says what the block is and does not just mention it
    readers: bool
    has_title: bool = False
    has_article: bool = False


def _named(attrs: dict[str, str | None]) -> _Named | None:
    """What the class, id and role of a block say about it; None if nothing against it."""
    names = [set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
             for key in ("class", "id", "role") for name in (attrs.get(key) or "").split()]
    of_article = any(words & ARTICLE_WORDS for words in names)
    aside = ASIDE_WORDS - {"header"} if of_article else ASIDE_WORDS
    against = [words for words in names if words & aside]
    if not against:
        return None
    described = [words for words in against if words <= aside | PLAIN_WORDS]
    # A name that stands for the article alone outweighs the others ("content sidebar").
    alone = any(words and words <= ARTICLE_WORDS for words in names)
    return _Named(bool(described) and not alone, any(words & READER_WORDS for words in described))


@dataclass
class _Line:
    """A block of text: its tags, region, whether it is in the main element, characters of links, and the named
    blocks around it."""

    text: str
    tags: int
    region: tuple[int, int]
    in_main: bool
    links: int
    named: tuple[_Named, ...]


class _Element(NamedTuple):
    tag: str
    out: bool
    region: tuple[int, int]
    named: tuple[_Named, ...]


NO_ELEMENT = _Element("", False, (2, 0), ())


class _Lines(HTMLParser):
    """Collects a line for each block of text outside the elements left out by their tag."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._open: list[_Element] = []
        self._text: list[str] = []
        # How many of these elements are open.
        self._inside = {"main": 0, "a": 0}
        self._tags = self._regions = self._links = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            around = self._open[-1] if self._open else NO_ELEMENT
            self.lines.append(_Line(text, self._tags, around.region, self._inside["main"] > 0, self._links, around.named))
        self._text, self._tags, self._links = [], 0, 0

    def _end_head(self) -> None:
        if self._open and self._open[-1].tag == "head":
            self._open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        if tag == "p" and self._open and self._open[-1].tag == "p":
            self._open.pop()
        _, out, region, named = self._open[-1] if self._open else NO_ELEMENT
        if tag in ("article", "main") and out and not any(e.tag in ("article", "main") for e in self._open):
            out = False  # an element left out was never closed
        for block in named:
            block.has_title |= tag in ("h1", "main")
            block.has_article |= tag == "article"
        has = dict(attrs)
        out = out or tag in NO_TEXT or tag == "header" and region[0] == 2
        if tag not in ("html", "body", "main"):
            out = out or "hidden" in has or has.get("aria-hidden") == "true"
            if tag not in INLINE and (block := _named(has)):
                block.has_title, block.has_article = tag == "h1", tag == "article"
                named = (*named, block)
        if tag in REGIONS and REGIONS[tag] <= region[0]:
            self._regions += 1
            region = (REGIONS[tag], self._regions)
        self._open.append(_Element(tag, out, region, named))
        if tag in self._inside:
            self._inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_line()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k].tag == tag:
                for closed in self._open[k:]:
                    if closed.tag in self._inside:
                        self._inside[closed.tag] -= 1
                del self._open[k:]
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not (self._open and self._open[-1].out):
            self._text.append(data)
            if self._inside["a"]:
                self._links += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()


def _without_asides(lines: list[_Line]) -> list[_Line]:
    """The lines outside the named blocks that are not part of the article."""
    lines = [line for line in lines if not any(b.described and b.readers and not b.has_title for b in line.named)]
    blocks = {id(b): b for line in lines for b in line.named}
    size, tags, links = (dict.fromkeys(blocks, 0) for _ in range(3))
    for line in lines:
        for b in line.named:
            size[id(b)] += len(line.text)
            tags[id(b)] += line.tags
            links[id(b)] += line.links
    whole = sum(len(line.text) - line.links for line in lines)
    usual = sum(len(line.text) for line in lines) / max(sum(line.tags for line in lines), 1)

    def aside(key: int, block: _Named) -> bool:
        most = size[key] - links[key] >= TEXT_SHARE * whole
        if block.described:
            return not (most and (block.has_title or block.has_article))
        return not most and (size[key] < CONTENT_SHARE * usual * tags[key] or 2 * links[key] > size[key])

    asides = {key for key, block in blocks.items() if aside(key, block)}
    return [line for line in lines if not any(id(b) in asides for b in line.named)]


def main_text(html: str | None) -> str:
    """The text blocks of a page's main region in page order, joined by an empty line."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    lines = _without_asides(page.lines)
    if not lines:
        return ""
    size, tags, links = (np.array(c) for c in zip(*((len(line.text), line.tags, line.links) for line in lines)))
    regions = [line.region for line in lines]
    in_main = np.array([line.in_main for line in lines])
    ratio = size / np.maximum(tags, 1)
    near = np.convolve(np.ones(len(ratio)), SMOOTH, "full")[2:-2]
    smooth = np.convolve(ratio, SMOOTH, "full")[2:-2] / near
    content = smooth >= CONTENT_SHARE * smooth.mean()
    found = {region for region, c in zip(regions, content) if c}
    whole = np.array([region in found for region in regions])
    in_article = np.array([kind == 0 for kind, _ in regions])
    enough = TEXT_SHARE * size[content].sum()
    if size[content & in_article].sum() >= enough:
        taken = whole & in_article
    elif size[content & in_main].sum() >= enough:
        taken = in_main
    else:
        first, last = np.flatnonzero(content)[[0, -1]]
        place = np.arange(len(size))
        taken = whole | (place >= first) & (place <= last) & (2 * links <= size)
    return "\n\n".join(line.text for line, t in zip(lines, taken) if t)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every row with ``text``, its main text (empty for a null or empty
    page, or one without text), and ``n_chars``, its length in characters.  Other columns are ignored."""

    def extract(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in frames:
            yield html.map(main_text, na_action=None)

    text = F.pandas_udf(extract, "string")
    return (pages.select(*keep, text(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
