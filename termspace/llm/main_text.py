"""The main text of web pages, without menus, notices, adverts and reader comments.

A page passes through the standard library's HTML parser as a stream of events.
Each block of text becomes a line with its text-to-tag ratio (after Weninger and
Hsu, "Text Extraction from the Web via Text-to-Tag Ratio", 2008). The ratios are
smoothed with a Gaussian and cut at their standard deviation; the clusters of
lines above the cut name the element that holds the article, and that element is
kept whole, short paragraphs included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import read, whole_text

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand on lines of their own.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Elements that never hold article text.
OUTSIDE = frozenset("""
    aside audio button canvas datalist dialog footer form head header iframe menu nav noembed noframes noscript object script
    select style svg template textarea title video
""".split())
ARTICLES = frozenset(["article", "main"])
# Elements among which the one that holds the article is looked for.
CONTAINERS = frozenset("article body div html main section td".split())
# Elements that end where the next of their kind starts beside them.
SIBLINGS = frozenset("dd dt li td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Words in class, id and role that mark an element as no part of the article.
ASIDE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs colophon complementary consent contentinfo cookie cookies
    disqus footer gdpr masthead menu menus modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion
    recommendations recommended related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets
""".split())
COMMENT_WORDS = frozenset("comment comments commentlist replies respond".split())
HEADER_WORDS = frozenset(["header"])
# Beside these words, the ones above describe the article's own parts or the layout of the page.
ARTICLE_WORDS = frozenset("article content entry post story".split())
LAYOUT_WORDS = frozenset("has layout no page with without wrapper".split())
UNFINISHED = re.compile(r"<[A-Za-z/!?]")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

SIGMA = 1.0  # of the Gaussian, in lines
KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / SIGMA) ** 2)
KERNEL /= KERNEL.sum()


class PageLines(HTMLParser):
    """Collects a page's lines, with the element that holds each, from parser events.

    `parents` and `kinds` describe the containers in page order. A line is (container,
    text, tags, characters inside links, whether it is a title). A block that is
    left out gives one line without text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds = [-1], [""]
        self.open: list[tuple[str, int, str]] = [("", 0, "")]  # tag, container, why it is left out
        self.counts: Counter[str] = Counter()
        self.lines: list[tuple[int, str, int, int, bool]] = []
        self.pieces: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((self.open[-1][1], text, max(1, self.tags), self.linked, self.counts["h1"] > 0))
            self.tags = 0
        self.pieces, self.linked = [], 0

    def why_outside(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Why an element that starts here is left out; empty if it is kept."""
        outer = self.open[-1][2]
        words = {w.lower() for name, value in attrs if name in ("class", "id", "role") for w in WORD.findall(value or "")}
        if outer and not (outer == "form" and tag in ARTICLES) and not (outer == "own header" and tag in HEADINGS):
            return outer
        if words & COMMENT_WORDS and tag not in ("html", "body", "main"):
            return "comments"
        if tag in ARTICLES or tag in ("html", "body"):
            return ""
        if tag == "header" and self.counts["article"] + self.counts["main"]:
            return "own header"  # only its headings belong to the text
        if tag in OUTSIDE:
            return tag
        if words & LAYOUT_WORDS:
            return ""
        return "marked" if words & ASIDE_WORDS or (words & HEADER_WORDS and not words & ARTICLE_WORDS) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if self.counts["p"]:
                self.end_element("p")
            if tag in SIBLINGS and self.open[-1][0] == tag:
                self.end_element(tag)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        outer = self.open[-1]
        why = self.why_outside(tag, attrs) if attrs or outer[2] or tag in OUTSIDE else ""
        if tag not in BLOCKS and not why:
            return
        container = outer[1]
        if why and not outer[2] and tag in BLOCKS:
            self.lines.append((container, "", 1, 0, False))
        if tag in CONTAINERS and not why:
            container = len(self.parents)
            self.parents.append(outer[1])
            self.kinds.append(tag)
        self.open.append((tag, container, why))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.end_line()
        if self.counts[tag]:
            self.end_element(tag)

    def end_element(self, tag: str) -> None:
        """End the innermost open `tag` and everything inside it."""
        ended = ""
        while ended != tag:
            ended = self.open.pop()[0]
            self.counts[ended] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines stand in clusters of high text-to-tag ratio."""
    smooth = np.convolve(ratios, KERNEL, "full")[len(KERNEL) // 2 :][: len(ratios)]
    return (smooth >= smooth.std()) & (ratios > 0)


def region(page: PageLines, chosen: np.ndarray) -> int:
    """The container that holds the article, given the lines of high ratio."""
    size = len(page.parents)
    weight, plain, linked = [0] * size, [0] * size, [0] * size
    for (container, text, _, in_links, _), is_chosen in zip(page.lines, chosen.tolist(), strict=True):
        weight[container] += len(text) * is_chosen
        plain[container] += len(text) - in_links
        linked[container] += in_links
    for container in range(size - 1, 0, -1):  # inner containers come after their outer ones
        for sums in (weight, plain, linked):
            sums[page.parents[container]] += sums[container]
    for kind in ("article", "main"):
        named = [c for c in range(size) if page.kinds[c] == kind and weight[c]]
        if named:
            return max(named, key=weight.__getitem__)
    inner = max(c for c in range(size) if weight[c] == weight[0])  # the smallest that holds every chosen line
    while inner:
        outer = page.parents[inner]
        if page.kinds[outer] not in CONTAINERS - {"body", "html"} or linked[outer] - linked[inner] > plain[outer] - plain[inner]:
            break  # what the outer container adds is the rest of the page, or mostly links
        inner = outer
    return inner


def without_unfinished_tag(html: str) -> str:
    """The page without a tag or comment that its end cuts off; the parser would scan on from each such start."""
    cut = UNFINISHED.search(html, html.rfind(">") + 1)
    return html[: cut.start()] if cut else html


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one line each.

    White space inside a block becomes one space. A null or empty page, and one
    without text outside menus and the like, gives the empty text; unclosed and
    misplaced tags are tolerated.
    """
    page = PageLines()
    page.feed(without_unfinished_tag(html or ""))
    page.close()
    page.end_line()
    ratios = np.array([len(text) / tags for _, text, tags, _, _ in page.lines])
    if not ratios.any():
        return ""
    best = region(page, content_lines(ratios))
    inside = [False] * len(page.parents)
    for container, parent in enumerate(page.parents):
        inside[container] = container == best or (parent >= 0 and inside[parent])
    kept = [i for i, line in enumerate(page.lines) if line[1] and inside[line[0]]]
    titles = [i for i in range(kept[0]) if page.lines[i][4]]  # a title right before the container belongs to it
    return "\n".join(page.lines[i][1] for i in titles[-1:] + kept)


def with_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` (its code points) for each row of `pages`.

    `pages` has `page_id`, `url` and `html`; other columns are left out. Every
    row comes back, repeated rows and null ids too. A null page has the empty text.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), whole_text("html").alias("html"))
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read(spark, tables_dir, "pages"))
