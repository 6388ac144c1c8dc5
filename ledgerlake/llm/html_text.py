"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser reads each page once. Its text falls into lines, one for each block element; parts
that hold no text to read, such as scripts, are left out as they stream by. Menus, forms, adverts, comments and the like
are left out afterwards, unless such an element turns out to enclose the content of the page, as a layout wrapper does.
Each line has a ratio of characters to tags. The ratios are smoothed with a Gaussian, and lines of at least one
standard deviation form the content cluster. The text is the whole cluster, together with the lines between its
members that share their parent; if most of a parent's text is chosen, all its lines belong to it. Where a member stands in an element marked as an article, that element's short lines
belong to the text too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.batches import slices
from ledgerlake.session import table_path

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var""".split())
# Elements without text to read; elements, and whole names in a class, id or role, that mark what surrounds an article.
SKIPPED = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
AROUND = frozenset("aside dialog footer form header menu nav".split())
SKIPPED_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo
related replies share sharing sidebar social sponsored subscribe widget""".split())
COMMENT_WORDS = frozenset("comment comments replies disqus".split())
ARTICLES = frozenset(("article", "main"))
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
_SPACES = re.compile(r"\s+")
_OUTSIDE = ("", False, None, 0, None)


class Mark:
    """An element that is left out unless it encloses the content of the page."""

    def __init__(self, outer: Mark | None, comments: bool, links: bool):
        self.outer = outer
        self.comments = comments or (outer is not None and outer.comments)
        self.links = links
        self.articles = self.own = self.held = 0
        self.kept = False


class PageLines(HTMLParser):
    """Collects the lines of a page: pieces of text with their marks, number of tags, enclosing article and parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int | None, int, Mark | None]] = []
        self.lines: list[tuple[list[tuple[Mark | None, str]], int, int | None, int]] = []
        self.text: list[tuple[Mark | None, str]] = []
        self.marks: list[Mark] = []
        self.articles = 0
        self.tags = self.elements = 0

    def end_line(self):
        if any(not text.isspace() for _, text in self.text):
            _, _, article, parent, _ = self.open[-1] if self.open else _OUTSIDE
            self.lines.append((self.text, self.tags, article, parent))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.text.append((self.open[-1][4] if self.open else None, " "))
            return
        if tag not in INLINE:
            self.end_line()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
        self.elements += 1
        _, skipped, article, parent, mark = self.open[-1] if self.open else _OUTSIDE
        skipped = skipped or tag in SKIPPED
        if not skipped and tag not in ("html", "body"):
            names = {word for name, value in attrs if value and name in ("class", "id", "role") for word in value.lower().split()}
            if tag in AROUND or not names.isdisjoint(COMMENT_WORDS if tag in ARTICLES else SKIPPED_WORDS):
                mark = Mark(mark, not names.isdisjoint(COMMENT_WORDS), tag in ("footer", "menu", "nav"))
                self.marks.append(mark)
        if tag in ARTICLES:
            article = self.elements
            if not skipped:
                self.articles += mark is None or not mark.comments
                if mark:
                    mark.articles += 1
        if tag not in INLINE and tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6"):
            parent = self.elements
        self.open.append((tag, skipped, article, parent, mark))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append((self.open[-1][4] if self.open else None, data))


def _smooth(ratios: list[float]) -> np.ndarray:
    return np.convolve(ratios, SMOOTHING)[2:-2] / np.convolve(np.ones(len(ratios)), SMOOTHING)[2:-2]


def _plain(lines: list) -> list[tuple[str, int, int | None, int]]:
    """Lines with the text of all pieces that have no mark or a kept one; lines without such text are left out."""
    joined = ((_SPACES.sub(" ", "".join(t for mark, t in pieces if mark is None or mark.kept)).strip(), *rest) for pieces, *rest in lines)
    return [line for line in joined if line[0]]


def _keep_wrappers(parser: PageLines, comments: bool) -> None:
    """Keeps the marked elements that enclose the content: more high-ratio text than is outside of all marks.

    Such an element has to enclose an article or, on a page without one, most of that text, which menus and footers
    never do. Comments only take part if ``comments`` is set.
    """
    lines = [([(mark, len(t.strip())) for mark, t in pieces if mark is None or comments or not mark.comments], *rest)
             for pieces, *rest in parser.lines]
    lines = [line for line in lines if any(size for _, size in line[0])]
    if not lines:
        return
    smooth = _smooth([sum(size for _, size in pieces) / max(1, tags) for pieces, tags, _, _ in lines])
    free = total = 0
    for mark in parser.marks:
        mark.held = mark.own = 0
    for (pieces, *_), high in zip(lines, smooth >= smooth.std()):
        for mark, size in pieces if high else ():
            total += size
            if mark is None:
                free += size
            else:
                mark.own += size
    for mark in reversed(parser.marks):
        mark.held += mark.own
        if mark.outer and mark.comments == mark.outer.comments:
            mark.outer.held += mark.held
            mark.outer.articles += mark.articles
    # The order is stable, so an outer element comes before those in it.
    for mark in sorted(parser.marks, key=lambda m: -m.held):
        content = mark.articles or not parser.articles and not mark.links and 2 * mark.held > total
        if content and mark.held > free and (mark.outer is None or mark.outer.kept):
            mark.kept = True
            free += mark.own


def main_text(page: str) -> str:
    """Article text of one page, one line for each block; empty if the page has none."""
    parser = PageLines()
    parser.feed(page)
    parser.close()
    parser.end_line()
    if parser.marks:
        _keep_wrappers(parser, comments=False)
    lines = _plain(parser.lines)
    if not lines and any(mark.comments for mark in parser.marks):
        _keep_wrappers(parser, comments=True)
        lines = _plain(parser.lines)
    if not lines:
        return ""
    smooth = _smooth([len(text) / max(1, tags) for text, tags, _, _ in lines])
    chosen = smooth >= smooth.std()
    articles = {lines[k][2] for k in np.flatnonzero(chosen)} - {None}
    first, last = {}, {}
    for k in np.flatnonzero(chosen).tolist():
        first.setdefault(lines[k][3], k)
        last[lines[k][3]] = k
    held, taken = Counter(), Counter()
    for k, (text, _, _, parent) in enumerate(lines):
        held[parent] += len(text)
        taken[parent] += len(text) if first.get(parent, k + 1) <= k <= last.get(parent, -1) else 0
    whole = {parent for parent in first if 2 * taken[parent] > held[parent]}
    return "\n".join(text for k, (text, _, article, parent) in enumerate(lines)
                     if article in articles or parent in whole or first.get(parent, k + 1) <= k <= last.get(parent, -1))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row; a null page has an empty text."""

    def extract(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(table_path(source_dir, "pages")))
