"""Main text of web pages by wrapper induction.

Pages of one host with the same layout share a template. Each page's tree is
aligned with two others of its layout by simple tree matching. Aligned nodes with
the same text belong to the template, the rest are slots that vary. The main text
is the region that holds most of the varying text, without the parts whose tag or
class marks them as something else, and without lines that nearly all pages of
the host have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relayspark.llm.url_filter import host
from relayspark.session import Scratch

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>\"']*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements that stand in the line of text around them; all others begin a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that end when one of the same group begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that are never main text.
OTHER = frozenset("nav footer aside form button select menu dialog head script style textarea title noscript iframe "
                  "svg template object".split())
#: Words in a class, id or role that mark navigation, adverts, notices and reader comments.
OTHER_MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                        "pagination popup promo promotion related sidebar share sharing social sponsor sponsored "
                        "subscribe toolbar widget".split())
MAIN = frozenset({"article", "main"})
#: Running text that is kept even if other pages repeat it, unless nearly all do.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt figcaption".split())
#: Share of a host's different pages, of at least so many, that make a line part of the template.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 5
#: The text of running-text elements without markup inside, and the tags that tell layouts apart.
LINE = r"<(?:p|h[1-6]|li|blockquote|td|th|dd|dt)(?:\s[^<>]*)?>([^<]+)</"
LAYOUT = r"<(?:div|section|article|main|aside|table)(?:\s+(?:class|id)=\"[^\"<>]*\")?"
#: Elements nested deeper stay in the page but hold nothing; their content belongs to the last one above.
MAX_DEPTH = 200
#: Match sizes that are remembered at a time.
KEPT_SIZES = 1_000_000


@dataclass(eq=False, slots=True)
class Node:
    tag: str
    other: bool = False
    parts: list = field(default_factory=list)  #: child nodes and texts
    shape: int = 0
    content: int = 0
    varying: int = 0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def _is_other(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in OTHER or tag == "header" and not in_main:
        return True
    return bool(attributes) and any(
        word in OTHER_MARKS for m in MARKS.finditer(attributes)
        for word in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))


def parse(html: str) -> Node:
    """The tree of a page. Missing end tags are inferred; unknown end tags are ignored."""
    root = Node("html")
    open_, at, found = [root], 0, TAG.search(html)
    while found:
        if found.start() > at:
            open_[-1].parts.append(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag and found[1]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag == tag:
                    del open_[depth:]
                    break
        elif tag and tag not in ("html", "body"):
            ends = () if tag in INLINE else SIBLINGS.get(tag, {"p"})
            for depth in range(len(open_) - 1, 0, -1) if ends else ():
                if open_[depth].tag in ends:
                    del open_[depth:]
                    break
                if open_[depth].tag not in INLINE and open_[depth].tag != "p":
                    break
            in_main = any(n.tag in MAIN for n in open_)
            node = Node(tag, _is_other(tag, found[3], in_main))
            open_[-1].parts.append(node)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            if tag not in VOID and not found[3].endswith("/") and len(open_) < MAX_DEPTH:
                open_.append(node)
        found = TAG.search(html, at)
    if at < len(html):
        open_[-1].parts.append(html[at:])
    return root


def _measure(root: Node, shapes: dict) -> None:
    """Give every node a number for its structure and a hash of its text, children first."""
    order = [root]
    for node in order:
        order.extend(node.children())
    for node in reversed(order):
        node.shape = shapes.setdefault((node.tag, *(c.shape for c in node.children())), len(shapes))
        node.content = hash(tuple(p.content if isinstance(p, Node) else " ".join(p.split()) for p in node.parts))


def _alike(a: list[Node], b: list[Node]) -> int:
    """How many nodes at the start of both lists have the same structure; a largest match always pairs these in order."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x.shape != y.shape), min(len(a), len(b)))


class Matcher:
    """Simple tree matching, with the size of each match remembered by structure."""

    def __init__(self):
        self.shapes: dict = {}
        self._sizes: dict[tuple[int, int], int] = {}

    def size(self, a: Node, b: Node) -> int:
        """The number of nodes in the largest top-down match that keeps the order of siblings."""
        if a.tag != b.tag:
            return 0
        known = self._sizes.get((a.shape, b.shape))
        if known is None:
            x, y = a.children(), b.children()
            same, known = _alike(x, y), 1
            for node in x[:same]:
                known += self.size(node, node)
            if same < min(len(x), len(y)):
                for row in self._rows(x[same:], y[same:]):
                    pass
                known += int(row[-1])
            if len(self._sizes) >= KEPT_SIZES:
                self._sizes.clear()
            self._sizes[a.shape, b.shape] = known
        return known

    def _rows(self, a: list[Node], b: list[Node], row: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """The size of the largest match between the first nodes of ``a``, one more in each row, and the first of ``b``.

        ``row`` is the one to go on from.
        """
        kinds = {y.shape: y for y in b}
        place = {shape: k for k, shape in enumerate(kinds)}
        of_b = np.array([place[y.shape] for y in b])
        sizes: dict[int, np.ndarray] = {}
        row = np.zeros(len(b) + 1, dtype=np.int32) if row is None else row
        yield row
        for x in a:
            if x.shape not in sizes:
                sizes[x.shape] = np.array([self.size(x, y) for y in kinds.values()], dtype=np.int32)
            above, row = row, np.zeros_like(row)
            np.maximum.accumulate(np.maximum(above[1:], above[:-1] + sizes[x.shape][of_b]), out=row[1:])
            yield row

    def _aligned(self, a: list[Node], b: list[Node]) -> Iterator[tuple[Node, Node]]:
        """The pairs of the largest match between two lists of siblings, the earliest among equal ones.

        Of long lists only some rows are kept; those between are worked out again on the way back.
        """
        same = _alike(a, b)
        yield from zip(a[:same], b[:same])
        a, b = a[same:], b[same:]
        if not a or not b:
            return
        step = max(64, isqrt(len(a)))
        starts = range(0, len(a), step)
        kept = [row for k, row in enumerate(self._rows(a[:starts[-1]], b)) if k % step == 0]
        j = len(b)
        for start, first in zip(reversed(starts), reversed(kept)):
            rows = list(self._rows(a[start:start + step], b, first))
            for i in range(len(rows) - 1, 0, -1):
                if rows[i][j] > rows[i - 1][j]:
                    j = int(np.searchsorted(rows[i], rows[i][j])) - 1
                    yield a[start + i - 1], b[j]

    def pairs(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """The aligned nodes of two trees, parents first."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            yield a, b
            todo += self._aligned(a.children(), b.children())


def _constant(matcher: Matcher, page: Node, others: list[Node]) -> set[int]:
    """Nodes with the same text in all other pages that tell something: those that are not nearly the same."""
    common = None
    for other in others:
        same, size, equal = set(), 0, 0
        for a, b in matcher.pairs(page, other):
            own = sum(len(p) for p in a.parts if isinstance(p, str)) if not a.other else 0
            size += own
            if a.content == b.content:
                same.add(id(a))
                equal += own
        if equal < 0.9 * size:
            common = same if common is None else common & same
    return common or set()


def _region(root: Node, constant: set[int]) -> Node:
    """The smallest part that holds nearly all varying text, or an article that holds at least half of it."""
    order = [root]
    for node in order:
        order.extend(c for c in node.children() if not c.other)
    for node in reversed(order):
        own = 0 if id(node) in constant else sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.varying = own + sum(c.varying for c in node.children() if not c.other)
    node = root
    while node.tag not in MAIN and (held := [
            c for c in node.children() if not c.other and c.tag not in PROSE and c.tag not in INLINE and c.varying > 0.9 * node.varying]):
        node = held[0]
    return next((n for n in order if n.tag in MAIN and 2 * n.varying >= max(1, node.varying)), node)


def main_text(matcher: Matcher, html: str | None, others: list[Node], template: frozenset[int] = frozenset()) -> str:
    """Blocks of the main region in page order, joined by line breaks, with white space inside a block as one space.

    ``template`` has the hashes of lines to leave out.
    """
    if not html:
        return ""
    page = parse(html)
    _measure(page, matcher.shapes)
    constant = _constant(matcher, page, others)
    blocks: list[list[str]] = [[]]
    todo: list = [_region(page, constant)]
    first = todo[0]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(unescape(part) if "&" in part else part)
        elif part is first or not (part.other or id(part) in constant and part.tag not in PROSE and part.tag not in INLINE
                                   or template and part.tag in PROSE and len(part.parts) == 1 and isinstance(part.parts[0], str)
                                   and xxh64_intdigest(part.parts[0].encode(), 42) in template):
            if part.tag == "br":
                blocks[-1].append(" ")
            edge = [] if part.tag in INLINE else [None]
            todo += edge + part.parts[::-1] + edge
    return "\n".join(text for block in blocks if (text := " ".join("".join(block).split())))


def template_lines(keyed: DataFrame) -> DataFrame:
    """``host, lines``: the hashes of lines that nearly all different pages of a host have.

    All pages count, each content once; hashes are counted before they are shuffled.
    """
    line = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINE), F.lit(1))))
    found = keyed.select("host", "hash", line.alias("line")).select("host", "hash", F.xxhash64("line").alias("line")).distinct()
    sizes = keyed.select("host", "hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    often = found.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= TEMPLATE_SHARE * TEMPLATE_PAGES)
    return (often.join(sizes, "host")
            .where((F.col("pages") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages")))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def extract(pages: DataFrame, url: str = "url", html: str = "html", broadcast_bytes: int = 32_000_000) -> DataFrame:
    """``pages`` with a column ``main_text``, empty for a null page or one without main text.

    The two pages that a layout's pages are aligned with have the smallest and the
    largest hash of all its pages. They are broadcast if they have up to
    ``broadcast_bytes`` characters together, and joined otherwise. Pages
    that repeat the same article say nothing about the template and are ignored.
    """
    scratch = Scratch(pages.sparkSession, "wrappers")
    layout = F.xxhash64(F.sort_array(F.array_distinct(F.regexp_extract_all(html, F.lit(LAYOUT), F.lit(0)))))
    key = F.struct(host(F.col(url)).alias("host"), layout.alias("layout"))
    keyed = pages.where(F.col(html).isNotNull()).select(key.alias("key"), F.xxhash64(html).alias("hash"), F.col(html).alias("html"))
    lines = scratch.store(template_lines(keyed.select("key.host", "hash", "html")))
    chosen = scratch.store(keyed.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
                           .select("key", F.explode(F.array_distinct(F.array("low", "high"))).alias("hash")))
    samples = (keyed.join(chosen, ["key", "hash"]).dropDuplicates(["key", "hash"])
               .groupBy("key").agg(F.collect_list("html").alias("samples")))
    samples = scratch.store(samples.join(lines, F.col("key.host") == F.col("host"), "left").select("key", F.struct("samples", "lines").alias("wrapper")))
    size = samples.agg(F.sum(F.expr("aggregate(wrapper.samples, 0L, (n, x) -> n + length(x)) + 8 * coalesce(size(wrapper.lines), 0)"))).first()[0] or 0

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
        matcher, trees = Matcher(), {}
        for values, wrappers in batches:
            out = []
            for value, others, own_lines in zip(values, wrappers["samples"], wrappers["lines"]):
                found = []
                for other in others if others is not None else ():
                    if other not in trees:
                        trees[other] = parse(other)
                        _measure(trees[other], matcher.shapes)
                    found.append(trees[other])
                template = frozenset(x % 2**64 for x in own_lines.tolist()) if own_lines is not None else frozenset()
                out.append(main_text(matcher, value, found, template))
                if len(matcher.shapes) > 200_000 or len(trees) > 1_000:
                    matcher, trees = Matcher(), {}
            yield pd.Series(out, dtype="object")

    rows = pages.select(F.struct(*pages.columns).alias("page"), key.alias("key"), F.col(html).alias("html"))
    return (rows.join(F.broadcast(samples) if size <= broadcast_bytes else samples, "key", "left")
            .select("page.*", text("html", "wrapper").alias("main_text")))
