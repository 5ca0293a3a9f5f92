"""The main text of web pages, as the best-scoring run of words and tags.

A page is read as one sequence of words and tags. Words score positive and
tags negative, each by how often its kind lies inside and outside the content
of labelled pages, and one linear scan finds the contiguous region with the
highest sum. Pages label themselves: one that marks its content by a single
``article`` element shows which words and tags belong to it. Where the page
to read has such an element is not looked at.

Parts that name themselves as something else (menus, page headers and
footers, sidebars, notices, adverts, forms, reader comments) give no text. In the
scan each of them is one more tag, so a long one inside an article does not
split it.

Defined results: null and empty pages, and pages without such text, have the
empty text. Of equal regions the first counts. An element that is never closed
ends with the one around it. Repeated rows stay. Without labelled pages the
starting weights apply. A comment, script or tag that never ends takes the rest
of the page with it, as in a browser.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.common import read_columns, stratified_sample, text_blocks

# About so many pages are looked at for labels.
LABELLED_PAGES = 2_000
# Counts that every kind starts with, inside and outside of content.
LIKELY, UNLIKELY = (30, 5), (10, 15)
WORD_RANGE, TAG_RANGE = (0.1, 3.0), (-5.0, -0.1)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption summary tr".split())
BLOCKS = TEXT_BLOCKS | set(
    "address article aside body details dialog div dl fieldset figure footer form header hgroup hr html main menu nav "
    "ol section table tbody tfoot thead ul".split()
)
CELLS = {"td", "th"}
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time u var wbr".split())
ENDED_BY_SIBLINGS = {"li", "dt", "dd", "tr", "td", "th", "option"}

# Elements, and words in class, id or role, that name a part as something other than main text.
OTHER_ELEMENTS = set("aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split())
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager complementary "
    "sidebar aside widget widgets cookie cookies consent gdpr notice banner popup modal overlay alert alertdialog dialog "
    "comment comments reply replies respond disqus share sharing social related recommended "
    "newsletter subscribe subscription signup login search form header masthead footer contentinfo copyright".split()
)
# Names such as "content-and-sidebar" or "has-comments" describe the whole, not the part.
WHOLE_WORDS = {"content", "has", "no", "with", "without"}

_MARKUP = re.compile(
    r"""<(?:
      !--(?:.*?--!?>|.*)
    | (?P<raw>script|style|title|textarea|iframe|noframes|noembed|xmp)(?=[\s/>])[^>]*>(?:.*?</(?P=raw)\s*>|.*)
    | (?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>
    | [!?/][^>]*>
    | [a-z!?/].*
    )""",
    re.S | re.I | re.X,
)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=1 << 14)
def other_part(attributes: str) -> str:
    """The word by which an element's attributes set it apart from main text, or the empty string."""
    for values in _NAMING.findall(attributes):
        for name in "".join(values).split():
            parts = [p.lower() for p in _PART.findall(name)]
            if not WHOLE_WORDS.intersection(parts):
                for part in parts:
                    if part in OTHER_WORDS:
                        return part
    return ""


@dataclass
class Page:
    """A page's words and tags in their order; words that can't be main text are left out."""

    kinds: list[tuple[str, str]] = field(default_factory=list)  # ("word", element around it) or ("tag", name or what sets it apart)
    sizes: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add(self, kind: tuple[str, str], size: int, block: int, text: str = "") -> None:
        self.kinds.append(kind)
        self.sizes.append(size)
        self.blocks.append(block)
        self.texts.append(text)


class _Open:
    """The elements that are open at a place in a page, and whether one of them sets it apart."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.reasons: list[str] = []  # of each open element: why it or one around it is set apart
        self.count: Counter[str] = Counter()

    def push(self, name: str, reason: str) -> None:
        self.names.append(name)
        self.reasons.append(reason)
        self.count[name] += 1

    def pop(self) -> None:
        self.count[self.names.pop()] -= 1
        self.reasons.pop()

    def close(self, name: str) -> None:
        if self.count[name]:
            while self.names[-1] != name:
                self.pop()
            self.pop()

    @property
    def reason(self) -> str:
        return self.reasons[-1] if self.reasons else ""

    def start(self, name: str, attributes: str) -> bool:
        """Opens an element; true if it is the outermost one that is set apart."""
        if self.names and (
            (self.names[-1] == "p" and name in BLOCKS) or (self.names[-1] == name and name in ENDED_BY_SIBLINGS)
        ):
            self.pop()
        if self.reason == "form" and name in ("h1", "article", "main"):  # this form is around the whole page
            self.reasons = ["" if r == "form" else r for r in self.reasons]
        before = self.reason
        own = "" if name in ("html", "body", "main") else other_part(attributes) if attributes else ""
        own = own or (name if name in OTHER_ELEMENTS else "")
        if own == "header" and (self.count["article"] or self.count["main"]):  # the article's own heading
            own = ""
        reason = "" if name == "main" else before or own
        if name in BLOCKS or name in CELLS or own:
            self.push(name, reason)
        return bool(reason) and not before


def read_page(html: str) -> Page:
    """The words and tags of a page."""
    page, around, block, link, at = Page(), _Open(), 0, False, 0

    def text(piece: str) -> None:
        if piece and not around.reason:
            if "&" in piece:
                piece = unescape(piece)
            context = "a" if link else around.names[-1] if around.names else "body"
            page.add(("word", context), len(piece.split()), block, piece)

    for found in _MARKUP.finditer(html):
        text(html[at : found.start()])
        at = found.end()
        name = found["name"]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            link = not found["end"]
        apart, inner = False, around.reason
        if found["end"]:
            around.close(name)
        elif name not in VOID:
            apart = around.start(name, found["attributes"])
        if name in BLOCKS:
            block += 1
        elif (name == "br" or name in CELLS) and not around.reason:
            page.add(("word", "body"), 0, block, " ")
        if apart:
            page.add(("tag", around.reason), 1, block)
        elif not inner and not around.reason:
            page.add(("tag", name if name in BLOCKS or name in INLINE else "any"), 1, block)
    text(html[at:])
    return page


def starting_counts(kind: tuple[str, str]) -> tuple[int, int]:
    return LIKELY if kind[0] == "word" or kind[1] in TEXT_BLOCKS or kind[1] in INLINE else UNLIKELY


def weight(kind: tuple[str, str], inside: int = 0, outside: int = 0) -> float:
    """The score of one word or tag of this kind: log odds of lying in content, above 0 for words, below 0 for tags."""
    a, b = starting_counts(kind)
    least, most = WORD_RANGE if kind[0] == "word" else TAG_RANGE
    return min(most, max(least, math.log((inside + a) / (outside + b))))


def labelled(page: Page) -> Iterator[tuple[tuple[str, str], int, bool]]:
    """Each kind of a page with a single article, how many there are, and whether within the article."""
    edges = [i for i, kind in enumerate(page.kinds) if kind == ("tag", "article")]
    if len(edges) == 2:
        for i, (kind, size) in enumerate(zip(page.kinds, page.sizes)):
            yield kind, size, edges[0] < i < edges[1]


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """First and last place (exclusive) of the contiguous run with the highest sum; empty if none is above 0."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(html: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The blocks of the best region, one a line, with single spaces inside."""
    page = read_page(html or "")
    scores = [size * (weights[kind] if kind in weights else weight(kind)) for kind, size in zip(page.kinds, page.sizes)]
    first, last = best_region(scores)
    if first == last:
        return ""
    lines: dict[int, list[str]] = {}
    for block, text in zip(page.blocks, page.texts):
        if text and page.blocks[first] <= block <= page.blocks[last - 1]:
            lines.setdefault(block, []).append(text)
    joined = (" ".join("".join(pieces).split()) for pieces in lines.values())
    return "\n".join(line for line in joined if line)


def fit(pages: DataFrame, key: str = "page_id", html: str = "html", most_pages: int = LABELLED_PAGES) -> dict[tuple[str, str], float]:
    """Weights of words and tags from about ``most_pages`` pages, drawn by a hash of ``key``."""
    rows = pages.select(F.col(key).alias("key"), F.col(html).cast("string").alias("html"), F.lit(0).alias("all"))
    sample = stratified_sample(rows, "key", "all", most_pages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("html"):
                for kind, size, inside in labelled(read_page(text.as_py() or "")):
                    found[*kind, inside] += size
        columns = zip(*((*kind, size) for kind, size in found.items())) if found else ((), (), (), ())
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["part", "name", "inside", "n"])

    counts = sample.select("html").mapInArrow(count, "part string, name string, inside boolean, n long")
    # One row per kind; their number is bounded by the lists of elements above.
    rows = counts.groupBy("part", "name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"),
    )
    return {(r.part, r["name"]): weight((r.part, r["name"]), r.inside, r.outside) for r in rows.collect()}


def extract(
    pages: DataFrame, weights: dict[tuple[str, str], float], keep: tuple[str, ...] = ("page_id", "url"), html: str = "html", text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every page, and its main text; other columns play no part."""
    rows = pages.select(F.struct(*keep).alias("kept"), F.col(html).cast("string").alias("html"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "html"):
                texts = [main_text(x.as_py(), weights) for x in block.column("html")]
                yield pa.RecordBatch.from_arrays([block.column("kept"), pa.array(texts, pa.string())], ["kept", "text"])

    schema = T.StructType([rows.schema["kept"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(task, schema).select("kept.*", F.col("text").alias(text))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length, by weights learned from the pages that mark their article."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    return extract(pages, fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
