"""Extract the article from web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags.  Words count for the article and tags
against it, and words within menus, adverts, comment sections and the like
count against it too, unless the name is that of a wrapper around most of the
page.  All weights are learned from pages whose main content is marked.  One linear scan finds the contiguous stretch with the greatest sum;
the result is the text of the container that holds it, without its parts that
count against the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold import workspace
from changefold.llm.labelled_pages import PAGES

# Comments, elements without readable text up to their end, and other tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|button|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|data-main|data-other)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
SPACING = {"br", "td", "th", "img"}
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = {"article", "main", "section", "div", "td", "body", "html", "center", "form"}
#: Names that make a header that of an article, which holds its title.
ARTICLE_NAMES = {"article", "entry", "post", "story"}

#: A block with this many words outside links is running text.
RUNNING = 10


@dataclass
class Element:
    tag: str
    names: tuple[str, ...]
    number: int
    marked: bool | None = None
    evidence: float = 0.0


@dataclass
class Run:
    """Text between two tags, with the elements open around it."""

    text: str
    words: int
    block: int
    path: tuple[int, ...]
    in_link: bool
    open: tuple[Element, ...] = ()
    marked: bool = False
    evidence: float = 0.0


@dataclass
class Weights:
    names: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)
    word: float = 1.0


def _element(tag: str, attributes: str, number: int, stack: list[Element]) -> Element:
    names, marked = [] if tag in INLINE else [tag], None
    if attributes:
        for kind, value in ATTRIBUTE.findall(attributes):
            kind = kind.lower()
            if kind.startswith("data-"):
                marked = kind == "data-main"
            elif tag in ("html", "body"):
                continue  # these names tell what the page has, not what it is
            elif kind == "hidden":
                names.append("hidden")
            else:
                names += [n.lower() for n in NAME.findall(value)]
    # The header of an article holds its title, unlike that of a page.
    if (tag == "header" and any(e.tag in ("article", "main") for e in stack)) or ARTICLE_NAMES.intersection(names[1:]):
        names = [n for n in names if n != "header"]
    return Element(tag, tuple(names), number, marked)


def _free_wrappers(runs: list[Run]) -> None:
    """Drop the evidence of containers that hold most of the page's text outside links.

    Their names describe the layout (``with-sidebar``).  Where running text
    stands in front of such a container, its names count: the comments on an
    article may be longer than the article.
    """
    texts = [r for r in runs if r.words and not r.in_link]
    half = sum(r.words for r in texts) / 2
    while True:
        held: Counter[int] = Counter()
        free: Counter[int] = Counter()
        first: dict[int, tuple[Element, bool]] = {}
        follows = False
        for run in texts:
            outermost = next((e for e in run.open if e.evidence), None)
            if outermost is None:
                free[run.block] += run.words
                follows = follows or free[run.block] >= RUNNING
            else:
                held[outermost.number] += run.words
                first.setdefault(outermost.number, (outermost, follows))
        number, words = max(held.items(), key=lambda x: x[1], default=(0, 0))
        if words <= half or first[number][1] or first[number][0].tag not in CONTAINERS:
            return
        first[number][0].evidence = 0.0


def read(page: str, weights: Weights) -> list[Run | str]:
    """The page as runs of text and names of tags, in order."""
    found: list[Run | str] = []
    stack: list[Element] = []
    at = block = number = 0

    def add(text: str) -> None:
        words = len(text.split())
        if words or text:
            found.append(
                Run(
                    text,
                    words,
                    block,
                    tuple(e.number for e in stack if e.tag in CONTAINERS),
                    any(e.tag == "a" for e in stack),
                    tuple(stack),
                    next((e.marked for e in reversed(stack) if e.marked is not None), False),
                )
            )

    for match in MARKUP.finditer(page):
        if match.start() > at:
            add(html.unescape(page[at : match.start()]))
        at = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag = tag.lower()
        found.append(tag)
        if tag in SPACING:
            add(" ")
        elif tag not in INLINE:
            block += 1
        if match[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in EMPTY:
            number += 1
            element = _element(tag, match[4], number, stack)
            element.evidence = min((weights.names.get(n, 0.0) for n in element.names), default=0.0)
            stack.append(element)
    if at < len(page):
        add(html.unescape(page[at:]))
    runs = [r for r in found if isinstance(r, Run)]
    _free_wrappers(runs)
    for run in runs:
        run.evidence = min((e.evidence for e in run.open), default=0.0)
    return found


def learn(pages: tuple[str, ...] = PAGES) -> Weights:
    """Weights from pages whose article is marked with ``data-main`` (see ``labelled_pages``).

    A name (of a tag, class, id or role) weighs the log odds of the words below
    it to belong to the article, if they speak against it.  A tag weighs what
    its share outside articles exceeds that inside, and a little at least.
    """
    inside, outside = Counter(), Counter()
    tags_inside, tags_outside = Counter(), Counter()
    for page in pages:
        marked = False
        for item in read(page, Weights()):
            if isinstance(item, str):
                (tags_inside if marked else tags_outside)[item] += 1
                continue
            marked = item.marked
            names = {n for e in item.open for n in e.names}
            for name in [*names, ""]:
                (inside if marked else outside)[name] += item.words
    odds = {n: math.log((inside[n] + 1) / (outside[n] + 1)) for n in inside | outside}
    words = odds.pop("")
    cost = {
        t: 0.2 + max(0.0, math.log((tags_outside[t] + 1) / (tags_inside[t] + 1))) for t in tags_inside | tags_outside
    }
    # Only names never or hardly seen in articles count against them.
    return Weights({n: o for n, o in odds.items() if o < -words}, cost, words)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last-plus-one index of the contiguous stretch with the greatest sum; empty if no score is positive."""
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    return best_range


def extract(page: str | None, weights: Weights) -> str:
    """The article's text: white space within a block becomes one space, and blocks are joined by newlines."""
    items = read(page or "", weights)
    scores = [
        -weights.tags.get(item, 0.2) if isinstance(item, str) else item.words * (item.evidence or weights.word)
        for item in items
    ]
    first, last = best_stretch(scores)
    core = [r for r in items[first:last] if isinstance(r, Run) and r.words and not r.evidence]
    if not core:
        return ""
    shared = 0
    while all(len(r.path) > shared and r.path[shared] == core[0].path[shared] for r in core):
        shared += 1
    container = core[0].path[:shared]
    # In the element of an article lists of links belong to it, elsewhere they may be menus.
    whole = next((e for e in core[0].open if container and e.number == container[-1]), None)
    own = whole is not None and (whole.tag in ("article", "main") or not ARTICLE_NAMES.isdisjoint(whole.names))
    blocks: dict[int, list[tuple[int, Run]]] = {}
    for i, item in enumerate(items):
        if isinstance(item, Run) and not item.evidence and item.path[:shared] == container:
            blocks.setdefault(item.block, []).append((i, item))
    texts = []
    for runs in blocks.values():
        linked = sum(r.words for _, r in runs if r.in_link)
        near = any(first <= i < last for i, _ in runs)
        text = " ".join("".join(r.text for _, r in runs).split())
        if text and (own or near or 2 * linked <= sum(r.words for _, r in runs)):
            texts.append(text)
    return "\n".join(texts)


def main_texts(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``pages`` (``page_id, url, html``) as ``(page_id, url, text)``, one row for each.

    Null or empty pages and pages without running text have an empty text.
    """
    workspace.ship_package(pages.sparkSession)
    weights = weights or learn()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
