"""Main text of web pages: a minimum cut between content and everything else.

A page becomes a row of text blocks. Each block has a cost for either label,
from the landmarks around it (articles, menus, adverts ...) and from a
classifier of its shape. Neighbouring blocks, and blocks of one parent
element, pay for having different labels. The cheapest labelling of the page
is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 1000
LANDMARK_COST = 12.0
# Just above what the classifier can say: a block that reads like an article and has content around it overrules its name.
NAME_COST = 5.0
NEXT_COST = 0.8
SIBLING_COST = 0.6

# Elements whose content is never text of the page. Those in _TOKEN hold no elements and run to their end tag.
_SILENT = set("noscript template select option button iframe object svg canvas audio video annotation annotation-xml".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    # A quote opens a value only after an equals sign; elsewhere it is a character like others.
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>"""
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Formulas are part of the line they stand in.
_FORMULA = set(
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_INLINE |= _FORMULA
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

_CONTENT_TAGS = {"article", "main"}
_OTHER_TAGS = set("nav footer aside menu dialog head".split())
# Parts of class, id and role names that mark what is not the article.
_OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo recommended related replies search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget complementary contentinfo alert".split()
)
# Of these, what readers write reads like an article, so its name decides alone.
_READERS_NAMES = {"comment", "comments", "disqus", "replies"}
ANCHOR_WORDS = 10


@dataclass
class Block:
    """A run of text between two block elements."""

    text: str
    parent: int
    landmark: int
    linked: int
    heading: bool
    named: bool = False


@dataclass(frozen=True)
class Element:
    """An open element: ``landmark`` is -1 inside anything but the article, 1 inside the article, 0 if unmarked.

    ``name`` is the number of the innermost element around it whose names mark it as something else, 0 if there is none.
    It is ``firm`` if that element is a form or holds what readers wrote.
    """

    tag: str
    number: int
    landmark: int
    name: int
    firm: bool = False


def _open(tag: str, attributes: str, number: int, around: Element) -> Element:
    """The element that a start tag opens. The outer -1 wins; a name ends the article around it, but not one inside it."""
    landmark, name = around.landmark, around.name
    if landmark < 0 or tag in _OTHER_TAGS or (tag == "header" and landmark == 0):
        return Element(tag, number, -1, name)
    if attributes and tag not in {"html", "body"}:
        if _HIDDEN.search(attributes):
            return Element(tag, number, -1, name)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
        parts = set(re.split(r"[\W_]+", names)) if names else set()
        if parts & _OTHER_NAMES:
            return Element(tag, number, 0, number, tag == "form" or bool(parts & _READERS_NAMES))
    if tag == "form":
        return Element(tag, number, 0, number, True)
    return Element(tag, number, 1 if tag in _CONTENT_TAGS else landmark, name)


def _weigh_names(blocks: list[Block], names: list[int], outer: dict[int, int], firm: set[int]) -> None:
    """Marks the blocks that names speak against.

    Names around most of the page's article text, or around nine tenths of a
    page without an article element, are those of a wrapper and say nothing. But
    what follows an article is no wrapper, however long: comments can outweigh a
    short post. Articles inside other names, such as teasers of related ones,
    are no landmark.
    """
    marked = int(any(block.landmark > 0 for block in blocks))
    around: dict[int, list[int]] = {0: []}
    for name in outer:
        # Outer elements come first, so their own chains are known.
        around[name] = [name, *around[outer[name]]]
    held, within, first = {0: 0}, {0: 0}, {}
    lone: list[tuple[int, int]] = []
    for at, (block, name) in enumerate(zip(blocks, names, strict=True)):
        if block.landmark != marked:
            continue
        held[name] = held.get(name, 0) + len(block.text)
        for x in [*around[name], 0]:
            within[x] = within.get(x, 0) + len(block.text)
            first.setdefault(x, at)
        if marked or block.heading or block.text.count(" ") >= ANCHOR_WORDS:
            lone.append((at, name))
    wrapper = max(held, key=held.__getitem__)
    while wrapper and any(at < first[wrapper] and name in {0, *around[wrapper]} for at, name in lone):
        wrapper = outer[wrapper]
    if not marked and 10 * within[wrapper] < 9 * within[0]:
        wrapper = 0
    wrappers = {0, *around[wrapper]}
    for block, name in zip(blocks, names, strict=True):
        if block.landmark >= 0 and name not in wrappers:
            others = firm.intersection(around[name]) - wrappers
            block.landmark, block.named = (-1, False) if others else (0, True)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, white space collapsed and character references decoded."""
    blocks: list[Block] = []
    path = [Element("", 0, 0, 0)]
    # Per block the innermost name around it, and per name the next one outside.
    names: list[int] = []
    outer: dict[int, int] = {}
    firm: set[int] = set()
    pieces: list[str] = []
    linked = elements = at = 0
    in_link = False
    # The open elements from a silent one inwards.
    silent: list[str] = []

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            holder = next(x for x in reversed(path) if x.tag not in _INLINE)
            parent = path[-2].number if len(path) > 1 and path[-1] is holder else holder.number
            blocks.append(Block(text, parent, path[-1].landmark, linked, holder.tag in {"h1", "h2", "h3", "h4", "h5", "h6"}))
            names.append(path[-1].name)
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if in_link:
            linked += len(text)

    for found in _TOKEN.finditer(page):
        if found.start() > at and not silent:
            add(page[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        closed = found["attributes"].endswith("/")
        if silent:
            if not found["end"]:
                if not closed and tag not in _EMPTY:
                    silent.append(tag)
                continue
            if tag in silent:
                del silent[len(silent) - 1 - silent[::-1].index(tag) :]
                continue
            # The end of an element around it also ends a silent one without an end tag.
            if all(x.tag != tag for x in path):
                continue
            silent.clear()
        elif tag in _SILENT:
            if not found["end"] and not closed:
                silent.append(tag)
            continue
        if closed and (tag in _FORMULA or tag in {"script", "style", "textarea", "title"}):
            continue
        inline = tag in _INLINE
        if not inline:
            flush()
        if found["end"]:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if depth and not (inline and any(x.tag not in _INLINE for x in path[depth:])):
                del path[depth:]
        elif tag in _EMPTY:
            if tag == "br":
                pieces.append(" ")
        else:
            while not inline and path[-1].tag in _INLINE:
                path.pop()
            if path[-1].tag == "p" and not inline or path[-1].tag == tag and tag in _CLOSES_ITSELF:
                path.pop()
            elements += 1
            opened = _open(tag, found["attributes"], elements, path[-1])
            if opened.name == elements:
                outer[elements] = path[-1].name
                if opened.firm:
                    firm.add(elements)
            path.append(opened)
        in_link = any(x.tag == "a" for x in path[-4:])
    if at < len(page) and not silent:
        add(page[at:])
    flush()
    _weigh_names(blocks, names, outer, firm)
    return blocks


def shape(block: Block) -> list[float]:
    """What a block looks like, apart from its place in the page."""
    n, words = len(block.text), block.text.count(" ") + 1
    return [
        1.0,
        min(words, 100) ** 0.5,
        min(1.0, block.linked / n),
        float(block.text[-1] in ".!?:;\"'”»…"),
        min(1.0, 10 * block.text.count(",") / words),
        float(block.heading),
        float("©" in block.text),
    ]


DEFAULT_WEIGHTS = (-2.0, 0.5, -4.0, 1.0, 0.5, 1.0, -3.0)


def train(x: np.ndarray, content: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the default weights if only one kind of block is known."""
    if not len(x) or content.all() or not content.any():
        return DEFAULT_WEIGHTS
    w = np.zeros(x.shape[1])
    balance = np.where(content, 0.5 / content.mean(), 0.5 / (1 - content.mean()))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (balance * (p - content)) + w
        w -= np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return tuple(map(float, w))


def minimum_cut(margins: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (true: content) of least total cost.

    ``margins`` is how much dearer a node is as "other" than as content;
    ``edges`` is what two nodes pay for different labels. A node whose margin
    is at least the sum of its edges keeps its own label in some cheapest cut.
    Such nodes are settled first, and maximum flow decides among the others.
    """
    n = len(margins)
    margins = list(margins)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), cost in edges.items():
        near[a][b] = near[a].get(b, 0) + cost
        near[b][a] = near[b].get(a, 0) + cost
    label: list[bool | None] = [None] * n
    todo = deque(range(n))
    while todo:
        i = todo.popleft()
        if label[i] is None and abs(margins[i]) >= sum(near[i].values()):
            label[i] = margins[i] > 0
            for j, cost in near[i].items():
                margins[j] += cost if label[i] else -cost
                del near[j][i]
                todo.append(j)
            near[i] = {}
    rest = [i for i in range(n) if label[i] is None]
    if rest:
        source, sink = n, n + 1
        room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            a, b = (source, i) if margins[i] > 0 else (i, sink)
            room[a][b], room[b][a] = abs(margins[i]), 0.0
        while True:
            came = {source: source}
            queue = deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            way, j = [], sink
            while j != source:
                way.append((came[j], j))
                j = came[j]
            flow = min(room[a][b] for a, b in way)
            for a, b in way:
                room[a][b] -= flow
                room[b][a] += flow
        for i in rest:
            label[i] = i in came
    return [bool(x) for x in label]


def main_text(page: str | None, weights: Iterable[float] = DEFAULT_WEIGHTS) -> str:
    """The content blocks of a page, one per line."""
    blocks = blocks_of(page or "")
    weights = tuple(weights)
    margins, edges, last = [], {}, {}
    for i, block in enumerate(blocks):
        looks = sum(w * x for w, x in zip(weights, shape(block), strict=True))
        margins.append(max(-4.0, min(4.0, looks)) + LANDMARK_COST * block.landmark - NAME_COST * block.named)
        if i:
            edges[i - 1, i] = NEXT_COST
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0) + SIBLING_COST
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(margins, edges), strict=True) if content)


def fit(pages: DataFrame, column: str = "html", sample_pages: int = SAMPLE_PAGES) -> tuple[float, ...]:
    """Weights of the shape classifier, learned from blocks that landmarks label.

    About ``sample_pages`` random pages are parsed for it, whatever the size of the table.
    """
    total = pages.count()
    sample = pages.select(column).sample(fraction=min(1.0, sample_pages / max(1, total)), seed=1)

    @F.pandas_udf("array<array<double>>")
    def measured(batch: pd.Series) -> pd.Series:
        return batch.map(lambda page: [[float(b.landmark > 0), *shape(b)] for b in blocks_of(page or "") if b.landmark])

    rows = [x for r in sample.select(measured(column).alias("x")).toLocalIterator() for x in r["x"]]
    data = np.array(rows).reshape(-1, len(DEFAULT_WEIGHTS) + 1)
    return train(data[:, 1:], data[:, 0] > 0)


def extract(pages: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, column: str = "html") -> DataFrame:
    """Adds ``main_text`` to the pages: the article's blocks, one per line, in place of any column of that name.

    It is empty if there is no article, or the page is null or empty. Every row is
    read by itself: equal pages give equal texts, and repeated rows stay.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page, weights))

    return pages.withColumn("main_text", extracted(F.col(column)))
