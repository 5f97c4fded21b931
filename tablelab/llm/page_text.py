"""Extracting the main text of web pages with a tree-structured graphical model.

Every block element of a page is a node that is either main text or not, and so is
each run of text that stands between blocks in no block at all. What an element is, what its names say and how much text and how many links it holds
speak for one or the other; potentials between parent and child make neighbours
in the tree agree. Messages passed up and then down the tree (sum-product) give
each node's probability of being main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from html import unescape
from math import exp, log, sqrt

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import map_column
from tablelab.llm.page_examples import labelled_pages

#: Elements inside a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without content, which part the words around them.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: An open element of the first kind ends where one of the second begins.
ENDS_BEFORE = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "option": frozenset(["option"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "head": frozenset(["body"]),
}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
#: Stands for the tag of a run of text in no block; browsers show such text as a paragraph.
BARE = ("", "")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.IGNORECASE)
_TAG_START = re.compile(r"<[/a-zA-Z]")
_LABEL = re.compile(r'\s*data-main="([01])"')


@dataclass
class Page:
    """Blocks of a page in page order; parents stand before their children, and -1 is the page itself."""

    parents: list[int] = field(default_factory=list)
    tags: list[tuple[str, str]] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    #: Runs of text with the block that holds them; -2 marks where words are parted.
    texts: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """The blocks and texts of a page; unclosed, misplaced and cut-off tags are read as browsers do, roughly."""
    page, open_, links, at = Page(), [], 0, 0
    # A tag that never ends takes in the rest of the page.
    if endless := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: endless.start()]

    def add_block(tag: tuple[str, str]) -> int:
        page.parents.append(open_[-1][1] if open_ else -1)
        page.tags.append(tag)
        page.words.append(0)
        page.linked.append(0)
        return len(page.parents) - 1

    def add(text: str) -> None:
        if text:
            block = open_[-1][1] if open_ else -1
            if block < 0 and text.strip():
                last = len(page.tags) - 1
                block = last if page.tags and page.tags[last] == BARE else add_block(BARE)
            page.texts.append((block, unescape(text) if "&" in text else text))
            if block >= 0 and (n := len(text.split())):
                page.words[block] += n
                page.linked[block] += n if links else 0

    for markup in _MARKUP.finditer(html):
        add(html[at : markup.start()])
        at = markup.end()
        _, closing, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            continue
        page.texts.append((-2, " "))
        if name in VOID or name in ("html", "body") and closing:
            continue
        links = 0
        if closing:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    del open_[depth:]
                    break
            continue
        while open_ and name in ENDS_BEFORE.get(open_[-1][0], ()):
            open_.pop()
        if name in ("html", "body"):
            continue
        open_.append((name, add_block((name, attributes))))
    add(html[at:])
    return page


@lru_cache(maxsize=20_000)
def _tag_features(name: str, attributes: str) -> tuple[str, ...]:
    names = {word.lower() for value in _NAMES.findall(attributes) for word in _NAME.findall(value)}
    hidden = ("hidden",) if attributes and _HIDDEN.search(_NAMES.sub("", attributes)) else ()
    return (f"<{name or 'p'}>", *sorted(w.removesuffix("s") if len(w) > 3 else w for w in names), *hidden)


def _text_features(words: int, linked: int) -> tuple[str, ...]:
    if not words:
        return ()
    size = next(name for most, name in ((3, "words:3"), (10, "words:10"), (30, "words:30"), (1 << 62, "words:more")) if words <= most)
    return (size, "links") if 2 * linked > words else (size,)


@dataclass(frozen=True)
class PageModel:
    """Weights of features for main text; ``pairs``: potentials of (parent, child) being 00, 01, 10 and 11."""

    weights: dict[str, float]
    pairs: tuple[float, float, float, float]

    def unary(self, page: Page) -> list[float]:
        get = self.weights.get
        return [
            sum([get(f, 0.0) for f in (*_tag_features(*tag), *_text_features(words, linked))])
            for tag, words, linked in zip(page.tags, page.words, page.linked, strict=True)
        ]


def _through(x: float, from0: tuple[float, float], from1: tuple[float, float]) -> float:
    """Log odds that a node with log odds ``x`` sends over an edge with these (exponentiated) potentials."""
    e = exp(x if -40 < x < 40 else 40.0 if x > 0 else -40.0)
    return log((from1[0] + from1[1] * e) / (from0[0] + from0[1] * e))


def beliefs(parents: list[int], unary: list[float], pairs: tuple[float, ...]) -> tuple[list[float], list[float], list[float]]:
    """Log odds of each node given all others; of its subtree alone; and of its parent without its subtree."""
    e00, e01, e10, e11 = map(exp, pairs)
    below, sent, above = list(unary), [0.0] * len(unary), [0.0] * len(unary)
    for i in range(len(unary) - 1, -1, -1):
        if parents[i] >= 0:
            sent[i] = _through(below[i], (e00, e01), (e10, e11))
            below[parents[i]] += sent[i]
    all_ = list(below)
    for i, parent in enumerate(parents):
        if parent >= 0:
            above[i] = all_[parent] - sent[i]
            all_[i] += _through(above[i], (e00, e10), (e01, e11))
    return all_, below, above


def _sure(x: float) -> float:
    return 1 / (1 + exp(-max(-40.0, min(40.0, x))))


def _expected(page: Page, features: list[tuple[str, ...]], unary: list[float], pairs: tuple[float, ...], sign: float, into: dict) -> None:
    all_, below, above = beliefs(page.parents, unary, pairs)
    for i, parent in enumerate(page.parents):
        p = sign * _sure(all_[i])
        for f in features[i]:
            into[f] += p
        if parent >= 0:
            x, y = max(-40.0, min(40.0, below[i])), max(-40.0, min(40.0, above[i]))
            joint = [exp(w + a * y + b * x) for w, (a, b) in zip(pairs, ((0, 0), (0, 1), (1, 0), (1, 1)), strict=True)]
            for k, value in enumerate(joint):
                into[k] += sign * value / sum(joint)


@lru_cache(maxsize=4)
def train(n_pages: int = 45, rounds: int = 60) -> PageModel:
    """Fits the model to labelled pages by gradient ascent on the likelihood of their labels.

    The gradient is what the model expects with the labels given, less what it
    expects without them. Blocks without a label are left open in both.
    """
    pages, weights, pairs = [], defaultdict(float), (0.5, 0.0, 0.0, 0.5)
    for html in labelled_pages(n_pages):
        page = read_page(html)
        labels = [(int(m[1]) if (m := _LABEL.search(attributes)) else None) for _, attributes in page.tags]
        page.tags = [(name, _LABEL.sub("", attributes)) for name, attributes in page.tags]
        features = [(*_tag_features(*tag), *_text_features(w, n)) for tag, w, n in zip(page.tags, page.words, page.linked, strict=True)]
        pages.append((page, features, [0.0 if y is None else 30.0 if y else -30.0 for y in labels]))
    size: dict = defaultdict(float)
    for _ in range(rounds):
        gradient: dict = defaultdict(float)
        for page, features, given in pages:
            unary = [sum(weights[f] for f in fs) for fs in features]
            _expected(page, features, [u + g for u, g in zip(unary, given, strict=True)], pairs, 1.0, gradient)
            _expected(page, features, unary, pairs, -1.0, gradient)
        steps = {}
        for f, g in gradient.items():
            g -= 0.05 * (pairs[f] if isinstance(f, int) else weights[f])
            size[f] += g * g
            steps[f] = 0.5 * g / sqrt(size[f] + 1e-9)
        pairs = tuple(w + steps.pop(k, 0.0) for k, w in enumerate(pairs))
        for f, step in steps.items():
            weights[f] += step
    return PageModel(dict(weights), pairs)


def main_text(html: str | None, model: PageModel) -> str:
    """The text of the blocks that are likelier main text than not, in page order, with single spaces.

    If no block is, all text outside the page's elements counts as main text.
    Null and empty pages have an empty text.
    """
    page = read_page(html or "")
    odds = beliefs(page.parents, model.unary(page), model.pairs)[0]
    if not any(odds[block] > 0 for block, text in page.texts if block >= 0 and text.strip()):
        odds = [float(tag == BARE) for tag in page.tags]
    return " ".join("".join([text if block == -2 or block >= 0 and odds[block] > 0 else " " for block, text in page.texts]).split())


TEXT = T.StructType([T.StructField("main_text", T.StringType())])


def _extract(sent: Broadcast) -> Callable[[list], dict]:
    model = sent.value
    return lambda pages: {"main_text": [main_text(html, model) for html in pages]}


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html", model: PageModel | None = None) -> DataFrame:
    """Each row of ``pages``: the columns ``keep`` and ``main_text``, the text of the page's article."""
    sent = pages.sparkSession.sparkContext.broadcast(model or train())
    return map_column(pages, html, keep, partial(_extract, sent), TEXT)
