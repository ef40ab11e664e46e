"""The main text of web pages, by boosted trees over the nodes of the document tree.

Each element is described by its tag, the words in its class and id, its depth
and place among its siblings, and the density of text and links below it.  The
trees give the odds that it holds or belongs to the main text.  Decoding then
picks the set of elements with the best total odds in which no element is kept
without its parent, so a menu inside the article goes and a paragraph can't
outlive the sidebar that it stands in.

The trees are fitted on labelled layouts: pages composed from common building
blocks in many arrangements, in which the main part is known.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.llm import boosting

HIDDEN = frozenset("script style template noscript head title svg iframe object select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())

#: Words in class and id that tell what an element is for.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header login masthead menu modal nav navbar navigation newsletter notice popup promo recommended related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_WORDS = frozenset("article articlebody body content entry main post story text".split())
#: Words that say nothing about the purpose of the name that they stand in, such as "footer-links".
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box col column container group inner item items left link links list outer page panel posts "
    "right row section site slot title top unit wrap wrapper".split()
)

TAGS = ("nav", "header", "footer", "aside", "form", "article", "main", "section", "p", "ul", "table", "figure", "dialog")
SIDE_TAGS = frozenset(("nav", "header", "footer", "aside", "form", "dialog"))


class Node:
    """An element of the tree, with its own text in order between its children."""

    __slots__ = ("tag", "attrs", "parent", "children", "chars", "link_chars", "below", "depth")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None) -> None:
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.below = 0
        self.depth = parent.depth + 1 if parent else 0


class _Builder(HTMLParser):
    """Builds the tree of block elements; inline elements only leave their text, and links their length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", {}, None)
        self.hidden: list[str] = []
        self.open: Counter[str] = Counter()
        self.links = 0

    def leave(self) -> None:
        """Go up to the parent of the present element."""
        self.open[self.node.tag] -= 1
        self.node = self.node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag not in VOID:
                self.hidden.append(tag)
        elif tag == "br":
            self.node.children.append(" ")
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "body" and self.node is self.root:
            self.root.attrs.update((k, v or "") for k, v in attrs)
        elif tag not in VOID and tag not in INLINE and tag not in ("html", "body"):
            if self.node.tag == tag and tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") or self.node.tag == "p":
                self.leave()
            child = Node(tag, {k: v or "" for k, v in attrs}, self.node)
            self.node.children.append(child)
            self.node = child
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            # A hidden element that was never closed ends with the element around it.
            if not self.open[tag] and tag not in ("head", "body"):
                return
            self.hidden.clear()
        if tag == "a":
            self.links = 0
        elif self.open[tag]:
            while self.node.tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.node.children.append(data)
            size = len(data.strip())
            self.node.chars += size
            self.node.link_chars += size * self.links


def parse(html: str | None) -> list[Node]:
    """The block elements of a page in page order, the root first, with text counts of their subtrees."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    nodes, open_ = [], [builder.root]
    while open_:
        node = open_.pop()
        nodes.append(node)
        open_ += [child for child in reversed(node.children) if isinstance(child, Node)]
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.below += node.below + 1
    return nodes


def purposes(node: Node) -> tuple[int, int]:
    """How many of an element's names mark it as an extra, and how many as the main part.

    A name counts as a whole: "site-footer" marks an extra, while
    "related-work" is the author's own word for a section.
    """
    side = main = 0
    for name in " ".join(node.attrs.get(k, "") for k in ("class", "id", "role")).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        side += bool(words & SIDE_WORDS) and words <= SIDE_WORDS | MAIN_WORDS | NEUTRAL_WORDS
        main += bool(words & MAIN_WORDS) and not words & SIDE_WORDS
    return side, main


def describe(nodes: list[Node]) -> np.ndarray:
    """One row of features per node."""
    total, rows, place = max(nodes[0].chars, 1), [], {}
    # Per node, whether it or an element around it is marked as an extra or as the main part.
    side, main = {None: False}, {None: False}
    for node in nodes:
        siblings = [c for c in node.parent.children if isinstance(c, Node)] if node.parent and id(node.parent) not in place else ()
        if siblings:
            place[id(node.parent)] = {id(child): i / len(siblings) for i, child in enumerate(siblings)}
        extra, chief = purposes(node)
        around = place[id(node.parent)] if node.parent else {}
        above = id(node.parent) if node.parent else None
        side[id(node)] = side[above] or extra > 0 or node.tag in SIDE_TAGS
        main[id(node)] = main[above] or chief > 0 or node.tag in ("article", "main")
        rows.append(
            [
                *(node.tag == tag for tag in TAGS),
                extra,
                chief,
                side[id(node)],
                main[above],
                node.depth,
                around.get(id(node), 0),
                len(around),
                math.log1p(node.chars),
                node.chars / total,
                node.link_chars / max(node.chars, 1),
                node.chars / (node.below + 1),
            ]
        )
    return np.array(rows, np.float64)


def decode(nodes: list[Node], odds: np.ndarray) -> set[int]:
    """Positions of the kept nodes: the best total odds in which every kept node's parent is kept."""
    at = {id(node): i for i, node in enumerate(nodes)}
    value = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        value[at[id(nodes[i].parent)]] += max(value[i], 0)
    kept = {0}
    for i in range(1, len(nodes)):
        if value[i] > 0 and at[id(nodes[i].parent)] in kept:
            kept.add(i)
    return kept


def main_text(html: str | None, trees: list[boosting.Tree]) -> str:
    """The main text of a page, blocks joined by one blank; empty if there is none."""
    nodes = parse(html)
    kept = {id(nodes[i]) for i in decode(nodes, boosting.log_odds(trees, describe(nodes)))}
    out, open_ = [], [nodes[0]]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            out.append(part)
        elif id(part) in kept:
            out.append(" ")
            open_ += [" ", *reversed(part.children)]
        else:
            out.append(" ")
    return " ".join("".join(out).split())


def layouts(count: int, seed: int = 7) -> Iterator[str]:
    """Composed pages whose main part carries ``data-main`` and whose inner extras carry ``data-side``."""
    rng = random.Random(seed)
    words = lambda low, high: " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(low, high)))
    links = lambda: "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(rng.randint(3, 12)))
    name = lambda words_: rng.choice(["class", "id"]) + f"='{rng.choice(['', 'site-', 'page-', 'block '])}{rng.choice(words_)}'"
    side_words = sorted(SIDE_WORDS)

    def side(extra: str = "") -> str:
        inner = rng.choice([f"<ul>{links()}</ul>", f"<p>{words(3, 60)}</p>", words(3, 40), f"<h3>{words(1, 4)}</h3><p>{words(5, 40)}</p>" * rng.randint(1, 4)])
        tag = rng.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "section", "dialog"])
        attrs = name(side_words) if tag in ("div", "section") or rng.random() < 0.4 else ""
        return f"<{tag} {attrs} {extra}>{inner}</{tag}>"

    def block() -> str:
        kind = rng.random()
        if kind < 0.08:
            return f"<ul>{''.join(f'<li>{words(2, 20)}</li>' for _ in range(rng.randint(2, 6)))}</ul>"
        if kind < 0.14:
            return f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>"
        if kind < 0.2:
            own = f"{rng.choice(side_words)}-{rng.choice(['work', 'method', 'and-function', 'results'])}"
            return f"<section class='{own}'><h2>{words(1, 4)}</h2><p>{words(5, 120)}</p></section>"
        tag = "h2" if kind < 0.28 else "blockquote" if kind < 0.33 else "div" if kind < 0.39 else "p"
        return f"<{tag}>{words(1, 8) if tag == 'h2' or rng.random() < 0.25 else words(5, 120)}</{tag}>"

    for _ in range(count):
        body = [block() for _ in range(rng.randint(1, 14))]
        body += [side("data-side=1") for _ in range(rng.choice([0, 0, 1, 2]))]
        if rng.random() < 0.3:
            body.insert(rng.randrange(len(body) + 1), side("data-side=1"))
        tag = rng.choice(["article", "main", "div", "div", "section"])
        attrs = name(sorted(MAIN_WORDS)) if tag in ("div", "section") or rng.random() < 0.3 else ""
        page = f"<{tag} {attrs} data-main=1><h1>{words(2, 12)}</h1>{''.join(body)}</{tag}>"
        for _ in range(rng.choice([0, 0, 1, 2])):
            page = f"<div {rng.choice(['', name(['wrapper', 'container', 'row', 'page'])])}>{page}{side() if rng.random() < 0.4 else ''}</div>"
        before, after = ("".join(side() for _ in range(rng.randint(0, 3))) for _ in range(2))
        yield f"<html><body>{before}{page}{after}</body></html>"


def known_nodes(nodes: list[Node]) -> np.ndarray:
    """Per node of a composed page, 1 if it holds or belongs to the main part."""
    inside: dict[int, bool] = {}
    holds: set[int] = set()
    for node in nodes:
        above = inside.get(id(node.parent), False)
        inside[id(node)] = ("data-main" in node.attrs or above) and "data-side" not in node.attrs
        if "data-main" in node.attrs:
            while node:
                holds.add(id(node))
                node = node.parent
    return np.array([inside[id(node)] or id(node) in holds for node in nodes], np.float64)


@lru_cache(maxsize=1)
def fitted(count: int = 500) -> list[boosting.Tree]:
    """Trees fitted on ``count`` composed pages."""
    pages = [parse(html) for html in layouts(count)]
    return boosting.fit(np.concatenate([describe(x) for x in pages]), np.concatenate([known_nodes(x) for x in pages]))


def extract(html: Column) -> Column:
    """The main text of each page; empty for null, empty or text-free pages."""
    trees = fitted()

    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, trees) for page in pages], dtype=object)

    return F.pandas_udf(texts, "string")(html)
