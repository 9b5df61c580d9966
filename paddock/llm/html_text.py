"""Main text of web pages by a tree-structured graphical model.

The elements of a page that lay it out are the nodes of a tree. Each is content
or not; what speaks for it are its tag, its class and id words and its links,
and a potential between parent and child lets an element follow the one around
it. Messages passed up the tree and down again give each node's exact marginal.
The weights are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from math import exp

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from paddock.llm.html_pages import labelled_pages

#: Elements without end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = set("script style title template noscript textarea select option button svg math iframe "
             "object canvas audio video datalist".split())
#: Elements that stand within a line; all others are nodes of the tree.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s "
             "samp small span strike strong sub sup time tt u var br wbr img".split())
#: What a start tag closes, if it is open within the nearest of the elements named.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
          "body": ({"head"}, {"html"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"})}


@dataclass
class Node:
    """An element that lays out the page, ``within`` another by tag, with the
    characters of its own text, and of all text in it."""

    parent: int
    within: str
    tag: str
    words: tuple[str, ...]
    main: bool
    chars: int = 0
    linked: int = 0
    all_chars: int = 0
    all_linked: int = 0


class Page(HTMLParser):
    """The tree of a page and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "", "page", (), False)]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.hidden = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()
        for node in reversed(self.nodes):
            node.all_chars += node.chars
            node.all_linked += node.linked
            if node.parent >= 0:
                self.nodes[node.parent].all_chars += node.all_chars
                self.nodes[node.parent].all_linked += node.all_linked

    def _leave(self, depth: int) -> None:
        """Closes the elements from ``depth`` on."""
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
        del self.open[depth:]

    def _close_open(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in tags:
                return self._leave(depth)
            if tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.fresh |= tag == "hr"
            return
        at = self.open[-1][1]
        if tag not in INLINE and tag not in HIDDEN:
            self._close_open({"p"}, {"table", "td", "th", "button", "object"})
            if tag in CLOSES:
                self._close_open(*CLOSES[tag])
            at = self.open[-1][1]
            given = dict(attrs)
            named = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
            main = ("data-main" in given or self.nodes[at].main) and "data-other" not in given
            words = tuple(set(re.findall(r"[a-z]+", named.lower())))
            self.nodes.append(Node(at, self.nodes[at].tag, tag, words, main))
            at = len(self.nodes) - 1
            self.fresh = True
        self.open.append((tag, at))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self._leave(depth)
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        at = self.open[-1][1]
        chars = len(data.strip())
        self.nodes[at].chars += chars
        self.nodes[at].linked += chars if self.links else 0
        if self.fresh or not self.blocks or self.blocks[-1][0] != at:
            if not chars:
                return
            self.blocks.append((at, []))
            self.fresh = False
        self.blocks[-1][1].append(data)


def features(node: Node) -> list[str]:
    """What speaks for or against a node by itself."""
    known = [f"<{node.tag}>", f"<{node.within}><{node.tag}>", *(f".{w}" for w in node.words)]
    if not node.words:
        known.append(f"<{node.tag}> unnamed")
    if node.all_chars > node.chars:
        held = "links" if 2 * node.all_linked > node.all_chars else "text"
        known.append(f"<{node.tag}> holds {held}")
    if node.chars:
        known.append("linked" if 2 * node.linked > node.chars else "text")
        known.append("long" if node.chars > 80 else "short")
    return known


@dataclass
class Model:
    """Weights of features, and of a node's label given its parent's: ``pair``
    has one for each pair of labels."""

    weights: dict[str, float]
    pair: list[list[float]]

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[list[float]]]:
        """How likely each node is content, and the sum over all edges of how
        likely each pair of labels is. Parents come before their children."""
        weigh = self.weights.get
        (p00, p01), (p10, p11) = ((exp(x) for x in row) for row in self.pair)
        up = [(0.5, 0.5)] * len(nodes)
        yes = [0.0] * len(nodes)
        no = [0.0] * len(nodes)
        for i, node in enumerate(nodes):
            odds = exp(-max(-30.0, min(30.0, sum(weigh(f, 0.0) for f in features(node)))))
            yes[i], no[i] = 1 / (1 + odds), odds / (1 + odds)
        for i in range(len(nodes) - 1, 0, -1):
            a, b = no[i] * p00 + yes[i] * p01, no[i] * p10 + yes[i] * p11
            up[i] = a / (a + b), b / (a + b)
            parent = nodes[i].parent
            a, b = no[parent] * up[i][0], yes[parent] * up[i][1]
            no[parent], yes[parent] = a / (a + b), b / (a + b)
        content = [0.0] * len(nodes)
        content[0] = yes[0]
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(nodes)):
            parent = content[nodes[i].parent]
            # the parent's belief without what this child told it
            a, b = (1 - parent) / up[i][0], parent / up[i][1]
            q00, q01, q10, q11 = a * p00 * no[i], a * p01 * yes[i], b * p10 * no[i], b * p11 * yes[i]
            total = q00 + q01 + q10 + q11
            content[i] = (q01 + q11) / total
            pairs[0][0] += q00 / total
            pairs[0][1] += q01 / total
            pairs[1][0] += q10 / total
            pairs[1][1] += q11 / total
        return content, pairs


def train(pages: list[str], rounds: int = 60, rate: float = 0.5, shrink: float = 1e-3) -> Model:
    """Climbs the likelihood of the labels: each weight moves by what was seen
    less what the marginals expect."""
    trees = [Page(p).nodes for p in pages]
    model = Model({}, [[0.0, 0.0], [0.0, 0.0]])
    seen: dict[str, int] = {}
    for tree in trees:
        for node in tree:
            for f in features(node):
                seen[f] = seen.get(f, 0) + 1
    edges = sum(len(t) - 1 for t in trees)
    for _ in range(rounds):
        slope = dict.fromkeys(seen, 0.0)
        joint = [[0.0, 0.0], [0.0, 0.0]]
        for tree in trees:
            content, pairs = model.marginals(tree)
            for i, node in enumerate(tree):
                for f in features(node):
                    slope[f] += node.main - content[i]
                if i:
                    joint[tree[node.parent].main][node.main] += 1
            for a in (0, 1):
                for b in (0, 1):
                    joint[a][b] -= pairs[a][b]
        for f, x in slope.items():
            w = model.weights.get(f, 0.0)
            model.weights[f] = w + rate * (6 * x / (5 + seen[f]) - shrink * w)
        for a in (0, 1):
            for b in (0, 1):
                model.pair[a][b] += rate * 20 * joint[a][b] / edges
    return model


@lru_cache(maxsize=1)
def trained() -> Model:
    return train(labelled_pages())


def main_text(html: str | None, model: Model) -> str:
    """The blocks that are more likely content than not, in page order."""
    page = Page(html or "")
    content, _ = model.marginals(page.nodes)
    texts = (" ".join("".join(parts).split()) for at, parts in page.blocks if content[at] > 0.5)
    return "\n\n".join(t for t in texts if t)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and its length ``n_chars``. A page without main
    text, or null, has an empty one. An existing column with the name of a
    result is replaced."""
    model = pages.sparkSession.sparkContext.broadcast(trained())

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x, model.value) for x in batch], index=batch.index, dtype=object)

    own = [c for c in pages.columns if c.lower() not in {"text", "n_chars"}]
    return pages.select(*own, text_of(html).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
