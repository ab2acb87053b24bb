"""Main text of web pages by classifying their text blocks.

A page is cut into flat blocks of text at its block elements.  A decision tree
sees the length and link density of each block and of its two neighbours, and
the kind of element around it, and keeps or drops the block.  It learns from a
small table of labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.labelled_pages import PAGES

# Comments, elements whose content is no text of the page, and tags.  A page
# cut off inside one of them loses the rest.
_MARKUP = re.compile(
    r"""(?isx)
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|svg|math|iframe|object|title|textarea|select|button)\b[^>]*>
      .*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*(?:>|\Z)
    | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)
    | <(?P<broken>/?[a-z][^>]*)(?:>|\Z)
    """
)

# Elements that don't end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter nobr picture
    progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
EMPTY = frozenset("area base col embed hr link meta param track".split())

# Elements whose end tag may be missing: what they end with at the latest.
OPEN_ENDED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# Kinds of surroundings.
MAIN, ASIDE, FORM = "main", "aside", "form"
KINDS = {"article": MAIN, "main": MAIN, "nav": ASIDE, "aside": ASIDE, "footer": ASIDE, "menu": ASIDE, "dialog": ASIDE, "form": FORM}

# Names and roles that authors give to what is not the main text.
_ASIDE_NAME = re.compile(
    r"""(?ix) \b(?:class|id|role)\s*=\s*(?:"[^"]*?|'[^']*?|) (?<![a-z0-9]) (?<!has[-_]) (?<!with[-_]) (?<!no[-_])
    (?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|footer
    |contentinfo|complementary|sidebar|widget|comments?|disqus|replies|cookies?|consent|gdpr|notices?|alert|popup|modal
    |dialog|newsletter|subscribe|signup|login|search|share|sharing|social|related|copyright|legal|disclaimer)
    (?![a-z0-9])"""
)


@dataclass
class Block:
    """A run of text between two block elements."""

    surroundings: Counter
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def text_blocks(page: str) -> list[tuple[str, list[float]]]:
    """Text and own features of every block of a page that holds any.

    Character references are decoded once and white space becomes single
    spaces; ``br`` is white space, other inline elements are not.
    """
    found: list[tuple[str, list[float]]] = []
    opened: list[tuple[str, str | None]] = []
    names, kinds = Counter(), Counter()
    block, in_link, at = Block(kinds, False), False, 0

    def ended(heading: bool = False) -> Block:
        text = block.text()
        if text:
            words = text.count(" ") + 1
            density = min(len("".join(block.linked).split()) / words, 1.0)
            here = [kinds[k] > 0 for k in (ASIDE, FORM, MAIN)]
            found.append((text, [*map(float, here), float(block.heading), density, words]))
        return Block(kinds, heading)

    def close(tag: str) -> None:
        while names[tag]:
            name, kind = opened.pop()
            names[name] -= 1
            kinds[kind] -= 1
            if name == tag:
                break

    def add(text: str) -> None:
        text = html.unescape(text)
        block.parts.append(text)
        if in_link:
            block.linked.append(text + " ")

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            block.parts.append(" ")
        elif tag == "a":
            in_link = not match["close"] and "href" in match["attributes"].lower()
        elif tag and tag not in INLINE:
            block = ended(tag in HEADINGS and not match["close"])
            if match["close"]:
                close(tag)
            elif tag not in EMPTY:
                if opened and opened[-1][0] == "p":
                    close("p")
                # An item ends where the next one begins, unless a list inside it has begun.
                within = next((n for n, _ in reversed(opened) if n == tag or n in OPEN_ENDED[tag]), "") if tag in OPEN_ENDED else ""
                if within == tag:
                    close(tag)
                kind = KINDS.get(tag)
                if tag == "header" and not kinds[MAIN]:
                    kind = ASIDE
                if tag not in ("html", "body") and _ASIDE_NAME.search(match["attributes"]):
                    kind = ASIDE
                opened.append((tag, kind))
                names[tag] += 1
                kinds[kind] += 1
    if at < len(page):
        add(page[at:])
    ended()
    return found


def block_features(blocks: list[list[float]]) -> np.ndarray:
    """Own features of the blocks of a page, and link density and words of the
    block before and after (0 at the ends)."""
    own = np.array(blocks, float).reshape(len(blocks), 6)
    around = np.zeros((len(own) + 2, 2))
    around[1:-1] = own[:, 4:]
    return np.hstack([own, around[:-2], around[2:]])


@dataclass(frozen=True)
class Tree:
    """A node of a decision tree: a leaf when it has no branches."""

    share: float
    feature: int = 0
    bound: float = 0.0
    branches: tuple[Tree, Tree] | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Share of wanted blocks in the leaf of every row."""
        out = np.full(len(x), self.share)
        if self.branches:
            low = x[:, self.feature] <= self.bound
            out[low], out[~low] = self.branches[0].predict(x[low]), self.branches[1].predict(x[~low])
        return out


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
    """Decision tree that splits where the Gini impurity falls most, of equal
    splits by the first feature."""
    share = float(y.mean())
    best = (len(y) * share * (1 - share) - 1e-9, 0, 0.0)
    for feature in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= bound
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            best = min(best, (impurity, feature, float(bound)))
    if not best[2]:
        return Tree(share)
    low = x[:, best[1]] <= best[2]
    return Tree(share, best[1], best[2], (grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)))


def fit_block_tree(pages: list[str] = PAGES) -> Tree:
    """Learn from labelled pages (see ``labelled_pages``)."""
    features, labels = [], []
    for page in pages:
        lines = page.strip().splitlines()
        wanted = [line[0] == "+" for line in lines if line[0] in "+-"]
        blocks = text_blocks("".join(line.lstrip("+- ") for line in lines))
        if len(blocks) != len(wanted):
            raise ValueError(f"{len(wanted)} labels for {len(blocks)} blocks")
        features.append(block_features([own for _, own in blocks]))
        labels += wanted
    return grow(np.vstack(features), np.array(labels, float))


def extract_main_text(pages: DataFrame, page: str = "html", tree: Tree | None = None) -> DataFrame:
    """``pages`` with a column ``text``: the main text of the whole page, one
    line per block, in page order.

    Pages that are null or empty or hold no main text get an empty text.  An
    existing column ``text`` is replaced; all others stay.
    """
    tree = tree or fit_block_tree()

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for value in batch:
                blocks = text_blocks(value) if value else []
                keep = tree.predict(block_features([own for _, own in blocks])) >= 0.5
                texts.append("\n".join(text for (text, _), wanted in zip(blocks, keep) if wanted))
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", main_text(F.col(page)))
