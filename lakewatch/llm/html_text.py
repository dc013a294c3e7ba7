"""Main text of web pages by boosted trees over the elements of a page.

Every block element gets features: the density of text and links below it, the
words of its class and id, its depth and its siblings. Trees judge whether it
holds main text. Elements are then chosen together: one can only be kept if the
element around it is kept too, and the choice with the highest total wins.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.html_layouts import MAIN_NAMES, SIDE_PARTS, compose_page

TRAINING_PAGES = 700
TREES, DEPTH, RATE, BINS = 60, 4, 0.2, 32
# Elements whose content is never text of the page, and those without content.
HIDDEN = {"head", "title", "select", "textarea", "iframe", "object", "button"}
# Elements that can stand in a head; any other start tag, or text, ends an open one.
HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template", "head", "html"}
RAW = {"textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "math", "mrow", "mi", "mn", "mo", "mtext", "mfrac",
          "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover", "munderover", "mstyle",
          "semantics"}
# Hidden elements that can stand in the middle of a paragraph; they are passed over whole.
ASIDE = {"script", "style", "template", "noscript", "svg", "annotation", "annotation-xml"}
# A start tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "td", "th", "body", "html"}
TAG_GROUPS = [{"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"},
              {"ul", "ol", "li", "dl", "dt", "dd"}, {"article", "main"}, {"div", "section"},
              {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"},
              {"table", "tr", "td", "th", "tbody"}, {"body", "html"}]
MAIN_WORDS = {w for name in MAIN_NAMES for w in name.split("-") if w}
SIDE_WORDS = [{w for name in names for w in name.split("-") if w} for _, names in SIDE_PARTS.values()]
# A quote only opens a value right after "="; a tag still open at the end of a page ends there.
# Nothing is tried twice, so that broken pages take no longer than whole ones.
TOKEN = re.compile(r"""<!--(.*?)(?:-->|\Z)
                   |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
                   |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Element:
    """A block element; ``parts`` are its own pieces of text and ``None`` at each child."""

    tag: str
    parent: int
    depth: int
    words: set[str] = field(default_factory=set)
    chars: int = 0
    linked: int = 0
    marks: int = 0
    below: int = 0
    place: int = 0
    children: int = 0
    side: bool = False


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order and blocks of text with their element's number."""
    elements, blocks = [Element("html", -1, 0)], []
    open_tags: list[tuple[str, int]] = [("html", 0)]
    count = Counter()  # open tags by name, so that an end tag without a start isn't searched for
    text: list[str] = []
    linked = hidden = 0
    side, at = 0, 0

    def flush() -> None:
        owner = open_tags[-1][1]
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append((owner, words))

    def close(position: int) -> None:
        nonlocal linked, hidden
        flush()
        for tag, _ in open_tags[position:]:
            linked -= tag == "a"
            hidden -= tag in HIDDEN
            count[tag] -= 1
        del open_tags[position:]

    size = len(page)
    while at < size:
        match = TOKEN.search(page, at)
        piece = page[at:match.start() if match else size]
        if hidden and open_tags[-1][0] == "head" and piece.strip():
            close(len(open_tags) - 1)
        if piece and not hidden:
            text.append(piece)
            owner = elements[open_tags[-1][1]]
            length = len(piece) - piece.count(" ")
            owner.chars += length
            owner.linked += length * (linked > 0)
            owner.marks += piece.count(".") + piece.count(",")
        if not match:
            break
        at = match.end()
        comment, slash, tag, rest = match[1], match[2], (match[3] or "").lower(), match[4]
        if hidden and open_tags[-1][0] == "head" and tag and not slash and tag not in HEAD:
            close(len(open_tags) - 1)
        if comment is not None:
            side += (comment == "side") - (comment == "/side")
        elif not tag:
            continue
        elif slash:
            for position in range(len(open_tags) - 1, 0, -1) if count[tag] else ():
                if open_tags[position][0] == tag:
                    if tag in INLINE:
                        linked -= tag == "a"
                        count[tag] -= 1
                        del open_tags[position]
                    else:
                        close(position)
                    break
        elif tag in VOID or tag == "body" and count[tag]:
            text.append(" " if tag == "br" else "")
        elif tag in ASIDE:
            if not (tag == "svg" and rest.endswith("/")):
                end = re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.I).search(page, at)
                at = end.end() if end else size
        elif tag in INLINE:
            open_tags.append((tag, open_tags[-1][1]))
            count[tag] += 1
            linked += tag == "a"
        elif tag == "html":
            continue
        else:
            ends = ENDS.get(tag, set())
            closes = count["p"] or any(count[end] for end in ends)
            for position in range(len(open_tags) - 1, 0, -1) if closes else ():
                if open_tags[position][0] == "p" or open_tags[position][0] in ends:
                    close(position)
                    if open_tags[-1][0] not in INLINE and not ends:
                        break
                elif open_tags[position][0] in SCOPES:
                    break
            flush()
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else size
            parent = open_tags[-1][1]
            elements[parent].children += 1
            names = " ".join("".join(m) for m in NAMES.findall(rest or "")).lower()
            elements.append(Element(tag, parent, elements[parent].depth + 1,
                                    set(re.findall(r"[a-z]+", names)),
                                    place=elements[parent].children, side=side > 0))
            open_tags.append((tag, len(elements) - 1))
            count[tag] += 1
            hidden += tag in HIDDEN
    flush()
    return elements, blocks


def element_features(elements: list[Element]) -> np.ndarray:
    """One row of features per element, from its subtree, names, depth and siblings."""
    n = len(elements)
    own = np.array([(e.chars, e.linked, e.marks, 1) for e in elements], float)
    total = own.copy()
    for number in range(n - 1, 0, -1):
        total[elements[number].parent] += total[number]
    rows = np.zeros((n, 2 * len(TAG_GROUPS) + 2 * (len(SIDE_WORDS) + 1) + 13))
    names = np.zeros((n, len(SIDE_WORDS) + 1))
    kinds = np.zeros((n, len(TAG_GROUPS)))
    above = np.zeros_like(names)
    around = np.zeros_like(kinds)
    for number, e in enumerate(elements):
        kinds[number] = [e.tag in group for group in TAG_GROUPS]
        names[number] = [bool(e.words & MAIN_WORDS), *(bool(e.words & w) for w in SIDE_WORDS)]
        if number:
            above[number] = np.maximum(above[e.parent], names[e.parent])
            around[number] = np.maximum(around[e.parent], kinds[e.parent])
    parent = np.array([max(0, e.parent) for e in elements])
    siblings = np.array([elements[p].children for p in parent])
    place = np.array([e.place for e in elements])
    chars, links, marks, size = total.T
    page = max(1.0, chars[0])
    rest = [np.log1p(chars), np.log1p(own[:, 0]), links / np.maximum(1, chars), np.log1p(marks),
            np.log1p(size), chars / size, chars / page, chars / np.maximum(1, chars[parent]),
            np.array([e.depth for e in elements]), place, siblings - place,
            np.cumsum(own[:, 0]) / page, np.log1p(chars[parent] - chars)]
    rows[:] = np.hstack([kinds, around, names, above, np.array(rest).T])
    return rows


@dataclass
class Trees:
    """Boosted trees of equal depth: per level order, a feature and a threshold per node."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each element holds main text."""
        total, line = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[line, feature[node]] > threshold[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Gradient boosting on the logistic loss with binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.array([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T)])
    margin, inner = np.zeros(len(rows)), 2 ** DEPTH - 1
    features = np.zeros((TREES, inner), int)
    thresholds = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            cut = np.full((width, 2), -1)
            for f, bins in enumerate(binned):
                slot = (node - first) * BINS + bins
                g, h = (np.bincount(slot, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for w in (slope, bend))
                score = lambda a, b: a ** 2 / (b + 1)
                gain = (score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h)
                        - score(g[:, -1:], h[:, -1:]))[:, :len(edges[f])]
                if gain.shape[1]:
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(width), top] > best
                    best[better] = gain[np.arange(width), top][better]
                    cut[better] = np.stack([np.full(width, f), top], axis=1)[better]
            for number, (f, b) in enumerate(cut):
                if f >= 0:
                    features[tree, first + number] = f
                    thresholds[tree, first + number] = edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree][node]]
                                   > thresholds[tree][node])
        leaf = node - inner
        leaves[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (
            np.bincount(leaf, bend, inner + 1) + 1)
        margin += leaves[tree][leaf]
    return Trees(features, thresholds, leaves)


@functools.cache
def trained_trees(pages: int = TRAINING_PAGES, seed: int = 7) -> Trees:
    """The model fitted on ``pages`` composed pages.

    An element is positive if its subtree holds main text.
    """
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        elements, blocks = parse(compose_page(rng))
        holds = np.zeros(len(elements))
        for owner, _ in blocks:
            while owner >= 0 and not elements[owner].side and not holds[owner]:
                holds[owner] = 1
                owner = elements[owner].parent
        rows.append(element_features(elements))
        labels.append(holds)
    return fit_trees(np.vstack(rows), np.concatenate(labels))


def choose(elements: list[Element], margins: np.ndarray) -> np.ndarray:
    """Elements to keep: the highest total margin in which no kept one has a dropped parent."""
    value = margins.copy()
    for number in range(len(elements) - 1, 0, -1):
        value[elements[number].parent] += max(0.0, value[number])
    keep = np.zeros(len(elements), bool)
    for number, e in enumerate(elements):
        keep[number] = value[number] > 0 and (e.parent < 0 or keep[e.parent])
    return keep


def extract_texts(trees: Trees, pages: list[str | None]) -> list[str]:
    """Main text of each page: kept blocks in page order, a blank line between them."""
    parsed = [parse(page or "") for page in pages]
    margins = trees.margin(np.vstack([element_features(elements) for elements, _ in parsed]))
    texts, at = [], 0
    for elements, blocks in parsed:
        keep = choose(elements, margins[at:at + len(elements)])
        at += len(elements)
        texts.append("\n\n".join(words for owner, words in blocks if keep[owner]))
    return texts


def extract_main_text(pages: DataFrame, source: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page; all rows and other columns stay.

    A null or empty page, or one without main text, gives an empty text.
    """
    trees = trained_trees()

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([text for at in range(0, len(batch), 200)
                          for text in extract_texts(trees, batch.iloc[at:at + 200].tolist())],
                         dtype=object)

    return pages.withColumn(output, extract(F.col(source)))
