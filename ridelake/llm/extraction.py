"""Main text of web pages by gradient-boosted trees over the page's elements.

Every block element is described by its tag and attribute words and those
of the elements around it, its depth, the density of text and links in its
subtree, and its siblings. The trees give the log-odds that it holds main
text. The best choice for the page as a whole is then decoded from the
leaves up, under the rule that nothing inside a rejected element is kept,
so ancestors and descendants never contradict each other.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.boosting import BoostedTrees
from ridelake.llm.dom import Node, read_page
from ridelake.llm.layouts import MARK, invented_page

TRAINING_PAGES = 800
#: Words of class names, ids and roles, by what they tell of an element.
HINTS = {
    "main": "article articlebody body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation topnav pager pagination",
    "frame": "banner bar bottom contentinfo copyright footer header masthead site top",
    "side": "complementary popular recommended related side sidebar widget",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored sponsors",
    "notice": "alert consent cookie cookies dialog gdpr message modal notice paywall popup warning",
    "form": "login newsletter register search signup subscribe",
    "comment": "comment commentlist comments discussion disqus reader replies reply responses",
    "share": "author byline meta share sharing social tags",
}
_HINT = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
_TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "p", "ul", "li", "h1", "h2")
_TAG = {tag: i for i, tag in enumerate(_TAGS)} | {"ol": 10, "h3": 13, "h4": 13, "h5": 13, "h6": 13}
_WORD = re.compile(r"[A-Z]?[a-z]+")


@lru_cache(100_000)
def _hints(tag: str, values: str) -> np.ndarray:
    """Flags for an element's tag and for the kinds of words in its attributes."""
    out = np.zeros(len(_TAGS) + len(HINTS), np.float32)
    if tag in _TAG:
        out[_TAG[tag]] = 1
    for word in _WORD.findall(values):
        if word.lower() in _HINT:
            out[len(_TAGS) + _HINT[word.lower()]] = 1
    return out


def describe(nodes: list[Node]) -> np.ndarray:
    """One row of features for each element of a page, in page order."""
    n, place = len(nodes), {id(node): i for i, node in enumerate(nodes)}
    parent = np.array([place[id(x.parent)] if x.parent else 0 for x in nodes])
    own = np.array([_hints(x.tag, x.attribute("class", "id", "role", "itemprop", "aria-label")) for x in nodes])
    above = np.zeros_like(own)
    nearest = np.zeros(n)
    sums = np.array([[x.chars, x.linked, x.inline, 1, x.chars > 0, x.tag == "p"] for x in nodes], np.float64)
    alone = sums.copy()
    for i in range(1, n):
        p = parent[i]
        above[i] = np.maximum(above[p], own[p])
        # Which of the hints above is the nearest: the article's or a rejected part's.
        found = np.flatnonzero(own[p][_TELLING])
        nearest[i] = nearest[p] if not len(found) else 1 if found[0] < 3 else -1
    for i in range(n - 1, 0, -1):
        sums[parent[i]] += sums[i]
    chars, linked, inline, elements, texts, paragraphs = sums.T
    order, siblings = np.zeros(n), np.array([len(x.children) for x in nodes])[parent]
    for x in nodes:
        for k, child in enumerate(x.children):
            order[place[id(child)]] = k
    whole = max(chars[0], 1)
    numbers = np.stack([
        np.log1p(chars), np.log1p(alone[:, 0]), linked / np.maximum(chars, 1), chars / elements, inline / elements,
        np.log1p(elements), paragraphs / elements, np.log1p(paragraphs), texts / elements, chars / whole,
        np.array([x.depth for x in nodes]), np.log1p(siblings), order / np.maximum(siblings, 1),
        chars / np.maximum(chars[parent], 1), (linked / np.maximum(chars, 1))[parent], np.log1p(paragraphs[parent]),
        np.log1p(chars[parent]), nearest], axis=1)
    return np.concatenate([numbers, own, above], axis=1)


#: Places of the tags and hints that mark an article (the first three) or a part outside it.
_TELLING = np.array([_TAG["article"], _TAG["main"], len(_TAGS), _TAG["nav"], _TAG["footer"], _TAG["aside"], _TAG["form"],
                     *range(len(_TAGS) + 1, len(_TAGS) + len(HINTS))])


def choose(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The elements to keep: the most likely choice in which a kept element's parent is kept."""
    place = {id(node): i for i, node in enumerate(nodes)}
    gain = odds.astype(np.float64).copy()
    for i in range(len(nodes) - 1, 0, -1):
        gain[place[id(nodes[i].parent)]] += max(0.0, gain[i])
    kept = gain > 0
    for i in range(1, len(nodes)):
        kept[i] &= kept[place[id(nodes[i].parent)]]
    return kept


def train_extraction(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees fitted to the elements of invented pages."""
    features, labels = [], []
    for seed in range(pages):
        nodes, _ = read_page(invented_page(seed))
        main = np.array([MARK in x.attributes for x in nodes])
        main[0] = True
        features.append(describe(nodes))
        labels.append(main)
    return BoostedTrees().fit(np.concatenate(features), np.concatenate(labels).astype(np.float64))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page, its blocks joined by line ends."""
    read = [read_page(html) for html in pages]
    odds = model.score(np.concatenate([describe(nodes) for nodes, _ in read])) if read else []
    out, start = [], 0
    for nodes, blocks in read:
        kept = choose(nodes, odds[start:start + len(nodes)])
        start += len(nodes)
        keep = {id(node) for node, k in zip(nodes, kept) if k}
        out.append("\n".join(text for node, text in blocks if id(node) in keep))
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` of the article of each page.

    Reads the whole ``html``; null counts as empty and gives an empty text.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Other columns stay; columns
    named like the new ones and ``html`` go.
    """
    model = train_extraction()

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        rows = [x or "" for x in html]
        return pd.Series([t for a in range(0, len(rows), 200) for t in main_texts(rows[a:a + 200], model)], dtype=object)

    return (pages.drop("text", "n_chars").withColumn("text", extract("html")).drop("html")
            .withColumn("n_chars", F.char_length("text").cast("long")))
