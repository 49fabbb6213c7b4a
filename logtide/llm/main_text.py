"""The main text of web pages: flat text blocks, classified by a decision tree.

A block is described by its own word count and link density, those of the blocks before and after it, and
where it stands on the page.  The tree is trained on a small table of labelled blocks.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from importlib.resources import files as package_files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import text_slices
from logtide.llm.html_blocks import ARTICLE, CHROME, FORM, MAIN, PLAIN, text_blocks

#: Places as the tree sees them: no part of the article, beside the article, anywhere on a page without one, in the article.
NO_PART, BESIDE, ANYWHERE, INSIDE = range(4)
#: An element marked as the article counts as such if it holds this share of the words outside menus and the like.
ARTICLE_SHARE = 0.4


class Tree(NamedTuple):
    """Node i asks whether feature[i] <= threshold[i] and goes on to low[i] or high[i]; a leaf has feature -1."""
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    answer: np.ndarray


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 8) -> Tree:
    """Fits a binary decision tree by Gini impurity; of equal splits the first feature and lowest threshold win."""
    nodes: list[list[float]] = []

    def grow(rows: np.ndarray, left: int) -> int:
        own, node = labels[rows], len(nodes)
        nodes.append([-1, 0, 0, 0, own.mean() >= 0.5])
        best = (len(own) * 2 * own.mean() * (1 - own.mean()) - 1e-9, -1, 0.0)
        for f in range(features.shape[1]) if left else []:
            values = features[rows, f]
            order = np.argsort(values, kind="stable")
            ranked, n = values[order], np.arange(1, len(rows))
            yes = np.cumsum(own[order])
            rest = yes[-1] - yes[:-1]
            impurity = 2 * (yes[:-1] * (1 - yes[:-1] / n) + rest * (1 - rest / (len(rows) - n)))
            impurity[ranked[1:] == ranked[:-1]] = np.inf
            at = int(np.argmin(impurity)) if len(impurity) else -1
            if at >= 0 and impurity[at] < best[0]:
                best = (impurity[at], f, (ranked[at] + ranked[at + 1]) / 2)
        if best[1] >= 0:
            below = features[rows, best[1]] <= best[2]
            nodes[node][:4] = [best[1], best[2], grow(rows[below], left - 1), grow(rows[~below], left - 1)]
        return node

    grow(np.arange(len(labels)), depth)
    feature, threshold, low, high, answer = zip(*nodes)
    return Tree(np.array(feature), np.array(threshold), np.array(low), np.array(high), np.array(answer, bool))


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    node = np.zeros(len(features), np.int64)
    while (inner := np.flatnonzero(tree.feature[node] >= 0)).size:
        at = node[inner]
        below = features[inner, tree.feature[at]] <= tree.threshold[at]
        node[inner] = np.where(below, tree.low[at], tree.high[at])
    return tree.answer[node]


def block_features(page: np.ndarray, words: np.ndarray, linked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One row per block: place, then words and link density of the block, the one before and the one after on its page."""
    own = np.column_stack([words, linked / np.maximum(words, 1)]).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (page[1:] == page[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.column_stack([places, own, before, after])


def relative_places(page: np.ndarray, words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The blocks' places seen from their page's article: the narrowest marked part that holds enough of its text."""
    def held(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(page, words * chosen, page.max(initial=0) + 1)[page]

    # A form with most of a page's text wraps the whole page.
    places = np.where((places == FORM) & (held(places == FORM) > held(places > CHROME)), PLAIN, places)
    seen, free = np.full(len(places), ANYWHERE), held(places > CHROME)
    for mark in (MAIN, ARTICLE):
        marked = held(places >= mark)
        seen = np.where((marked > 0) & (marked >= ARTICLE_SHARE * free), np.where(places >= mark, INSIDE, BESIDE), seen)
    return np.where(places <= CHROME, NO_PART, seen)


def default_tree() -> Tree:
    """The tree fitted on the labelled blocks that come with the package."""
    rows = list(csv.DictReader(package_files("logtide.llm").joinpath("page_blocks.csv").read_text().splitlines()))
    _, page = np.unique([r["page"] for r in rows], return_inverse=True)
    words, linked, places, labels = (np.array([int(r[c]) for r in rows]) for c in ("words", "linked", "place", "main"))
    return train_tree(block_features(page, words, linked, places), labels)


def page_texts(tree: Tree, pages: Sequence[str]) -> list[str]:
    """Each page's main blocks, one a line; empty if there is none."""
    blocks = [text_blocks(page) for page in pages]
    page = np.repeat(np.arange(len(pages)), [len(b) for b in blocks])
    words, linked, places = np.array([b[1:] for own in blocks for b in own], np.int64).reshape(-1, 3).T
    main = iter(classify(tree, block_features(page, words, linked, relative_places(page, words, places))).tolist())
    return ["\n".join([b.text for b in own if next(main)]) for own in blocks]


def with_main_text(pages: DataFrame, html: str = "html", into: str = "main_text", tree: Tree | None = None) -> DataFrame:
    """Adds each page's main text, read from its whole HTML; an existing column of that name is replaced.

    A null or empty page has an empty text.  Rows stay as they are otherwise, repeated ones included.
    """
    tree = tree or default_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, html):
                texts = page_texts(tree, [p or "" for p in part.column(html).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, into])

    kept = pages.drop(into) if into != html else pages
    return kept.mapInArrow(extract, kept.withColumn(into, F.lit("")).schema)
