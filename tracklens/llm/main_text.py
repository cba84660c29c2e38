"""Main text of web pages, by a graphical model over each page's tree of blocks.

A block is main text, something else (menus, adverts, comments, ...), or a
frame around both. What it looks like speaks for one of these, and so does its
parent. Messages pass up and down the tree and give each block's probabilities
in the light of the whole page. Weights are learned from labelled pages by
maximum likelihood, with the same messages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklens.llm.html_pages import MARK, N_FEATURES, Page, labelled_page, parse
from tracklens.llm.text_arrays import column

TRAINING_PAGES = 400
FRAME, MAIN, OTHER = 0, 1, 2
_PAGES_AT_ONCE = 200


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Forest:
    """The blocks of several pages as arrays, level by level."""

    def __init__(self, pages: list[Page]):
        first = np.cumsum([0] + [len(p.parent) for p in pages])
        self.first = first
        self.parent = np.concatenate([np.array(p.parent) + (np.array(p.parent) >= 0) * f for p, f in zip(pages, first)])
        rows = [f for p in pages for f in p.features()]
        self.owner = np.repeat(np.arange(len(rows)), [len(f) for f in rows])
        self.feature = np.array([x for f in rows for x in f])
        self.starts = np.cumsum([0] + [len(f) for f in rows])[:-1]
        depth = np.zeros(len(rows), np.int64)
        for k, p in enumerate(self.parent.tolist()):
            depth[k] = depth[p] + 1 if p >= 0 else 0
        self.levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])

    def marginals(self, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each state of each block, and how often each pair of parent and child states is expected."""
        below = np.add.reduceat(weights[self.feature], self.starts)
        sent = np.zeros_like(below)
        for level in self.levels[:0:-1]:
            sent[level] = _log_sum(below[level][:, None, :] + ties, 2)
            np.add.at(below, self.parent[level], sent[level])
        whole, pairs = below.copy(), np.zeros((3, 3))
        for level in self.levels[1:]:
            rest = whole[self.parent[level]] - sent[level]
            both = rest[:, :, None] + ties + below[level][:, None, :]
            whole[level] = _log_sum(both, 1)
            both = np.exp(both - both.max((1, 2), keepdims=True))
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        whole = np.exp(whole - whole.max(1, keepdims=True))
        return whole / whole.sum(1, keepdims=True), pairs


def block_labels(page: Page) -> list[int]:
    """States of a labelled page's blocks: a mark holds for all below it; blocks above marks are frames."""
    states = []
    for name, parent in zip(page.names, page.parent):
        mark = name[-1] if MARK in name else ""
        states.append({"1": MAIN, "0": OTHER}.get(mark, states[parent] if parent >= 0 else FRAME))
    return states


@dataclass
class MainTextModel:
    weights: np.ndarray
    ties: np.ndarray

    def texts(self, pages: list[str]) -> list[str]:
        """Main text of each page: blocks more likely main text than not, in page order, white space as one space.

        A page without any block element is main text as a whole.
        """
        trees = [parse(p) for p in pages]
        if not trees:
            return []
        forest = Forest(trees)
        main = forest.marginals(self.weights, self.ties)[0][:, MAIN] > 0.5
        main[forest.first[:-1][np.diff(forest.first) == 1]] = True
        return [" ".join("".join(t if main[f + b] else " " for b, t, _ in tree.texts).split()) for tree, f in zip(trees, forest.first)]


def fit_main_text(labelled: Iterable[str], rounds: int = 150) -> MainTextModel:
    """Learn from pages whose blocks carry labels (see `labelled_page`)."""
    pages = [parse(p) for p in labelled]
    forest, states = Forest(pages), np.array([s for p in pages for s in block_labels(p)])
    seen = np.zeros((N_FEATURES, 3))
    np.add.at(seen, (forest.feature, states[forest.owner]), 1)
    child = np.flatnonzero(forest.parent >= 0)
    tied = np.zeros((3, 3))
    np.add.at(tied, (states[forest.parent[child]], states[child]), 1)
    parts = [np.zeros((N_FEATURES, 3)), np.zeros((3, 3))]
    squares = [np.full_like(p, 1e-6) for p in parts]
    for _ in range(rounds):
        likely, pairs = forest.marginals(*parts)
        expected = np.zeros_like(seen)
        np.add.at(expected, forest.feature, likely[forest.owner])
        for part, square, slope in zip(parts, squares, (seen - expected - 0.5 * parts[0], tied - pairs - 0.5 * parts[1])):
            square += slope * slope
            part += 0.5 * slope / np.sqrt(square)
    return MainTextModel(*parts)


@cache
def default_model() -> MainTextModel:
    """The model of `TRAINING_PAGES` made-up labelled pages."""
    return fit_main_text(map(labelled_page, range(TRAINING_PAGES)))


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """(page_id, url, text) for each row of `pages` (page_id, url, html). Null or empty html, and pages without main text: empty text."""
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _PAGES_AT_ONCE):
                batch = whole.slice(at, _PAGES_AT_ONCE)
                texts = model.texts([h or "" for h in column(batch, "html").to_pylist()])
                yield pa.record_batch([column(batch, "page_id"), column(batch, "url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
