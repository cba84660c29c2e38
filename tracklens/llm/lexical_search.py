"""Ranked lexical search: the best documents for each of a set of items, by exact integer scores.

The items' vocabulary is small, so each document shrinks to its terms within
it. A tile of items by terms times a tile of terms by documents is one dense
matrix product. Its sums stay below 2**53, where float64 counts exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import LOWER, RollingHash, column, numbers, pieces, words
from tracklens.sources.scratch import Scratch

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Items are searched in blocks of about so many bytes of text, each with its own pass over the documents.
ITEM_BLOCK_BYTES = 16 << 20

TILE_ITEMS, TILE_TERMS, TILE_DOCS = 256, 1024, 2048
# An impact is below 10**6, so a tile's sums are below TILE_TERMS * LARGEST_WEIGHT * 10**6 < 2**53.
LARGEST_WEIGHT = 1 << 23


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, number of terms of each row, hash of each term) of runs of whole texts."""
    for row, _, data, bounds in pieces(texts):
        data = LOWER[data]
        start, end, first = words(data, bounds, BETWEEN_TERMS)
        yield row, np.diff(first), RollingHash(data).ranges(start, end)


def _postings(vocabulary: np.ndarray):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = column(batch, "doc_id").cast(pa.int64())
            for row, n, names in _terms(column(batch, "text")):
                at = np.minimum(np.searchsorted(vocabulary, names), len(vocabulary) - 1)
                known = vocabulary[at] == names
                owner = np.repeat(np.arange(len(n)), n)
                held, times = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                bounds = np.searchsorted(held, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.record_batch([ids.slice(row, len(n)), pa.array(n),
                                       pa.ListArray.from_arrays(pa.array(bounds), pa.array(held % len(vocabulary))),
                                       pa.ListArray.from_arrays(pa.array(bounds), pa.array(times))], ["doc_id", "n", "terms", "times"])
    return run


def _placed(terms: np.ndarray, term: np.ndarray, other: np.ndarray, value: np.ndarray, width: int) -> np.ndarray:
    """The dense tile of `terms` by `width` that holds `value` at (term, other)."""
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    here = terms[at] == term
    tile = np.zeros((len(terms), width))
    tile[at[here], other[here]] = value[here]
    return tile


def tile_scores(items: tuple[np.ndarray, ...], docs: tuple[np.ndarray, ...], n_items: int, n_docs: int) -> np.ndarray:
    """Sum of weight times impact over the terms that item and document share, exact in 64-bit integers.

    `items` is (item, term, weight) and `docs` is (document, term, impact), each pair once. Weights above
    LARGEST_WEIGHT are added in several products.
    """
    item, term, weight = items
    doc, held, impact = docs
    total = np.zeros((n_items, n_docs), np.int64)
    while len(item):
        part, used = np.minimum(weight, LARGEST_WEIGHT), np.unique(term)
        for k in range(0, len(used), TILE_TERMS):
            terms = used[k: k + TILE_TERMS]
            total += (_placed(terms, term, item, part, n_items).T @ _placed(terms, held, doc, impact, n_docs)).astype(np.int64)
        more = weight > part
        item, term, weight = item[more], term[more], (weight - part)[more]
    return total


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (item, score, no doc_id, doc_id), each item's first k: highest score, then smallest doc_id, null last."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < k]


def _best(entries: tuple[np.ndarray, ...], weights: np.ndarray, n_items: int, n_texts: int, n_terms: int, k: int):
    """Each item's k best documents of a task."""
    item, term, times = entries
    cuts = np.searchsorted(item, np.arange(0, n_items + TILE_ITEMS, TILE_ITEMS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((4, 0), np.int64) for _ in cuts[1:]]
        for whole in batches:
            for batch in (whole.slice(at, TILE_DOCS) for at in range(0, len(whole), TILE_DOCS)):
                ids, n = column(batch, "doc_id"), numbers(column(batch, "n"))
                missing, ids = np.asarray(ids.is_null()).astype(np.int64), numbers(ids)
                held, tf = column(batch, "terms"), numbers(column(batch, "times").flatten())
                doc = np.repeat(np.arange(len(n)), numbers(held.value_lengths()))
                length = 100 - 75 + (75 * n * n_texts) // n_terms
                impact = (1_000_000_000 * tf) // (1000 * tf + 8 * length[doc])
                for tile, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    one = item[a:b] - tile * TILE_ITEMS, term[a:b], weights[term[a:b]] * times[a:b]
                    scores = tile_scores(one, (doc, numbers(held.flatten()), impact), TILE_ITEMS, len(n))
                    # All that tie with the k-th best go on, as the order among them is by doc_id.
                    least = np.partition(scores, -k, axis=1)[:, -k] if len(n) > k else np.zeros(TILE_ITEMS, np.int64)
                    i, d = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                    new = np.stack([i + tile * TILE_ITEMS, scores[i, d], missing[d], ids[d]])
                    best[tile] = _first(np.concatenate([best[tile], new], axis=1), k)
        for found in best:
            yield pa.record_batch([pa.array(found[0]), pa.array(found[3], mask=found[2] > 0), pa.array(found[1])], ["item", "doc_id", "score"])
    return run


def best_documents(docs: DataFrame, items: DataFrame, scratch: Scratch, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of `items` (item_id, text), its k best rows of `docs` (doc_id, text).

    A term counts more the fewer texts hold it; repeats within a text count
    less and less, and less in long texts. Only scores above 0 are returned,
    equal ones by doc_id, null last. Equal rows of `items` are one item, rows
    that differ are searched one by one; those without known terms find
    nothing. Every row of `docs` counts, repeated ones too.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    found = [_search(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), scratch, f"block-{b}", k) for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search(docs: DataFrame, items: DataFrame, scratch: Scratch, name: str, k: int) -> DataFrame:
    """`best_documents` for items that fit in memory."""
    block = items.where("text is not null").toArrow().combine_chunks()
    terms = list(_terms(block["text"].combine_chunks())) if len(block) else []
    owner = np.concatenate([row + np.repeat(np.arange(len(n)), n) for row, n, _ in terms] or [np.empty(0, np.int64)])
    vocabulary, at = np.unique(np.concatenate([h for *_, h in terms] or [np.empty(0, np.uint64)]), return_inverse=True)
    if not len(vocabulary):
        empty = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
        return empty.where("false")
    pairs, times = np.unique(owner * len(vocabulary) + at, return_counts=True)
    entries = pairs // len(vocabulary), pairs % len(vocabulary), times

    postings = scratch.save(docs.select("doc_id", "text").mapInArrow(
        _postings(vocabulary), "doc_id long, n long, terms array<long>, times array<long>"), f"{name}-postings")
    n_texts, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    best = scratch.save(postings.mapInArrow(_best(entries, weights, len(block), n_texts, n_terms, k), "item long, doc_id long, score long"), f"{name}-best")
    scratch.drop(f"{name}-postings")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ids = items.sparkSession.createDataFrame(pa.table({"item": np.arange(len(block)), "item_id": block["item_id"]}))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score")
