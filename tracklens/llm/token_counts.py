"""Tokens of each section of a text, from one encoding of the whole text.

Encoding sections alone would count other tokens than the model sees, since
tokens reach over section borders. So the whole text is encoded once, its
tokens are laid over the text, and each token is charged to one section: the
one that holds most of its bytes, the earlier one if two hold as many, or with
rule "first" the one in which it begins.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import byte_view, column
from tracklens.llm.tokenizing import TextEncoder

RULES = ("most", "first")


def _token_bytes(encoder: TextEncoder) -> np.ndarray:
    """Bytes that each id stands for. Byte-level tokens spell a byte as one character; special ones stand as they are."""
    sizes = np.zeros(encoder.size, np.int64)
    special = {s.decode() for s in encoder.special}
    for token, k in encoder.tokenizer.get_vocab(with_added_tokens=True).items():
        sizes[k] = len(token.encode()) if token in special else len(token)
    return sizes


def _charge(starts: np.ndarray, size: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token: `borders` are where sections begin, in order; tokens are given by first byte and size."""
    first = np.searchsorted(borders, starts, side="right") - 1
    if rule == "first" or not len(starts):
        return first
    last = np.searchsorted(borders, starts + size - 1, side="right") - 1
    # Almost all tokens lie in one section. Of the others, compare the bytes in each section they touch.
    for k in np.flatnonzero(last > first):
        inside = np.append(borders[first[k]: last[k] + 1], starts[k] + size[k])
        inside[0] = starts[k]
        first[k] += int(np.diff(inside).argmax())
    return first


def _given_sections(batch: pa.RecordBatch, row: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of sections of each text, and where they all begin: in characters of their text and in bytes of all texts."""
    own = [s.values.to_numpy() if s.is_valid and len(s.values) else np.zeros(1, np.int64) for s in column(batch, "sections").slice(row, len(bounds) - 1)]
    many = np.array([len(s) for s in own])
    # Characters begin at bytes that do not continue one.
    character = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    before = np.searchsorted(character, bounds)
    borders = character[np.minimum(np.concatenate(own) + np.repeat(before[:-1], many), np.repeat(before[1:], many))]
    borders[np.cumsum(many) - many] = bounds[:-1]
    return many, np.concatenate(own).astype(np.int64), borders


def _lines(batch: pa.RecordBatch, row: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for the lines of each text; a line ends with its line end."""
    ends = np.flatnonzero(data == 10)
    many = np.diff(np.searchsorted(ends, bounds)) + 1
    borders = np.sort(np.concatenate([bounds[:-1], ends + 1]))
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return many, before[borders] - np.repeat(before[bounds[:-1]], many), borders


def _token_counts(docs: DataFrame, tokenizer: str, rule: str, divide: Callable) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        if not encoder.bytewise:
            raise ValueError(f"{os.path.basename(tokenizer)} is not a byte-level tokenizer")
        sizes = _token_bytes(encoder)
        for batch in batches:
            ids_of_docs = column(batch, "doc_id")
            for row, n, ids in encoder.encode(column(batch, "text")):
                many, starts, borders = divide(batch, row, *byte_view(column(batch, "text").slice(row, len(n))))
                size = sizes[ids]
                charged = _charge(np.append(0, np.cumsum(size))[:-1], size, borders, rule)
                counts = np.bincount(charged, minlength=len(borders))
                section = np.arange(len(borders)) - np.repeat(np.cumsum(many) - many, many)
                owners = ids_of_docs.take(pa.array(row + np.repeat(np.arange(len(n)), many)))
                yield pa.record_batch([owners, pa.array(section.astype(np.int32)), pa.array(starts), pa.array(counts)],
                                      ["doc_id", "section", "start", "n_tokens"])
    return docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, section int, start long, n_tokens long")


def section_token_counts(docs: DataFrame, tokenizer: str, rule: str = "most") -> DataFrame:
    """(doc_id, section, start, n_tokens) for each section of each row of `docs` (doc_id, text, sections).

    sections lists in ascending order where each section begins, in
    characters; the first begins with the text. The counts of a text add up to
    its number of tokens. Null text has no tokens; null or empty sections mean
    one section; several that begin at one place give all its tokens to the last.
    The tokenizer must be byte-level.
    """
    return _token_counts(docs.select("doc_id", "text", F.col("sections").cast("array<long>").alias("sections")), tokenizer, rule, _given_sections)


def line_token_counts(docs: DataFrame, tokenizer: str, rule: str = "most") -> DataFrame:
    """The same for each line of each row of `docs` (doc_id, text). Empty and null texts are one line without tokens."""
    return _token_counts(docs.select("doc_id", "text"), tokenizer, rule, _lines)
