"""Repeated passages: every byte of a text that a long string of an earlier document covers.

This is the part of a suffix array that matters up to a fixed length: which
positions begin with the same `length` bytes. Positions are named by their
first half, and doubled: two positions agree on the whole length when the
names at the position and half a length further agree. Spark sorts the names,
so equal ones meet, and a name that only one document has ends there.

Naming every byte of the corpus would move many times its size. Of each run of
neighbouring positions only one name is needed first: the smallest name of a
half that lies inside the string. Equal strings choose the same one, so a run
whose choice is met nowhere else holds nothing repeated. A run that is repeated
as a whole is settled at once; only runs of which a part may be repeated are
looked at position by position in the doubling step. No string is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import RollingHash, column, mixed, numbers, pieces
from tracklens.sources.scratch import Scratch

LENGTH = 50
_ROWS = "name long, run long, doc_id long, copy long, start int, n int"
_FOUND = "doc_id long, copy long, start int, n int, settled boolean"


def _rows(name, run, doc, copy, start, n) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, t) for x, t in zip(
        (name, run, doc, copy, start, n), (pa.int64(),) * 4 + (pa.int32(),) * 2)], ["name", "run", "doc_id", "copy", "start", "n"])


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each `width` neighbours."""
    step = 1
    while 2 * step <= width:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    return np.minimum(h[: len(h) - (width - step)], h[width - step:]) if width > step else h


def _first_only(name, run, doc, copy, start, n):
    """Rows of the smallest doc_id of each run stay as they are; of a later document, the run is known to be repeated (name 0)."""
    order = np.lexsort((doc, run))
    new = np.append(True, run[order][1:] != run[order][:-1]) if len(run) else np.empty(0, bool)
    first = doc[order][new][np.cumsum(new) - 1]
    later = np.empty(len(run), bool)
    later[order] = doc[order] > first
    return later


def _settled(doc, copy, start, n, length):
    """Repeated stretches as rows of name 0: neighbouring ones joined; they spread over the tasks by document."""
    order = np.lexsort((start, copy, doc))
    doc, copy, start, n = doc[order], copy[order], start[order], n[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (start[1:] > start[:-1] + n[:-1])) if len(doc) else np.empty(0, bool)
    at = np.flatnonzero(new)
    end = np.maximum.reduceat(start + n, at) if len(at) else start
    return doc[at], copy[at], start[at], end - start[at]


def _named_runs(length: int):
    """Runs of positions that choose the same half-length string, each with the name of that string and of the run's whole text."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(column(batch, "doc_id").is_valid())
            ids, copies = numbers(column(batch, "doc_id")), numbers(column(batch, "copy"))
            for row, end_row, data, bounds in pieces(column(batch, "text")):
                if len(data) < length:
                    continue
                rolling = RollingHash(data)
                chosen = _least(rolling.windows(half), length - half + 1)
                new = np.append(True, chosen[1:] != chosen[:-1])
                new[bounds[:-1][bounds[:-1] < len(new)]] = True
                stops = bounds[1:] - length + 1
                new[stops[(stops > 0) & (stops < len(new))]] = True
                start = np.flatnonzero(new)
                end = np.append(start[1:], len(new))
                owner = np.searchsorted(bounds, start, side="right") - 1
                fits = start + length <= bounds[owner + 1]
                start, end, owner = start[fits], end[fits], owner[fits]
                name, whole = chosen[start] | np.uint64(1), rolling.ranges(start, end + length - 1)
                doc, copy, at, n = ids[row + owner], copies[row + owner], start - bounds[owner], end - start
                later = _first_only(name, whole, doc, copy, at, n)
                yield _rows(*(x[~later] for x in (name, whole, doc, copy, at, n)))
                done = _settled(*(x[later] for x in (doc, copy, at, n)), length)
                yield _rows(np.zeros(len(done[0]), np.int64), mixed(done[0].astype(np.uint64)), *done)
    return run


def _doubled(length: int):
    """Each position of the open runs, named by the two halves that begin there and half a length further."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = numbers(column(batch, "doc_id")), numbers(column(batch, "copy"))
            runs = column(batch, "runs")
            for row, end_row, data, bounds in pieces(column(batch, "text")):
                part = runs.slice(row, end_row - row)
                size = part.value_lengths().to_numpy(zero_copy_only=False)
                flat = part.flatten()
                first, n = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                owner = np.repeat(np.repeat(np.arange(end_row - row), size), n)
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
                rolling, begin = RollingHash(data), bounds[owner] + at
                left, right = rolling.ranges(begin, begin + half), rolling.ranges(begin + length - half, begin + length)
                name, whole = left | np.uint64(1), mixed(left) ^ right
                rows = (name, whole, ids[row + owner], copies[row + owner], at, np.ones(len(at), np.int64))
                later = _first_only(*rows)
                yield _rows(*(x[~later] for x in rows))
                done = _settled(*(x[later] for x in rows[2:]), length)
                yield _rows(np.zeros(len(done[0]), np.int64), mixed(done[0].astype(np.uint64)), *done)
    return run


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of (name, run, doc_id): runs of later documents are repeated; the first document's stays open
    if other documents have other runs of its name, and ends if none has."""
    def cut(name, run, doc, copy, start, n):
        if not len(name):
            return
        new_name = np.append(True, name[1:] != name[:-1])
        new_run = new_name | np.append(True, run[1:] != run[:-1])
        later = (doc > doc[np.flatnonzero(new_run)[np.cumsum(new_run) - 1]]) | (name == 0)
        at = np.flatnonzero(new_name)
        several = (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at))[np.cumsum(new_name) - 1]
        # A name with one run only: its other documents repeat it as a whole.
        several &= (np.add.reduceat(new_run.astype(np.int64), at) > 1)[np.cumsum(new_name) - 1]
        keep = later | several
        yield pa.record_batch([pa.array(doc[keep]), pa.array(copy[keep]), pa.array(start[keep].astype(np.int32)),
                               pa.array(n[keep].astype(np.int32)), pa.array(later[keep])], ["doc_id", "copy", "start", "n", "settled"])

    held = [np.empty(0, np.int64)] * 6
    for batch in batches:
        rows = [np.concatenate([h, numbers(c).astype(np.int64)]) for h, c in zip(held, batch.columns)]
        if len(rows[0]):
            last = int(np.searchsorted(rows[0], rows[0][-1])) if rows[0][-1] else len(rows[0])
            held = [x[last:] for x in rows]
            yield from cut(*(x[:last] for x in rows))
    yield from cut(*held)


def _rank(rows: DataFrame) -> DataFrame:
    key = F.when(F.col("name") == 0, F.col("run")).otherwise(F.col("name"))
    return rows.repartition(key).sortWithinPartitions("name", "run", "doc_id").mapInArrow(_ranked, _FOUND)


def _without(texts: DataFrame, length: int) -> DataFrame:
    """Cut the removed stretches out of each text's bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, runs in zip(column(batch, "doc_id"), column(batch, "text"), column(batch, "runs")):
                raw = (text.as_py() or "").encode()
                spans = np.empty((0, 2), np.int64)
                if runs.is_valid and len(runs.values):
                    start, n = (runs.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate((start + n + length - 1)[order])
                    new = np.append(True, start[1:] > end[:-1])
                    spans = np.stack([start[new], np.append(end[:-1][new[1:]], end[-1])], 1)
                at, kept = 0, []
                for a, b in spans.tolist():
                    kept.append(raw[at:a])
                    at = b
                rest = b"".join([*kept, raw[at:]])
                out.append((doc.as_py(), len(raw), len(raw) - len(rest), len(spans), rest.decode("utf-8", "replace"), hashlib.sha256(rest).hexdigest()))
            kinds = (pa.int64(),) * 4 + (pa.string(),) * 2
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            yield pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names)
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, scratch: Scratch, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256) for each row of `docs` (doc_id, text).

    A byte goes if a string of `length` bytes around it also starts in a
    document with a smaller doc_id. n_spans counts the removed stretches, kept
    is the text left (a character cut in half shows as a replacement sign) and
    kept_sha256 the digest of its bytes. Null texts are empty. Rows that share
    a doc_id do not take from each other, and rows without one stay whole.
    """
    texts = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("copy"), "text")
    first = scratch.save(_rank(texts.mapInArrow(_named_runs(length), _ROWS)), "runs")
    runs = lambda rows: rows.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    open_ = texts.join(runs(first.where("not settled")), ["doc_id", "copy"])
    second = scratch.save(_rank(open_.mapInArrow(_doubled(length), _ROWS)).where("settled"), "positions")
    found = runs(first.where("settled").union(second))
    found = found.select(F.col("doc_id").alias("id"), F.col("copy").alias("of"), "runs")
    return _without(texts.join(found, (F.col("doc_id") == F.col("id")) & (F.col("copy") == F.col("of")), "left").select("doc_id", "text", "runs"), length)
