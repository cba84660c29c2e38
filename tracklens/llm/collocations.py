"""Collocations: word sequences that occur together far more often than their parts.

Every run of up to four words is hashed with prefix polynomials. Hashes are
counted first; text is exchanged only for runs whose hash is frequent, with a
pointer to one occurrence. The text decides which of them are the same phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.hash_filter import hash_bitmap, maybe_held
from tracklens.llm.text_arrays import CHUNK_BYTES, LOWER, RollingHash, column, mixed, pieces, words
from tracklens.sources.scratch import Scratch

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase is dropped if a longer one accounts for so many percent of it.
CONTAINED_PERCENT = 80
UNDETERMINED = "und"

# Texts are looked at in stretches of about so many bytes, and phrases handed on in tables of about so many rows.
STRETCH_BYTES, STRETCH_ROWS = 1 << 20, 500
PHRASE_ROWS = 1 << 17

BREAKS = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
GAPS = BREAKS | np.isin(np.arange(256), list(b"\x20\x09"))


class Phrases:
    """The word runs of a few texts: where they stand in `text`, whose words are one space apart, and their hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        data = LOWER[data]
        self.start, end, first = words(data, bounds, GAPS)
        self.row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        breaks = np.cumsum(BREAKS[data])[self.start] if len(data) else self.start
        # Words in the same text and piece have the same number.
        self.piece = self.row + breaks
        kept = ~GAPS[data]
        data = np.where(kept, data, 0x20).astype(np.uint8)
        kept[end[end < len(data)]] = True
        at = np.append(0, np.cumsum(kept))
        self.text, self.begin, self.end = data[kept], at[self.start], at[end]
        self.hash, self.seeds = RollingHash(self.text), seeds

    def runs(self, size: int) -> np.ndarray:
        """First word of each run of `size` words within a piece."""
        n = max(0, len(self.piece) - size + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[size - 1:])

    def hashes(self, first: np.ndarray, size: int) -> np.ndarray:
        return mixed(self.hash.ranges(self.begin[first], self.end[first + size - 1]) + self.seeds[self.row[first]])


def _languages(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each row's language, its number in the batch, and a number that its hashes start from."""
    langs = column(batch, "lang").cast(pa.string()).fill_null(UNDETERMINED).dictionary_encode()
    seeds = np.array([zlib.crc32(x.encode()) * 0x9E3779B1 for x in langs.dictionary.to_pylist()], np.uint64)
    codes = langs.indices.to_numpy()
    return langs.cast(pa.string()), codes, seeds[codes]


def _stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Short runs of rows, as looking at texts copies them."""
    return (batch.slice(at, STRETCH_ROWS) for at in range(0, len(batch), STRETCH_ROWS))


def _hash_counts(sizes: tuple[int, ...], bits):
    """How often each run's hash occurs; runs of three words and more only where every pair of words is frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _stretches(whole)):
            *_, seeds = _languages(batch)
            for row, end, data, bounds in pieces(column(batch, "text"), STRETCH_BYTES):
                found, seen = Phrases(data, bounds, seeds[row:end]), []
                for size in sizes:
                    first = found.runs(size)
                    for pair in range(size - 1 if size > 2 else 0):
                        first = first[maybe_held(bits.value, found.hashes(first + pair, 2))]
                    seen.append(found.hashes(first, size))
                hashes, n = np.unique(np.concatenate(seen), return_counts=True)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])
    return run


def _frequent(docs: DataFrame, sizes: tuple[int, ...], bits, least: int) -> np.ndarray:
    """Bitmap of the hashes that occur at least `least` times."""
    counts = docs.mapInArrow(_hash_counts(sizes, bits), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return hash_bitmap(counts, "hash")


def _same(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the `length` bytes from a and from b are equal, looked at in steps of bounded memory."""
    same, ends, i = np.ones(len(a), bool), np.cumsum(length), 0
    while i < len(a):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + CHUNK_BYTES)))
        of = np.repeat(np.arange(i, j), length[i:j])
        step = np.arange(len(of)) - np.repeat(ends[i:j] - length[i:j] - (ends[i - 1] if i else 0), length[i:j])
        same[of[text[a[of] + step] != text[b[of] + step]]] = False
        i = j
    return same


def _summed(parts: list[pa.Table]) -> list[pa.RecordBatch]:
    """One row per language and phrase, with the first of its occurrences."""
    whole = pa.concat_tables(parts).group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("n", "sum"), ("doc_id", "first"), ("start", "first")]).rename_columns(["lang", "phrase", "n", "doc_id", "start"])
    return whole.set_column(1, "phrase", whole["phrase"].cast(pa.string())).combine_chunks().to_batches()


def _phrases(batch: pa.RecordBatch, most: int, bitmap: np.ndarray) -> Iterator[pa.Table]:
    """Text, count and one occurrence of each run whose hash is in the bitmap; without a phrase, the words of each text."""
    ids, (langs, codes, seeds) = column(batch, "doc_id").cast(pa.int64()), _languages(batch)

    def table(row, phrase, n, start):
        return pa.table({"lang": langs.take(pa.array(row)), "phrase": phrase, "n": n, "doc_id": ids.take(pa.array(row)), "start": start})

    for row, end, data, bounds in pieces(column(batch, "text"), STRETCH_BYTES):
        found = Phrases(data, bounds, seeds[row:end])
        yield table(np.arange(row, end), pa.nulls(end - row, pa.binary()), np.bincount(found.row, minlength=end - row), np.zeros(end - row, np.int64))
        for size in range(1, most + 1):
            first = found.runs(size)
            hashes = found.hashes(first, size)
            frequent = maybe_held(bitmap, hashes)
            first, hashes = first[frequent], hashes[frequent]
            while len(first):
                _, one, of = np.unique(hashes, return_index=True, return_inverse=True)
                begin, length = found.begin[first], found.end[first + size - 1] - found.begin[first]
                # Runs that share a hash but not the text wait for the next turn.
                same = (length == length[one[of]]) & (codes[row + found.row[first]] == codes[row + found.row[first[one[of]]]])
                same[same] = _same(found.text, begin[same], begin[one[of[same]]], length[same])
                ends = np.append(0, np.cumsum(length[one])).astype(np.int32)
                chars = np.arange(ends[-1]) + np.repeat(begin[one] - ends[:-1], length[one])
                phrase = pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(found.text[chars])])
                at = first[one]
                yield table(row + found.row[at], phrase, np.bincount(of[same], minlength=len(one)), found.start[at] - bounds[found.row[at]])
                first, hashes = first[~same], hashes[~same]


def _counted_phrases(most: int, bits):
    """`_phrases`, summed up over many texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for found in (table for batch in batches for part in _stretches(batch) for table in _phrases(part, most, bits.value)):
            parts.append(found)
            rows += len(found)
            if rows > PHRASE_ROWS:
                yield from _summed(parts)
                parts, rows = [], 0
        if parts:
            yield from _summed(parts)
    return run


def frequent_phrases(docs: DataFrame, most: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, n, at): how often each run of up to `most` words occurs in a language, if at least `least` times.

    `at` (doc_id, start) is one occurrence, start its byte in the text. A row
    with a null phrase has the number of all words of the language. Runs never
    cross punctuation or line ends. Null texts are empty, null languages `und`.
    """
    docs, context = docs.select("doc_id", "text", "lang"), docs.sparkSession.sparkContext
    bits = _frequent(docs, (1, 2), None, least)
    if most > 2:
        bits = bits | _frequent(docs, tuple(range(3, most + 1)), context.broadcast(bits), least)
    counted = docs.mapInArrow(_counted_phrases(most, context.broadcast(bits)), "lang string, phrase string, n long, doc_id long, start long")
    return (counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "start")).alias("at"))
            .where((F.col("n") >= least) | F.col("phrase").isNull()))


def collocations(docs: DataFrame, scratch: Scratch, top: int = 2000, most: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score, at): each language's `top` phrases of two to `most` words.

    a is the phrase's count, l and r those of its two parts at the weakest
    cut, n all words of the language. The score is 2000000 * a / (l + r),
    rounded down: 1000000 if the parts occur only together. Phrases that
    mostly occur inside a longer one are left out. See `frequent_phrases` for
    what counts as a phrase, and for `at`.
    """
    phrases = scratch.save(frequent_phrases(docs, most, least), "phrases")
    totals = phrases.where("phrase is null").select("lang", F.col("n").alias("total"))
    phrases = phrases.where("phrase is not null")
    split = phrases.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (split.select("lang", "phrase", F.col("n").alias("a"), "at", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("left", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("right", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "at")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    longer = (split.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(20, 0)) < {CONTAINED_PERCENT} * cast(a as decimal(20, 0))")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score", "at"))
