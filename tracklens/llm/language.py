"""Language of whole texts: first the family, then the language within it.

Texts are frequencies of hashed letter groups. Linear support vector machines,
one for each pair of families and one for each pair of languages of a family,
are trained side by side, each in a task of its own, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import column, pieces

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
_BUCKETS = 2048
# Texts looked at together: the arrays made for them, many times their size, stay at a few MB.
_PIECE_BYTES, _PIECE_ROWS = 256 << 10, 256
# Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "pl", "cs", "sk", "uk", "bg", "sr", "hr", "sl"),
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes}

# Letters of ASCII without case, all other ASCII as one gap, other bytes as they are.
_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[:128] = 0
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix) for runs of whole texts: square roots of the shares of groups of two and three letters, length 1."""
    for row, end, data, bounds in pieces(texts, _PIECE_BYTES, _PIECE_ROWS):
        rows, kinds = end - row, _CLASS[data]
        owner = np.repeat(np.arange(rows, dtype=np.int64) * _BUCKETS, np.diff(bounds))
        counts = np.zeros(rows * _BUCKETS)
        group = kinds
        for k in (1, 2):
            if len(data) <= k:
                break
            group = group[:-1] * np.uint32(0x01000193) + kinds[k:] + np.uint32(k)
            bucket = (group * np.uint32(0x9E3779B1)) >> np.uint32(21)
            inside = owner[k:] == owner[:-k]
            counts += np.bincount((owner[k:] + bucket)[inside], minlength=len(counts))
        matrix = np.sqrt(counts.reshape(rows, _BUCKETS)).astype(np.float32)
        yield row, matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 12) -> np.ndarray:
    """Weights (bias last) of the linear support vector machine, by dual coordinate descent.

    One row at a time is widened to double precision, so that `x` is the only large array.
    """
    row = np.ones(x.shape[1] + 1)
    weights, alpha, norm = np.zeros(len(row)), np.zeros(len(x)), np.zeros(len(x))
    for i in range(len(x)):
        row[:-1] = x[i]
        norm[i] = (row * row).sum()
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            row[:-1] = x[i]
            step = min(max(alpha[i] - (y[i] * (row @ weights) - 1) / norm[i], 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * row
    return weights


@dataclass
class LanguageModel:
    """Languages with their families, and the separating weights of each pair (first name positive)."""

    languages: list[str]
    pairs: dict[tuple[str, str], np.ndarray]

    def _pick(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index into `names` of each row's winner, and how sure its closest duel was (0 to 1)."""
        margins = np.zeros((len(x), len(names), len(names)))
        for a, b in combinations(range(len(names)), 2):
            w = self.pairs[names[a], names[b]]
            margins[:, a, b] = x @ w[:-1] + w[-1]
            margins[:, b, a] = -margins[:, a, b]
        won = (margins > 0).sum(2) + 1e-3 * np.tanh(margins.sum(2))
        best = won.argmax(1)
        duels = margins[np.arange(len(x)), best]
        duels[np.arange(len(x)), best] = np.inf
        return best, 1 / (1 + np.exp(-4 * np.clip(duels.min(1), -50, 50)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families = sorted({_FAMILY.get(c, c) for c in self.languages})
        family, sure = self._pick(x, families)
        names = np.empty(len(x), object)
        for k, name in enumerate(families):
            rows = np.flatnonzero(family == k)
            own = [c for c in self.languages if _FAMILY.get(c, c) == name]
            best, score = self._pick(x[rows], own)
            names[rows] = np.array(own, object)[best]
            sure[rows] *= score
        return names, sure


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about `per_language` different texts of each language from `labelled` (text, lang).

    Rows without label or text are left out. The sample is drawn by a hash of
    the text, so it is the same in each run; a repeated text counts once.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["n"] for r in known.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    families = sorted({_FAMILY.get(c, c) for c in languages})
    duels = [*combinations(families, 2)]
    for name in families:
        duels += combinations([c for c in languages if _FAMILY.get(c, c) == name], 2)
    if not duels:
        return LanguageModel(languages, {})
    share = F.create_map(*(F.lit(v) for c in languages for v in (c, min(1.0, per_language / counts[c]))))
    drawn = known.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    sample = drawn.groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = column(batch, "lang").to_pylist()
            for row, x in features(column(batch, "text")):
                rows = [(k, 1 if names[0] == a else -1, x[i].tobytes()) for i in range(len(x)) for c in [langs[row + i]]
                        for k, (a, b) in enumerate(duels) for names in [{a, b} & {c, _FAMILY.get(c, c)}] if names for names in [[*names]]]
                yield pa.record_batch([pa.array([r[j] for r in rows], t) for j, t in enumerate((pa.int32(), pa.int32(), pa.binary()))], ["duel", "side", "x"])

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [("side", "ascending"), ("x", "ascending")])).combine_chunks()
        x = np.frombuffer(rows["x"].chunk(0).buffers()[2], np.float32, len(rows) * _BUCKETS).reshape(len(rows), _BUCKETS)
        return pa.table({"duel": rows["duel"][:1], "weights": [_separate(x, rows["side"].to_numpy())]})

    fitted = sample.mapInArrow(cases, "duel int, side int, x binary").groupBy("duel").applyInArrow(train, "duel int, weights array<double>").collect()
    empty = np.zeros(_BUCKETS + 1)
    found = {duels[r["duel"]]: np.array(r["weights"]) for r in fitted}
    return LanguageModel(languages, {pair: found.get(pair, empty) for pair in duels})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` (text and any other columns) with lang_pred and score (0 to 1).

    Null texts, texts without a letter, and all texts under a model without
    languages get `und` and score 0.
    """
    given = [c for c in docs.columns if c not in ("lang_pred", "score")]
    marked = docs.select(*given, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = column(batch, "_letters").to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            for row, x in features(column(batch, "text")) if model.languages else ():
                rows = row + np.flatnonzero(letters[row: row + len(x)])
                names[rows], scores[rows] = model.predict(x[rows - row])
            yield pa.record_batch([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], [*given, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*given).schema)
    return marked.mapInArrow(run, f"{fields}, lang_pred string, score double")
