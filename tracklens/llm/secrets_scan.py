"""Secrets in texts: known forms by pattern, and random strings by a battery of statistical tests.

A run of token characters is held to be random if its letters are spread
evenly over the alphabet of its encoding, in no order. Short runs can look
random by chance, so each also has the probability that written text changes
between small letters, capitals, digits and signs as often; false discoveries
are bounded over all runs of like length in the table.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import column
from tracklens.sources.scratch import Scratch

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# One of these is part of every name that ASSIGN looks for.
ASSIGN_NAMES = ("passw", "secret", "token", "api")
LEAST_ASSIGNED = 12
# Every access key and hexadecimal string of these lengths lies within a run.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

LEAST_RANDOM = 20  # characters; no test tells shorter strings from text
LEAST_P = 0.001  # a random string fails each test this rarely
FALSE_DISCOVERIES = 0.01
# How often written text, identifiers and paths included, changes the class of character at most.
TEXT_CHANGES = 0.2
MOST_SURPRISE = 1000

_LOWER, _UPPER, _DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
# From the smallest alphabet to the largest; a run is read in the first that has all its characters.
ENCODINGS = {
    "hex": _DIGITS + "abcdef", "upper hex": _DIGITS + "ABCDEF", "base32": _UPPER + "234567", "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER, "base62": _UPPER + _LOWER + _DIGITS, "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_CLASSES = str.maketrans(_LOWER + _UPPER + _DIGITS, "a" * 26 + "A" * 26 + "0" * 10)
_SCHEMA = ("doc_id long, known array<struct<start:long,kind:int,end:long>>, "
           "runs array<struct<start:long,end:long,encoding:string,band:int,surprise:int,random:boolean>>")


def _tail(z: float) -> float:
    """Probability that a normal value exceeds z."""
    return math.erfc(z / math.sqrt(2)) / 2


def uniformity_p(at: np.ndarray, letters: int) -> float:
    """Chi-squared test: probability that random letters repeat as much as the letters `at` of an alphabet."""
    n, free = len(at), letters - 1
    chi = letters / n * float((np.bincount(at, minlength=letters).astype(float) ** 2).sum()) - n
    return _tail(((max(chi, 0) / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))


def runs_p(at: np.ndarray, letters: int) -> float:
    """Runs test: probability that random letters change between the halves of the alphabet as rarely or as often."""
    n = len(at) - 1
    changes = int(np.count_nonzero(np.diff(2 * at >= letters)))
    return 2 * _tail(max(0.0, abs(changes - n / 2) - 0.5) / math.sqrt(n / 4))


def serial_p(at: np.ndarray) -> float:
    """Serial correlation: probability that neighbours among random letters are as alike or as unlike."""
    x = at - at.mean()
    spread = float((x * x).sum())
    return 2 * _tail(abs(float((x[1:] * x[:-1]).sum())) / spread * math.sqrt(len(at))) if spread else 0.0


def text_surprise(run: str) -> int:
    """-10 * log10 of a bound on the probability that written text changes the class of character as often."""
    classes = run.translate(_CLASSES)
    n = len(run) - 1
    share = sum(a != b for a, b in zip(classes, classes[1:])) / n
    if share <= TEXT_CHANGES:
        return 0
    rest = (1 - share) * math.log((1 - share) / (1 - TEXT_CHANGES)) if share < 1 else 0.0
    return min(MOST_SURPRISE, int(10 * n * (share * math.log(share / TEXT_CHANGES) + rest) / math.log(10)))


def encoding(run: str) -> str | None:
    held = set(run)
    return next((name for name, letters in ENCODINGS.items() if held <= set(letters)), None)


def is_random(run: str, name: str | None) -> bool:
    """Whether `run` passes all tests in the alphabet of the encoding `name`."""
    if name is None:
        return False
    letters = ENCODINGS[name]
    at = np.array([letters.index(c) for c in run])
    return min(uniformity_p(at, len(letters)), runs_p(at, len(letters)), serial_p(at)) >= LEAST_P


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str | None, int, int, bool]]]:
    """Known secrets (start, kind, end) in order, and the other long runs with the outcome of the tests."""
    known, runs, low = [], [], text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        known = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    assigned = sorted((start, end) for start, _, end in known)
    for run in RUN.finditer(text):
        inside = [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text, *run.span())]
        known += inside
        start, end = run.start(), run.start() + len(run[0].rstrip("="))
        while assigned and assigned[0][1] <= start:
            assigned.pop(0)
        if not inside and end - start >= LEAST_RANDOM and not (assigned and assigned[0][0] < end):
            value = text[start:end]
            name, surprise = encoding(value), text_surprise(value)
            runs.append((start, end, name, (end - start).bit_length(), surprise, surprise > 0 and is_random(value, name)))
    return sorted(known), runs


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    tested = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("encoding", pa.string()), ("band", pa.int32()),
                                 ("surprise", pa.int32()), ("random", pa.bool_())]))
    for batch in batches:
        found = [scan(text.as_py() or "") for text in column(batch, "text")]
        known = [[dict(zip(("start", "kind", "end"), s)) for s in k] for k, _ in found]
        runs = [[dict(zip(("start", "end", "encoding", "band", "surprise", "random"), r)) for r in rs] for _, rs in found]
        yield pa.record_batch([column(batch, "doc_id").cast(pa.int64()), pa.array(known, spans), pa.array(runs, tested)], ["doc_id", "known", "runs"])


def least_surprise(tested: list[tuple[int, int, bool, int]], rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Per band of lengths the least surprise at which at most `rate` of the runs called random are text.

    `tested` has (band, surprise, random, number of runs). This is the
    Benjamini-Hochberg rule, in which only runs that pass the tests are discoveries.
    """
    runs, random = Counter(), {}
    for band, surprise, passed, n in tested:
        runs[band] += n
        if passed:
            random.setdefault(band, Counter())[surprise] += n
    least = {}
    for band, found in random.items():
        called = 0
        for surprise in sorted(found, reverse=True):
            called += found[surprise]
            if runs[band] * 10 ** (-surprise / 10) <= rate * called:
                least[band] = surprise
    return least


def find_secrets(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, secrets) for each row of `docs` (doc_id, text): array of (start, kind, end, encoding) in order of start, then kind.

    Kinds are the places in KINDS: assigned values, access keys and
    hexadecimal strings by their form, then random strings, which overlap none
    of the others. Places count characters, ends are exclusive. Null and empty
    texts have no secrets. Which strings count as random depends on all rows
    given, as the share of false ones is bounded over the table.
    """
    found = scratch.save(docs.select("doc_id", "text").mapInArrow(_scan_batches, _SCHEMA), "scanned")
    # A few bands of lengths times at most MOST_SURPRISE values.
    tested = found.select(F.inline("runs")).groupBy("band", "surprise", "random").count().collect()
    least = least_surprise([tuple(r) for r in tested])
    called = F.filter("runs", lambda r: r["random"] & _any_band(r, least))
    secret = lambda s, kind, name: F.struct(s["start"].alias("start"), kind.cast("int").alias("kind"), s["end"].alias("end"), name.cast("string").alias("encoding"))
    return found.select("doc_id", F.array_sort(F.concat(
        F.transform("known", lambda s: secret(s, s["kind"], F.lit(None))),
        F.transform(called, lambda s: secret(s, F.lit(KINDS.index("random")), s["encoding"])))).alias("secrets"))


def _any_band(run, least: dict[int, int]):
    """Whether the run's surprise reaches what its band asks for."""
    reached = F.lit(False)
    for band, surprise in least.items():
        reached = reached | ((run["band"] == band) & (run["surprise"] >= surprise))
    return reached
