"""Benchmark decontamination: words of documents that repeat a passage of a benchmark item.

A passage is a window of ten consecutive item words (a shorter item is one
window). A window is the set of its three-word shingles at their places. The
shingles are ordered by how rare they are in the documents, and a window is
looked up by its rarest one only; it is absent wherever that one is absent.
What meets there is kept if the window fits into the document at that place,
and is then checked shingle by shingle, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklens.sources.scratch import Scratch

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# The items' shingles go to every task up to this many bytes; above, both sides are exchanged.
BROADCAST_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHOLE = " "


def plain_words(text: Column) -> Column:
    """The text's words, A-Z lower-cased, with one space between: runs of a-z, 0-9 and non-ASCII characters. Null: empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++", " ")
    return F.translate(F.trim(spaced), _UPPER, _LOWER)


def _count(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def _shingles(words: Column, width: int) -> Column:
    """All runs of `width` words, in order of their first word."""
    return F.regexp_extract_all(words, F.lit(rf"(?=([^ ]++{' [^ ]++' * (width - 1)}))[^ ]++"), F.lit(1))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(window_id, length, item_ids, shingles) for each different window."""
    words = F.split("words", " ")
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - window + 1, F.lit(1)))).alias("at")
    cut = items.select("item_id", plain_words(F.col("text")).alias("words")).withColumn("n", _count(F.col("words"))).where("n > 0")
    cut = cut.select("item_id", F.least("n", F.lit(window)).alias("length"), words.alias("words"), at)
    cut = cut.select("item_id", "length", F.array_join(F.slice("words", F.col("at"), F.col("length").cast("int")), " ").alias("words"))
    same = cut.groupBy("words", "length").agg(F.collect_set("item_id").alias("item_ids"))
    return same.select(F.xxhash64("words").alias("window_id"), "length", "item_ids", "words")


def benchmark_hits(docs: DataFrame, items: DataFrame, scratch: Scratch, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each row of `docs` (doc_id, text) against `items` (item_id, text).

    n_hit counts the document's words inside any occurrence of an item's
    window; item_ids are the items with an occurring window. Null and empty
    texts have no words and no hits; repeated rows are each judged alone, and
    repeated items count once. A row without id is judged like any other. An
    item without id marks words but is not named.
    """
    windows = scratch.save(_windows(items, window), "windows")
    widths = sorted(r[0] for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()) or [SHINGLE_WORDS]
    parts = [windows.where(F.least("length", F.lit(SHINGLE_WORDS)) == w).select(
        "window_id", "length", "item_ids", F.lit(w).alias("width"), F.posexplode(_shingles(F.col("words"), w)).alias("place", "shingle")) for w in widths]
    parts = scratch.save(_all(parts), "window-shingles")
    wanted = parts.select("shingle", "width").distinct().union(docs.sparkSession.createDataFrame([(_WHOLE, 0)], "shingle string, width int"))
    size = wanted.agg(F.sum(F.length("shingle") * 2 + 64)).first()[0]
    sent = size <= BROADCAST_BYTES
    # Rows without id are told from one with id 0 by `copy`, which no join loses.
    id_or_zero = F.coalesce("doc_id", F.lit(0).cast(dict(docs.dtypes)["doc_id"]))

    # Each text also has one row for itself, so that one pass gives both its length and what it shares with the items.
    # Where both sides are exchanged, these rows would all meet under one key, so they stay out of the join.
    texts = docs.select(id_or_zero.alias("doc_id"), F.xxhash64("text", F.col("doc_id").isNull()).alias("copy"), F.col("doc_id").isNull().alias("nameless"),
                        plain_words(F.col("text")).alias("words"))
    texts = texts.select("doc_id", "copy", "nameless", _count(F.col("words")).alias("n_words"), "words")
    whole = F.array(F.lit(_WHOLE)) if sent else F.array().cast("array<string>")
    runs = [texts.select("doc_id", "copy", "nameless", "n_words", F.posexplode(
        F.concat(_shingles(F.col("words"), w), whole) if w == widths[0] else _shingles(F.col("words"), w)).alias("at", "shingle"))
        for w in widths]
    found = _all(runs).join(F.broadcast(wanted) if sent else wanted, "shingle")
    if not sent:
        found = found.unionByName(texts.select("doc_id", "copy", "nameless", "n_words", F.lit(0).alias("at"), F.lit(_WHOLE).alias("shingle"), F.lit(0).alias("width")))
    found = scratch.save(found, "shared")
    shared = found.where("width > 0").select("doc_id", "copy", "n_words", "at", "shingle").distinct()

    known = shared.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = parts.join(known, "shingle", "left")
    rarest = ranked.groupBy("window_id", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("first"), F.count("*").alias("size"))
    rarest = rarest.where("first.n > 0").select("window_id", "length", "size", "first.shingle", "first.place")
    fits = (F.col("at") >= F.col("place")) & (F.col("at") - F.col("place") + F.col("length") <= F.col("n_words"))
    maybe = shared.join(rarest, "shingle").where(fits).select("doc_id", "copy", "window_id", "length", "size", (F.col("at") - F.col("place")).alias("start"))
    steps = maybe.join(parts.select("window_id", "place", "shingle"), "window_id").withColumn("at", F.col("start") + F.col("place"))
    exact = steps.join(shared.select("doc_id", "copy", "at", "shingle"), ["doc_id", "copy", "at", "shingle"]).groupBy(
        "doc_id", "copy", "window_id", "length", "size", "start").agg(F.count("*").alias("n")).where("n = size")
    exact = scratch.save(exact.select("doc_id", "copy", "window_id", "length", "start"), "occurrences")

    spans = exact.groupBy("doc_id", "copy", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = F.max("end").over(Window.partitionBy("doc_id", "copy").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    hit = spans.withColumn("before", F.coalesce(before, F.lit(0))).groupBy("doc_id", "copy").agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "before"), F.lit(0))).alias("n_hit"))
    named = exact.select("doc_id", "copy", "window_id").distinct().join(windows.select("window_id", F.explode("item_ids").alias("item_id")), "window_id")
    named = named.groupBy("doc_id", "copy").agg(F.collect_set("item_id").alias("item_ids"))
    marks = hit.join(named, ["doc_id", "copy"], "left")
    every = found.where("width = 0").select("doc_id", "copy", "nameless", "n_words")
    return every.join(marks, ["doc_id", "copy"], "left").select(
        F.when(~F.col("nameless"), F.col("doc_id")).alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def _all(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.union(frame)
    return first
