"""Near-duplicate groups: every pair of texts whose word shingles overlap enough, joined exactly.

Texts are sets of shingles (runs of five words). Two texts of Jaccard
similarity s or more must share one of their first n - ceil(s * n) + 1
shingles in any common order, so only those are exchanged. The order puts
shingles that many texts share last, which keeps common passages out of the
exchange, and shingles that only one text has stay out as well. Texts that
meet under a shingle form a tile; within it, pairs must lie in one size band,
their hashed bitmaps must leave room for the overlap, and then the sorted
shingle arrays are intersected.

The aim is the groups, not all pairs. Large tiles are cut into blocks, whose
bitmaps are compared within a task. First each text names one partner; what
those links join is not compared again, and what they leave apart is compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.components import components, join_components
from tracklens.llm.hash_filter import hash_bitmap, maybe_held
from tracklens.llm.text_arrays import SHINGLE_BITS, column, mixed, numbers, shingles
from tracklens.sources.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BITMAP_WORDS = 32
# Sets of more shingles than LONG_SET also have a bitmap of LONG_WORDS words; the short one is full of noise for them.
LONG_SET = 1000
LONG_WORDS = 512
# Only the order of shingles, never the result, depends on these. Without common shingles a set's first ones have
# the lowest hashes, so only hashes below COUNTED are counted. A shingle is common when so many texts hold it, and
# the order knows at most so many common ones.
COUNTED = int(0.4 * (1 << SHINGLE_BITS))
COMMON = 16
COMMON_SHINGLES = 200_000
SMALL_TILE = 16
BLOCK_TEXTS = 2048

# Pairs whose bitmaps are compared at a time, 4 MB.
PAIRS_AT_A_TIME = 1 << 14

_PROFILE = "doc_id long, n_shingles long, set_id long, bits binary"


def _set_ids(rows: int, owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit id of each row's set; equal sets have equal ids."""
    n = np.bincount(owner, minlength=rows)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes.astype(np.uint64)))])
    ends = np.cumsum(n)
    return n, mixed(total[ends] - total[ends - n] + n.astype(np.uint64)).view(np.int64)


def _bitmaps(rows: int, owner: np.ndarray, hashes: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """A bitmap for each row's set, in which each shingle flips one bit."""
    bit = hashes.astype(np.uint64) % np.uint64(64 * words)
    maps = np.zeros(rows * words, np.uint64)
    np.bitwise_xor.at(maps, owner * words + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return maps.view(np.int64).reshape(rows, words)


def _packed(maps: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    ends = np.arange(len(maps) + 1, dtype=np.int32) * np.int32(maps.itemsize * maps.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(maps), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(maps))])


def _unpacked(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)


def _profiles(width: int):
    """Size, id and bitmap of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, maps = (np.zeros((len(batch), *more), np.int64) for more in ((), (), (BITMAP_WORDS,)))
            for first, owner, hashes in shingles(column(batch, "text"), width):
                end = first + int(owner.max(initial=-1)) + 1
                sizes[first:end], sets[first:end] = _set_ids(end - first, owner, hashes)
                maps[first:end] = _bitmaps(end - first, owner, hashes)
            yield pa.record_batch([column(batch, "doc_id").cast(pa.int64()), pa.array(sizes), pa.array(sets), _packed(maps)],
                                  ["doc_id", "n_shingles", "set_id", "bits"])
    return run


def _different_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(size and id of each text's set, text of each shingle, its hash), where sets that repeat within the batch have no shingles."""
    known = np.empty(0, np.int64)
    for _, owner, hashes in shingles(column(batch, "text"), width):
        n, set_id = _set_ids(int(owner.max(initial=-1)) + 1, owner, hashes)
        _, once = np.unique(set_id, return_index=True)
        new = np.zeros(len(n), bool)
        new[once] = (n[once] > 0) & ~np.isin(set_id[once], known)
        known = np.concatenate([known, set_id[new]])
        keep = new[owner]
        yield np.where(new, n, 0), set_id, owner[keep], hashes[keep]


def _counted_shingles(width: int):
    """How many different texts of a batch hold each shingle with a hash below COUNTED."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes in _different_sets(batch, width):
                held, texts = np.unique(hashes[hashes < COUNTED], return_counts=True)
                yield pa.record_batch([pa.array(held), pa.array(texts)], ["shingle", "texts"])
    return run


def _first_shingles(width: int, percent: int, common: np.ndarray, rank: np.ndarray, shared):
    """The shingles under which a set must meet any set similar enough, but for those that no other set has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, set_id, owner, hashes in _different_sets(batch, width):
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    level = np.where(common[at] == hashes, rank[at], 0)
                    mixed_rows = np.bincount(owner, level, len(n)) > 0
                    part = np.flatnonzero(mixed_rows[owner])
                    order = part[np.lexsort((level[part], owner[part]))]
                    hashes[part] = hashes[order]
                place = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
                first = np.flatnonzero(place < (n - -(-percent * n // 100) + 1)[owner])
                first = first[(hashes[first] >= COUNTED) | maybe_held(shared.value, hashes[first])]
                yield pa.record_batch([pa.array(hashes[first]), pa.array(set_id[owner[first]]), pa.array(n[owner[first]])],
                                      ["shingle", "set_id", "n"])
    return run


def _arrays(width: int):
    """Each set with its sorted shingles and, if it is long, its long bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, owner, hashes in shingles(column(batch, "text"), width):
                n, set_id = _set_ids(int(owner.max(initial=-1)) + 1, owner, hashes)
                bounds = np.append(0, np.cumsum(n)).astype(np.int32)
                large = np.flatnonzero(n > LONG_SET)
                of = np.isin(owner, large)
                maps = _bitmaps(len(large), np.searchsorted(large, owner[of]), hashes[of], LONG_WORDS)
                ends = np.append(0, np.cumsum(n > LONG_SET) * LONG_WORDS).astype(np.int32)
                yield pa.record_batch([pa.array(set_id), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), pa.array(maps.reshape(-1))),
                                       pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes))], ["set_id", "n", "map", "shingles"])
    return run


def _side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))


def _with_room(percent: int):
    """Those of the pairs (a, b) whose bitmaps leave room for the overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = numbers(column(batch, "a_n")) + numbers(column(batch, "b_n"))
            differing = np.bitwise_count(_unpacked(column(batch, "a_bits")) ^ _unpacked(column(batch, "b_bits"))).sum(1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(_room(n, differing, percent)))
    return run


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    near = pairs.join(_side(sets, "a", "n", "bits"), "a").join(_side(sets, "b", "n", "bits"), "b")
    return near.mapInArrow(_with_room(percent), "a long, b long")


def _room(total: Column | np.ndarray, differing: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """Whether two sets of `total` shingles together can be similar enough with so many differing bits.

    |A and B| = (|A| + |B| - |A xor B|) / 2, and each differing bit needs a shingle that only one side has.
    """
    return (100 + percent) * (total - differing) >= 2 * percent * total


def _links(pairs: DataFrame, arrays: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose long bitmaps leave room for the overlap and whose arrays have enough in common."""
    near = pairs.join(_side(arrays, "a", "n", "map"), "a").join(_side(arrays, "b", "n", "map"), "b")
    differing = F.aggregate(F.zip_with("a_map", "b_map", lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0))), F.lit(0), lambda a, x: a + x)
    differing = F.when((F.size("a_map") > 0) & (F.size("b_map") > 0), differing).otherwise(0)
    pairs = near.where(_room(F.col("a_n") + F.col("b_n"), differing, percent)).select("a", "b")
    both = pairs.join(_side(arrays, "a", "shingles"), "a").join(_side(arrays, "b", "shingles"), "b")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return both.where(100 * shared >= percent * (F.size("a_shingles") + F.size("b_shingles") - shared)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, scratch: Scratch, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, the text's own
    included. Texts that are null or without words have no shingles and link
    with nothing. Rows that repeat a text link with each other; rows without
    doc_id keep their size and get no component of their own.
    """
    texts = docs.select("doc_id", "text")
    members = scratch.save(texts.mapInArrow(_profiles(width), _PROFILE), "profiles")
    counts = scratch.save(texts.mapInArrow(_counted_shingles(width), "shingle long, texts long").groupBy("shingle")
                          .agg(F.sum("texts").alias("texts")).where("texts > 1"), "counts")
    shared = docs.sparkSession.sparkContext.broadcast(hash_bitmap(counts, "shingle"))
    seen = counts.where(F.col("texts") >= COMMON).orderBy(F.desc("texts"), "shingle").limit(COMMON_SHINGLES).toArrow().sort_by("shingle")
    common, texts_of = (np.asarray(seen.column(c), np.int64) for c in ("shingle", "texts"))
    rank = 1 + (4 * np.log2(texts_of)).astype(np.int64)

    met = scratch.save(texts.mapInArrow(_first_shingles(width, percent, common, rank, shared), "shingle long, set_id long, n long").distinct(), "met")
    tiles = met.join(met.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1"), "shingle")
    large = tiles.where(F.col("size") > SMALL_TILE)
    # A small tile's members, by size: each meets those after it.
    member = F.array_sort(F.collect_list(F.struct("n", "set_id")))
    small = tiles.where(F.col("size") <= SMALL_TILE).groupBy("shingle").agg(member.alias("members"))
    pairs = (small.select("members", F.posexplode("members").alias("place", "x"))
             .select("x", F.explode(F.expr("slice(members, place + 2, size(members))")).alias("y"))
             .where(f"100 * x.n >= {percent} * y.n")
             .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())

    sets = scratch.save(members.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")), "sets")
    pairs = scratch.save(_possible(pairs, sets, percent), "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).union(large.select("set_id")).distinct().withColumnRenamed("a", "set_id")
    one = sets.join(wanted, "set_id", "left_semi").select("doc_id")
    arrays = scratch.save(texts.join(one, "doc_id", "left_semi").mapInArrow(_arrays(width), "set_id long, n long, map array<long>, shingles array<long>"), "arrays")

    # Each set first meets one partner; what these links join needs no further comparison.
    links = scratch.save(_links(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), arrays, percent), "first-links")
    label = components(links, scratch, "first-groups")
    rest = (pairs.join(label.toDF("a", "of_a"), "a", "left").join(label.toDF("b", "of_b"), "b", "left")
            .where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"))
    label = join_components(label, scratch.save(_links(rest, arrays, percent), "links"), scratch, "groups")
    groups = _join_large_tiles(large, label, sets, arrays, scratch, percent)
    scratch.drop("counts", "met", "sets", "pairs", "arrays")

    joined = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    lowest = joined.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("lowest"))
    return joined.join(lowest, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"))


def _compared(percent: int, first_only: bool):
    """Pairs of different components in two blocks whose sizes and bitmaps leave room for the overlap: all, or one for each text."""
    def run(block: pa.Table) -> pa.Table:
        own, other = (numbers(column(block, c).combine_chunks()) for c in ("own", "other"))
        ids, n, component = (numbers(column(block, c).combine_chunks()) for c in ("set_id", "n", "component"))
        maps = _unpacked(block.column("bits"))
        # Rows of the largest component need no turn of their own: every other row meets them.
        _, of, members = np.unique(component, return_inverse=True, return_counts=True)
        most = of == members.argmax() if len(ids) else of > 0
        turns, a, b = np.flatnonzero(~most), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        step = max(1, PAIRS_AT_A_TIME // max(1, len(ids)))
        for k in range(0, len(turns), step):
            i = turns[k:k + step, None]
            near = (other == own[i]) & (own == other[i]) & (of != of[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
            if not first_only:
                near &= most | (ids > ids[i])
            i, j = np.nonzero(near)
            i = turns[k + i]
            near = _room(n[i] + n[j], np.bitwise_count(maps[i] ^ maps[j]).sum(1, dtype=np.int64), percent)
            i, j = i[near], ids[j[near]]
            if first_only:
                order = np.lexsort((j, i))
                order = order[np.diff(i[order], prepend=-1) > 0]
                i, j = i[order], j[order]
            a.append(j), b.append(ids[i])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _join_large_tiles(large: DataFrame, labels: DataFrame, sets: DataFrame, arrays: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """The components `labels` (node, component), joined by the links found in the large tiles.

    Every two blocks of a tile meet in a task of their own, unless the tile
    holds one component. The last time no pair is left out.
    """
    tasks = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At first each text takes part in its largest tile only.
    main = large.groupBy("set_id", "n").agg(F.max(F.struct("size", "shingle")).alias("tile")).select("tile.shingle", "set_id", "n")
    whole = large.select("shingle", "set_id", "n")
    for turn, tiles, first_only in (("main", main, True), ("one", whole, True), ("all", whole, False)):
        at = tiles.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        apart = at.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                          F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks")).where("lo < hi").select("shingle", "blocks")
        rows = at.join(apart, "shingle").withColumn("own", F.expr("pmod(xxhash64(set_id), blocks)"))
        rows = rows.join(sets.select("set_id", "bits"), "set_id").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        # The work grows with the square of a block's rows, so small partitions are not to be joined.
        rows = rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).repartition(tasks, "shingle", "i", "j")
        pairs = rows.groupBy("shingle", "i", "j").applyInArrow(_compared(percent, first_only), "a long, b long").distinct()
        labels = join_components(labels, scratch.save(_links(pairs, arrays, percent), f"links-{turn}"), scratch, f"tiles-{turn}")
    return labels
