"""Token files: the ids of all texts in canonical Huffman code, in blocks that decode on their own.

A file set is a folder with two Parquet tables. `code` has the code length of
each id, which is all that a canonical code needs. `blocks` has one row per
block: its place in the order of doc_id, the texts in it with their numbers of
ids, the code bits, and the bit offset of every 512th id, so that reading can
start there and many stretches are decoded side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import column
from tracklens.llm.tokenizing import TextEncoder
from tracklens.sources.scratch import Scratch

STRETCH = 512
END_ID = 0
_BLOCK = "shard int, block int, doc_ids array<long>, lengths array<long>, {} "
_BLOCKS = _BLOCK.format("bits binary, checkpoints array<long>")


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol in the best prefix code without codes over `limit` bits (package-merge). Count 0: no code."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weight = counts[used].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        both = np.concatenate([weight, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(used))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    bits, take = np.zeros(len(used), np.uint8), 2 * len(used) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        bits[:n] += 1
        take = 2 * (take - n)
    lengths[used] = bits
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.most = int(self.lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        width = np.int64(1) << (self.most - self.lengths[order])
        first = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = first >> (self.most - self.lengths[order])
        # What the next `most` bits can be, and the id and length they begin with.
        self.table = np.zeros(1 << self.most, np.int64)
        self.table[: width.sum()] = np.repeat(order << 6 | self.lengths[order], width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits and the checkpoints."""
        size = self.lengths[ids]
        at = np.cumsum(size) - size
        if not len(ids):
            return b"", at
        value = self.codes[ids].astype(np.uint64) << (64 - size - (at & 31)).astype(np.uint64)
        word = at >> 5
        start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        words[word[start]] += np.add.reduceat(value >> np.uint64(32), start)
        words[word[start] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), start)
        return words.astype(">u4").tobytes()[: -(-int(at[-1] + size[-1]) // 8)], at[::STRETCH]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The first `n` ids. All stretches advance together, one id a step."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.int64)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        out = np.zeros((STRETCH, len(checkpoints)), np.uint32)
        at, mask = checkpoints.astype(np.int64).copy(), (1 << self.most) - 1
        for k in range(min(STRETCH, n)):
            if k and n - (len(checkpoints) - 1) * STRETCH == k:
                at = at[:-1]
                if not len(at):
                    break
            found = self.table[ahead[at >> 3] >> (32 - self.most - (at & 7)) & mask]
            out[k, : len(at)] = found >> 6
            at += found & 63
        return out.T.reshape(-1)[:n]


def _token_blocks(tokenizer: str, end_id: int, kind: str):
    """Blocks of ids as plain numbers. One task holds consecutive texts, so its number and the block's give the order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = TextEncoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            docs = column(batch, "doc_id").cast(pa.int64())
            for row, n, ids in encoder.encode(column(batch, "text")):
                ids = np.insert(ids, np.cumsum(n), end_id).astype(kind)
                yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([block], pa.int32()), _lists(docs.slice(row, len(n))),
                                       _lists(pa.array(n + 1)), pa.array([ids.tobytes()], pa.binary())], ["shard", "block", "doc_ids", "lengths", "ids"])
                block += 1
    return run


def _lists(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _counts(size: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in column(batch, "ids"):
                total += np.bincount(np.frombuffer(ids.as_py(), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])
    return run


def _coded(lengths: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for k, ids in enumerate(column(batch, "ids")):
                bits, points = code.encode(np.frombuffer(ids.as_py(), kind))
                yield pa.record_batch([*batch.slice(k, 1).columns[:4], pa.array([bits], pa.binary()), _lists(pa.array(points))],
                                      ["shard", "block", "doc_ids", "lengths", "bits", "checkpoints"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, scratch: Scratch, end_id: int = END_ID) -> None:
    """Encode every text of `docs` (doc_id, text), with `end_id` after each, and write the file set to `path`.

    Texts stand in ascending order of doc_id (null first), rows of one doc_id
    in an order that depends on their text only. A null or empty text is its
    `end_id` alone. The code is made from the counts of all ids, which are no
    more than the tokenizer has.
    """
    size = max(TextEncoder(tokenizer).size, end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    texts = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    plain = scratch.save(texts.mapInArrow(_token_blocks(tokenizer, end_id, kind), _BLOCK.format("ids binary")), "ids")
    counts = np.zeros(size, np.int64)
    for row in plain.mapInArrow(_counts(size, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts, max(16, int(np.count_nonzero(counts)).bit_length() + 1))
    code = docs.sparkSession.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int")
    code.coalesce(1).write.parquet(f"{path}/code")
    plain.mapInArrow(_coded(lengths, kind), _BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    scratch.drop("ids")


def _read(spark: SparkSession, path: str, each: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """One row per text of a file set: doc_id, start, n_tokens and what `each` makes of a block's lengths and ids."""
    code = spark.read.schema("id int, bits int").parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.uint8)
    for row in code:
        lengths[row["id"]] = row["bits"]
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # Ids before each block: those of earlier shards (one row per shard) and of earlier blocks in the shard.
    own = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = lambda w, o: F.coalesce(F.sum("n").over(w.orderBy(o).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = own.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", earlier(Window.partitionBy(), "shard").alias("before"))
    starts = own.select("shard", "block", earlier(Window.partitionBy("shard"), "block").alias("inside")).join(shards, "shard").select(
        "shard", "block", (F.col("before") + F.col("inside")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Code(lengths)
        for batch in batches:
            for k in range(len(batch)):
                docs, n, bits, points = (column(batch, c)[k] for c in ("doc_ids", "lengths", "bits", "checkpoints"))
                n = n.values.to_numpy()
                ids = decoder.decode(bits.as_py(), points.values.to_numpy(), int(n.sum()))
                same = lambda c: pa.array(np.full(len(n), column(batch, c)[k].as_py(), np.int32))
                yield pa.record_batch([same("shard"), same("block"), docs.values, pa.array(np.cumsum(n) - n), pa.array(n), each(n, ids)],
                                      ["shard", "block", "doc_id", "inside", "n_tokens", "value"])

    texts = blocks.mapInArrow(run, f"shard int, block int, doc_id long, inside long, n_tokens long, value {kind}")
    return texts.join(starts, ["shard", "block"]).select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "value")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each text; start counts the ids of all texts before it."""
    lists = lambda n, ids: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(ids.astype(np.int32)))
    return _read(spark, path, lists, "array<int>").withColumnRenamed("value", "ids")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for each text: the checksum of its ids as little-endian 32-bit numbers."""
    def sums(n: np.ndarray, ids: np.ndarray) -> pa.Array:
        raw, end = memoryview(ids.astype("<u4").tobytes()), np.append(0, 4 * np.cumsum(n))
        return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(end[:-1], end[1:])], pa.int64())
    return _read(spark, path, sums, "long").withColumnRenamed("value", "ids_crc32")
