"""Connected components of a graph given as links: in one pass where the links are few, else by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.sources.scratch import Scratch

# So many links, 16 MB, are joined in one task; more are contracted step by step.
FEW_LINKS = 1 << 20


def _lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that the partition's links reach from each node."""
    links = [np.stack([np.asarray(batch.column(c)) for c in ("a", "b")]) for batch in batches]
    nodes, ends = np.unique(np.concatenate(links or [np.empty((2, 0), np.int64)], 1), return_inverse=True)
    (a, b), low = ends.reshape(2, -1), np.arange(len(nodes))
    while len(a):
        # Each component hangs onto a smaller one that it has a link to, then all chains are shortened.
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low != low[low]).any():
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(nodes[low], pa.int64())], ["node", "component"])


def _state(edges: DataFrame):
    """Number and checksum of `edges`, to tell whether a step has changed them."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for each node of `links` (a, b): component is the smallest node that links reach.

    Beyond FEW_LINKS, each step hangs every node's neighbours onto the smallest
    of them; the links are a forest of stars after a number of steps that grows
    with the logarithm of the longest chain. Every step is a written table.
    Without links there are no rows.
    """
    edges = scratch.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    if edges.count() <= FEW_LINKS:
        found = scratch.save(edges.coalesce(1).mapInArrow(_lowest, "node long, component long"), f"{name}-1")
        scratch.drop(f"{name}-0")
        return found
    before, step = _state(edges), 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        hung = down.join(lowest, "a")
        small = hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", "m")).distinct()
        step += 1
        edges = scratch.save(small, f"{name}-{step}")
        now = _state(edges)
        scratch.drop(f"{name}-{step - 1}")
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def join_components(labels: DataFrame, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """What `components` returned as `labels`, after more `links` (a, b).

    Only links between different components are followed, each component as
    one node, so this costs far less than starting anew from all links.
    """
    end = lambda c: labels.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
    joined = components(links.join(end("a"), "a", "left").join(end("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")), scratch, name)
    if joined.isEmpty():
        return labels
    moved = labels.join(joined.toDF("component", "lowest"), "component", "left").select(
        "node", F.coalesce("lowest", "component").alias("component"))
    return scratch.save(moved.union(joined.join(labels, "node", "left_anti")), f"{name}-labels")
