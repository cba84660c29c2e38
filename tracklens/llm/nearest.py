"""Nearest neighbours by cosine: balanced posting lists around centroids.

Centroids are fitted on a bounded sample and linked into a graph, in which
every vector and query finds the ones close to it. A vector near the border of
several clusters is posted to each of them. A query first opens the lists whose
centroid is not much farther than its nearest. The worst of the neighbours found
there tells which other lists can hold a nearer one: those whose centroid is no
farther than that neighbour and the list's radius together. It opens all of
them, so nothing is missed; vectors without clusters are compared with most of
the table. Long lists are split over several tasks, so that no task holds a
cluster that grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import column, numbers
from tracklens.sources.scratch import Scratch

SAMPLE = 20_000
LIST_SIZE = 400
MOST_CENTROIDS = 4096
COPIES = 4
BORDER = 1.15
LISTS = 24
REACH = 1.35
PART_ROWS = 4000
ASKED_ROWS = 20_000
# More than the rounding errors of distances between unit vectors, some of them in single precision.
_SLACK = 1e-5
_LINKS, _BEAM = 16, 48


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Not null, not empty, every component a finite number, and not all zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


class CentroidGraph:
    """Unit centroids, each linked to its nearest and to some random others; searched from link to link."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n, draw = len(centroids), np.random.default_rng(3)
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1: _LINKS + 1]
        self.links = np.hstack([near, draw.integers(0, n, (n, 4))])
        self.entries = draw.permutation(n)[: max(1, int(n ** 0.5))]

    def search(self, unit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each row, the `k` best centroids found and their distances, nearest first. All rows walk together."""
        n, k = len(self.centroids), min(k, len(self.centroids))
        beam = min(n, max(_BEAM, k))
        if n <= 2 * beam:
            distance = np.sqrt(np.maximum(2 - 2 * unit @ self.centroids.T, 0))
            order = np.argsort(distance, axis=1, kind="stable")[:, :k]
            return order, np.take_along_axis(distance, order, 1)
        seen = np.full((len(unit), n), np.inf, np.float32)
        opened = np.zeros((len(unit), n), bool)
        rows = np.arange(len(unit))[:, None]
        fresh = np.broadcast_to(self.entries, (len(unit), len(self.entries)))
        for _ in range(n):
            seen[rows, fresh] = np.sqrt(np.maximum(2 - 2 * np.einsum("rd,rkd->rk", unit, self.centroids[fresh]), 0))
            best = np.argpartition(seen, beam - 1, axis=1)[:, :beam]
            waiting = np.where(opened[rows, best], np.inf, seen[rows, best])
            following = np.take_along_axis(best, np.argsort(waiting, axis=1)[:, :4], 1)
            if np.isinf(waiting).all():
                break
            opened[rows, following] = True
            fresh = self.links[following].reshape(len(unit), -1)
        order = np.argsort(seen, axis=1, kind="stable")[:, :k]
        return order, np.take_along_axis(seen, order, 1)


def _fit(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; a cluster that stays empty moves to a point of a full one."""
    draw = np.random.default_rng(5)
    sample = np.unique(sample, axis=0)
    centroids = sample[draw.permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i: i + 2000] @ centroids.T).argmax(1) for i in range(0, len(sample), 2000)])
        size = np.bincount(nearest, minlength=len(centroids))
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(size)
        centroids[used] = np.add.reduceat(sample[order], (np.cumsum(size) - size)[used])
        crowded = sample[np.isin(nearest, np.argsort(-size)[: max(1, len(size) // 10)])]
        empty = np.flatnonzero(size == 0)
        centroids[empty] = crowded[draw.integers(0, len(crowded), len(empty))]
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def nearest_neighbours(vectors: DataFrame, is_query: Column, scratch: Scratch, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row of `vectors` (vec_id, embedding), its `k` nearest other rows.

    score is the cosine of the given vectors in double precision; ties go to
    the smaller vec_id. Rows without id and vectors that are null, empty, zero
    or hold a null or non-finite component take no part; a query meets only
    vectors of its own length. Rows that repeat an id count as one. The
    centroids are fitted on about `sample` vectors, everything is indexed.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = rows.groupBy(F.size("embedding")).agg(F.count("*"), F.count_if("is_query")).collect()
    found = None
    for width, count, asking in sorted(sizes):
        part = _search(rows.where(F.size("embedding") == width), count, asking, scratch, k, sample, f"{width}")
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, count: int, asking: int, scratch: Scratch, k: int, sample: int, name: str) -> DataFrame:
    share = min(1.0, sample / count)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("embedding").toArrow()["embedding"].combine_chunks()
    points = _matrix(drawn) if len(drawn) else np.ones((1, 1))
    scaled = lambda x: x / np.abs(x).max(1, keepdims=True)
    unit = lambda x: scaled(x) / np.linalg.norm(scaled(x), axis=1, keepdims=True)
    graph = CentroidGraph(_fit(unit(points), int(min(MOST_CENTROIDS, max(1, count // LIST_SIZE), max(1, len(points) // 8)))))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(list, asks, vec_id, embedding, far): candidates in the lists they are near to, queries in those they open first.

        far is a candidate's distance from the centroid in its nearest list, its home, and null elsewhere.
        """
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                near, far = graph.search(unit(_matrix(column(batch, "embedding"))), LISTS)
                asks = column(batch, "is_query").to_numpy(zero_copy_only=False)
                posted = far <= BORDER * far[:, :1] + 1e-9
                posted[:, COPIES:] = False
                # A query also opens lists enough to find k others when they are short.
                opened = (far <= REACH * far[:, :1] + 1e-9) | (np.arange(far.shape[1]) < 6)
                for side, chosen in ((False, posted), (True, opened & asks[:, None])):
                    row, place = np.nonzero(chosen)
                    picked = batch.take(pa.array(row))
                    home = pa.array(far[row, place].astype(np.float64), mask=(place > 0) | side)
                    yield pa.record_batch([pa.array(near[row, place].astype(np.int32)), pa.array(np.full(len(row), side)),
                                           column(picked, "vec_id").cast(pa.int64()), column(picked, "embedding"), home], ["list", "asks", "vec_id", "embedding", "far"])

    posted = scratch.save(rows.mapInArrow(post, "list int, asks boolean, vec_id long, embedding array<double>, far double"), f"lists-{name}")
    lists = posted.where("not asks").groupBy("list").agg(F.count("*").alias("n"), F.count("far").alias("homes"), F.max("far").alias("radius")).orderBy("list").collect()
    parts = posted.sparkSession.createDataFrame([(r["list"], 1 + r["n"] // PART_ROWS) for r in lists] or [(-1, 1)], "list int, parts int")
    split = posted.join(F.broadcast(parts), "list")
    candidates = split.where("not asks").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    queries = split.where("asks").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("least", F.lit(-2.0))

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        """Of each asked vector, the `k` best others that are there and score no less than its `least`."""
        out = []
        if len(asked) and len(there):
            ids, x = there["vec_id"].to_numpy(), np.stack(there["embedding"])
            norms, units = np.sqrt((x * x).sum(1)), unit(x)
            # The vector itself and rows that repeat an id may stand before the k-th other.
            depth = min(len(ids), k + 1 + len(ids) - len(np.unique(ids)))
            for at in range(0, len(asked), 500):
                some = asked.iloc[at: at + 500]
                vectors = np.stack(some["embedding"])
                rough = unit(vectors) @ units.T
                least = np.maximum(some["least"].to_numpy(), np.partition(rough, -depth, axis=1)[:, -depth]) - 1e-9
                for i in np.flatnonzero(rough.max(1) >= least):
                    query, vector = some["vec_id"].iloc[i], vectors[i]
                    near = np.flatnonzero((rough[i] >= least[i]) & (ids != query))
                    # Row by row, so that equal vectors have equal scores.
                    score = (x[near] * vector).sum(1) / (norms[near] * np.sqrt((vector * vector).sum()))
                    order = np.lexsort((ids[near], -score))
                    first = np.sort(np.unique(ids[near[order]], return_index=True)[1])[:k]
                    out += [(query, ids[near[j]], score[j]) for j in order[first]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def compared(queries: DataFrame, candidates: DataFrame, *keys: str) -> DataFrame:
        # New names for the columns, as both sides come from one table.
        asked, there = (side.select(*names).toDF(*names) for side, names in ((queries, [*keys, "vec_id", "embedding", "least"]), (candidates, [*keys, "vec_id", "embedding"])))
        return asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")

    found = scratch.save(compared(queries, candidates, "list", "part"), f"found-{name}")

    # Homes stand on shelves of about PART_ROWS vectors, list after list; a list can begin and end inside a shelf.
    homes = [r for r in lists if r["homes"]]
    number, radius = np.array([r["list"] for r in homes], int), np.array([r["radius"] for r in homes])
    end = np.cumsum([r["homes"] for r in homes], dtype=int)
    first, last = (end - [r["homes"] for r in homes]) // PART_ROWS, (end - 1) // PART_ROWS

    def reopen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(shelves, vec_id, embedding, least): where the lists stand that a query has not opened and that can hold a better neighbour."""
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                least = column(batch, "least").to_numpy(zero_copy_only=False)
                nearest = np.sqrt(np.maximum(2 - 2 * unit(_matrix(column(batch, "embedding"))) @ graph.centroids[number].T, 0)) - radius
                wanted = nearest <= np.sqrt(np.maximum(2 - 2 * least, 0))[:, None] + _SLACK
                shelves = []
                for row, opened in zip(wanted, column(batch, "opened").to_pylist()):
                    row &= ~np.isin(number, opened)
                    steps = np.zeros(last[-1] + 2, int)
                    np.add.at(steps, first[row], 1)
                    np.add.at(steps, last[row] + 1, -1)
                    shelves.append(np.flatnonzero(np.cumsum(steps)).astype(np.int32))
                yield pa.record_batch([pa.array(shelves, pa.list_(pa.int32())), *(column(batch, c) for c in ("vec_id", "embedding", "least"))],
                                      ["shelves", "vec_id", "embedding", "least"])

    scores = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).groupBy("query_id").agg(F.collect_list("score").alias("scores"))
    least = scores.select(F.col("query_id").alias("vec_id"), F.get(F.sort_array("scores", asc=False), F.lit(k - 1)).alias("least"))
    asked = posted.where("asks").groupBy("vec_id", "embedding").agg(F.collect_set("list").alias("opened")).join(least, "vec_id", "left")
    asked = asked.select("vec_id", "embedding", "opened", F.coalesce("least", F.lit(-2.0)).alias("least"))
    # A task holds one shelf and about ASKED_ROWS queries.
    turns = 1 + asking // ASKED_ROWS
    queries = asked.mapInArrow(reopen, "shelves array<int>, vec_id long, embedding array<double>, least double").withColumn(
        "shelf", F.explode("shelves")).withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int"))
    places = posted.sparkSession.createDataFrame([(int(c), int(a), int(b)) for c, a, b in zip(number, first, last)], "list int, first int, last int")
    shelf = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1).cast("int")
    candidates = posted.where("far is not null").join(F.broadcast(places), "list").withColumn("shelf", shelf).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    return found.union(compared(queries, candidates, "shelf", "turn"))
