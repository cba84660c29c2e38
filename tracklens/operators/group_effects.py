"""Linear effects of features on an outcome among rows of the same two groups, such as artist and genre.

This is least squares with one constant for each value of both groups. The
constants are taken out first: those of the group with many values by its
means, those of the other by a system of equations between its values. What
is left of features and outcome gives the coefficients. Only matrices as wide
as the smaller group's values reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.sources.scratch import Scratch

MOST_VALUES = 4000
# A feature with less than this share of its variance left is explained by the groups alone, up to rounding.
LEAST_LEFT = 1e-18
# Combinations of features with less than this share of variance are constant, up to rounding.
LEAST_COMBINED = 1e-11

_ENTRIES = "i int, j int, v double"


def _entries(matrix: np.ndarray) -> pa.RecordBatch:
    i, j = np.nonzero(matrix)
    return pa.record_batch([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(matrix[i, j])], ["i", "j", "v"])


def _total(parts: DataFrame, height: int, width: int) -> np.ndarray:
    """The sum of the matrices whose entries (i, j, v) are in `parts`."""
    whole = np.zeros((height, width))
    sums = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    whole[np.asarray(sums["i"]), np.asarray(sums["j"])] = np.asarray(sums["v"])
    return whole


def _cells(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row of the batch, value of the smaller group, number of rows, sums) of each cell in a column of cell lists."""
    lists = batch.column("cells")
    cells = lists.flatten()
    owner = np.repeat(np.arange(len(batch)), np.asarray(lists.value_lengths()))
    value, n, sums = (cells.field(k) for k in range(3))
    return owner, np.asarray(value), np.asarray(n, np.float64), np.asarray(sums.flatten()).reshape(-1, width)


def _equations(values: int, width: int):
    """What links the smaller group's values through the larger group, and their sums beyond the larger group's means."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, beyond = np.zeros((values, values)), np.zeros((values, width))
        step = max(1, (1 << 22) // values)
        for batch in (whole.slice(i, step) for whole in batches for i in range(0, len(whole), step)):
            owner, value, n, sums = _cells(batch, width)
            counts, means = np.zeros((len(batch), values)), np.zeros((len(batch), width))
            counts[owner, value] = n
            np.add.at(means, owner, sums)
            rows = counts.sum(1)[:, None]
            links += counts.T @ (counts / rows)
            np.add.at(beyond, value, sums - n[:, None] * (means / rows)[owner])
        yield _entries(np.hstack([links, beyond]))
    return run


def _constants(links: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """Constants of the smaller group's values. In each set of linked values, one is free and set to 0."""
    np.fill_diagonal(links, 0)
    seen, solved = np.zeros(len(links), bool), np.ones(len(links), bool)
    for value in range(len(links)):
        if not seen[value]:
            solved[value], front = False, np.array([value])
            seen[value] = True
            while len(front):
                front = np.flatnonzero((links[front] > 0).any(0) & ~seen)
                seen[front] = True
    out = np.zeros_like(beyond)
    out[solved] = np.linalg.solve((np.diag(links.sum(1)) - links)[np.ix_(solved, solved)], beyond[solved])
    return out


def _levels(constants, width: int):
    """Mean of each value of the larger group, after the smaller group's constants."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, value, n, sums = _cells(batch, width)
            level, rows = np.zeros((len(batch), width)), np.bincount(owner, n, len(batch))
            np.add.at(level, owner, sums - n[:, None] * constants.value[value])
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * width)
            yield pa.record_batch([batch.column("many"), pa.ListArray.from_arrays(ends, pa.array((level / rows[:, None]).reshape(-1)))], ["many", "level"])
    return run


def _products(constants, width: int):
    """Products of what is left of each row's features and outcome, summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x, level = (np.asarray(batch.column(c).flatten()).reshape(-1, width) for c in ("x", "level"))
            left = x - constants.value[np.asarray(batch.column("few"))] - level
            total += left.T @ left
        yield _entries(total)
    return run


def _solved(products: np.ndarray, rows: int) -> list[float | None]:
    """Coefficients of all columns but the last on the last; None where other coefficients fit as well."""
    left = np.diag(products)[:-1]
    used = np.flatnonzero(left > LEAST_LEFT * rows)
    out: list[float | None] = [None] * len(left)
    if len(used):
        scale = np.sqrt(left[used])
        size, axes = np.linalg.eigh(products[np.ix_(used, used)] / np.outer(scale, scale))
        flat = size < LEAST_COMBINED
        target = axes[:, ~flat].T @ (products[used, -1] / scale)
        fitted = axes[:, ~flat] @ (target / size[~flat]) / scale
        open_ends = (axes[:, flat] ** 2).sum(1)
        for k, value, free in zip(used, fitted, open_ends):
            out[k] = float(value) if free < 1e-8 else None
    return out


def effects_within_groups(rows: DataFrame, features: list[str], outcome: str, many: str, few: str, scratch: Scratch) -> DataFrame:
    """(feature, coefficient, effect) of the least-squares fit of `outcome` on `features` and a constant per value of `many` and of `few`.

    `coefficient` is in units of the outcome per unit of the feature, `effect`
    per standard deviation. Both are null where the rows do not determine them:
    for features that are constant, that the groups explain, or that other
    features do. Rows with a null or NaN are left out. `few` may have up to
    MOST_VALUES different values, `many` any number.
    """
    spark, columns = rows.sparkSession, [*features, outcome]
    numbers = [F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(columns)]
    rows = scratch.save(rows.select(F.col(many).alias("many"), F.col(few).alias("few"), *numbers).na.drop(), "rows")
    names = [f"x{k}" for k in range(len(columns))]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *(f(x).alias(f"{x}_{f.__name__}") for x in names for f in (F.min, F.max, F.avg, F.stddev_pop))).first()
    spread = [stats[f"{x}_stddev_pop"] if stats["n"] and stats[f"{x}_min"] < stats[f"{x}_max"] else 0.0 for x in names]

    values = [r["few"] for r in rows.select("few").distinct().limit(MOST_VALUES + 1).collect()]
    if len(values) > MOST_VALUES:
        raise ValueError(f"{few} has more than {MOST_VALUES} different values")
    fitted: list[float | None] = [None] * len(features)
    if values:
        scaled = F.array(*(((F.col(x) - F.lit(stats[f"{x}_avg"])) / F.lit(s)) if s else F.lit(0.0) for x, s in zip(names, spread)))
        index = spark.createDataFrame(list(zip(sorted(values), range(len(values)))), "few string, at int")
        rows = rows.join(F.broadcast(index), "few").select("many", F.col("at").alias("few"), scaled.alias("x"))
        width = len(columns)
        sums = F.array(*(F.sum(F.col("x")[k]) for k in range(width)))
        cells = rows.groupBy("many", "few").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums"))
        groups = scratch.save(cells.groupBy("many").agg(F.collect_list(F.struct("few", "n", "sums")).alias("cells")), "groups")
        equations = _total(groups.mapInArrow(_equations(len(values), width), _ENTRIES), len(values), len(values) + width)
        constants = spark.sparkContext.broadcast(_constants(equations[:, :len(values)].copy(), equations[:, len(values):]))
        levels = groups.mapInArrow(_levels(constants, width), "many string, level array<double>")
        products = _total(rows.join(levels, "many").mapInArrow(_products(constants, width), _ENTRIES), width, width)
        fitted = _solved(products, stats["n"])
    effects = [None if b is None else b * (spread[-1] or 1.0) for b in fitted]
    found = [(f, None if e is None else e / s, e) for f, e, s in zip(features, effects, spread)]
    return spark.createDataFrame(found, "feature string, coefficient double, effect double")
