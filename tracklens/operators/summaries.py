"""Grouped summaries, rankings, top-k and segment comparisons.

Every summary is one grouped aggregate: Spark computes a partial aggregate in
each map task and merges the partials after the shuffle, so even a group that
holds a third of all rows costs one partial row per task. Rankings and top-k
run on the aggregated rows (one per group), never on the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklens.functions.columns import exact_rounded_mean


@dataclass(frozen=True)
class Mean:
    """A rounded mean in a summary: output name, input column, decimals and tie rule."""
    name: str
    column: str
    decimals: int
    mode: str = "half_even"
    integral: bool = False

    def expr(self) -> Column:
        return exact_rounded_mean(self.column, self.decimals, self.mode, self.integral).alias(self.name)


def grouped_summary(df: DataFrame, key: str, means: Sequence[Mean], count_name: str = "total_tracks",
                    count_column: str | None = None, min_count: int | None = None) -> DataFrame:
    """Per `key`: a row count and rounded means, keeping groups with at least `min_count` rows.

    `count_column` counts only rows where that column is non-null (for example
    a non-null track id); without it every row counts.
    """
    counter = F.count(F.col(count_column)) if count_column else F.count(F.lit(1))
    out = df.groupBy(key).agg(counter.alias(count_name), *[m.expr() for m in means])
    if min_count is not None:
        out = out.where(F.col(count_name) >= F.lit(min_count))
    return out


def rank_rows(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Add a 1-based rank in `order` to already-aggregated rows (one per group)."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, ranked 1..k.

    `orderBy().limit()` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so only k rows ever meet in one task.
    """
    limited = df.orderBy(*order).limit(k)
    return rank_rows(limited, order, rank_name)


def segment_comparison(ranked: DataFrame, segment_col: str, top_segment: str, k: int,
                       rank_col: str = "rank") -> DataFrame:
    """The best `k` rows (by `rank_col`) of one segment plus every row of the other segments.

    One pass over the already-aggregated rows (a window per segment), so the
    work that produced them runs once rather than once per branch of a union.
    """
    w = Window.partitionBy(segment_col).orderBy(F.col(rank_col))
    return (ranked.withColumn("_segment_rank", F.row_number().over(w))
            .where((F.col(segment_col) != F.lit(top_segment)) | (F.col("_segment_rank") <= F.lit(k)))
            .drop("_segment_rank"))


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str,
            value_col: str) -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(list(ids), list(values), name_col, value_col)


def leaderboard_page(board: DataFrame, sort_column: str = "avg_popularity", ascending: bool = False,
                     page: int = 0, page_size: int = 15, key: str = "artists") -> DataFrame:
    """One page of a leaderboard re-sorted by any column; `position` is the sorted position."""
    primary = F.col(sort_column).asc_nulls_first() if ascending else F.col(sort_column).desc_nulls_last()
    order = [primary, F.col(key).asc()]
    ranked = rank_rows(board, order, "position")
    lo = page * page_size
    return ranked.where((F.col("position") > F.lit(lo)) & (F.col("position") <= F.lit(lo + page_size)))
