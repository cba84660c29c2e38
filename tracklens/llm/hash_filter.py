"""A bitmap of hashes, small enough for every task: says no only for hashes that are surely not in it.

Its size is fixed, so with very many hashes it says yes more often, which
costs the caller time but no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.sources.scratch import shuffle_files_removed

FILTER_BITS = 1 << 27
BLOCK_BITS = 1 << 15  # bits of one `bitmap_construct_agg`


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes, put together from blocks that Spark has filled."""
    slot = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    with shuffle_files_removed(hashes.sparkSession):
        blocks = hashes.groupBy(F.floor(slot / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(slot % BLOCK_BITS).alias("bits")).collect()
    bitmap = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for r in blocks:
        bitmap[r["block"]] = np.frombuffer(r["bits"], np.uint8)
    return bitmap.reshape(-1)


def maybe_held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
