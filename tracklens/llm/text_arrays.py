"""Array views of text columns: bytes, words and rolling hashes, for use inside Arrow tasks.

A column's strings are looked at as one byte array with row bounds, so that a
batch is hashed by a few array operations instead of a loop over its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
# Shingles take several arrays of 8 bytes for each byte of text, which are to stay in the processor's cache.
SHINGLED_BYTES = 1 << 20
SHINGLE_BITS = 52
_ODD = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = (np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def numbers(values: pa.Array, missing: int = 0) -> np.ndarray:
    return values.fill_null(missing).to_numpy(zero_copy_only=False)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, one after the other, and where each begins and ends. Null: empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def pieces(texts: pa.Array, size: int = CHUNK_BYTES, rows: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of runs of whole texts of about `size` bytes, so that memory stays bounded."""
    data, bounds = byte_view(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        end = min(end, row + rows)
        yield row, end, data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row]
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept for the next call: as many as shingles need, or more once they were asked for."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, (SHINGLED_BYTES if n <= SHINGLED_BYTES + 1 else CHUNK_BYTES) + 1), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64, out=steps)
    return have[:n]


class RollingHash:
    """Hash of any byte range of `data` in constant time; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        codes = mixed(_CODES + np.uint64(seed)) | np.uint64(1) if seed else _CODES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _powers(_BASE, len(data)), out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _powers(_INVERSE, len(self.sums))[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the `width` bytes from each position that has so many after it."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * _powers(_INVERSE, n)) if n else np.empty(0, np.uint64)


def words(data: np.ndarray, bounds: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the number of the first word at or after it (and the total)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~spaces[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    ends[bounds[1:]] |= np.where(bounds[1:] > 0, inside[bounds[1:] - 1], False)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, bounds)


def shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row of each shingle, its hash): each text's distinct runs of `width` words, lower-cased, in hash order.

    A text of fewer words is one shingle; a text without words has none. The
    hashes have SHINGLE_BITS bits, so that row and hash sort as one number.
    """
    for row, end_row, data, bounds in pieces(texts, SHINGLED_BYTES, 1 << (63 - SHINGLE_BITS)):
        data = LOWER[data]
        start, end, first = words(data, bounds)
        names = RollingHash(data).ranges(start, end)
        first, count = first[:-1], np.diff(first)
        runs = names.copy()
        for k in range(1, width):
            runs = runs[:-1] * _ODD + names[k:]
        whole = np.maximum(count - width + 1, 0)
        owner = np.repeat(np.arange(end_row - row), whole)
        at = np.arange(len(owner)) + np.repeat(first - (np.cumsum(whole) - whole), whole)
        short = np.flatnonzero((count > 0) & (count < width))
        few = names[first[short]]
        for k in range(1, width - 1):
            more = count[short] > k
            few[more] = few[more] * _ODD + names[first[short[more]] + k]
        h = np.concatenate([mixed(runs[at]), mixed(few + count[short].astype(np.uint64))]) >> np.uint64(64 - SHINGLE_BITS)
        keys = np.sort(np.concatenate([owner, short]).astype(np.uint64) << np.uint64(SHINGLE_BITS) | h)
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        yield row, (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), (keys & np.uint64((1 << SHINGLE_BITS) - 1)).astype(np.int64)
