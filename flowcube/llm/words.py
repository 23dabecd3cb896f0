"""Words, shingles and their hashes for whole Arrow columns of text, without a Python loop per word.

A word is a run of bytes other than ASCII white space.  Hashes are 64-bit;
two different words or runs of words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_WORD_BYTE_VALUES = np.where(_SPACE, np.uint64(0), BYTE_VALUES)


@lru_cache(maxsize=4)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to count - 1 of the hash multiplier, or of its inverse, modulo 2**64."""
    return _powers(1 << max(16, int(count).bit_length()), inverse)[:count]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole rows: (first row, bytes, row offsets).

    A block holds at most `limit` bytes, or one longer row.  Null counts as empty.
    """
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


class Words(NamedTuple):
    """Words of a block: byte range and hash of each; words of row r are first[r] to first[r + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    value: np.ndarray


def range_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of consecutive byte values from one start to the next."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts, append=len(values))
    position = np.arange(starts[0], len(values)) - np.repeat(starts, sizes)
    weighted = values[starts[0] :] * powers(int(sizes.max()))[position]
    return mix(np.add.reduceat(weighted, starts - starts[0]))


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of a block; `fold_case` lower-cases A to Z first."""
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    row_starts, row_ends = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[row_starts], ends[row_ends] = inside[row_starts], inside[row_ends]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    value = range_hashes(_WORD_BYTE_VALUES[_FOLD[data] if fold_case else data], start)
    return Words(start, end, np.searchsorted(start, offsets), value)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), then the same from starts[1], and so on."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class RunHasher:
    """Hashes any run of consecutive words of a block in constant time."""

    def __init__(self, value: np.ndarray):
        self.total = np.zeros(len(value) + 1, np.uint64)
        np.cumsum(value * powers(len(value)), out=self.total[1:])
        self.inverse = powers(len(value) + 1, inverse=True)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        run = (self.total[end] - self.total[start]) * self.inverse[start]
        return mix(run + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's shingles in text order, and the row offsets in them.

    A shingle is a run of `width` words; a row with fewer words has one
    shingle, its whole sequence, and a row without words has none.
    """
    n_words = np.diff(words.first)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    start = ragged(words.first[:-1], counts)
    end = np.minimum(start + width, np.repeat(words.first[1:], counts))
    return RunHasher(words.value)(start, end), np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, but distinct and ascending within each row."""
    value, offsets = shingles(words, width)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        value[a:b].sort()
    keep = np.ones(len(value), bool)
    keep[1:] = value[1:] != value[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return value[keep], kept[offsets]
