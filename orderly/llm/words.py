"""Words of whole text columns as numpy arrays, without a Python object per word.

A word is a run of characters other than space and the control characters 9 to 13.
Those are single bytes in UTF-8, so the bytes of an Arrow string column can be cut
into words at once.  Each word gets a 64-bit hash, and windows of consecutive words
get theirs from running sums, so that one pass serves every window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Text bytes worked on at a time; a longer text is worked on alone and whole.
PIECE = 2 << 20
#: The same where nothing is gained by more at a time; a quarter of the memory.
SMALL_PIECE = PIECE >> 2

_BYTES, _WORDS = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd bases of the running sums


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODE.copy()
_FOLDED[65:91] = _CODE[97:123]


@lru_cache(maxsize=4)
def _table(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse."""
    steps = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), 1 << bits, axis=1)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n + 1 powers; pieces of usual size share one table."""
    least = SMALL_PIECE if n < 2 * SMALL_PIECE else PIECE
    return _table(base, max(least.bit_length(), n.bit_length()))


def _running(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums before each position of value times power, and the factors that move a difference to position 0."""
    up, down = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of spans of bytes; with ``fold_case``, A-Z hash like a-z."""
    sums, down = _running((_FOLDED if fold_case else _CODE)[data], _BYTES)
    return mix((sums[end] - sums[start]) * down[start])


class Words(NamedTuple):
    """One entry per word: its text's row, its bytes ``start`` to ``end`` in ``data``, and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    column = column.cast(pa.large_string())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, fold_case: bool = False) -> Words:
    """All words of a string column in order; with ``fold_case``, A-Z hash like a-z."""
    data, offsets = buffers(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    edges = edges[inside[edges] & inside[edges + 1]]  # a word ends and another begins where texts meet
    begins[edges] = ends[edges] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hashes(data, start, end, fold_case), data, offsets)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words that lies in one text."""
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(row[size - 1 :] == row[: len(row) - size + 1])
    sums, down = _running(hashes, _WORDS)
    return at, mix((sums[at + size] - sums[at]) * down[at])


def per_row(row: np.ndarray, rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of entries, or sum of their weights, for each row."""
    return np.bincount(row, weights, rows).astype(np.int64)


def in_pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` text bytes."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(size // most)) + 1).tolist(), len(size)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
