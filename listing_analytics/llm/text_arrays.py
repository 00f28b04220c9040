"""UTF-8 text of an Arrow batch as flat numpy arrays: words, hashes and word windows.

A batch's string column is already one contiguous byte buffer with offsets, so
words of thousands of documents are found and hashed with a handful of numpy
passes instead of a Python loop over words. Work proceeds in slices of about
``SLICE_BYTES`` (whole documents each), which bounds memory and stays in cache;
one longer document makes one longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ONE = np.ones(1, np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_LETTER = np.zeros(256, bool)  # ASCII letters and every byte of a longer code point
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = _ONE

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            self.up, self.down = (np.cumprod(np.concatenate([_ONE, np.full(size - 1, b, np.uint64)])) for b in (_BASE, _BASE_INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Slice:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a string column into slices of whole rows; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    buffer = column.buffers()[2] if n else None
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1)
        yield Slice(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Tokens:
    """Runs of bytes within documents: half-open byte ranges and the row each lies in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def tokens(part: Slice, inside: np.ndarray) -> Tokens:
    """Maximal runs of bytes whose ``inside`` flag is set; runs never cross documents."""
    n = len(part.data)
    flags = inside[part.data]
    first = np.zeros(n + 1, bool)
    first[part.offsets] = True
    edge = flags.copy()
    edge[1:] &= ~flags[:-1] | first[1:n]
    start = np.flatnonzero(edge)
    edge = flags
    edge[:-1] &= ~flags[1:] | first[1:n]
    end = np.flatnonzero(edge) + 1
    return Tokens(start, end, np.searchsorted(part.offsets, start, "right") - 1)


def words(part: Slice) -> Tokens:
    """Runs of bytes other than space and the control characters 0x09 to 0x0D."""
    return tokens(part, ~IS_SPACE)


def range_hashes(part: Slice, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each byte range; equal content gives equal hashes in any batch.

    ``fold_case`` treats A-Z as a-z.
    """
    n = len(part.data)
    up, down = _powers.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[part.data] * up[:n], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(word_hash: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one document, and each window's first word."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * _BASE + word_hash[i:i + n]
    at = np.flatnonzero(row[:n] == row[size - 1:])
    return mix(h[at]), at


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two flags for each key: whether it occurs twice or more, and whether it is a further copy.

    All but one of equal keys are further copies; which one is not depends on the sort.
    """
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def per_row(part: Slice, row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Number (or summed weight) of items in each row of the slice."""
    counts = np.bincount(row, weights, part.rows)
    return counts if weights is not None else counts.astype(np.int64)
