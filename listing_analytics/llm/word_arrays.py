"""Words of text slices as numpy arrays, each word followed by one space, whatever white space the text had."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from listing_analytics.llm import text_arrays as A

PIECE = 1 << 20  # bytes of one text that are read together


@dataclass
class Words:
    """``data[start[i]:end[i]]`` is word ``i``, of row ``row[i]``; ``before`` words of the row precede this piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    before: int = 0

    def text(self) -> A.Slice:
        return A.Slice(0, self.data, np.array([0, len(self.data)]))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return A.range_hashes(self.text(), self.start, self.end)

    def number(self, at: np.ndarray) -> np.ndarray:
        """The place of words within their document, from 0."""
        return at - np.searchsorted(self.row, self.row[at]) + self.before

    def codes(self) -> np.ndarray:
        """A number for each word, the same for equal words of this piece only."""
        if not len(self.start):
            return np.zeros(0, np.int32)
        spaced = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.start), [None, pa.py_buffer(np.append(self.start, len(self.data))), pa.py_buffer(self.data)])
        return spaced.dictionary_encode().indices.to_numpy()


def words_of(part: A.Slice, before: int = 0) -> Words:
    """The words of a slice of texts, packed."""
    found = A.words(part)
    size = found.end - found.start
    start = np.cumsum(size + 1) - size - 1
    data = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    inside = np.ones(len(data), bool)
    inside[start + size] = False
    data[inside] = part.data[~A.IS_SPACE[part.data]]
    return Words(data, start, start + size, found.row, before)


def pieces(part: A.Slice, overlap: int) -> Iterator[Words]:
    """The words of a slice; one text of more than ``PIECE`` bytes comes in pieces that share ``overlap`` words."""
    if part.rows != 1 or len(part.data) <= PIECE:
        yield words_of(part)
        return
    lo, size, before = 0, PIECE, 0
    while True:
        hi = lo + size
        while hi < len(part.data):  # end between two words
            space = A.IS_SPACE[part.data[hi:hi + PIECE]]
            if space.any():
                hi += int(space.argmax())
                break
            hi += PIECE
        data = part.data[lo:hi]
        words = words_of(A.Slice(0, data, np.array([0, len(data)])), before)
        if hi >= len(part.data):
            yield words
            return
        if len(words.start) <= 2 * overlap:  # very long words: take more of the text
            size *= 2
            continue
        yield words
        before += len(words.start) - overlap
        lo = hi if not overlap else lo + int(np.flatnonzero(np.diff(A.IS_SPACE[data].astype(np.int8), prepend=1) == -1)[-overlap])
        size = PIECE


def text_column(words: Words, kept: np.ndarray, rows: int) -> pa.Array:
    """For every row its ``kept`` words joined by single spaces."""
    at = np.flatnonzero(kept)
    row = words.row[at]
    inside = np.repeat(kept, words.end - words.start + 1)
    inside[words.end[at[np.append(row[1:] != row[:-1], True)[:len(at)]]]] = False  # no space after a row's last word
    size = np.bincount(row, words.end[at] - words.start[at] + 1, rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(size - 1, 0))]).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(words.data[inside]))


def runs_of(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive places ``at`` with equal values in every array of ``same``."""
    if not len(at):
        return at, at
    new = np.append(True, np.diff(at) != 1)
    for values in same:
        new[1:] |= values[at[1:]] != values[at[:-1]]
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1]
