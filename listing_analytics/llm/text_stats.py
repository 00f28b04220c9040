"""Statistics of whole texts that the quality rules and the quality classifier share."""

from __future__ import annotations

import numpy as np

from listing_analytics.llm import text_arrays as A

REPEAT_WINDOW = 5
_CONTINUES = np.zeros(256, bool)  # bytes inside a code point, after its first
_CONTINUES[0x80:0xC0] = True


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOL = _flags(b"#*$%&|<>")
_UPPER = _flags(bytes(range(0x41, 0x5B)))
_LOWER = _flags(bytes(range(0x61, 0x7B)))
_DIGIT = _flags(b"0123456789")
_SHOUT = _flags(b"!?")
_STOP = _flags(b".,;:")

#: Every statistic is a count for one document.
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
         "n_digits", "n_shouts", "n_stops")


def document_counts(part: A.Slice) -> dict[str, np.ndarray]:
    """The counts named in ``NAMES`` for every row of a slice.

    ``word_chars`` counts code points in words; ``n_dup_lines`` counts lines with
    a word that equal an earlier line; ``n_repeat_words`` counts words inside
    five-word windows found twice or more in the text. An empty text has only zeros.
    """
    w = A.words(part)
    salt = A.mix(np.arange(1, part.rows + 1, dtype=np.uint64))
    hashes = A.range_hashes(part, w.start, w.end)

    window, at = A.window_hashes(hashes, w.row, REPEAT_WINDOW)
    twice, _ = A.repeated(window ^ salt[w.row[at]])
    first = np.zeros(len(w.start) + REPEAT_WINDOW, bool)
    first[at[twice] + REPEAT_WINDOW - 1] = True
    covered = np.zeros(len(w.start), bool)
    for i in range(REPEAT_WINDOW):
        covered |= first[i:i + len(covered)]

    breaks = np.flatnonzero(part.data == 0x0A)
    line_start = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(part.data)]
    line_end = np.append(line_start[1:], len(part.data))
    row = np.searchsorted(part.offsets, line_start, "right") - 1
    held = np.searchsorted(w.start, line_end) > np.searchsorted(w.start, line_start)
    line_start, line_end, row = line_start[held], line_end[held], row[held]
    line_end = line_end - (part.data[line_end - 1] == 0x0A)
    _, again = A.repeated(A.range_hashes(part, line_start, line_end) ^ salt[row])

    histogram = np.stack([np.bincount(part.data[lo:hi], minlength=256)
                          for lo, hi in zip(part.offsets[:-1], part.offsets[1:])])

    def bytes_in(flags: np.ndarray) -> np.ndarray:
        return histogram[:, flags].sum(axis=1)

    word_bytes = A.per_row(part, w.row, w.end - w.start).astype(np.int64)
    return {
        "n_words": A.per_row(part, w.row),
        "word_chars": word_bytes - bytes_in(_CONTINUES),
        "n_symbols": bytes_in(_SYMBOL),
        "n_dup_lines": A.per_row(part, row[again]),
        "n_repeat_words": A.per_row(part, w.row[covered]),
        "n_lines": A.per_row(part, row),
        "n_upper": bytes_in(_UPPER),
        "n_lower": bytes_in(_LOWER),
        "n_digits": bytes_in(_DIGIT),
        "n_shouts": bytes_in(_SHOUT),
        "n_stops": bytes_in(_STOP),
    }
