"""Stretches of words that repeat with a fixed period, found through minimisers of several scales.

A run is a stretch of consecutive words whose smallest period is ``q`` (words ``q`` apart are
equal), at least ``LEAST`` words and ``TIMES`` periods long, which no neighbouring word extends.

- Periods up to ``SCANNED`` words are found by comparing the text with itself at each distance.
- Longer periods belong to scales, each up to a quarter longer than the last. At every word
  starts a key, the hash of as many words as the scale's longest period. Of each window of
  neighbouring keys the smallest is chosen. Within a run the same keys are chosen again one period
  later, and no equal key lies between them, so the distance of two successive equal keys is the
  period. Each such pair is a seed that is extended word by word in both directions.

A stretch that is found with several periods keeps the smallest, which by the theorem of Fine and
Wilf divides the others.

Words are runs of bytes other than space and 0x09 to 0x0D. Null, empty and short texts have no
runs, and an empty table gives an empty table. Repeated rows are judged each on its own. A text is
held whole, since a period may be a third of it, at about ten bytes of memory per byte. Only the
columns ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm import text_arrays as A
from listing_analytics.llm.word_arrays import text_column, words_of

LEAST = 24     # words of a run
TIMES = 3      # periods of a run
SCANNED = 16   # longest period that is found by direct comparison
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = np.uint64(0x7FFFFFFF)


def _scan(word: np.ndarray, row: np.ndarray, period: int) -> np.ndarray:
    """Start, length and period of the stretches whose words equal those ``period`` later."""
    same = np.zeros(len(word) - period + 2, np.int8)
    same[1:-1] = (word[:-period] == word[period:]) & (row[:-period] == row[period:])
    turn = np.flatnonzero(np.diff(same))
    start, length = turn[::2], turn[1::2] - turn[::2] + period
    long = length >= max(LEAST, TIMES * period)
    return np.column_stack([start[long], length[long], np.full(long.sum(), period)])


def _seeds(word: np.ndarray, shorter: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose chosen key comes again ``shorter + 1`` to ``longest`` words later, and that distance."""
    n = len(word)
    up, down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (_BASE, _BASE_INVERSE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(A.mix(word.astype(np.uint64) + np.uint64(1)) * up[:n])])
    key = A.mix((total[longest:] - total[:-longest]) * down[:n - longest + 1])
    least = key & ~_PLACE | np.arange(len(key)).astype(np.uint64)
    span, wanted = 1, 2 * shorter + 3 - longest  # a run has at least so many keys that come again in it
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:span - wanted], least[wanted - span:])
    place = (least & _PLACE).astype(np.int64)
    place = place[np.append(True, place[1:] != place[:-1])]
    place = place[np.argsort(key[place], kind="stable")]
    apart = np.diff(place)
    found = (key[place[1:]] == key[place[:-1]]) & (apart > shorter) & (apart <= longest)
    return place[:-1][found], apart[found]


def _reach(word: np.ndarray, row: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from ``at`` on, going by ``step`` (1 or -1), whose word differs from the one a period later."""
    end = len(word) - period if step > 0 else -1
    size = 64
    while at != end:
        size = min(2 * size, abs(end - at))
        lo, hi = (at, at + size) if step > 0 else (at - size + 1, at + 1)
        differs = (word[lo:hi] != word[lo + period:hi + period]) | (row[lo:hi] != row[lo + period:hi + period])
        if differs.any():
            return at + step * int(differs[::step].argmax())
        at += step * size
    return at


def find_runs(word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """All runs in texts given as word numbers and the (ascending) row of each: start, length and period, by start."""
    n = len(word)
    found = [np.zeros((0, 3), np.int64)]
    found += [_scan(word, row, period) for period in range(1, min(SCANNED, n // TIMES) + 1)]
    place = np.arange(n)  # words of texts that are long enough for the scale
    size = np.bincount(row, minlength=1)[row] if n else place
    shorter = SCANNED
    while True:
        enough = size >= TIMES * (shorter + 1)
        word, row, place, size = word[enough], row[enough], place[enough], size[enough]
        if not len(word):
            break
        longest = shorter + shorter // 4
        at, period = _seeds(word, shorter, longest) if len(word) >= 2 * shorter + 2 else (place[:0], place[:0])
        order = np.lexsort((at, period))
        done, last = -1, 0
        for x, q in zip(at[order].tolist(), period[order].tolist()):
            if q == last and x < done:  # inside the run found before
                continue
            done, last = _reach(word, row, x, q, 1), q
            start = _reach(word, row, x, q, -1) + 1
            length = done - start + q
            if done > start and length >= max(LEAST, TIMES * q):
                found.append(np.array([[place[start], length, q]]))
        shorter = longest
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every document.

    ``runs`` lists word number, length and period of each run, by start and period. ``collapsed``
    holds the words joined by single spaces, of each run only the first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices(batch.column(1)):
                words = words_of(part)
                runs = find_runs(words.codes(), words.row)
                row = words.row[runs[:, 0]]
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                offsets = np.searchsorted(row, np.arange(part.rows + 1)).astype(np.int32)
                columns = [pa.array(c) for c in (words.number(runs[:, 0]), runs[:, 1], runs[:, 2])]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), lists, text_column(words, np.cumsum(change[:-1]) == 0, part.rows)],
                                                 names=["doc_id", "runs", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and digests of all runs and of the collapsed text.

    The run with the greatest ``length / period`` comes with ``start``, ``length``, ``period`` and
    ``exponent_milli`` (1000 times that quotient, rounded down), the earliest and then shortest of
    equal ones; without runs these are NULL.
    """
    more = F.expr("get(array_sort(runs, (a, b) -> CASE WHEN a.length * b.period != b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)"
                  " WHEN a.start != b.start THEN IF(a.start < b.start, -1, 1) ELSE CAST(sign(a.period - b.period) AS INT) END), 0)")
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(documents).withColumn("top", more).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
