"""Repeated windows and periodic runs of words, against brute force; odd rows, long texts and empty tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from listing_analytics.llm import periodic_runs, repeated_windows, word_arrays


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, spans int")


def _shared_passages():
    """Texts made for the test: pieces of a few passages between random words, copies, odd white space, repeated ids."""
    rnd = random.Random(4)
    passages = [[f"w{rnd.randint(0, 40)}é" for _ in range(130)] for _ in range(3)] + [["a"] * 90, ["a", "b"] * 60]
    rows = []
    for i in range(70):
        words = []
        for _ in range(rnd.randint(0, 4)):
            p = rnd.choice(passages)
            a = rnd.randint(0, 60)
            words += p[a:a + rnd.randint(20, 90)] + [f"u{rnd.randint(0, 10 ** 6)}" for _ in range(rnd.randint(0, 40))]
        rows.append((rnd.choice([i, i, i, 7]), "".join(w + rnd.choice([" ", "  ", "\n", "\t "]) for w in words)))
    return rows + [(100, None), (101, ""), (102, " \n"), (None, " ".join(passages[0])), (103, " ".join(passages[0])), (103, " ".join(passages[0])), (104, " ".join(passages[0]))]


def _expected(rows, window=50):
    first = {}
    texts = [(i, [w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w]) for i, t in rows]
    for i, w in texts:
        for k in range(len(w) - window + 1):
            if i is not None:
                first[tuple(w[k:k + window])] = min(i, first.get(tuple(w[k:k + window]), i))
    out = []
    for i, w in texts:
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k:k + window])] < i:
                gone[k:k + window] = True
        out.append((i, len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone) if not g)))
    return out


@pytest.mark.parametrize("crowded", [4_096, 3])
def test_repeated_windows_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_windows, "CROWDED", crowded)
    rows = _shared_passages()
    got = repeated_windows.remove_repeated(_table(spark, rows)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows)))
    assert sum(r.n_removed for r in got) > 1_000


def test_pieces_of_a_long_text_hold_every_window(monkeypatch):
    monkeypatch.setattr(word_arrays, "PIECE", 300)
    rnd = random.Random(1)
    text = "".join("x" * rnd.choice([1, 5, 700 if rnd.random() < 0.02 else 2]) + rnd.choice([" ", "\n  "]) for _ in range(3_000)).encode()
    part = word_arrays.A.Slice(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    words = text.split()
    for overlap in (0, 9):
        seen = {}
        for piece in word_arrays.pieces(part, overlap):
            for k, (a, b) in enumerate(zip(piece.start, piece.end)):
                assert piece.data[a:b].tobytes() == words[piece.before + k]
            seen.update({piece.before + k: piece.before for k in range(len(piece.start) - overlap)})
        assert list(seen) == list(range(len(words) - overlap))


def _runs(w):
    """All runs, by comparing the words with themselves at every distance."""
    best = {}
    for q in range(len(w) // 3, 0, -1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                best[i, j - i + q] = q
            i = j + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def test_periodic_runs_equal_brute_force(spark):
    rnd = random.Random(2)
    texts = [None, "", "a " * 23, "a " * 24, "  " * 30]
    for _ in range(80):
        words = []
        for _ in range(rnd.randint(0, 4)):
            base = [f"é{rnd.randint(0, rnd.choice([2, 900]))}" for _ in range(rnd.choice([1, 2, 5, 17, 20, 21, 33, 70]))]
            words += (base * 6)[:rnd.randint(1, 400)] + [f"{rnd.randint(0, 9)}" for _ in range(rnd.randint(0, 20))]
        texts.append(" \n".join(words))
    got = periodic_runs.run_report(_table(spark, enumerate(texts))).orderBy("doc_id").collect()
    longest = 0
    for text, row in zip(texts, got):
        w = [x for x in (text or "").replace("\n", " ").split(" ") if x]
        runs = _runs(w)
        longest = max([longest, *(q for _, _, q in runs)])
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = " ".join(x for i, x in enumerate(w) if i not in dropped)
        assert tuple(row)[1:] == (len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2], *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)))
    assert longest == 70 and len(got) == len(texts)


def test_empty_tables(spark):
    nothing = _table(spark, [(1, "x")]).where("doc_id > 1")
    assert repeated_windows.remove_repeated(nothing).count() == 0 == periodic_runs.run_report(nothing).count()
