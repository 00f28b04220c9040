"""Hard negatives equal a search through all pairs; ties, odd vectors, small groups and an empty table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, angles string"


def _expected(ids, labels, whole, anchors):
    scores = whole @ whole.T
    out = set()
    for a in np.flatnonzero(anchors):
        best = [i for i in np.lexsort((ids, -scores[a]))]
        for p in [i for i in best if i != a and labels[i] == labels[a]][:5]:
            s = int(scores[a, p])
            fits = [i for i in best if labels[i] != labels[a] and 30 * s <= 100 * scores[a, i] <= 90 * s][:10]
            out |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[i]), s, int(scores[a, i])) for k, i in enumerate(fits)}
    return out


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_equal_to_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "LEAST_SHARD", 200)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(5, 6)) * 2
    labels = rnd.integers(0, 5, 700)
    vectors = (centres[labels] * rnd.choice([0.1, 1, 4], (700, 1)) + spread * rnd.normal(size=(700, 6))).round(1)
    vectors[600:660] = vectors[0]  # many ties
    vectors[660:670] = 0
    labels[0], labels[699] = 7, 9  # labels with one row
    rows = [(i, int(c), v.tolist(), "x") for i, (c, v) in enumerate(zip(labels, vectors))]
    odd = [(1000, None, [1.0] * 6, ""), (1010, 1, None, ""), (1020, 1, [float("inf")] * 6, ""), (1030, 1, [None] * 6, ""), (None, 1, [1.0] * 6, ""), rows[5], rows[10]]
    table = hard_negatives.usable(spark.createDataFrame(rows + odd, SCHEMA))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = _expected(np.arange(700), labels, np.floor(256 * vectors).astype(np.int64), np.arange(700) % 10 == 0)
    assert len(got) == len(expected) > 500 and {tuple(r) for r in got} == expected


def test_bounds_hold_every_score():
    rnd = np.random.default_rng(1)
    v = np.floor(rnd.normal(size=(500, 5)) * rnd.choice([1, 300], (500, 1)) + [400, 0, 0, 0, 0]).astype(np.int64)
    directions = hard_negatives.reference_directions(v)
    length = np.sqrt((v ** 2).sum(axis=1))
    angles = np.arccos(np.clip(v @ directions.T / length[:, None], -1, 1))
    rows = hard_negatives.Vectors(np.arange(500), np.arange(500) % 3, v, length, angles)
    pages = hard_negatives.Pages(rows)
    least, most = pages.bounds(rows)
    _, scores = pages.scores(rows, np.ones(len(pages.first), bool))
    page = np.repeat(np.arange(len(pages.first)), pages.size)
    assert (least[:, page] <= scores).all() and (scores <= most[:, page]).all()
    assert (most < scores.max(axis=1)[:, None]).mean() > 0.2  # some pages are ruled out


def test_empty_and_single(spark):
    for rows in ([], [(0, 1, [1.0], "")], [(0, 1, [], ""), (1, 1, [], "")]):
        table = hard_negatives.usable(spark.createDataFrame(rows, SCHEMA))
        assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0
