"""Toxic passages as maximum-scoring segments of a text, and a toxicity score per document.

Every token (a run of letters, case folded) has a score: its log-odds of toxic
against other text under a Dirichlet prior centred on the whole sample, shrunk by
its own uncertainty, less a fixed cost. A linear-time scan then finds all maximal
segments of a text, however long it is and however many passages it holds.

Long texts reach high scores by chance, so segment scores are read on the scale of
their extreme-value distribution: with ``lam`` and ``k`` estimated on clean text, a
text of ``n`` tokens is expected to hold ``k * n * exp(-lam * score)`` segments as
good by chance. Segments expected less than ``MAX_EXPECTED`` times are significant;
their evidence is summed and a logistic curve turns it into a probability.

Null and empty texts have no segments and get the score of a text without evidence.
Without labels of both classes every score is the share of label 1 (0 if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm import text_arrays as A
from listing_analytics.llm.documents import fit_logistic, in_fold, labelled_documents, logistic, per_document

MAX_LABELS = 20_000   # labelled documents learned from, about
BUCKETS = 1 << 18     # tokens are counted by hash, so the table of scores has this size for any corpus
PRIOR = 0.1           # weight of the prior, as a share of the sample's tokens
CAUTION = 1.0         # standard errors by which log-odds are shrunk
COST = 0.4            # taken from every token's score, so that segments end where toxic words do
MAX_EXPECTED = 0.05


def _tokens(part: A.Slice) -> tuple[A.Tokens, np.ndarray]:
    t = A.tokens(part, A.IS_LETTER)
    return t, (A.range_hashes(part, t.start, t.end, fold_case=True) % np.uint64(BUCKETS)).astype(np.int64)


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, score): none can be made better by growing or shrinking.

    One pass over the scores. Each open segment knows the summed score before it
    (``left``) and up to its end (``right``), and the nearest earlier segment that
    starts lower, so segments skipped once are never looked at again.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, left, right, earlier segment with a lower left
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        first, end, left, right = i, i + 1, before, total
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            first, left = found[j][0], found[j][2]  # grow back over it, and over all between
            del found[j:]
            j -= 1
        found.append((first, end, left, right, j))
    return [(first, end, right - left) for first, end, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Token scores by hash bucket, the extreme-value parameters and the logistic curve."""

    token_scores: np.ndarray
    lam: float = 1.0
    log_k: float = 0.0
    curve: np.ndarray | None = None

    def segments(self, part: A.Slice) -> Iterator[tuple[int, int, list[tuple[int, int, float]]]]:
        """For each text with a positive token: its row, its number of tokens and its segments in bytes."""
        t, bucket = _tokens(part)
        score = self.token_scores[bucket]
        above = score > 0
        # Neighbouring tokens of one sign and one text act as one.
        starts = np.flatnonzero(np.diff(above, prepend=~above[:1]) | (np.diff(t.row, prepend=-1) != 0))
        if not len(starts):
            return
        sums = np.add.reduceat(score, starts)
        ends = np.append(starts[1:], len(score)) - 1
        rows = t.row[starts]
        sizes = A.per_row(part, t.row)
        lo = np.searchsorted(rows, np.unique(rows[above[starts]]), "left")
        for a in lo.tolist():
            b = int(np.searchsorted(rows, rows[a], "right"))
            yield int(rows[a]), int(sizes[rows[a]]), [(int(t.start[starts[a + i]]), int(t.end[ends[a + j - 1]]), s)
                                                       for i, j, s in maximal_segments(sums[a:b].tolist())]

    def log_expected(self, score: float, n_tokens: int) -> float:
        """Log of the number of segments as good that clean text of this length holds by chance."""
        return self.log_k + np.log(n_tokens) - self.lam * score

    def evidence(self, part: A.Slice) -> np.ndarray:
        """Per text: summed and largest evidence of its significant segments."""
        out = np.zeros((part.rows, 2))
        for row, n, found in self.segments(part):
            above = [-e for *_, s in found if (e := self.log_expected(s, n)) < np.log(MAX_EXPECTED)]
            if above:
                out[row] = np.log1p(sum(above)), np.log1p(max(above))
        return out

    def score(self, part: A.Slice) -> np.ndarray:
        return logistic(self.curve, self.evidence(part))


def token_log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Shrunk log-odds of each bucket from its counts in the two classes."""
    both = toxic + clean
    prior = PRIOR * both + 1e-3
    a, b = toxic + prior, clean + prior
    odds = np.log(a / a.sum()) - np.log(b / b.sum())
    return np.sign(odds) * np.maximum(np.abs(odds) - CAUTION * np.sqrt(1 / a + 1 / b), 0)


def solve_lambda(scores: np.ndarray, weight: np.ndarray) -> float:
    """The positive root of ``sum(p * exp(lam * score)) = 1`` over clean text's token scores."""
    p = weight / weight.sum()
    if not (scores[p > 0] > 0).any():
        return 1.0
    low, high = 1e-6, 1.0
    while (p * np.exp(np.clip(high * scores, -700, 700))).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (p * np.exp(np.clip(middle * scores, -700, 700))).sum() < 1 else (low, middle)
    return high


def learn(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1, max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Fit on at most about ``max_labels`` labelled documents outside the held-out fold."""
    known = labelled_documents(documents, labels, "toxic", folds, held_out_fold, max_labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            label = np.asarray(batch.column(1)) > 0
            for part in A.slices(batch.column(0)):
                t, bucket = _tokens(part)
                toxic = label[part.first + t.row]
                total[1] += np.bincount(bucket[toxic], minlength=BUCKETS)
                total[0] += np.bincount(bucket[~toxic], minlength=BUCKETS)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[1, at]), pa.array(total[0, at])], names=["bucket", "toxic", "clean"])

    counted = known.mapInArrow(count, "bucket long, toxic long, clean long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas()
    toxic, clean = (np.bincount(counted["bucket"].astype(int), counted[c].astype(float), BUCKETS) for c in ("toxic", "clean"))
    if not toxic.sum() or not clean.sum():
        only = 1 - 1e-6 if toxic.sum() else 1e-6
        return ToxicityModel(np.full(BUCKETS, -COST), curve=np.array([np.log(only / (1 - only)), 0.0, 0.0]))
    model = ToxicityModel(token_log_odds(toxic, clean) - COST)
    model.lam = solve_lambda(model.token_scores, clean)

    def best(part: A.Slice) -> dict[str, np.ndarray]:
        top, size = np.zeros(part.rows), np.ones(part.rows)
        for row, n, found in model.segments(part):
            top[row], size[row] = max(s for *_, s in found), n
        return {"top": top, "size": size}

    seen = per_document(known, best, "top double, size double", keep=("label",)).toPandas()
    chance = seen[(seen["label"] == 0) & (seen["top"] > 0)]
    if len(chance):  # the mean of a Gumbel distribution lies Euler's constant above its location
        model.log_k = float((model.lam * chance["top"] - np.log(chance["size"])).mean() - np.euler_gamma)

    def both(part: A.Slice) -> dict[str, np.ndarray]:
        x = model.evidence(part)
        return {"total": x[:, 0], "top": x[:, 1]}

    rows = per_document(known, both, "total double, top double", keep=("label",)).toPandas()
    model.curve = fit_logistic(rows[["total", "top"]].to_numpy(), rows["label"].to_numpy(int))
    return model


def score(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1, threshold: float = 0.7,
          max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of being toxic) and ``predicted`` for every document."""
    model = learn(documents, labels, folds, held_out_fold, max_labels)
    return (per_document(documents, lambda part: {"score": model.score(part)}, "score double")
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out_fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def passages(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every significant toxic passage: ``doc_id``, its text, its score and how many as good chance explains."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, scores, expected = [], [], [], []
            for part in A.slices(batch.column(1)):
                for row, n, found in model.segments(part):
                    for start, end, s in found:
                        if (e := model.log_expected(s, n)) < np.log(MAX_EXPECTED):
                            ids.append(batch.column(0)[part.first + row].as_py())
                            texts.append(part.data[start:end].tobytes().decode())
                            scores.append(s)
                            expected.append(float(np.exp(e)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(scores, pa.float64()), pa.array(expected, pa.float64())], names=["doc_id", "passage", "score", "expected"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, passage string, score double, expected double")
