"""Document quality by a regularised quadratic discriminant on text statistics.

Each document becomes a short vector of transformed statistics. Each class gets
a mean and a covariance of its own, shrunk towards the pooled covariance and its
diagonal. The score rests on the difference of the two Gaussian log-densities:
Mahalanobis distances through Cholesky factors computed once, plus
log-determinants. A logistic curve fitted on the same labelled documents turns
that difference into a probability.

Null and empty texts have zeros for all statistics and are scored like any other
text. Without labels of both classes every score is the share of label 1 (0.5 if
there are none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm import text_arrays as A
from listing_analytics.llm import text_stats
from listing_analytics.llm.documents import filter_documents, fit_logistic, in_fold, labelled_documents, logistic, per_document

MAX_LABELS = 20_000  # labelled documents learned from, about

_RATIOS = (("n_symbols", "n_words"), ("n_shouts", "n_words"), ("n_upper", "word_chars"), ("n_digits", "word_chars"),
           ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_stops", "n_words"), ("n_lines", "n_words"))


def features(part: A.Slice) -> np.ndarray:
    """One row of transformed statistics per document: log size, log word length, square roots of shares."""
    c = text_stats.document_counts(part)
    columns = [np.log1p(c["n_words"]), np.log1p(c["word_chars"] / np.maximum(c["n_words"], 1))]
    columns += [np.sqrt(c[a] / np.maximum(c[b], 1)) for a, b in _RATIOS]
    return np.column_stack(columns)


@dataclass
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, log-determinant; then the logistic curve."""

    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    curve: np.ndarray

    def log_density_difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0."""
        distance = [(((x - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiten)]
        return ((distance[0] + self.log_det[0]) - (distance[1] + self.log_det[1])) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        return logistic(self.curve, np.arcsinh(self.log_density_difference(x))[:, None])


def fit(x: np.ndarray, y: np.ndarray, own: float = 0.7, spherical: float = 0.1) -> QuadraticDiscriminant:
    """Fit the discriminant; ``own`` is the weight of a class's own covariance against the
    pooled one, ``spherical`` that of the diagonal in the mixture."""
    d = x.shape[1]
    if len(np.unique(y)) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.5, 1e-6), 1 - 1e-6)
        return QuadraticDiscriminant(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2), np.array([np.log(share / (1 - share)), 0.0]))
    groups = [x[y == c] for c in (0, 1)]
    means = np.stack([g.mean(axis=0) for g in groups])
    scatter = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    pooled = sum(scatter) / len(x)
    whiten, log_det = [], []
    for g, s in zip(groups, scatter):
        trust = own * len(g) / (len(g) + 5 * d)  # less of it for a class with few documents
        covariance = trust * s / len(g) + (1 - trust) * pooled
        covariance = (1 - spherical) * covariance + spherical * np.diag(np.diag(covariance)) + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(covariance)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    model = QuadraticDiscriminant(means, np.stack(whiten), np.array(log_det), np.zeros(2))
    model.curve = fit_logistic(np.arcsinh(model.log_density_difference(x))[:, None], y)
    return model


def learn(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0, max_labels: int = MAX_LABELS) -> QuadraticDiscriminant:
    """Fit on at most about ``max_labels`` labelled documents outside the held-out fold."""
    known = labelled_documents(documents, labels, "quality", folds, held_out_fold, max_labels)
    rows = per_document(known, lambda part: {"x": features(part).tolist()}, "x array<double>", keep=("label",)).toPandas()
    d = 2 + len(_RATIOS)
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, d), rows["label"].to_numpy(int))


def score(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0, threshold: float = 0.3,
          max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of good quality) and ``predicted`` for every document."""
    model = learn(documents, labels, folds, held_out_fold, max_labels)
    return (per_document(documents, lambda part: {"score": model.score(features(part))}, "score double")
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out_fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def keep_good(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0, threshold: float = 0.3,
              max_labels: int = MAX_LABELS) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    model = learn(documents, labels, folds, held_out_fold, max_labels)
    return filter_documents(documents, lambda part: model.score(features(part)) >= threshold)
