"""Hard negatives: vectors of another label that score close below an anchor's positives.

The score of two vectors is the inner product of their whole-number components. An anchor's
positives are its best vectors of the same label. For each of them the best vectors of other
labels are wanted whose score is a given share of the positive's.

Each vector stores its angles to a few reference directions. The angle between two vectors is at
least the difference of their angles to one direction, and at most their sum; this gives an
interval for the cosine and, times both lengths, for the score. Vectors lie in pages of similar
ones, so one comparison of a page's range of angles rules out all of them. Only pages whose
interval reaches the wanted scores are scored. The bounds have a margin for rounding and the
scores are whole numbers, so results are exact.

Vectors are dealt by a hash of their id over shards of up to ``SHARD`` rows, whatever their label
or values, and every anchor visits each shard, first for its positives and then for its
negatives. Reference directions come from ``SAMPLE`` vectors; they change the work, not the result.

Rows with a null id, label or vector, or a null or non-finite component take no part. Shorter
vectors count as padded with zeros. An id that occurs more than once counts once, with its
smallest label and vector. Ties go to the smaller id. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 65_536
LEAST_SHARD = 4_096  # rows that are worth a task of their own
PAGE = 64
ANCHORS = 64         # anchors searched together
DIRECTIONS = 8
SAMPLE = 4_096
_NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v``: each usable vector's components as ``floor(scale * x)``."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("v")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width, padded with zeros."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors along which a sample of vectors varies most."""
    return np.linalg.svd(sample.astype(float), full_matrices=False)[2][:DIRECTIONS] if len(sample) else np.zeros((0, sample.shape[1]))


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``length`` and ``angles``, those between each vector and the reference directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), directions.shape[1]).astype(float)
            length = np.sqrt((v ** 2).sum(axis=1))
            angles = np.arccos(np.clip(v @ directions.T / np.maximum(length, 1e-300)[:, None], -1, 1))
            offsets = pa.array(np.arange(len(v) + 1, dtype=np.int32) * len(directions))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length), pa.ListArray.from_arrays(offsets, pa.array(angles.ravel()))],
                                             names=[*batch.schema.names, "length", "angles"])

    return vectors.mapInArrow(run, "vec_id long, label long, v array<long>, length double, angles array<double>")


@dataclass
class Vectors:
    """Rows of a shard or a block of anchors as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    v: np.ndarray
    length: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int, directions: int) -> Vectors:
        return cls(*(np.asarray(batch.column(c)) for c in ("vec_id", "label")), _matrix(batch.column("v"), width),
                   np.asarray(batch.column("length")), _matrix(batch.column("angles"), directions))

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


class Pages:
    """A shard's vectors by label and angle, in pages with the range of their lengths and angles."""

    def __init__(self, rows: Vectors):
        by = [rows.ids, *rows.angles.T[:1], rows.labels]
        self.rows = rows.take(np.lexsort(by))
        labels = self.rows.labels
        starts = np.append(np.flatnonzero(np.append(True, labels[1:] != labels[:-1])), len(labels))
        self.first = np.concatenate([np.arange(a, b, PAGE) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())])
        self.size = np.diff(np.append(self.first, len(labels)))
        self.labels = labels[self.first]
        self.length, self.angles = ([f.reduceat(x, self.first) for f in (np.minimum, np.maximum)] for x in (self.rows.length, self.rows.angles))

    def bounds(self, anchors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each page allows for each anchor."""
        shape = (len(anchors.ids), len(self.first))
        nearest, farthest = np.zeros(shape), np.full(shape, np.pi)
        for own, low, high in zip(anchors.angles.T, self.angles[0].T, self.angles[1].T):
            own = own[:, None]
            nearest = np.maximum(nearest, np.maximum(own - high, low - own))
            farthest = np.minimum(farthest, np.minimum(own + high, 2 * np.pi - own - low))
        most, least = np.cos(nearest), np.cos(np.maximum(farthest, nearest))
        short, long = self.length
        length = anchors.length[:, None]
        margin = 1 + 1e-6 * length * long
        return length * np.minimum(least * short, least * long) - margin, length * np.maximum(most * short, most * long) + margin

    def scores(self, anchors: Vectors, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of some pages and their scores with each anchor."""
        rows = np.arange(len(self.rows.ids)) if pages.all() else np.flatnonzero(np.repeat(pages, self.size))
        v = self.rows.v[rows]
        if np.abs(anchors.v).max(initial=0) * float(np.abs(v).max(initial=0)) * max(v.shape[1], 1) < 2 ** 53:  # exact in floating point
            return rows, (anchors.v.astype(float) @ v.T.astype(float)).astype(np.int64)
        return rows, anchors.v @ v.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id; places with no score are left out."""
    at = np.flatnonzero(scores > _NONE) if len(scores) <= k else np.flatnonzero(scores >= max(np.partition(scores, -k)[-k], _NONE + 1))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _visit(vectors: DataFrame, anchors: DataFrame, shards: int, sizes: tuple[int, int], find: Callable, fields: str) -> DataFrame:
    """What ``find`` yields for each shard's pages and each block of anchors that visits it."""
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    held = vectors.select(shard.alias("shard"), F.lit(0).alias("asks"), "*")
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(1).alias("asks"), "*")
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pages, waiting = None, None, []
        for batch in batches:
            of, asks = (np.asarray(batch.column(c)) for c in ("shard", "asks"))
            edges = np.flatnonzero((np.diff(of) != 0) | (np.diff(asks) != 0)) + 1
            for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), len(of)]):
                if lo == hi:
                    continue
                if of[lo] != now:
                    now, pages, waiting = of[lo], None, []
                if not asks[lo]:
                    waiting.append(Vectors.of(batch.slice(lo, hi - lo), *sizes))
                    continue
                if waiting:
                    pages = Pages(Vectors(*(np.concatenate([getattr(w, name) for w in waiting]) for name in Vectors.__dataclass_fields__)))
                    waiting = []
                for at in range(lo, hi, ANCHORS) if pages else []:
                    some = batch.slice(at, min(ANCHORS, hi - at))
                    found = [x for x in find(pages, Vectors.of(some, *sizes), some) if len(x[0])]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    both = held.unionByName(asking, allowMissingColumns=True)
    return both.repartition(shards, "shard").sortWithinPartitions("shard", "asks", "label").mapInArrow(run, fields)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within ``shares`` percent of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``v`` as from ``usable``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(size[1] or 0, 1)
    chosen = vectors.select("v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["v"].combine_chunks()
    directions = reference_directions(_matrix(chosen, width) if len(chosen) else np.zeros((0, width)))
    tasks = min(-(-size[0] // LEAST_SHARD), vectors.sparkSession.sparkContext.defaultParallelism)
    shards, sizes = max(1, -(-size[0] // SHARD), tasks), (width, len(directions))
    rows = with_angles(vectors, directions).checkpoint()
    anchors = rows.where(is_anchor)

    def nearest(pages: Pages, some: Vectors, batch: pa.RecordBatch) -> Iterator[tuple]:
        """The best rows of each anchor's own label."""
        _, most = pages.bounds(some)
        for label in np.unique(some.labels):
            asking, own = np.flatnonzero(some.labels == label), pages.labels == label
            if not own.any():
                continue
            group, enough = some.take(asking), np.full(len(asking), float("-inf"))
            first = own & (np.cumsum(own * pages.size) <= 4 * PAGE)  # some rows show what the others have to beat
            if pages.size[first].sum() > positives:
                _, scores = pages.scores(group, first)
                enough = np.partition(scores, -positives - 1, axis=1)[:, -positives - 1]  # one more, as the anchor may be among them
            at, scores = pages.scores(group, own & (most[asking] >= enough[:, None]).any(axis=0))
            ids = pages.rows.ids[at]
            for i, own_id in enumerate(group.ids):
                best = _best(np.where(ids == own_id, _NONE, scores[i]), ids, positives)
                yield np.full(len(best), own_id), ids[best], scores[i][best]

    near = _visit(rows, anchors, shards, sizes, nearest, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select(
        *rows.columns, F.col("positives.positive_id").alias("positive_ids"), F.col("positives.positive_score").alias("positive_scores")).checkpoint()
    low, high = shares

    def below(pages: Pages, some: Vectors, batch: pa.RecordBatch) -> Iterator[tuple]:
        """The best rows of other labels within reach of each positive's score."""
        least, most = pages.bounds(some)
        ids_of, scores_of = (batch.column(c).to_pylist() for c in ("positive_ids", "positive_scores"))
        floor, ceiling = (np.array([f(s) * share / 100 for s in scores_of])[:, None] for f, share in ((min, low), (max, high)))
        reached = (pages.labels != some.labels[:, None]) & (most >= floor) & (least <= ceiling)
        at, scores = pages.scores(some, reached.any(axis=0))
        ids, labels = pages.rows.ids[at], pages.rows.labels[at]
        for i, own_id in enumerate(some.ids):
            others = np.where(labels == some.labels[i], _NONE, scores[i])
            for positive, score in zip(ids_of[i], scores_of[i]):
                inside = (100 * scores[i] >= low * score) & (100 * scores[i] <= high * score)
                best = _best(np.where(inside, others, _NONE), ids, negatives)
                yield np.full(len(best), own_id), np.full(len(best), positive), ids[best], np.full(len(best), score), scores[i][best]

    found = _visit(rows, asking, shards, sizes, below, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
