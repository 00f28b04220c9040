"""Exact top-k search by inner product through M-trees.

Inner products become distances: each vector gets one more component, which gives
all of them the same length, and then the nearest vectors to a query are those with
the largest inner product. The vectors are dealt by a hash of their id over shards
of up to ``SHARD`` rows, whatever their values, so copies of one vector spread evenly.
Each shard builds an M-tree: pages of vectors in leaf nodes, and inner nodes over
``FANOUT`` leaves. Every node has a pivot, a covering radius and its distance to the
pivot of its parent, as has every vector.

Blocks of queries pass through each shard. Every query visits inner nodes best first, by
the smallest distance that the radius allows, and stops when none can beat its k-th best.
Stored distances to the parent's pivot and the triangle inequality rule out leaves, and then
vectors, before their own distance is computed. Scores are integers, so results are exact,
with ties to the smaller id; bounds have a margin for rounding.

Vectors that are null or hold a null or non-finite component take no part. Shorter and
empty vectors count as padded with zeros. An id that occurs more than once counts once,
with its smallest vector. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 65_536
LEAST_SHARD = 8_192  # rows that are worth a task of their own
PAGE = 128
FANOUT = 16
QUERIES = 512  # queries searched together


def usable(vectors: DataFrame, vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``: each usable vector's components as ``floor(scale * x)``."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    good = F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite
    return vectors.where(good).select("vec_id", whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def _distances(queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each query (rows) to each pivot (columns)."""
    squares = (queries ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * queries @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class _Nodes:
    """Nodes of one level: node ``i`` covers ``first[i]`` to ``first[i + 1]`` of what lies below."""

    def __init__(self, first: np.ndarray, points: np.ndarray, first_point: np.ndarray):
        self.first = first
        self.pivots = np.stack([points[a:b].mean(axis=0) for a, b in zip(first_point[:-1], first_point[1:])])
        apart = np.sqrt(((points - np.repeat(self.pivots, np.diff(first_point), axis=0)) ** 2).sum(axis=1))
        self.radius = np.maximum.reduceat(apart, first_point[:-1])
        self.apart = apart  # of each point to the pivot of its node


class MetricTree:
    """An M-tree of two levels. ``ids`` and ``vectors`` are ordered by leaf, and leaves by inner node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = PAGE, fanout: int = FANOUT):
        n = len(ids)
        length = (vectors.astype(float) ** 2).sum(axis=1)
        self.square = length.max()  # the squared length that all vectors get
        points = np.column_stack([vectors, np.sqrt(self.square - length)])
        order, sizes = self._split(points, page)
        self.ids, self.vectors = ids[order], vectors[order]
        points = points[order]
        first = np.concatenate([[0], np.cumsum(sizes)])
        self.leaves = _Nodes(first, points, first)
        groups = np.append(np.arange(0, len(sizes), fanout), len(sizes))  # neighbouring leaves come from one half of a split
        self.inner = _Nodes(groups, points, first[groups])
        parent = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
        self.to_parent = np.sqrt(((self.leaves.pivots - self.inner.pivots[parent]) ** 2).sum(axis=1))
        self.margin = 1e-7 * (1 + np.sqrt(self.square)) * np.sqrt(n and vectors.shape[1])

    @staticmethod
    def _split(points: np.ndarray, page: int) -> tuple[np.ndarray, list[int]]:
        """Halve sets of points along the line through two far points until they fit a page."""
        done, sizes, todo = [], [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= page:
                done.append(rows)
                sizes.append(len(rows))
                continue
            p = points[rows]
            a = p[((p - p[0]) ** 2).sum(axis=1).argmax()]
            b = p[((p - a) ** 2).sum(axis=1).argmax()]
            order = np.argsort(p @ (b - a), kind="stable")
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        return np.concatenate(done), sizes

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's best ``k`` vectors other than its own; id -1 where there are fewer."""
        n = len(queries)
        q = np.column_stack([queries.astype(float), np.zeros(n)])
        squared = (q ** 2).sum(axis=1)
        margin = self.margin + 1e-7 * np.sqrt(squared)
        exact = np.abs(queries).max(initial=0) * np.abs(self.vectors).max(initial=0) * queries.shape[1] < 2 ** 53
        best = np.full((n, k), np.iinfo(np.int64).min)
        best_ids = np.full((n, k), -1)
        reach = np.full(n, np.inf)  # distance of the k-th best so far

        def visit_leaf(leaf: int, rows: np.ndarray, to_pivot: np.ndarray) -> None:
            """Score a leaf's vectors with the queries in ``rows``, unless their distances to its pivot rule them out."""
            members = np.arange(self.leaves.first[leaf], self.leaves.first[leaf + 1])
            apart = np.abs(to_pivot[:, None] - self.leaves.apart[members])
            members = members[(apart <= (reach + margin)[rows][:, None]).any(axis=0)]
            if not len(members):
                return
            v = self.vectors[members]
            score = (queries[rows].astype(float) @ v.T.astype(float)).astype(np.int64) if exact else queries[rows] @ v.T
            ids = np.broadcast_to(self.ids[members], score.shape)
            better = (score >= best[rows, -1][:, None]) & (ids != query_ids[rows][:, None])
            hit = better.any(axis=1)
            rows = rows[hit]
            all_scores = np.concatenate([best[rows], np.where(better[hit], score[hit], np.iinfo(np.int64).min)], axis=1)
            all_ids = np.concatenate([best_ids[rows], np.where(better[hit], ids[hit], -1)], axis=1)
            top = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(all_scores, top, axis=1)
            best_ids[rows] = np.take_along_axis(all_ids, top, axis=1)
            full = rows[best[rows, -1] > np.iinfo(np.int64).min]
            reach[full] = np.sqrt(np.maximum(squared[full] + self.square - 2.0 * best[full, -1], 0))

        def visit_inner(node: int, rows: np.ndarray) -> None:
            """Visit those leaves of a node that its queries can still gain from, nearest first."""
            leaves = np.arange(self.inner.first[node], self.inner.first[node + 1])
            far = np.abs(to_inner[rows, node][:, None] - self.to_parent[leaves]) - self.leaves.radius[leaves]
            leaves = leaves[(far <= (reach + margin)[rows][:, None]).any(axis=0)]
            if not len(leaves):
                return
            to_leaf = _distances(q[rows], self.leaves.pivots[leaves])
            bound = to_leaf - self.leaves.radius[leaves]
            for i in np.argsort(bound.min(axis=0)).tolist():
                near = bound[:, i] <= (reach + margin)[rows]
                if near.any():
                    visit_leaf(leaves[i], rows[near], to_leaf[near, i])

        to_inner = _distances(q, self.inner.pivots)
        bound = np.maximum(to_inner - self.inner.radius, 0)
        order = np.argsort(bound, axis=1)
        active = np.arange(n)
        for step in range(len(self.inner.pivots)):
            node_of = order[active, step]
            going = bound[active, node_of] <= reach[active] + margin[active]
            active, node_of = active[going], node_of[going]
            if not len(active):
                break
            by_node = np.argsort(node_of, kind="stable")
            for some in np.split(by_node, np.flatnonzero(np.diff(node_of[by_node])) + 1):
                visit_inner(node_of[some[0]], active[some])
        return best_ids, best


def _matrix(batch: pa.RecordBatch, rows: np.ndarray, width: int) -> np.ndarray:
    values = batch.column("v").take(pa.array(rows))
    sizes = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row of ``vectors`` (``vec_id``, ``v``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    tasks = min(-(-size[0] // LEAST_SHARD), vectors.sparkSession.sparkContext.defaultParallelism)
    shards, width = max(1, -(-size[0] // SHARD), tasks), size[1] or 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    candidates = vectors.select(shard.alias("shard"), F.lit(0).alias("asks"), "vec_id", "v")
    queries = vectors.where(is_query).select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), F.lit(1).alias("asks"), "vec_id", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree, held = None, None, []
        for batch in batches:
            of, asks, ids = (np.asarray(batch.column(c)) for c in ("shard", "asks", "vec_id"))
            edges = np.flatnonzero((np.diff(of) != 0) | (np.diff(asks) != 0)) + 1
            for rows in np.split(np.arange(len(of)), edges):
                if not len(rows):
                    continue
                if of[rows[0]] != now:
                    now, tree, held = of[rows[0]], None, []
                if not asks[rows[0]]:
                    held.append((ids[rows], _matrix(batch, rows, width)))
                    continue
                if held:
                    tree, held = MetricTree(*(np.concatenate(x) for x in zip(*held))), []
                for some in np.split(rows, range(QUERIES, len(rows), QUERIES)) if tree else []:
                    found, score = tree.search(ids[some], _matrix(batch, some, width), k)
                    there = score > np.iinfo(np.int64).min
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[some], there.sum(axis=1))), pa.array(found[there]), pa.array(score[there])],
                                                     names=["query_id", "vec_id", "score"])

    found = (candidates.unionByName(queries).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(run, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
