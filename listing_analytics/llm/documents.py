"""Apply functions of text slices to a table of documents, and choose labelled documents to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics.llm import text_arrays as A


def per_document(documents: DataFrame, compute: Callable[[A.Slice], dict], fields: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns and what ``compute`` returns for its text.

    ``compute`` gets a slice of texts and returns one array per name in ``fields``
    (a schema string). Texts of any length are passed whole; other columns are never read.
    """
    kept = [documents.schema[c] for c in keep]
    schema = T.StructType(kept + T.StructType.fromDDL(fields).fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices(batch.column(len(keep))):
                out = compute(part)
                columns = [batch.column(i).slice(part.first, part.rows) for i in range(len(keep))]
                columns += [x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names[len(keep):])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.select(*keep, F.col("text").cast("string")).mapInArrow(run, schema)


def filter_documents(documents: DataFrame, decide: Callable[[A.Slice], np.ndarray]) -> DataFrame:
    """The documents whose text ``decide`` accepts, with all their columns."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(np.concatenate([decide(part) for part in A.slices(batch.column(at))])))

    return documents.mapInArrow(run, documents.schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves the remainder ``fold`` by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out_fold: int, max_labels: int) -> DataFrame:
    """Texts with their ``label`` (columns ``text``, ``label``), none of them from the held-out fold.

    About ``max_labels`` labelled ids are taken by a hash of the id when there are
    more, so the table of ids that is broadcast, and whatever is learned from the
    result, has a fixed size. An id labelled twice takes its larger label.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out_fold))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    total = known.count()
    if total > max_labels:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_labels)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")


_BITMAP_BITS = 27


def hash_bitmap(hashes: DataFrame) -> np.ndarray:
    """Bitmap of fixed size (16 MB) that holds all 64-bit hashes of a one-column table, and by chance some others.

    It serves to leave out most rows that a join would drop anyway before they are
    shuffled. Its size does not follow the data; when it fills up it only leaves out less.
    """
    h = F.shiftrightunsigned(hashes[hashes.columns[0]], 64 - _BITMAP_BITS)
    rows = hashes.select(h.alias("h")).groupBy(F.shiftright("h", 15).alias("at")).agg(F.bitmap_construct_agg(F.col("h") % 32768).alias("bits"))
    bits = np.zeros(1 << _BITMAP_BITS - 3, np.uint8)
    for r in rows.toLocalIterator():  # at most 4,096 rows of 4 KB
        bits[r["at"] * 4096:(r["at"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be one of the bitmap's."""
    h = (hashes.view(np.uint64) >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
    return (bits[h >> 3] >> (h & 7).astype(np.uint8) & 1).astype(bool)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probabilities from the weights of ``fit_logistic``."""
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))
