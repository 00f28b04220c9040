"""Groups of near-copies: documents whose sets of word shingles are nearly the same.

1. Each document's shingle set gets a sketch of ``BANDS * ROWS`` numbers by fast
   similarity sketching: in each round every shingle is thrown into one place of the
   sketch and the smallest hash stays; rounds go on until all places are filled,
   and in the last ones every place gets a throw of its own. The share of equal
   numbers is concentrated around the similarity, as with that many independent
   hash functions, at little more than the cost of one.
2. Documents that agree in all numbers of a band are candidates. Two sets of
   similarity 0.8 have all bands different with a chance below one in 100,000.
3. Candidates meet under the smallest document of their bucket, which is nearly always
   the same one for all buckets of a group of copies. There the whole sets are
   compared exactly, and one link per document and connected part goes out, never
   all pairs. Equal sets are one candidate. Clusters of more than ``CLUSTER`` shingles
   are dealt over several tasks, each of which compares two of their parts.
4. Links are joined to connected groups.

A document without words has an empty set and is linked with nothing; one with fewer
words than a shingle has one shingle of all of them. Null texts are empty. Rows that
repeat a ``doc_id`` are judged one by one: links join pairs of an id and a shingle
set, and of equal rows one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.components import connected_components
from listing_analytics.llm import text_arrays as A
from listing_analytics.llm.documents import hash_bitmap, in_bitmap, per_document
from listing_analytics.session import checkpoint_dir

ROWS, BANDS = 6, 40
CLUSTER = 1_500_000  # shingles of one cluster that a task compares
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(part: A.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts and the row of each, ordered by row and hash."""
    w = A.words(part)
    hashes = A.range_hashes(part, w.start, w.end, fold_case=True)
    shingle, at = A.window_hashes(hashes, w.row, size)
    row = w.row[at]
    counts = A.per_row(part, w.row)
    for r in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        lo = np.searchsorted(w.row, r)
        whole = hashes[lo:lo + counts[r]]
        shingle = np.append(shingle, A.window_hashes(np.append(whole, np.uint64(counts[r])), np.zeros(len(whole) + 1), len(whole) + 1)[0])
        row = np.append(row, r)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], row[new]


def set_keys(part: A.Slice, shingle: np.ndarray, row: np.ndarray) -> pa.Array:
    """One number per text that equal shingle sets share; null for an empty set."""
    counts = A.per_row(part, row)
    ends = np.cumsum(counts)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(A.mix(shingle ^ np.uint64(0x5851F42D4C957F2D)))])
    key = A.mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)
    return pa.array(key, mask=counts == 0)


def similarity_sketches(shingle: np.ndarray, row: np.ndarray, rows: int, places: int) -> np.ndarray:
    """One sketch per row: ``places`` numbers that two sets share about as often as they share shingles."""
    sketch = np.full((rows, places), _EMPTY)
    flat = sketch.reshape(-1)
    for turn in range(2 * places):
        h = A.mix(shingle + np.uint64((turn + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        place = (h % np.uint64(places)).astype(np.int64) if turn < places else np.full(len(h), turn - places)
        value = np.uint64(turn) << np.uint64(53) | h >> np.uint64(11)
        at = row * places + place
        order = np.lexsort((value, at)) if turn else np.argsort(at * (1 << 32) + (value >> np.uint64(21)).astype(np.int64), kind="stable")
        at, value = at[order], value[order]
        first = np.ones(len(at), bool)
        first[1:] = at[1:] != at[:-1]
        at, value = at[first], value[first]
        flat[at] = np.minimum(flat[at], value)
        open_rows = (sketch == _EMPTY).any(axis=1)
        keep = open_rows[row]
        if not keep.any():
            break
        shingle, row = shingle[keep], row[keep]
    return sketch


def _sketches(size: int):
    def compute(part: A.Slice) -> dict[str, object]:
        shingle, row = shingle_sets(part, size)
        counts = A.per_row(part, row)
        sketch = similarity_sketches(shingle, row, part.rows, ROWS * BANDS)
        band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (part.rows, 1))
        for i in range(ROWS):
            band = A.mix(band * np.uint64(0x9E3779B97F4A7C15) + sketch[:, i::ROWS])
        filled = counts > 0
        offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(band[filled].reshape(-1).view(np.int64)))
        return {"n_shingles": counts, "set_key": set_keys(part, shingle, row), "bands": bands}

    return compute


def _links(percent: int):
    """Within each cluster, link every document to the smallest one of its connected part."""

    def connect(sets: list[np.ndarray]) -> np.ndarray:
        n = len(sets)
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(n), sizes)
        shingle = np.concatenate(sets)
        order = np.argsort(shingle, kind="stable")
        shingle, owner = shingle[order], owner[order]
        start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        width = np.diff(np.append(start, len(shingle)))
        column = np.repeat(np.cumsum(width > 1) - 1, width)
        shared = np.repeat(width > 1, width)  # only these can be in an intersection
        owner, column = owner[shared], column[shared]
        order = np.argsort(owner, kind="stable")
        column = column[order]
        edges = np.searchsorted(owner[order], np.arange(n + 1))
        holders, held_from = owner, np.searchsorted(column[np.argsort(order)], np.arange(column.max(initial=-1) + 2))
        part = np.full(n, -1)
        for root in range(n):
            if part[root] >= 0:
                continue
            part[root], todo = root, [root]
            while todo:
                i = todo.pop()
                common = np.zeros(n, np.int64)
                mine = column[edges[i]:edges[i + 1]]
                if len(mine):
                    lo, size = held_from[mine], held_from[mine + 1] - held_from[mine]
                    at = np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())
                    common = np.bincount(holders[at], minlength=n)
                near = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (part < 0))
                part[near] = root
                todo += near.tolist()
        return part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sets = None, {}

        def finish() -> pa.RecordBatch:
            nodes = sorted(sets)
            part = connect([sets[node] for node in nodes])
            linked = np.flatnonzero(part != np.arange(len(part)))
            held = np.array(nodes, np.int64)
            ends = [pa.StructArray.from_arrays([pa.array(held[at, 0]), pa.array(held[at, 1])], names=["doc_id", "set_key"]) for at in (part[linked], linked)]
            return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("cluster", "doc_id", "set_key"))
            for cluster, doc, key, blob in zip(*columns, batch.column("shingles")):
                if cluster != now:
                    if len(sets) > 1:
                        yield finish()
                    now, sets = cluster, {}
                if (doc, key) not in sets:  # equal rows come more than once
                    sets[doc, key] = np.frombuffer(blob.as_buffer(), np.uint64)
        if len(sets) > 1:
            yield finish()

    return run


def _sets_of(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Shingle sets of at least the documents in ``wanted``, found by a bitmap of fixed size over id hashes."""
    bits = documents.sparkSession.sparkContext.broadcast(hash_bitmap(wanted.select(F.xxhash64("doc_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(bits.value, np.asarray(batch.column(1)))))
            for part in A.slices(batch.column(2)):
                shingle, row = shingle_sets(part, size)
                offsets = np.concatenate([[0], np.cumsum(A.per_row(part, row))]) * 8
                blobs = pa.Array.from_buffers(pa.large_binary(), part.rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(shingle.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), set_keys(part, shingle, row), pc.cast(blobs, pa.binary())],
                                                 names=["doc_id", "set_key", "shingles"])

    return documents.select("doc_id", F.xxhash64("doc_id"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, set_key long, shingles binary")


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _judge(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicate_groups``, ``text_key``, and ``again``: whether a row equals the kept one in id and text."""
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), "text")
    sketched = per_document(documents, _sketches(shingle_words), "n_shingles long, set_key long, bands array<long>", ("doc_id", "text_key"))
    sketched = sketched.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    # Copies share one row from here on, however many there are.
    sets = (sketched.where(F.col("set_key").isNotNull()).groupBy("set_key")
            .agg(F.min(F.struct("doc_id", "text_key", "row")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")).checkpoint())
    banded = sets.select("first.doc_id", "set_key", "n_shingles", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.min("set_key").alias("low"), F.max("set_key").alias("high"))
               .where(F.col("low") != F.col("high")).select("band", "leader"))
    members = banded.join(buckets, "band").groupBy("leader", "set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).checkpoint()

    parts = members.groupBy("leader").agg(F.ceil(F.sum("n") / CLUSTER).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id", "set_key"), F.col("parts")).cast("int")
    dealt = members.join(parts, "leader").withColumn("own", own).select(
        "leader", "doc_id", "set_key", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least("own", j), F.greatest("own", j)))).alias("pair"))
    clusters = dealt.select(F.xxhash64("leader", "pair").alias("cluster"), "doc_id", "set_key")
    compared = clusters.join(_sets_of(documents, members, shingle_words), ["doc_id", "set_key"]).repartition("cluster").sortWithinPartitions("cluster")
    node = "struct<doc_id: long, set_key: long>"
    groups = connected_components(compared.mapInArrow(_links(percent), f"a {node}, b {node}"))

    of_set = sets.select("set_key", "first").join(groups.select(F.col("node.set_key").alias("set_key"), "label"), "set_key", "left")
    of_set = of_set.checkpoint()  # read back, so that the join below can split the documents of a set with very many copies
    leads = F.coalesce(F.col("label.set_key") == F.col("set_key"), F.lit(True))
    kept = F.col("set_key").isNull() | (leads & (F.col("row") == F.col("first.row")))
    again = ~kept & leads & (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return sketched.join(of_set, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("label.doc_id", "first.doc_id", "doc_id").alias("component_id"), kept.alias("kept"), again.alias("again"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` of every document.

    Two documents are linked when the intersection of their shingle sets is at
    least ``percent`` percent of the union. ``kept`` marks one document per group.
    """
    return _judge(documents, shingle_words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-copies: of each group one with the smallest id stays, with all its columns."""
    judged = _judge(documents, shingle_words, percent)
    others = judged.where(~F.col("kept")).groupBy("doc_id", "text_key").agg(F.max("again").alias("again")).checkpoint()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"))  # whatever their columns are called
    single = rows.join(others, ["doc_id", "text_key"], "left_anti").select("row.*")
    repeated = others.where("again")
    if repeated.isEmpty():
        return single
    return single.unionByName(rows.join(repeated, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select("row.*"))
