"""Removal of long passages that occur more than once, within a document or across documents.

A byte goes when some string of ``length`` bytes that covers it starts anywhere else
too. Strings are judged on the input, so every copy of a passage goes.

Comparing every string with every other is avoided in two steps that lose nothing:

1. Every string of ``length`` bytes has an anchor: the piece of ``GRAM`` bytes in it
   with the smallest hash, the leftmost of equal ones. Equal strings have equal
   anchors at the same place. Strings that follow each other mostly share one, so a
   document has about one anchor per 85 bytes. Strings whose anchor occurs once in
   the corpus can't repeat.
2. The others form blocks of neighbouring strings. Where all blocks of an anchor are
   equal, as inside copies, all their strings repeat and no text needs to move. Other
   blocks are sent to the shard of their anchor. Each shard sorts its suffixes by prefix doubling after
   Larsson and Sadakane: after each doubling only groups that are still equal are
   sorted on. Strings in one group at full depth are equal. If the blocks of one
   anchor exceed a shard, they are dealt over several shards with suffix arrays of their
   own, and each two of these are merged by binary search.

Texts are taken as UTF-8 bytes; null is empty. Texts shorter than ``length`` stay
whole. Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm import text_arrays as A
from listing_analytics.llm.documents import hash_bitmap, in_bitmap
from listing_analytics.session import checkpoint_dir

LENGTH = 200
GRAM = 32
SHARD = 1 << 20  # bytes of blocks in one suffix array
STRETCH = 50_000  # strings of a suffix array that are laid out in memory at a time


def anchored_blocks(part: A.Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first and last start, and the anchor's hash."""
    n = len(part.data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none.view(np.uint64)
    at = np.arange(len(part.data) - GRAM + 1)
    gram = A.range_hashes(part, at, at + GRAM)
    least = gram & ~np.uint64(0x7FFFFFFF) | at.astype(np.uint64)  # hash first, then the place
    span, wanted = 1, length - GRAM + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:span - wanted], least[wanted - span:])
    place = (least & np.uint64(0x7FFFFFFF)).astype(np.int64)
    whole = np.ones(n, bool)  # strings inside one document
    for end in part.offsets[1:-1].tolist():
        whole[max(end - length + 1, 0):end] = False
    start = np.flatnonzero(whole)
    if not len(start):
        return none, none, none.view(np.uint64)
    place = place[start]
    new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(start) != 1)))
    return start[new], start[np.append(new[1:], len(start)) - 1], gram[place[new]]


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``starts`` by the ``length`` bytes from each, and whether each in that order equals the next."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    rank = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(rank)
    key = rank[order]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    size = np.diff(np.append(first, n))
    rank[order] = np.repeat(first, size)
    open_at = np.flatnonzero(np.repeat(size > 1, size))  # places in the order that aren't settled yet
    depth = 8
    while 2 * depth <= length and len(open_at):
        suffix = order[open_at]
        own, after = rank[suffix], rank[np.minimum(suffix + depth, n)]
        sort = np.argsort(own * (n + 2) + after + 1)
        suffix, own, after = suffix[sort], own[sort], after[sort]
        order[open_at] = suffix
        new = np.append(True, (own[1:] != own[:-1]) | (after[1:] != after[:-1]))
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(suffix)))
        rank[suffix] = np.repeat(open_at[first], size)
        open_at = open_at[np.repeat(size > 1, size)]
        depth *= 2
    depth = 8 << int(np.log2(length // 8))
    key = rank[starts] * (n + 2) + rank[starts + length - depth] + 1
    order = np.argsort(key)
    return order, np.append(key[order[1:]] == key[order[:-1]], False)


class _Shard:
    """Blocks of text with the starts of their strings."""

    def __init__(self, blocks: list[bytes], length: int):
        self.text = np.frombuffer(b"".join(blocks), np.uint8)
        size = np.array([len(b) for b in blocks])
        counts = size - length + 1
        self.edges = np.concatenate([[0], np.cumsum(counts)])
        self.starts = np.arange(self.edges[-1]) + np.repeat(np.cumsum(size) - size - self.edges[:-1], counts)
        self.order, self.equals_next = sort_suffixes(self.text, self.starts, length)
        self.length = length

    def repeated(self) -> np.ndarray:
        out = np.zeros(len(self.starts), bool)
        same = self.equals_next
        out[self.order] = same | np.append(False, same[:-1])
        return out

    def strings(self, which: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.text, self.length)[self.starts[which]].view(f"S{self.length}")[:, 0]

    def found_in(self, other: _Shard) -> np.ndarray:
        """Which strings also lie in another shard, by binary search in its suffix array, one stretch of each at a time."""
        theirs = other.order[~other.equals_next]
        firsts = other.strings(theirs[::STRETCH])
        mine = np.flatnonzero(~self.equals_next)
        out = np.zeros(len(self.starts), bool)
        hit = np.zeros(len(self.starts), bool)
        for some in np.array_split(mine, len(mine) // STRETCH + 1):
            wanted = self.strings(self.order[some])
            first, last = np.searchsorted(firsts, wanted[[0, -1]], "right").tolist()
            for i in range(max(first - 1, 0), last):
                there = other.strings(theirs[i * STRETCH:(i + 1) * STRETCH])
                at = np.minimum(np.searchsorted(there, wanted), len(there) - 1)
                hit[some] |= there[at] == wanted
        group = np.cumsum(np.append(False, ~self.equals_next[:-1]))  # equal strings share the result of the last
        out[self.order] = hit[mine][group]
        return out


def _runs(flags: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags within blocks: the block, the first and the last string of each run."""
    block = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    at = np.flatnonzero(flags)
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(block[at]) != 0))) if len(at) else at
    first, last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    return block[first], first - edges[block[first]], last - edges[block[first]]


def _compare(length: int):
    names = ["block", "first", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(keys: list[int], flags: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
            block, first, last = _runs(flags, edges)
            return pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.int64)[block]), pa.array(first), pa.array(last)], names=names)

        def work(held: dict[int, dict[int, list]]) -> Iterator[pa.RecordBatch]:
            shards = []
            for blocks in held.values():
                shard = _Shard([text for _, text in blocks.values()], length)
                shards.append((list(blocks), shard))
                copies = np.array([n for n, _ in blocks.values()])
                yield told(list(blocks), shard.repeated() | np.repeat(copies > 1, np.diff(shard.edges)), shard.edges)
            for (keys, shard), (_, other) in zip(shards, shards[:0:-1] + shards[:1] if len(shards) == 2 else []):
                yield told(keys, shard.found_in(other), shard.edges)

        now, paired, size, held = None, False, 0, {}
        for batch in batches:
            for cluster, side, pair, block, copies, text in zip(*(batch.column(i).to_pylist() for i in range(6))):
                if cluster != now:
                    if held and (pair or paired or size > SHARD):
                        yield from work(held)
                        size, held = 0, {}
                    now, paired = cluster, pair
                blocks = held.setdefault(side if pair else 0, {})
                if block in blocks:
                    blocks[block][0] += copies
                else:
                    blocks[block] = [copies, text]
                    size += len(text)
        if held:
            yield from work(held)

    return run


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``key`` and ``spans``: for every document with repeated passages, sorted byte ranges (half-open, may overlap).

    ``key`` is ``xxhash64(doc_id, text)``, which tells rows with one id apart.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text")).where(F.octet_length("text") >= length)

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(anchored_blocks(part, length)[2].view(np.int64))], names=["anchor"])

    anchors = texts.select("text").mapInArrow(list_anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    bits = documents.sparkSession.sparkContext.broadcast(hash_bitmap(anchors.select("anchor")))

    def candidates(part: A.Slice, bits: np.ndarray) -> tuple[np.ndarray, ...]:
        first, last, anchor = anchored_blocks(part, length)
        kept = in_bitmap(bits, anchor)
        first, last, anchor = first[kept], last[kept], anchor[kept]
        return first, last, anchor.view(np.int64), A.range_hashes(part, first, last + length).view(np.int64)

    def list_blocks(shipped: Broadcast, with_text: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in A.slices(batch.column(0)):
                    first, last, anchor, block = candidates(part, shipped.value)
                    _, at, copies = np.unique(block, return_index=True, return_counts=True)
                    columns = {"anchor": pa.array(anchor[at]), "block": pa.array(block[at]), "copies": pa.array(copies)}
                    if with_text:
                        text = part.data.tobytes()
                        columns["text"] = pa.array([text[a:b] for a, b in zip(first[at].tolist(), (last[at] + length).tolist())], pa.binary())
                    yield pa.RecordBatch.from_pydict(columns)

        return run

    most = 2 * length - GRAM  # bytes of a block
    seen = (texts.select("text").mapInArrow(list_blocks(bits, False), "anchor long, block long, copies long").groupBy("anchor")
            .agg(F.sum("copies").alias("copies"), F.min("block").alias("block"), F.max("block").alias("other"), F.ceil(F.count("*") * most / SHARD).cast("int").alias("parts"))
            .where("copies > 1").checkpoint())
    alike = seen.where("block = other").select("block", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(most).cast("long").alias("last"))).alias("runs"))
    differ = documents.sparkSession.sparkContext.broadcast(hash_bitmap(seen.where("block != other").select("anchor")))
    large = seen.where("block != other and parts > 1").select("anchor", "parts")
    if large.count() < 100_000:  # as a rule a few; each stands for more than SHARD bytes of text
        large = F.broadcast(large)
    own = F.pmod(F.xxhash64("block"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j")))
    dealt = (texts.select("text").mapInArrow(list_blocks(differ, True), "anchor long, block long, copies long, text binary").join(large, "anchor", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own).withColumn("pair", F.explode(pairs))
             .select(F.xxhash64("anchor", "pair").alias("cluster"), F.col("own").alias("side"), (F.col("pair.i") != F.col("pair.j")).alias("two"), "block", "copies", "text"))
    found = dealt.repartition("cluster").sortWithinPartitions("cluster", "side").mapInArrow(_compare(length), "block long, first long, last long")
    found = found.groupBy("block").agg(F.collect_set(F.struct("first", "last")).alias("runs")).unionByName(alike)  # a block holds few strings

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices(batch.column(2)):
                first, last, _, block = candidates(part, bits.value)
                row = np.searchsorted(part.offsets, first, "right") - 1
                at = pa.array(part.first + row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(block), pa.array(first - part.offsets[row]),
                                                  pa.array(last - first)], names=["doc_id", "key", "block", "at", "size"])

    places = texts.mapInArrow(list_places, "doc_id long, key long, block long, at long, size long")
    spans = places.join(found, "block").select("doc_id", "key", F.explode("runs").alias("run"), "at", "size")
    span = F.struct((F.col("at") + F.col("run.first")).alias("start"), (F.col("at") + F.least("run.last", "size") + length).alias("end"))
    return spans.groupBy("doc_id", "key").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def _cut(documents: DataFrame, length: int, make, schema) -> DataFrame:
    """Join every row with its spans and apply ``make`` to the batches; the spans are the last column."""
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("key"))
    joined = rows.join(repeated_spans(documents, length), ["doc_id", "key"], "left")
    longest = max(documents.columns, key=len)  # so that no column of the documents has the name of one of these
    starts, ends = (F.coalesce(F.col(f"spans.{c}"), F.array().cast("array<long>")).alias(f"{longest}_{c}") for c in ("start", "end"))
    return joined.select("row.*", starts, ends).mapInArrow(make, schema)


def _kept(text: bytes, starts: list[int], ends: list[int]) -> tuple[list[bytes], int]:
    """The parts of a text outside all spans, and the number of maximal removed runs."""
    out, at, runs = [], 0, 0
    for start, end in zip(starts, ends):
        if start > at or not runs:
            out.append(text[at:start])
            runs += 1
        at = max(at, end)
    return [*out, text[at:]], runs


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def removal_report(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            rows = []
            for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                text = (text or "").encode()
                parts, runs = _kept(text, starts, ends)
                rows.append((len(text), len(text) - sum(map(len, parts)), runs, hashlib.sha256(b"".join(parts)).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    narrow = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return _cut(narrow, length, make, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns stay as they are.

    A code point that a span cuts in half goes whole. Texts that had nothing but
    repeated passages become empty.
    """
    at, n = documents.columns.index("text"), len(documents.columns)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            texts = [t if t is None or not s else b"".join(p.decode(errors="ignore").encode() for p in _kept(t.encode(), s, e)[0]).decode()
                     for t, s, e in zip(*(batch.column(i).to_pylist() for i in (at, n, n + 1)))]
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.column(at).type) if i == at else batch.column(i) for i in range(n)], names=batch.schema.names[:n])

    return _cut(documents, length, make, documents.schema)
