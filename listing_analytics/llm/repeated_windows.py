"""Removal of word passages that an earlier document already has, by super-k-mer partitioning.

A word goes when a window of ``window`` consecutive words that covers it also occurs in a
document with a smaller id. Windows are judged on the input, so the first document that
holds a passage keeps it and all later ones lose it.

1. The minimiser of a window is the piece of ``GRAM`` words in it with the smallest hash, the
   leftmost of equal ones. Equal windows have equal minimisers. Consecutive windows that share
   one form a string of words, about one per 22 words of text.
2. Only strings whose minimiser occurs in several documents matter. If all of these have the
   same string, it repeats as a whole. Otherwise one packed copy of each different string
   travels to the bucket of its minimiser. There, words become numbers, and sorting ranks the
   windows by doubling their length until equal ranks mean equal windows; each then takes the
   smallest document id it occurs in.
3. A minimiser with more than ``CROWDED`` different strings, such as a phrase that most documents
   use, has no bucket of its own: its windows are spread one by one, by their 128-bit hash.

Words are runs of bytes other than space and 0x09 to 0x0D. Texts that are null, empty or shorter
than a window stay as they are, as do rows without an id; an empty table gives an empty table.
Rows that share an id never remove each other's words. Very long texts are read in overlapping
pieces. Only the columns ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm import text_arrays as A
from listing_analytics.llm.documents import hash_bitmap, in_bitmap
from listing_analytics.llm.word_arrays import Words, pieces, runs_of, text_column
from listing_analytics.session import checkpoint_dir, new_run_id

WINDOW = 50
GRAM = 8
CROWDED = 4_096     # different strings that one bucket takes, some 2 MB
BUCKET = 1 << 20    # bytes of strings sorted together
_PLACE = np.uint64(0x7FFFFFFF)


def word_strings(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first and last window, hash of the minimiser and of the string."""
    n = len(words.start) - window + 1
    inside = np.flatnonzero(words.row[:n] == words.row[window - 1:]) if n > 0 else np.zeros(0, np.int64)
    if not len(inside):
        return inside, inside, inside.view(np.uint64), inside.view(np.uint64)
    gram = min(GRAM, window)
    grams, _ = A.window_hashes(words.hashes(), np.zeros(len(words.start)), gram)
    least = grams & ~_PLACE | np.arange(len(grams)).astype(np.uint64)  # hash first, then the place
    span, wanted = 1, window - gram + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:span - wanted], least[wanted - span:])
    place = (least[inside] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(inside) != 1)))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    return first, last, grams[place[new]], A.range_hashes(words.text(), words.start[first], words.end[last + window - 1])


def smallest_documents(strings: list[bytes], documents: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id of a document that holds each window of some packed strings, and where each string's windows begin."""
    words = pa.array(b" ".join(strings).split(b" "), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    sizes = np.array([s.count(b" ") + 1 for s in strings])
    rank, span = words, 1
    while span < window:  # the rank of twice as many words follows from the ranks of both halves
        step = min(span, window - span)
        _, rank = np.unique(rank[:-step] * (len(words) + 1) + rank[step:], return_inverse=True)
        span += step
    counts = sizes - window + 1
    edges = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(edges[-1]) + np.repeat(np.cumsum(sizes) - sizes - edges[:-1], counts)
    least = np.full(rank.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, rank[starts], np.repeat(documents, counts))
    return least[rank[starts]], edges


def _sort_buckets(window: int):
    """Turn strings ordered by minimiser into the runs of their windows that an earlier document has."""
    names = ["anchor", "string", "first", "last", "earlier"]

    def sorted_windows(held: list[tuple]) -> pa.RecordBatch:
        anchor, string, lowest, highest, texts = zip(*held)
        least, edges = smallest_documents(list(texts), np.array(lowest), window)
        of = np.repeat(np.arange(len(held)), np.diff(edges))
        first, last = runs_of(np.flatnonzero(least < np.array(highest)[of]), of, least)
        columns = [np.array(anchor)[of[first]], np.array(string)[of[first]], first - edges[of[first]], last - edges[of[first]], least[first]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if size > BUCKET and row[0] != held[-1][0]:
                    yield sorted_windows(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield sorted_windows(held)

    return run


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text"))


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``key`` and ``spans``: for every document with repeated windows, ranges of word numbers (half-open, may overlap).

    ``key`` is ``xxhash64(doc_id, text)``, which tells rows with one id apart.
    """
    spark = documents.sparkSession
    texts = _texts(documents)
    texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * window - 1))

    def per_piece(make, fields: str) -> DataFrame:
        """Rows that ``make`` returns for the words of each piece of text: arrays, the first of them word numbers."""
        names = [f.split()[0] for f in fields.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in A.slices(batch.column(2)):
                    for words in pieces(part, window - 1):
                        at, *others = make(words)
                        row = words.row[at]
                        columns = [batch.column(i).take(pa.array(part.first + row)) for i in (0, 1)] + [pa.array(words.number(at))]
                        yield pa.RecordBatch.from_arrays([*columns, *(x if isinstance(x, pa.Array) else pa.array(x) for x in others)], names=names)

        return texts.mapInArrow(run, fields)

    def list_places(words: Words) -> tuple[np.ndarray, ...]:
        first, last, anchor, string = word_strings(words, window)
        return first, last - first, anchor.view(np.int64), string.view(np.int64)

    folder = f"{checkpoint_dir(spark)}/repeated_windows/{new_run_id()}"
    per_piece(list_places, "doc_id long, key long, at long, size long, anchor long, string long").write.parquet(folder)
    places = spark.read.parquet(folder)
    anchors = (places.groupBy("anchor", "string").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
               .groupBy("anchor").agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.count("*").alias("strings"), F.min("string").alias("string"))
               .where("lowest < highest").checkpoint())
    alike = anchors.where("strings = 1").select("anchor", "string", F.lit(0).cast("long").alias("first"), F.lit(window).cast("long").alias("last"), F.col("lowest").alias("earlier"))
    several = spark.sparkContext.broadcast(hash_bitmap(anchors.where("strings > 1").select("anchor")))
    crowded = anchors.where(F.col("strings") > CROWDED).select("anchor")
    crowds = None if crowded.isEmpty() else spark.sparkContext.broadcast(hash_bitmap(crowded))

    def chosen(words: Words, crowds: Broadcast | None, spread: bool) -> tuple[np.ndarray, ...]:
        """The strings that travel packed, or those whose windows are spread."""
        first, last, anchor, string = word_strings(words, window)
        away = in_bitmap(crowds.value, anchor) if crowds else np.zeros(len(anchor), bool)
        kept = away if spread else ~away & in_bitmap(several.value, anchor)
        return first[kept], last[kept], anchor[kept], string[kept]

    def list_strings(words: Words) -> tuple:
        first, last, anchor, string = chosen(words, crowds, False)
        text = words.data.tobytes()
        packed = [text[a:b] for a, b in zip(words.start[first].tolist(), words.end[last + window - 1].tolist())]
        return first, anchor.view(np.int64), string.view(np.int64), pa.array(packed, pa.binary())

    packed = (per_piece(list_strings, "doc_id long, key long, at long, anchor long, string long, text binary").groupBy("anchor", "string")
              .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), F.first("text").alias("text")))
    found = (packed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_buckets(window), "anchor long, string long, first long, last long, earlier long")
             .unionByName(alike))
    spans = places.join(found, ["anchor", "string"]).where("earlier < doc_id").select(
        "doc_id", "key", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.least("last", "size") + window).alias("end"))
    if crowds:
        def list_windows(words: Words) -> tuple[np.ndarray, ...]:
            first, last, _, _ = chosen(words, crowds, True)
            at = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b + 1) for a, b in zip(first.tolist(), last.tolist()))])
            one = A.range_hashes(words.text(), words.start[at], words.end[at + window - 1])
            two = A.window_hashes(A.mix(words.hashes()), np.zeros(len(words.start)), window)[0][at]
            return at, one.view(np.int64), two.view(np.int64)

        windows = per_piece(list_windows, "doc_id long, key long, at long, one long, two long")
        earliest = windows.groupBy("one", "two").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("highest")).where("earlier < highest").drop("highest")
        earliest = earliest.checkpoint()  # read back, so that a window which very many documents share is split in the join
        spread = windows.join(earliest, ["one", "two"]).where("earlier < doc_id").select("doc_id", "key", F.col("at").alias("start"), (F.col("at") + window).alias("end"))
        spans = spans.unionByName(spread)
    return spans.groupBy("doc_id", "key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeated(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by single spaces, for every document."""
    texts = _texts(documents)
    spans = repeated_windows(documents, window).withColumnRenamed("doc_id", "id").withColumnRenamed("key", "span_key")
    joined = texts.join(spans, (F.col("key") == F.col("span_key")) & (F.col("doc_id") == F.col("id")), "left").select(
        "doc_id", "text", *[F.coalesce(F.col(f"spans.{c}"), F.array().cast("array<long>")).alias(c) for c in ("start", "end")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices(batch.column(1)):
                ranges = [batch.column(i).slice(part.first, part.rows) for i in (2, 3)]
                row = np.repeat(np.arange(part.rows), ranges[0].value_lengths().to_numpy())
                start, end = (r.flatten().to_numpy() for r in ranges)
                texts, n_words, n_kept = [], np.zeros(part.rows, np.int64), np.zeros(part.rows, np.int64)
                for words in pieces(part, 0):
                    size = len(words.start)
                    first = np.searchsorted(words.row, row)  # where each range's document begins
                    change = np.zeros(size + 1, np.int64)
                    for numbers, by in ((start, 1), (end, -1)):
                        np.add.at(change, np.clip(first + numbers - words.before, first, np.searchsorted(words.row, row, "right")), by)
                    kept = np.cumsum(change[:size]) == 0
                    n_words += np.bincount(words.row, minlength=part.rows)
                    n_kept += np.bincount(words.row[kept], minlength=part.rows)
                    texts.append(text_column(words, kept, part.rows))
                whole = texts[0] if len(texts) == 1 else pa.array([" ".join(x for t in texts if (x := t[0].as_py()))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(n_words), pa.array(n_words - n_kept), whole],
                                                 names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
