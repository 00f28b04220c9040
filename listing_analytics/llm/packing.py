"""Documents packed into token sequences of one length with little padding.

Each document becomes token ids with an end id; one longer than a sequence is cut
into full sequences and a rest. The lengths of all pieces form a histogram of at
most ``size`` numbers, which is all the packing works on: lengths are placed longest
first, each into the packs that are shortest so far, for all pieces of that
length at once. A pattern is a run of packs that are filled alike. Pieces then find
their place by their rank among the pieces of the same length, counted partition by
partition, so no task and not the driver ever holds the pieces.

A null or empty text is one piece with only the end id. Repeated rows are packed
as documents of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from listing_analytics.session import checkpoint_dir

SIZE = 2048
END_ID = 1
_REMEMBERED = 700_000  # words whose ids a worker remembers, each of at most _SHORT bytes
_SHORT = 40
_ROWS = 2_000          # documents tokenized at a time


class WordTokenizer:
    """A tokenizer that ignores white space and case, with a memory of the ids of single words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, each as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        raw = [(x or "").encode() for x in texts]
        parts = [(x if b"<|" in x else x.lower()).split() for x in raw]  # names of special tokens keep their case
        new = set().union(*parts).difference(known)
        # A mark after a letter is a token of its own, so "word," needs only "word" and ",".
        marked = {x for x in new if x[-1] in b".,!" and len(x) > 1 and 97 <= x[-2] <= 122}
        self._learn((new - marked | {x[:-1] for x in marked} | {b".", b",", b"!"}).difference(known))
        known.update({x: known[x[:-1]] + known[x[-1:]] for x in marked})
        out = [b"".join(map(known.__getitem__, x)) for x in parts]
        for x in new:
            if len(x) > _SHORT:
                known.pop(x, None)
                known.pop(x[:-1], None)
        return out

    def _learn(self, words: set[bytes]) -> None:
        plain, other = [], []
        for x in words:
            word = x.decode()
            (plain if word.isalpha() and word.islower() else other).append((x, word))
        for i in range(0, len(plain), 20_000):  # words of small letters only can be encoded as one text
            some = plain[i:i + 20_000]
            lines = [" ".join([w for _, w in some[j:j + 200]]) for j in range(0, len(some), 200)]
            ids = np.concatenate([e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]).astype("<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) == len(some):
                data, ends = ids.tobytes(), ends.tolist()
                self.known.update(zip([x for x, _ in some], [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                other += some
        for i in range(0, len(other), 20_000):
            some = other[i:i + 20_000]
            encoded = self.tokenizer.encode_batch_fast([w for _, w in some], add_special_tokens=False)
            self.known.update(zip([x for x, _ in some], [np.array(e.ids, "<u4").tobytes() for e in encoded]))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(documents: DataFrame, definition: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``start``, ``ids`` (little-endian unsigned 32-bit) and ``doc_tokens`` of every piece."""
    shipped = documents.sparkSession.sparkContext.broadcast(definition)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(shipped.value).encode
        for whole in batches:
            for batch in (whole.slice(i, _ROWS) for i in range(0, whole.num_rows, _ROWS)):
                row, start, ids, total = [], [], [], []
                for i, x in enumerate(encode(batch.column(1).to_pylist())):
                    x += end
                    for at in range(0, len(x), 4 * size):
                        row.append(i)
                        start.append(at // 4)
                        ids.append(x[at:at + 4 * size])
                        total.append(len(x) // 4)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(ids, pa.binary()),
                                                  pa.array(total, pa.int64())], names=["doc_id", "start", "ids", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, start long, ids binary, doc_tokens long")


def place_lengths(histogram: np.ndarray, size: int = SIZE) -> pd.DataFrame:
    """Place ``histogram[n]`` pieces of each length ``n``, longest first, into the shortest packs.

    Returns runs: the ``count`` pieces of length ``length`` from rank ``rank`` on go to the
    packs from ``sequence`` on, one each, at ``offset``.
    """
    packs: list[tuple[int, int, int]] = []  # (tokens so far, first pack, number of packs): runs of packs filled alike
    runs, made = [], 0
    for length in range(size, 0, -1):
        left, rank = int(histogram[length]), 0
        while left:
            if packs and packs[0][0] + length <= size:
                used, first, count = heapq.heappop(packs)
            else:
                used, first, count = 0, made, -(-left // (size // length))
                made += count
            taken = min(left, count)
            if taken < count:
                heapq.heappush(packs, (used, first + taken, count - taken))
            if used + length < size:
                heapq.heappush(packs, (used + length, first, taken))
            runs.append((length, rank, taken, first, used))
            left, rank = left - taken, rank + taken
    return pd.DataFrame(runs, columns=["length", "rank", "count", "sequence", "offset"])


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; ``pieces`` needs a column ``length`` from 1 to ``size``."""
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()  # ranks rest on the partitions staying as they are
    part = F.spark_partition_id().alias("_part")
    counted = pieces.groupBy(part, F.col("length").alias("_length")).agg(F.count("*").alias("n"))
    counted = counted.checkpoint()
    histogram = np.zeros(size + 1, np.int64)
    for r in counted.groupBy("_length").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        histogram[r["_length"]] = r["n"]
    runs = place_lengths(histogram, size)
    shipped = pieces.sparkSession.sparkContext.broadcast(runs)

    before = counted.withColumn("_before", F.expr("sum(n) over (partition by _length order by _part) - n")).drop("n")
    columns = [f.name for f in pieces.schema]
    at = columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            length = np.asarray(batch.column(at)).astype(np.int64)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=size + 1)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank += seen[length]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank)], names=[*names])

    numbered = pieces.withColumn("_part", part)
    names = [*columns, "_part", "_rank"]
    numbered = numbered.mapInArrow(number, T.StructType([*numbered.schema.fields, T.StructField("_rank", T.LongType())]))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = shipped.value
        wide = np.int64(1) << 50
        run = np.searchsorted((size - runs["length"]) * wide + runs["rank"], (size - length) * wide + rank, "right") - 1
        run = runs.iloc[run].reset_index(drop=True)
        return pd.DataFrame({"sequence_id": run["sequence"] + (rank - run["rank"]), "offset": run["offset"]})

    placed = (numbered.join(before.withColumnRenamed("_part", "_p"), (F.col("_part") == F.col("_p")) & (F.col("length") == F.col("_length")))
              .withColumn("_at", find("length", F.col("_rank") + F.col("_before"))))
    return placed.select(*columns, "_at.sequence_id", "_at.offset")


def pack_documents(documents: DataFrame, definition: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Tokenize and pack whole documents.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    """
    pieces = token_pieces(documents, definition, size, end_id)
    return pack(pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens"), size)
