"""Byte-level BPE: texts to token ids and back, for any vocabulary of byte strings with ranks.

A text is cut by a pattern into pre-tokens, and each is merged on its own: always
the pair of neighbours with the lowest rank, the leftmost of equal ones. Pairs
that can merge wait in a queue with one bucket of positions per rank. A
three-level bitmap marks the buckets in use, so the lowest rank is found with
three find-first-set steps however many pairs wait; positions whose pair has
changed since are skipped when they come up. A pre-token of a million bytes
therefore costs about as much per byte as a short one. Thousands of short ones
share one queue, since merges in one never touch another: a step takes the
leftmost position of the lowest rank in each of them and merges those with numpy.

Most pre-tokens repeat, so each worker process remembers the ids of frequent short
stretches of text; the memory has a fixed number of entries.

Null and empty texts have no ids and decode to empty bytes. Special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are cut: contractions, then letters, numbers and other marks with at most one space before, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_REMEMBERED = 200_000  # stretches of text that a worker remembers, each of at most _SHORT characters
_SHORT = 48
_TOGETHER = 1 << 18    # bytes of short pre-tokens that share one queue
_LONG = 200            # bytes from which a pre-token has a queue of its own
_OUT_BYTES = 1 << 20   # text or ids handled at a time


class RankQueue:
    """Positions by rank: a bucket per rank, and a three-level bitmap of 64-bit words over the ranks."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list] = {}
        self.unsorted: set[int] = set()
        size, self.levels = n_ranks, []
        for _ in range(3):
            size = size // 64 + 1
            self.levels.append([0] * size)
        if size > 1:
            raise ValueError(f"{n_ranks} ranks do not fit three levels")

    def push(self, rank: int, position: int | np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.put(rank, [position])
        else:
            bucket.append(position)
            self.unsorted.add(rank)

    def put(self, rank: int, positions: list) -> None:
        """Add a bucket whose last position is the leftmost."""
        self.buckets[rank] = positions
        for level in self.levels:
            word = rank >> 6
            was = level[word]
            level[word] = was | 1 << (rank & 63)
            if was:
                return
            rank = word

    def lowest(self) -> int:
        """The lowest rank with positions, or -1."""
        at = 0
        for level in reversed(self.levels):
            word = level[at]
            if not word:
                return -1
            at = at << 6 | (word & -word).bit_length() - 1
        return at

    def take(self, rank: int) -> tuple[list, bool]:
        """Remove a rank's positions, and say whether some were added out of order."""
        positions = self.buckets.pop(rank)
        unsorted = rank in self.unsorted
        self.unsorted.discard(rank)
        for level in self.levels:
            word = rank >> 6
            level[word] &= ~(1 << (rank & 63))
            if level[word]:
                break
            rank = word
        return positions, unsorted


def _read(vocabulary: bytes) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of base64 and a number."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in vocabulary.splitlines() if line.strip())}


class Decoder:
    """Bytes of each token id."""

    def __init__(self, vocabulary: bytes):
        ranks = _read(vocabulary)
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        return [b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in encoded]


class Encoder:
    """Ids of texts for one vocabulary and split pattern."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        self.ranks = _read(vocabulary)
        self.n_ranks = n = max(self.ranks.values()) + 1
        self.queue = RankQueue(n)
        pairs = {(self.ranks[t[:i]] * n + self.ranks[t[i:]]): r for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array(sorted(pairs) + [n * n], np.int64)  # two tokens that make a third, as one number
        self.made = np.array([pairs[k] for k in self.pairs[:-1].tolist()] + [-1], np.int64)
        self.byte_tokens = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        self.find = regex.compile(pattern).findall
        self.cut = regex.compile(r"(?<=\S) (?=\S)").split
        self.pretokens: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token of any length."""
        ranks, queue, n = self.ranks.get, self.queue, len(piece)
        after = list(range(1, n + 2))   # where the next token begins
        before = list(range(-1, n))
        waiting = [-1] * n              # rank of the pair that begins at each token, -1 if it can't merge
        for i in range(n - 2, -1, -1):
            if (r := ranks(piece[i:i + 2])) is not None:
                waiting[i] = r
                queue.push(r, i)
        while (rank := queue.lowest()) >= 0:
            positions, unsorted = queue.take(rank)
            if unsorted:
                positions.sort(reverse=True)
            lower = False
            while positions and not lower:
                i = positions.pop()
                if waiting[i] != rank:
                    continue
                middle = after[i]
                end = after[i] = after[middle]
                before[end] = i
                waiting[middle] = waiting[i] = -1
                for start, stop in ((i, after[end] if end < n else 0), (before[i], end)):
                    if start < 0 or not stop:
                        continue
                    if (r := ranks(piece[start:stop])) is None:
                        waiting[start] = -1
                    else:
                        waiting[start] = r
                        queue.push(r, start)
                        lower |= r < rank
            if positions:  # a pair with a lower rank has come up and goes first
                queue.put(rank, positions)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.n_ranks + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.made[at], -1)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pre-tokens, each as little-endian unsigned 32-bit integers."""
        queue = self.queue
        ends = np.cumsum([len(p) for p in pieces])
        n = int(ends[-1])
        owner = np.repeat(np.arange(len(pieces)), np.diff(ends, prepend=0))
        owner = np.concatenate([owner, [-1, -2]])  # so that no pair reaches over the end, nor over the start by index -1
        token = np.append(self.byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)], [0, 0])
        after = np.arange(1, n + 3)
        before = np.arange(-1, n + 1)
        waiting = np.full(n + 2, -1)

        def wait(left: np.ndarray, right: np.ndarray) -> None:
            rank = np.where(owner[left] == owner[right], self._pair_ranks(token[left], token[right]), -1)
            waiting[left] = rank
            order = np.argsort(rank, kind="stable")
            order = order[np.searchsorted(rank[order], 0):]
            if len(order):
                rank, left = rank[order], left[order]
                cut = np.flatnonzero(rank[1:] != rank[:-1]) + 1
                for r, positions in zip(rank[np.append(0, cut)].tolist(), np.split(left, cut)):
                    queue.push(r, positions)

        wait(np.arange(n), np.arange(1, n + 1))
        while (rank := queue.lowest()) >= 0:
            positions, _ = queue.take(rank)
            i = np.unique(np.concatenate(positions)) if len(positions) > 1 else positions[0]
            i = i[waiting[i] == rank]
            later = np.zeros(len(i), bool)
            later[1:] = owner[i[1:]] == owner[i[:-1]]
            if later.any():
                queue.put(rank, [i[later]])
                i = i[~later]
            if not len(i):
                continue
            middle = after[i]
            end = after[middle]
            after[i] = end
            before[end] = i
            waiting[middle] = -1
            token[middle] = -1
            token[i] = rank
            left = before[i]
            inside = owner[left] == owner[i]
            wait(np.concatenate([i, left[inside]]), np.concatenate([end, i[inside]]))
        kept = token[:n] >= 0
        sizes = np.concatenate([[0], np.cumsum(kept)])[np.append(0, ends)] * 4
        ids = token[:n][kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist())]

    def _learn(self, pretokens: set[str]) -> None:
        """Add the ids of pre-tokens to those remembered."""
        group: dict[str, bytes] = {}
        size = 0
        for x in pretokens:
            piece = x.encode()
            if piece in self.ranks:
                self.pretokens[x] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) >= _LONG:
                self.pretokens[x] = np.array(self.merge(piece), "<u4").tobytes()
            else:
                group[x] = piece
                size += len(piece)
                if size >= _TOGETHER:
                    self.pretokens.update(zip(group, self.merge_many(list(group.values()))))
                    group, size = {}, 0
        if group:
            self.pretokens.update(zip(group, self.merge_many(list(group.values()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each as little-endian unsigned 32-bit integers.

        No pre-token reaches over a single space between two other characters, so a
        text can be cut before each such space and its parts looked up.
        """
        known, pretokens = self.spaced, self.pretokens
        for memory in (known, pretokens):
            if len(memory) > _REMEMBERED:
                memory.clear()
        parts = [x.split(" ") for x in texts]
        new = set().union(*parts).difference(known)
        odd = {x for x in new if not x or x[0].isspace() or x[-1].isspace()}
        if odd:  # these texts have other white space around a space
            new -= odd
            for i, x in enumerate(parts):
                if not odd.isdisjoint(x):
                    parts[i] = self.cut(texts[i])
                    new.update(y for y in parts[i][1:] if y not in known)
        found = {x: self.find(" " + x) for x in new}
        first = [self.find(x[0]) for x in parts]
        self._learn(set().union(*found.values(), *first).difference(pretokens))
        known.update({x: b"".join([pretokens[p] for p in ps]) for x, ps in found.items()})
        out = [b"".join([pretokens[p] for p in ps] + [known[y] for y in x[1:]]) for ps, x in zip(first, parts)]
        for x, ps in found.items():  # parts at the end of a text may end with white space; elsewhere those aren't parts
            if len(x) > _SHORT or x[0].isspace() or x[-1].isspace():
                del known[x]
                for p in ps:
                    if len(p) > _SHORT:
                        pretokens.pop(p, None)
        return out


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str) -> Encoder:
    return Encoder(vocabulary, pattern)


@lru_cache(maxsize=2)
def _decoder(vocabulary: bytes) -> Decoder:
    return Decoder(vocabulary)


def _map_texts(df: DataFrame, column: str, vocabulary: bytes, pattern: str | None, decoded: bool) -> DataFrame:
    """Replace the last column: texts by their ``ids`` if there is a pattern, and ids by themselves; then add what they decode to."""
    shipped = df.sparkSession.sparkContext.broadcast(vocabulary)
    others = df.drop(column)
    names = [*others.columns, "ids", *(["decoded"] if decoded else [])]
    schema = T.StructType([*others.schema.fields, *(T.StructField(n, T.BinaryType()) for n in names[len(others.columns):])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pc.fill_null(batch.column(batch.num_columns - 1), "" if pattern else b"")
            ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            lo = 0
            while lo < len(values):
                hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _OUT_BYTES, "right")))
                out = [batch.column(j).slice(lo, hi - lo) for j in range(batch.num_columns - 1)]
                ids = values.slice(lo, hi - lo).to_pylist()
                if pattern:
                    ids = _encoder(shipped.value, pattern).encode(ids)
                out.append(pa.array(ids, pa.binary()))
                if decoded:
                    out.append(pa.array(_decoder(shipped.value).decode(ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(out, names=names)
                lo = hi

    return df.select(*others.columns, column).mapInArrow(run, schema)


def encode(documents: DataFrame, vocabulary: bytes, pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    With ``decoded`` the bytes that the ids stand for follow, decoded in the same pass. An empty
    table gives an empty table. A very long text is encoded whole, at some 20 bytes of memory per byte.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    out = _map_texts(texts, "text", vocabulary, pattern, decoded)
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *out.columns[1:])


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` in a column ``decoded``."""
    return _map_texts(encoded, "ids", vocabulary, None, True)
