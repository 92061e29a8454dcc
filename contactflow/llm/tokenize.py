"""Byte-level BPE encoding and decoding of whole documents.

A text is split by the tokenizer's pattern and each match (pre-token) is merged
on its own: always the adjacent pair whose joined bytes have the lowest rank,
leftmost first. The pairs wait in a rank queue: one bucket of positions for each
merge rank, and a bitmap in two levels that names the lowest rank in use by
finding its first set bit. Merged neighbours form a linked list; entries that a
merge has made stale are skipped when they come up. A pre-token of a million
bytes thus takes time near its length, where a rescan for each merge would take
its square. Ranks come from a file that the caller names.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that goes with the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions by merge rank; takes out the leftmost position of the lowest rank.

    ``_words`` has a bit for every rank with a bucket, 256 to a word, and
    ``_used`` a bit for every word that isn't 0. A bucket is a single position,
    as most are, or a heap of them.
    """

    __slots__ = ("_buckets", "_used", "_words")

    def __init__(self, ranks: int):
        self._buckets: dict[int, int | list[int]] = {}
        self._words = [0] * ((ranks >> 8) + 1)
        self._used = 0

    def push(self, rank: int, position: int) -> None:
        buckets = self._buckets
        if rank in buckets:
            bucket = buckets[rank]
            if type(bucket) is int:
                buckets[rank] = [bucket, position] if bucket < position else [position, bucket]
            else:
                heappush(bucket, position)
        else:
            buckets[rank] = position
            word = rank >> 8
            self._words[word] |= 1 << (rank & 255)
            self._used |= 1 << word

    def pop(self) -> tuple[int, int]:
        """The rank and position; (-1, -1) when nothing is left."""
        used = self._used
        if not used:
            return -1, -1
        word = (used & -used).bit_length() - 1
        bits = self._words[word]
        lowest = bits & -bits
        rank = (word << 8) + lowest.bit_length() - 1
        bucket = self._buckets[rank]
        if type(bucket) is not int:
            position = heappop(bucket)
            if bucket:
                return rank, position
            bucket = position
        del self._buckets[rank]
        self._words[word] = bits ^ lowest
        if bits == lowest:
            self._used = used & (used - 1)
        return rank, bucket


class Encoder(dict):
    """Token ids of pre-tokens (as int32 bytes); each distinct one is merged once while it stays in memory.

    Holds two generations of at most ``remember`` pre-tokens: what is not asked
    for during a whole generation is forgotten.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, remember: int = 400_000):
        super().__init__()
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values(), default=0) + 1)
        self._older: dict[str, bytes] = {}
        self._remember = remember
        self._split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._remember:
            self._older = dict(self)
            self.clear()
        found = self._older.get(piece)
        if found is None:
            found = np.array(self.merge(piece.encode()), np.int32).tobytes()
        if len(piece) < 100:
            self[piece] = found
        return found

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks = self._ranks
        if piece in ranks:
            return [ranks[piece]]
        rank_of, push, pop = ranks.get, self._queue.push, self._queue.pop
        n = len(piece)
        after = list(range(1, n + 2))  # where the part that starts here ends
        before = list(range(-1, n))
        pair = [-1] * (n + 1)  # rank of the part that starts here joined with the next
        for i in range(n - 1):
            rank = rank_of(piece[i: i + 2], -1)
            if rank >= 0:
                pair[i] = rank
                push(rank, i)
        while True:
            rank, i = pop()
            if rank < 0:
                break
            if pair[i] != rank:
                continue  # a merge next to it has changed this pair
            middle = after[i]
            end = after[i] = after[middle]
            pair[middle] = -1
            if end < n:
                before[end] = i
                pair[i] = joined = rank_of(piece[i: after[end]], -1)
                if joined >= 0:
                    push(joined, i)
            else:
                pair[i] = -1
            if i:
                left = before[i]
                pair[left] = joined = rank_of(piece[left: end], -1)
                if joined >= 0:
                    push(joined, left)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i: after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(map(self.__getitem__, self._split(text))), np.int32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[tuple[str, str], Encoder] = {}


def _encoder(key: str, pattern: str, lines: list[str]) -> Encoder:
    """The worker's encoder; it outlives a task, as the worker does."""
    if (key, pattern) not in _encoders:
        _encoders.clear()
        _encoders[key, pattern] = Encoder(read_ranks(lines), pattern)
    return _encoders[key, pattern]


def _rank_lines(docs: DataFrame, path: str):
    """The rank file's lines, sent to the executors once, and a key that names their content."""
    lines = [row[0] for row in docs.sparkSession.read.text(path).collect()]
    return docs.sparkSession.sparkContext.broadcast(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest()


COLUMNS = {"ids": "array<int>", "decoded": "binary", "ids_sha256": "string", "decoded_sha256": "string"}


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     pattern: str = SPLIT, columns: tuple[str, ...] = ("ids",)) -> DataFrame:
    """Per document: its id, ``n_tokens`` and the asked ``columns``.

    ``ids`` are the token ids, ``decoded`` the bytes they stand for;
    ``ids_sha256`` and ``decoded_sha256`` are hex digests of the decimal ids
    joined by commas and of the decoded bytes. A null text counts as empty and
    has no tokens. ``ranks_path`` names a file of ranks for byte-level BPE (a
    vocabulary, so a few megabytes) that Spark can read.
    """
    ranks, key = _rank_lines(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, pattern, ranks.value)
        decimal = {i: str(i) for i in encoder.tokens}
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                found: dict[str, list] = {k: [] for k in ("n_tokens", *columns)}
                for text in part.column(1).to_pylist():
                    ids = encoder.encode(text or "")
                    found["n_tokens"].append(len(ids))
                    if "ids" in found:
                        found["ids"].append(ids)
                    if "ids_sha256" in found:
                        found["ids_sha256"].append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    if "decoded" in found or "decoded_sha256" in found:
                        decoded = encoder.decode(ids)
                        if "decoded" in found:
                            found["decoded"].append(decoded)
                        if "decoded_sha256" in found:
                            found["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
                kinds = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32()), "decoded": pa.binary()}
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, kinds.get(k, pa.string())) for k, v in found.items())], ["id", *found])

    schema = ", ".join(["id long", "n_tokens long", *(f"{k} {COLUMNS[k]}" for k in columns)])
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))


def decode_ids(tokens: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row its id and ``decoded``, the bytes that its token ids stand for (null ids: none)."""
    ranks, key = _rank_lines(tokens, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, SPLIT, ranks.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([encoder.decode(x or []) for x in batch.column(1).to_pylist()], pa.binary())], ["id", "decoded"])

    return (tokens.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, "id long, decoded binary").withColumnRenamed("id", id_col))


def ranks_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
