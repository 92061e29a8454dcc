"""Whole Arrow batches of text as byte arrays: words, their hashes and word shingles.

A batch of strings is one buffer of UTF-8 bytes with offsets, so numpy can work
on many documents at once without making a Python string of any word. Words are
runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D; these bytes
never occur inside a multi-byte character. Work proceeds in pieces of about
``PIECE`` bytes, so temporaries stay small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One random odd number for each byte value, upper case as lower case.
_VALUE = (np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1))
_FOLDED = _VALUE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64); one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * PIECE), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and its len + 1 offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


class RunHashes:
    """Hashes of any runs of ``data``, each in constant time, from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _VALUE):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers_of(_BASE, len(data)), out=self._sums[1:])
        self._back = _powers_of(_BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])

    def grams(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` bytes, by its first position."""
        return mix((self._sums[n:] - self._sums[:-n]) * self._back[: len(self._sums) - n])


class Words(NamedTuple):
    """Words in text order: byte positions, 64-bit hash and index of their document."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts at white space or between documents, near every ``PIECE`` bytes."""
    at, n = 0, len(data)
    while at < n:
        to = min(at + PIECE, n)
        if to < n:
            bound = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            back = max(at, to - 4096)
            gaps = np.flatnonzero(_SPACE[data[back:to]])
            if len(gaps):
                to = back + int(gaps[-1]) + 1
            elif bound > at:
                to = bound
            else:  # one long run without white space: go on to where it ends
                while to < n and not _SPACE[data[to]] and to != offsets[np.searchsorted(offsets, to)]:
                    step = data[to: to + PIECE]
                    gaps = np.flatnonzero(_SPACE[step])
                    ends = int(offsets[np.searchsorted(offsets, to, "right")])
                    to = min(to + (int(gaps[0]) if len(gaps) else len(step)), ends)
        yield at, to
        at = to


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """All words of the documents; ``fold`` hashes A-Z as a-z."""
    values = _FOLDED if fold else _VALUE
    found = []
    for lo, hi in _pieces(data, offsets):
        part = data[lo:hi]
        solid = ~_SPACE[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        cuts = offsets[np.searchsorted(offsets, lo, "right"): np.searchsorted(offsets, hi, "left")] - lo
        first[cuts] = solid[cuts]
        last[cuts - 1] = solid[cuts - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        found.append((start + lo, end + lo, RunHashes(part, values)(start, end)))
    start, end, hashed = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(start, end, hashed, np.searchsorted(offsets, start, "right") - 1)


def sequence_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive values, by the position of its first."""
    many = len(hashes) - n + 1
    if many <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(many, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i: i + many]
    return mix(out)


def shingle_sets(column: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes (as signed 64-bit) of its runs of ``n`` words.

    Fewer than ``n`` words make one shingle of all of them; no word makes none.
    """
    data, offsets = text_bytes(column)
    rows = 0
    while rows < len(offsets) - 1:
        upto = max(rows + 1, int(np.searchsorted(offsets, offsets[rows] + 4 * PIECE, "right")) - 1)
        upto = min(upto, len(offsets) - 1)
        part = words(data[offsets[rows]: offsets[upto]], offsets[rows: upto + 1] - offsets[rows])
        runs = sequence_hash(part.hash, n)
        at = np.searchsorted(part.doc, np.arange(upto - rows + 1))
        for lo, hi in zip(at[:-1], at[1:], strict=True):
            if hi - lo >= n:
                own = np.sort(runs[lo: hi - n + 1].view(np.int64))
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif hi > lo:
                yield sequence_hash(part.hash[lo:hi], int(hi - lo)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)
        rows = upto
