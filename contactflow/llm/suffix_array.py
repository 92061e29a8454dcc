"""Suffix arrays by induced sorting, a whole bucket at a time in numpy.

A suffix is *smaller* (S) or *larger* (L) than the one that starts a byte later.
An S suffix after an L suffix is leftmost-smaller (LMS). Sorting the LMS
substrings, recursively if some are equal, orders the LMS suffixes, and from
those two linear passes over the buckets of first symbols induce the order of
all others. Within a bucket, suffixes that begin with a longer run of its own
symbol follow in waves, so each wave is one vector operation.
"""

from __future__ import annotations

import numpy as np


def _smaller(s: np.ndarray) -> np.ndarray:
    """Which suffixes are S; the last symbol is the unique smallest and counts as S."""
    n = len(s)
    differs = np.flatnonzero(s[1:] != s[:-1])
    following = differs[np.searchsorted(differs, np.arange(n - 1))]
    return np.append(s[following] < s[following + 1], True)


def _induce(s: np.ndarray, small: np.ndarray, lms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from LMS suffixes in order."""
    n, k = len(s), len(sizes)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.empty(n, np.int32)
    heads, tails = starts.copy(), ends.copy()
    seeds_at = np.concatenate(([0], np.cumsum(np.bincount(s[lms], minlength=k))))

    def deal(before: np.ndarray, forward: bool) -> None:
        symbols = s[before]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=k)
        at = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        if forward:
            array[np.repeat(heads, counts) + at] = before[order]
            np.add(heads, counts, out=heads)
        else:
            array[np.repeat(tails, counts) - 1 - at] = before[order]
            np.subtract(tails, counts, out=tails)

    used = np.flatnonzero(sizes)
    for c in used:
        lo = starts[c]
        while lo < heads[c]:
            hi = heads[c]
            before = array[lo:hi] - 1
            before = before[before >= 0]
            deal(before[~small[before]], True)
            lo = hi
        seeds = lms[seeds_at[c]: seeds_at[c + 1]]
        if len(seeds):
            deal(seeds[seeds > 0] - 1, True)
    array[0] = n - 1
    tails[0] = 0
    for c in used[::-1]:
        hi = ends[c]
        while hi > tails[c]:
            lo = tails[c]
            before = array[lo:hi][::-1] - 1
            before = before[before >= 0]
            deal(before[small[before]], False)
            hi = lo
        before = array[starts[c]: heads[c]][::-1] - 1
        before = before[before >= 0]
        deal(before[small[before]], False)
    return array


def _sorted_by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names: name pairs, then pairs of pairs, and so on."""
    rank, step, n = names.astype(np.int64), 1, len(names)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        new = np.empty(n, np.int64)
        sorted_key = key[order]
        new[order] = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1])))
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, step * 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The suffixes of ``s`` in order. ``s`` ends with 0, which occurs nowhere else."""
    if len(s) < 3:
        return np.arange(len(s), dtype=np.int32)[::-1]
    small = _smaller(s)
    sizes = np.bincount(s)
    lms = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    rough = _induce(s, small, lms[np.argsort(s[lms], kind="stable")], sizes)
    is_lms = np.zeros(len(s), bool)
    is_lms[lms] = True
    rough = rough[is_lms[rough]]
    # equal neighbours among the sorted substrings, which reach to the next LMS position, get one name
    reach = np.zeros(len(s), np.int32)
    reach[lms[:-1]] = np.diff(lms)
    length = reach[rough]
    same = np.concatenate(([False], length[1:] == length[:-1]))
    same[0:2] = False
    left = np.flatnonzero(same)
    offset = 0
    while len(left):
        differs = s[rough[left] + offset] != s[rough[left - 1] + offset]
        same[left[differs]] = False
        left = left[~differs]
        left = left[length[left] > offset]
        offset += 1
    names = np.empty(len(s), np.int32)
    names[rough] = np.cumsum(~same) - 1
    reduced = names[lms]
    order = np.argsort(reduced) if not same.any() else _sorted_by_doubling(reduced)
    return _induce(s, small, lms[order], sizes)


def permuted_common_prefixes(s: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For every text position, the length its suffix shares with the one before it in ``array``.

    Where both suffixes follow the same symbol, the value is one less than that
    of the position before; only the others are compared, symbol by symbol.
    """
    n = len(s)
    before = np.empty(n, np.int32)
    before[array[1:]] = array[:-1]
    before[array[0]] = -1
    at = np.arange(n)
    follows = (before > 0) & (at > 0)
    follows[follows] = s[before[follows] - 1] == s[at[follows] - 1]
    follows[1:] &= before[1:] == before[:-1] + 1
    own = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(n, np.int32)
    left, offset = own, 0
    while len(left):
        left = left[s[left + offset] == s[before[left] + offset]]
        shared[left] += 1
        offset += 1
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(shared[last] - (at - last), 0).astype(np.int32)
