"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np

#: Bytes that the first sort looks at: seven values of 9 bits.
FIRST_DEPTH = 7


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by Larsson-Sadakane refinement:
    suffixes sorted by their first bytes are sorted further by the rank of
    what follows, which doubles the depth; suffixes alone in their group are
    left out of later passes."""
    n = len(text)
    values = np.zeros(n + FIRST_DEPTH, dtype=np.uint64)
    values[:n] = text
    values[:n] += np.uint64(1)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(FIRST_DEPTH):
        key = (key << np.uint64(9)) | values[i : i + n]
    order = np.argsort(key)
    key = key[order]
    rank = np.zeros(n, dtype=np.int64)
    slots = np.arange(n)
    depth = FIRST_DEPTH
    while True:
        fresh = np.ones(len(slots), dtype=bool)  # first of its group
        fresh[1:] = key[1:] != key[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        alone = fresh & np.append(fresh[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        here = order[slots]
        after = here + depth
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = (rank[here].astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
        by = np.argsort(key)
        order[slots], key = here[by], key[by]
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the length of the prefix shared with the
    suffix before it.

    Kasai's rule: a suffix shares at least one byte less with its neighbour
    than the suffix that begins one byte earlier. Where both are preceded by
    the same byte it is exactly one less, so only the other suffixes are
    compared, all at once, and the rest follows from them.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    shared = np.zeros(n, dtype=np.int64)
    words = np.zeros(n + 8, dtype=np.uint8)
    words[:n] = text
    packed = np.lib.stride_tricks.sliding_window_view(words, 8).copy().view("<u8").reshape(-1)[:n]
    a = np.flatnonzero(~follows & (before >= 0))
    b, length = before[a], np.zeros(len(a), dtype=np.int64)
    live = np.arange(len(a))
    while len(live):
        x, y = a[live] + length[live], b[live] + length[live]
        inside = (x < n) & (y < n)
        differ = packed[np.minimum(x, n - 1)] ^ packed[np.minimum(y, n - 1)]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, (np.log2(np.maximum(lowest, 1).astype(np.float64)) // 8).astype(np.int64))
        length[live] += np.where(inside, np.minimum(equal, n - np.maximum(x, y)), 0)
        live = live[inside & (equal == 8)]
    shared[a] = length
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(shared[last] - (at - last), 0)[order]
