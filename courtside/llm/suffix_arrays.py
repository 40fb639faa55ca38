"""Suffix arrays in numpy: prefix doubling by Larsson and Sadakane, common prefixes by Kasai."""

from __future__ import annotations

import numpy as np


def _first_ranks(text: np.ndarray) -> np.ndarray:
    """The first eight bytes of every suffix as a number; missing bytes count as zero."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    key = np.zeros(len(text), dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(text)]
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of ``text`` in byte order.

    Each round doubles the sorted length by comparing the ranks of what follows. Suffixes whose
    place is settled drop out, so later rounds touch only text that repeats.
    """
    key = _first_ranks(text)
    sa = np.argsort(key)
    group = np.empty(len(text), dtype=np.int64)
    new = np.flatnonzero(np.diff(key[sa], prepend=key[sa[:1]] + np.uint64(1)) != 0)
    sizes = np.diff(np.append(new, len(text)))
    group[sa] = np.repeat(new, sizes)  # a group is named after its first place
    places = np.flatnonzero(np.repeat(sizes > 1, sizes))
    length = 8
    while len(places):
        at = sa[places]
        follow = at + length
        rank = np.where(follow < len(text), group[np.minimum(follow, len(text) - 1)], len(text) - 1 - follow)
        old = group[at]
        order = np.lexsort((rank, old))
        at, old, rank = at[order], old[order], rank[order]
        sa[places] = at
        starts = np.append(True, (old[1:] != old[:-1]) | (rank[1:] != rank[:-1]))
        begin = np.flatnonzero(starts)
        sizes = np.diff(np.append(begin, len(places)))
        group[at] = np.repeat(places[begin], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        length *= 2
    return sa


def common_prefixes(text: np.ndarray, sa: np.ndarray, limit: int, stride: int = 8) -> np.ndarray:
    """For each place in ``sa``, the bytes (``limit`` at most) shared with the suffix before it.

    A suffix shares at most one byte less with its neighbour than the suffix one byte earlier
    does. So every ``stride``-th position is compared from the start, and each next position
    goes on from its predecessor's result less one.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[sa[1:]] = sa[:-1]
    shared = np.zeros(n, dtype=np.int64)
    eights = _first_ranks(text)
    for phase in range(stride):
        at = np.arange(phase, n, stride)
        if phase:
            shared[at] = np.maximum(shared[at - 1] - 1, 0)
        at = at[before[at] >= 0]
        for step, words in ((8, eights), (1, text)):
            left = at
            while len(left):
                a, b = left + shared[left], before[left] + shared[left]
                inside = (np.maximum(a, b) + step <= n) & (shared[left] + step <= limit)
                left, a, b = left[inside], a[inside], b[inside]
                left = left[words[a] == words[b]]
                shared[left] += step
    return shared[sa]
