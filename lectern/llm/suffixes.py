"""Comparing many byte strings at once by prefix polynomial hashes.

The hash of any substring follows from two prefix hashes, so a binary search
over lengths finds the common extension of two suffixes in a logarithmic
number of steps. A merge sort built on that comparison puts lists of suffixes
in order, all lists at the same time.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Prefixes:
    """Prefix hashes of `data`, modulo 2^64, for substrings of up to about a thousand bytes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(data) + 1)

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of data[start:stop] for each pair; equal strings have equal hashes."""
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and b, up to `limit`; both must have `limit` bytes."""
        length = np.zeros(len(a), dtype=np.int64)
        step = 1 << (limit.bit_length() - 1)
        while step:
            more = length + step
            fits = np.flatnonzero(more <= limit)
            x, y, m = a[fits] + length[fits], b[fits] + length[fits], step
            same = self.hash(x, x + m) == self.hash(y, y + m)
            length[fits[same]] += step
            step >>= 1
        return length


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits, so that its order is random."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def sort_suffixes(text: Prefixes, start: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """Order of the suffixes at `start` by their first `limit` bytes, within each group.

    `group` is sorted. A bottom-up merge sort: every suffix finds its place
    in the neighbouring run by binary search, all runs of all groups at once.
    Suffixes equal up to `limit` keep their order.
    """
    n = len(start)
    order = np.arange(n)
    first = np.searchsorted(group, group)
    last = np.searchsorted(group, group, side="right")
    width = 1
    while n and width < (last - first).max():
        place = np.arange(n)
        run = (place - first) // width
        own = first + run * width
        other = np.where(run % 2 == 0, own + width, own - width)
        low, high = np.minimum(other, last), np.minimum(other + width, last)
        begin = low.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            a, b = start[order[open_]], start[order[middle]]
            same = text.common(a, b, limit)
            at = np.minimum(same, limit - 1)
            x, y = text.data[a + at], text.data[b + at]
            # Of equal ones, those of the left run come first.
            after = (x > y) | ((x == y) & (run[open_] % 2 == 1))
            low[open_[after]] = middle[after] + 1
            high[open_[~after]] = middle[~after]
        new = np.minimum(own, np.where(run % 2 == 0, own, other)) + (place - own) + (low - begin)
        merged = np.empty_like(order)
        merged[new] = order
        order = merged
        width *= 2
    return order


def repeated_starts(text: Prefixes, start: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """Which suffixes share their first `limit` bytes with another of their group.

    After sorting, such suffixes are neighbours with a common prefix of
    `limit`; their bytes are then compared, so no collision counts.
    """
    order = sort_suffixes(text, start, group, limit)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(group[a] == group[b])
    near = near[text.common(start[a[near]], start[b[near]], limit) == limit]
    found = np.zeros(len(start), dtype=bool)
    strings = np.lib.stride_tricks.sliding_window_view(text.data, limit) if len(text.data) >= limit else np.zeros((0, limit), np.uint8)
    for part in np.array_split(near, 1 + len(near) * limit // 50_000_000):
        equal = (strings[start[a[part]]] == strings[start[b[part]]]).all(axis=1)
        found[a[part[equal]]] = found[b[part[equal]]] = True
    return found
