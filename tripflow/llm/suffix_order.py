"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

Suffixes start out grouped by their first symbol.  Groups are taken from the highest
down; every member's previous smaller suffix is followed by the group's prefix, so it
ranks above those of its own group that are not, and the higher the more often the
prefix is repeated.  In the end each group holds the suffixes of one Lyndon prefix,
and one pass from the smallest suffix up puts the members of every group in order.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def _grouped(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For every position, where its final group starts in the suffix array, and its previous smaller suffix."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    heads = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
    lengths = np.diff(heads, append=n)
    start, place, sizes = (np.zeros(n, np.int64) for _ in range(3))
    start[by_symbol], place[by_symbol], sizes[heads] = np.repeat(heads, lengths), np.arange(n), lengths
    order, group, at, size = by_symbol.tolist(), start.tolist(), place.tolist(), sizes.tolist()
    smaller = list(range(-1, n - 1))

    def to_end(p: int) -> int:
        """Take ``p`` out of its group, to the place behind the rest."""
        g = group[p]
        size[g] -= 1
        here, end = at[p], g + size[g]
        other = order[end]
        order[here], order[end], at[other], at[p] = other, p, here, end
        return g

    end = n
    while end:
        head = group[order[end - 1]]
        followed = []
        for s in order[head:end]:
            p = smaller[s]
            while p >= 0 and group[p] >= head:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                followed.append(p)
        end = head
        if len(followed) == 1:
            p = followed[0]
            g = group[p]
            if size[g] > 1:
                to_end(p)
                group[p] = g + size[g]
                size[group[p]] = 1
            continue
        repeats: dict[int, list[int]] = {}
        for p, times in Counter(followed).items():
            repeats.setdefault(times, []).append(p)
        for times in sorted(repeats, reverse=True):
            moved = repeats[times]
            left = [to_end(p) for p in moved]
            for p, g in zip(moved, [g + size[g] for g in left]):
                group[p] = g
                size[g] += 1
    return group, smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (integers from 0) in ascending order; a prefix comes first."""
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    group, smaller = _grouped(np.asarray(symbols, np.int64))
    free, placed, result = list(range(n)), [False] * n, [0] * n
    for i in range(-1, n - 1):
        # The suffixes whose next smaller suffix is the one just reached are due in their groups.
        j = (result[i] if i >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            placed[j] = True
            j = smaller[j]
    return np.array(result, np.int64)
