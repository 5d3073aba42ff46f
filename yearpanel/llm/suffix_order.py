"""Suffix arrays by Lyndon grouping: linear time, without sorting or renaming substrings.

The longest Lyndon word that starts a suffix ends where the next smaller suffix begins. Suffixes
with the same such word form a group, and the groups' order is known before any suffix is placed.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: bytes) -> np.ndarray:
    """Start of every suffix of ``data`` in ascending order of the suffixes; empty for no data."""
    n = len(data)
    symbols = sorted(set(data))
    members: list[list[int]] = [np.flatnonzero(np.frombuffer(data, np.uint8) == c).tolist() for c in symbols]
    rank = {c: g for g, c in enumerate(symbols)}
    group = [rank[c] for c in data]
    # groups form a list from the highest to the lowest, in which a split adds neighbours
    below = list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    top = len(symbols) - 1
    if n:
        above[top] = -1
    smaller = [-1] * n  # nearest start to the left whose suffix is smaller
    left = list(range(n + 1))  # left[i + 1] leads to the nearest start up to i whose group is still open
    final = []
    at = top
    while at >= 0:
        starts = [s for s in members[at] if group[s] == at]
        members[at] = starts
        for s in starts:
            left[s + 1] = s
        # each of these suffixes lengthens the word of the open one before it
        times: dict[int, int] = {}
        for s in starts:
            p = left[s]
            while left[p] != p:
                left[s] = p = left[p]
            smaller[s] = p - 1
            if p:
                times[p - 1] = times.get(p - 1, 0) + 1
        if times:
            split: dict[tuple[int, int], int] = {}
            if len(times) > 1:
                for count, g in sorted({(c, group[p]) for p, c in times.items()}, reverse=True):
                    new, over = len(below), above[g]
                    below.append(g)
                    above.append(over)
                    above[g] = new
                    below[over] = new
                    members.append([])
                    split[count, g] = new
                for p, c in times.items():
                    new = split[c, group[p]]
                    group[p] = new
                    members[new].append(p)
            else:
                p = next(iter(times))
                g, new = group[p], len(below)
                over = above[g]
                below.append(g)
                above.append(over)
                above[g] = new
                below[over] = new
                group[p] = new
                members.append([p])
        final.append(at)
        at = below[at]
    # within a group, suffixes follow the order of what comes after their common word
    free, total = [0] * len(below), 0
    for g in reversed(final):
        free[g] = total
        total += len(members[g])
    order = [-1] * n
    placed = bytearray(n)
    for k in range(-1, n):
        s = (order[k] if k >= 0 else n) - 1
        while s >= 0 and not placed[s]:
            placed[s] = 1
            g = group[s]
            order[free[g]] = s
            free[g] += 1
            s = smaller[s]
    return np.array(order, dtype=np.int64)
