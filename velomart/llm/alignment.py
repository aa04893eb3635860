"""How much of two word sequences agrees in order, by a banded alignment.

Five-word windows that occur once in either text anchor the alignment. Only anchors within a
band around the diagonal count: outside it no alignment could reach the asked similarity. What
lies between anchors is aligned exactly, with one integer holding a row of the table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np

from velomart.llm.words import windows_of


def common_in_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table at a time."""
    if len(a) > len(b):
        a, b = b, a
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _once(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, first, count = np.unique(windows, return_index=True, return_counts=True)
    return values[count == 1], first[count == 1]


def rising(values: np.ndarray) -> np.ndarray:
    """Positions of a longest strictly rising subsequence."""
    if len(values) < 2 or (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails, last, before = [], [], []
    for i, v in enumerate(values.tolist()):
        k = bisect_left(tails, v)
        before.append(last[k - 1] if k else -1)
        tails[k:k + 1], last[k:k + 1] = [v], [i]
    out, i = [], last[-1]
    while i >= 0:
        out.append(i)
        i = before[i]
    return np.array(out[::-1])


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words aligned, as a share of the longer text; 0 if it is certain to be below `least`."""
    longer, shorter = max(len(a), len(b)), min(len(a), len(b))
    if not longer:
        return 1.0
    if shorter < least * longer:
        return 0.0
    shared = Counter(a.tolist()) & Counter(b.tolist())
    if shared.total() < least * longer:
        return 0.0
    (x, i), (y, j) = _once(windows_of(a)), _once(windows_of(b))
    _, u, v = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    i, j = i[u], j[v]
    near = np.abs(i - j) <= (1 - least) * longer
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    keep = rising(j)
    i, j = np.concatenate([[-1], i[keep], [len(a)]]), np.concatenate([[-1], j[keep], [len(b)]])
    matched = len(keep)
    for k in np.flatnonzero((np.diff(i) > 1) & (np.diff(j) > 1)):
        matched += common_in_order(a[i[k] + 1 : i[k + 1]].tolist(), b[j[k] + 1 : j[k + 1]].tolist())
    return matched / longer
