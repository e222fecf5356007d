"""Links between near-equal sets, by T-occurrence search over inverted lists.

A set that is to share at least T of a query's n elements is on at least one of the n - T + 1
shortest lists of the query.  Those are merged by a heap; the long lists are
only probed by binary search for the candidates found (the DivideSkip method).
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np

LIKENESS = 90
MANY = 64


def required(n: int, likeness: int = LIKENESS) -> int:
    """The least overlap that any partner of a set of ``n`` elements must have."""
    return -(-likeness * n // 100)


class Forest:
    """Which sets are already connected."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def unite(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def connect(sets: list[np.ndarray], queries: np.ndarray | None = None, likeness: int = LIKENESS) -> np.ndarray:
    """The index of the first set that each set is connected to.

    ``sets`` are sorted and without repeats.  Two are linked when their overlap is at least ``likeness`` percent of their
    union.  With ``queries`` (a mask), only links with at least one of those are sought.
    """
    n = len(sets)
    forest = Forest(n)
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    keys, lists = flat[order], owner[order]

    def linked(query: int, overlaps: np.ndarray, others: np.ndarray) -> np.ndarray:
        return others[100 * overlaps >= likeness * (sizes[query] + sizes[others] - overlaps)]

    def overlap_with_all(query: int) -> np.ndarray:
        begins, ends = np.searchsorted(keys, sets[query]), np.searchsorted(keys, sets[query], side="right")
        return np.bincount(np.concatenate([lists[a:b] for a, b in zip(begins, ends, strict=True)]), minlength=n)

    # Most of a group of near copies is linked with any one of them, and then needs no search.
    if queries is None:
        centre = int(np.argmin(np.abs(sizes - np.median(sizes))))
        for leader in {0, centre}:
            for other in linked(leader, overlap_with_all(leader), np.arange(n)):
                forest.unite(leader, int(other))
        roots = np.array([forest.root(i) for i in range(n)])
        todo = np.flatnonzero(roots != np.bincount(roots).argmax())
    else:
        todo = np.flatnonzero(queries)
    for query in todo.tolist():
        own = sets[query]
        begins, ends = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
        by_length = np.argsort(ends - begins, kind="stable")
        n_short = len(own) - required(len(own), likeness) + 1
        short, long = by_length[:n_short], by_length[n_short:]
        if int((ends - begins)[short].sum()) > MANY * n_short:
            near = linked(query, overlap_with_all(query), np.arange(n))
            for other in near.tolist():
                forest.unite(query, other)
            continue
        merged = heapq.merge(*(lists[begins[k] : ends[k]].tolist() for k in short))
        probes = np.sort(own[long])
        for other, seen in groupby(merged):
            if forest.root(other) == forest.root(query):
                continue
            there = sets[other]
            at = np.minimum(np.searchsorted(there, probes), len(there) - 1)
            overlap = sum(1 for _ in seen) + int((there[at] == probes).sum())
            if 100 * overlap >= likeness * (len(own) + len(there) - overlap):
                forest.unite(query, other)
    return np.array([forest.root(i) for i in range(n)])
