"""Word-aligned coding of integers: each 64-bit word holds as many ids as fit.

The top four bits of a word select one of fourteen layouts of equal fields.  Ids too
wide for any field are escapes: the stream has 0 in their place, and their
positions and values are listed beside it.  All words of a layout are
packed and unpacked at once.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``ids`` (unsigned 64-bit), and the positions and values of escapes."""
    escaped = np.flatnonzero(ids >= 1 << 60) if ids.dtype == np.uint64 else np.zeros(0, np.int64)
    values = ids[escaped].astype(np.uint64)
    if len(escaped):
        ids = ids.copy()
        ids[escaped] = 0
    n = len(ids)
    need = np.zeros(n, np.uint8)  # the narrowest layout that holds each id
    for width in WIDTHS[:-1]:
        if n and int(ids.max()) >> int(width):
            need += ids >= ids.dtype.type(1 << int(width))
    spans, size = {1: need}, 1
    while 2 * size <= min(n, 60):
        spans[2 * size] = np.maximum(spans[size][:-size], spans[size][size:])
        size *= 2
    layout = np.full(n, len(COUNTS) - 1, np.uint8)
    least = int(need.min()) if n else 0
    for k in range(len(COUNTS) - 2, least - 1, -1):
        count = int(COUNTS[k])
        if count <= n:
            half = 1 << (count.bit_length() - 1)
            most = np.maximum(spans[half][: n - count + 1], spans[half][count - half : n - half + 1])
            np.putmask(layout[: len(most)], most <= k, k)
    after = (np.arange(n, dtype=np.int32) + COUNTS.astype(np.int32)[layout]).tolist()
    chain, at = [], 0
    while at < n:
        chain.append(at)
        at = after[at]
    starts = np.array(chain, np.int64)
    chosen = layout[starts]
    words = np.zeros(len(starts), np.uint64)
    for k in np.unique(chosen):
        rows = np.flatnonzero(chosen == k)
        at = starts[rows]
        held = np.full(len(rows), int(k) << 60, np.uint64)
        for field in range(COUNTS[k]):
            held |= ids[at + field].astype(np.uint64) << np.uint64(field * WIDTHS[k])
        words[rows] = held
    return words, escaped, values


def unpack(words: np.ndarray, escaped: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` was given."""
    layout = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[layout]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for k in np.unique(layout):
        rows = np.flatnonzero(layout == k)
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for field in range(COUNTS[k]):
            ids[starts[rows] + field] = (words[rows] >> np.uint64(field * WIDTHS[k])) & mask
    ids[escaped] = values
    return ids
