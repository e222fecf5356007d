"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Everything works on the column's bytes, so
no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

#: Bytes hashed at a time.
STRETCH = 1 << 19

_BYTE_VALUES = np.random.default_rng(20_240_101).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def pieces(offsets: np.ndarray, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or of one longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = SAME) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first word index (one more at the end).

    ``fold`` maps bytes before hashing; ``LOWER`` ignores the case of A to Z.
    """
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = solid[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    lengths = np.diff(starts, append=len(data))
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = np.empty(len(starts), np.uint64)
    # Bytes become numbers of eight bytes, so only a stretch of words is worked on at a time.
    for a, b in pieces(np.append(starts, len(data)), STRETCH):
        at = starts[a:b] - starts[a]
        own = data[starts[a] : starts[a] + at[-1] + lengths[b - 1]]
        values = np.where(SPACE[own], np.uint64(0), _BYTE_VALUES[fold[own]])
        values *= powers[np.arange(len(own)) - np.repeat(at, lengths[a:b])]
        hashes[a:b] = np.add.reduceat(values, at)
    return mix(hashes), first


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word; the last ``n - 1`` starts have none.

    Runs of doubled length are combined, so the work grows with the logarithm of ``n``.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    run, size, out, done = words, 1, None, 0
    while True:
        if n & size:
            if out is None:
                out = run
            else:
                width = len(words) - done - size + 1
                out = mix(out[:width] * np.uint64(0xD6E8FEB86659FD93) + run[done : done + width] + np.uint64(size))
            done += size
        if done == n:
            return out[: len(words) - n + 1]
        run = mix(run[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + run[size:] + np.uint64(size))
        size *= 2
