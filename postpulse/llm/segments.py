"""Cutting texts into short segments so that equal strings of a given length meet under the same key.

Every window of ``length`` bytes is keyed by the smallest hash among the byte
``GRAM``-grams it holds. Equal windows have equal keys wherever they stand, and
neighbouring windows mostly share theirs, so runs of windows under one key make up
few, short segments.
"""

from __future__ import annotations

import numpy as np

from postpulse.llm.hashing import BASE, BASE_INVERSE, byte_table, mix, powers

GRAM = 16
#: The most windows in a segment.
MOST_WINDOWS = 32
_BYTES = byte_table(b"", fold_case=False)


def byte_gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes that start at each place, as far as they reach."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers(BASE, len(data)), dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, len(data))[:len(data) - size + 1])


def window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """The key of the window that starts at each byte, as far as whole windows reach."""
    least = byte_gram_hashes(data, GRAM)
    span, width = 1, length - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within the block, number of windows and key of every segment of a block of texts."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    keys = window_keys(data, length)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, ends, -1)
    whole = np.cumsum(inside[:len(keys)]) > 0
    new = whole.copy()
    new[1:] &= (keys[1:] != keys[:-1]) | ~whole[:-1]
    new[offsets[:-1][offsets[:-1] < ends]] = True
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(whole, starts, dtype=np.int64) if len(starts) else none
    pieces = -(-counts // MOST_WINDOWS)
    which = np.repeat(np.arange(len(starts)), pieces)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, counts = starts[which] + nth * MOST_WINDOWS, np.minimum(counts[which] - nth * MOST_WINDOWS, MOST_WINDOWS)
    return np.searchsorted(offsets, starts, "right") - 1, starts, counts, keys[starts]
