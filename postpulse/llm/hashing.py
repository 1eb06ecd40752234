"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes in blocks of whole documents, so memory follows
``BLOCK_BYTES`` (or the longest single text), never the size of an Arrow batch.
All hashes are 64-bit and depend only on the words, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: White space as ASCII defines it: space and 0x09 to 0x0D.
ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither letter nor digit; bytes of other scripts belong to words.
ASCII_NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A random value per byte: 0 for separators; A-Z share the value of a-z when folding case."""
    table = _BYTE_VALUES.copy()
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the longest table so far is kept."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        out = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: first row, the rows' bytes, and row offsets into them. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's byte values, the places where words start, and each row's bounds among those words."""
    values = table[data]
    inside = values != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[row_starts] = inside[row_starts]
    starts = np.flatnonzero(starts)
    return values, starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block; also where each row's words begin and end (``len(offsets)`` bounds)."""
    values, starts, bounds = word_starts(data, offsets, table)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    place = powers(BASE, len(data))
    sums = np.add.reduceat(values * place, starts)
    return mix(sums * powers(BASE_INVERSE, len(data))[starts]), bounds


def stem_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` bytes of every word, so that most inflections of a word agree."""
    values, starts, _ = word_starts(data, offsets, table)
    ends = np.append(starts[1:], len(data))
    inside = np.ones(len(starts), bool)
    out = np.zeros(len(starts), np.uint64)
    for j in range(length):
        at = np.minimum(starts + j, len(data) - 1)
        inside &= (starts + j < ends) & (values[at] != 0)
        out += np.where(inside, values[at] * powers(BASE, length)[j], np.uint64(0))
    return mix(out + np.uint64(length))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words within a row, in order, with the rows' bounds.

    A row of fewer words, but at least one, gives its whole word sequence as one shingle.
    """
    counts = np.diff(bounds)
    n = len(words)
    factors = powers(BASE, size + 1)[1:]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    joined = np.zeros(n, np.uint64)
    for j in range(size):
        joined += padded[j:j + n] * factors[j]
    taken = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, k = bounds[row], counts[row]
        joined[a] = (words[a:a + k] * factors[:k]).sum(dtype=np.uint64) + np.uint64(k)
    new_bounds = np.concatenate([[0], np.cumsum(taken)])
    rows = np.repeat(np.arange(len(counts)), taken)
    return mix(joined[bounds[:-1][rows] + np.arange(new_bounds[-1]) - new_bounds[:-1][rows]]), new_bounds


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int, table: np.ndarray) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes; empty for a text without words."""
    for _, data, offsets in text_blocks(column):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets, table), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])
