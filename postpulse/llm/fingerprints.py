"""Short document fingerprints whose likeness estimates the Jaccard index of word shingles.

One-permutation MinHash: each shingle is hashed once; the top bits choose one of
``BINS`` bins, which keeps its smallest value. Empty bins borrow from bins that a hash
sequence of their own leads to (optimal densification, Shrivastava, 2017), and of every
bin only the lowest ``BITS`` bits are stored. Two bins agree by chance once in
2 ** BITS, which the estimate takes off (Li and Koenig, 2010).

Equal texts have equal fingerprints. Null, empty and wordless texts share one
fingerprint, all zeros; a text of fewer words than a shingle counts as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from postpulse.llm.hashing import ASCII_SPACE, byte_table, mix, shingle_hashes, text_blocks, word_hashes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5


def lowest_values(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each row's smallest value per bin, empty bins filled from others; all ones for rows without hashes."""
    rows = len(bounds) - 1
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    lowest = np.full(rows * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(lowest, np.repeat(np.arange(rows), np.diff(bounds)) * BINS + bins, mix(hashes))
    lowest = lowest.reshape(rows, BINS)
    filled = lowest != np.iinfo(np.uint64).max
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    out, attempt = lowest.copy(), 0
    while len(row):
        attempt += 1
        source = (mix(empty.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        out[row[found], empty[found]] = lowest[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return out


def fingerprints(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Each text's fingerprint as lower-case hexadecimal digits."""
    table = byte_table(ASCII_SPACE)
    for _, data, offsets in text_blocks(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets, table), SHINGLE_WORDS)
        low = (lowest_values(hashes, bounds) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        low[np.diff(bounds) == 0] = 0
        packed = low[:, ::2] << BITS | low[:, 1::2]
        yield from (row.tobytes().hex() for row in packed)


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A string column's fingerprints."""
    for texts in batches:
        yield pd.Series(list(fingerprints(pa.array(texts, pa.string(), from_pandas=True))), dtype=object)


def estimates(first: list[str], second: list[str]) -> np.ndarray:
    """The estimated Jaccard index behind each pair of fingerprints, 0 to 1; a wordless text is like no text but its equals."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), BINS * BITS // 8) for x in (first, second))
    same = ((a >> BITS) == (b >> BITS)).sum(axis=1) + ((a ^ b) & (1 << BITS) - 1 == 0).sum(axis=1)
    chance = 2.0 ** -BITS
    likely = np.maximum(0.0, (same / BINS - chance) / (1 - chance))
    likely[~(a.any(axis=1) & b.any(axis=1))] = 0.0
    return np.where((a == b).all(axis=1), 1.0, likely)


@F.pandas_udf(DoubleType())
def likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    """The estimates of two columns of fingerprints."""
    return pd.Series(estimates(first.tolist(), second.tolist()))
