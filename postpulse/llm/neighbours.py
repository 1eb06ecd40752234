"""All pairs of embeddings above a cosine, compared as 8-bit integers first.

Unit vectors are quantised to ``scale * int8`` with a known error per vector. The
product of two quantised vectors then lies within a bound of the true cosine, which
follows from both errors by the Cauchy-Schwarz inequality. Pairs whose bound stays below
the threshold are no links, pairs whose bound stays above it are; only those in between
are computed again in double precision.

Vectors are dealt into blocks, and every pair of blocks is one tile. A tile returns
counts and a spanning forest of its links, never the pairs. Equal vectors are merged
before. Vectors that are null, empty, zero or hold null or non-finite components, and
vectors of different lengths, link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import Scratch
from postpulse.operators.graph import connected_components

#: Vectors in a block; a task holds two blocks.
BLOCK_ROWS = 4096
#: Rows of a tile that are multiplied at once, and pairs that are computed again at once.
STRIP_ROWS = 512
RECHECKED = 1 << 16


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever their magnitude."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, each row's scale, and the length of what quantisation lost of it."""
    scales = np.abs(units).max(axis=1, keepdims=True) / 127
    values = np.rint(units / scales).astype(np.int8)
    lost = units - values * scales
    return values, scales[:, 0], np.sqrt((lost * lost).sum(axis=1)) + 1e-12


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have at least the cosine ``threshold``."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    # Integer products below 2**24 are exact in single precision.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    near = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None] * sb
    slack = ea[:, None] + (1 + ea[:, None]) * eb + 1e-6
    sure = near - slack >= threshold
    rows, columns = np.nonzero((near + slack >= threshold) & ~sure)
    for i in range(0, len(rows), RECHECKED):
        r, c = rows[i:i + RECHECKED], columns[i:i + RECHECKED]
        sure[r, c] = np.einsum("ij,ij->i", a[r], b[c]) >= threshold
    return sure


def tile_links(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, blocks: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of a tile: how many vectors it links with across the tile, and its group's smallest id.

    A tile of one block compares all its pairs; one of two blocks only those across.
    """
    units = unit(vectors)
    first = np.flatnonzero(blocks == blocks.min())
    second = np.flatnonzero(blocks == blocks.max())
    links, group = np.zeros(len(ids), np.int64), ids.copy()
    for strip in (first[i:i + STRIP_ROWS] for i in range(0, len(first), STRIP_ROWS)):
        near = linked(units[strip], units[second], threshold)
        near &= strip[:, None] != second
        links[strip] += near @ copies[second]
        if len(first) != len(second) or first[0] != second[0]:
            links[second] += copies[strip] @ near
        for row in np.flatnonzero(near.any(axis=1)):
            met = np.append(group[second[near[row]]], group[strip[row]])
            if (met != met[0]).any():
                group[np.isin(group, met)] = met.min()
    return links, group


def near_vectors(table: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, n_links, component_id`` for every row: its links, and the smallest key reachable by them."""
    scratch = Scratch(table.sparkSession, "vectors")
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    rows = scratch.save(rows.withColumn("same", F.when(usable, F.sha2(F.array_join("vector", ","), 256))), "rows")
    merged = scratch.save(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "merged")
    blocks = -(-merged.count() // BLOCK_ROWS) or 1
    own = merged.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    tiles = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.size("vector").alias("size"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "id", "copies", "vector", "block")

    def compare(tile: pa.Table) -> pa.Table:
        ids, copies, own_blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
        vectors = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if tile["low"][0] != tile["high"][0] and len(np.unique(own_blocks)) == 1:
            return pa.table({"id": ids[:0], "links": ids[:0], "group": ids[:0]})
        links, group = tile_links(ids, copies, vectors, own_blocks, threshold)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "group": group[found]})

    found = scratch.save(tiles.groupBy("size", "low", "high").applyInArrow(compare, "id long, links long, group long"), "found")
    components = connected_components(found, "id", "group")
    counted = merged.select("same", "id", "copies").join(
        found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    counted = scratch.save(counted, "counted")
    return rows.select("id", "same").join(counted, "same", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
