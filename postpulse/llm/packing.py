"""Packing documents into training sequences of a fixed length with little padding.

Shortest-pack-first over the length histogram (after Krell et al., 2021, "Efficient
sequence packing without cross-contamination"): lengths are placed from the longest
to the shortest, always into the packs that are shortest so far. Packs filled alike
are one pattern with a count, so the work depends on the number of different lengths
and not on the number of documents. Each document then finds its place by its rank
among those of equal length.

Texts longer than a sequence are cut at multiples of its length; only the rest is
packed with others. Empty texts still have their end token. An empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """``count`` packs that hold the same lengths; ``held`` has each length and how often it occurs in a pack."""

    count: int
    held: tuple[tuple[int, int], ...] = ()


def pack_histogram(histogram: dict[int, int], size: int) -> list[Pattern]:
    """Patterns of packs of at most ``size`` that hold every length as often as ``histogram`` says."""
    open_packs: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def leave(room: int, pattern: Pattern) -> None:
        if room not in open_packs:
            heapq.heappush(rooms, -room)
            open_packs[room] = []
        open_packs[room].append(pattern)

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = -rooms[0] if rooms else 0
            if room < length:
                each = min(size // length, left)
                leave(size - each * length, Pattern(left // each, ((length, each),)))
                left %= each
                continue
            pattern = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room]
                heapq.heappop(rooms)
            taken = min(left, pattern.count)
            if taken < pattern.count:
                leave(room, Pattern(pattern.count - taken, pattern.held))
            leave(room - length, Pattern(taken, add_length(pattern.held, length)))
            left -= taken
    return [pattern for patterns in open_packs.values() for pattern in patterns]


def add_length(held: tuple[tuple[int, int], ...], length: int) -> tuple[tuple[int, int], ...]:
    if held[-1][0] == length:
        return (*held[:-1], (length, held[-1][1] + 1))
    return (*held, (length, 1))


def places(patterns: list[Pattern], size: int) -> pd.DataFrame:
    """For each length and run of ranks: the first sequence, how many of the length it holds, and their offset."""
    rows, taken, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, each in pattern.held:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, each, offset))
            taken[length] = rank + each * pattern.count
            offset += each * length
        sequence += pattern.count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "each", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, size: int, order: list[str], length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; columns of these names are replaced.

    Lengths lie between 1 and ``size``. ``order`` names columns that tell pieces apart.
    Ranks are taken within small groups of equal length and then shifted by the sizes
    of the groups before, so that a length shared by very many pieces stays spread out.
    """
    histogram = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    table = places(pack_histogram(histogram, size), size)
    groups = max(1, int(sum(histogram.values()) ** 0.5))
    shared = pieces.sparkSession.sparkContext.broadcast(
        {name: table[name].to_numpy(np.int64) for name in table} | {"key": table["length"].to_numpy(np.int64) << 48 | table["rank"].to_numpy(np.int64)})

    grouped = pieces.drop("sequence_id", "offset").withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = grouped.groupBy(length, "_group").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy(length).orderBy("_group").rowsBetween(
            Window.unboundedPreceding, -1))).select(F.col(length).alias("_length"), F.col("_group").alias("_of"), "_before")
    within = F.row_number().over(Window.partitionBy(length, "_group").orderBy(*order)) - 1
    ranked = grouped.withColumn("_within", within).join(
        before, (F.col(length) == F.col("_length")) & (F.col("_group") == F.col("_of")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        known = shared.value
        row = np.searchsorted(known["key"], lengths.to_numpy(np.int64) << 48 | ranks.to_numpy(np.int64), "right") - 1
        nth = ranks.to_numpy(np.int64) - known["rank"][row]
        return pd.DataFrame({"sequence_id": known["sequence"][row] + nth // known["each"][row],
                             "offset": known["offset"][row] + nth % known["each"][row] * lengths.to_numpy(np.int64)})

    return ranked.withColumn("_place", place(F.col(length), F.col("_within") + F.coalesce("_before", F.lit(0)))).select(
        *grouped.drop("_group").columns, "_place.sequence_id", "_place.offset")


def cut_tokens(tokens: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """Cut ``key, ids`` into pieces of at most ``size`` tokens: ``key, start, length, ids, doc_tokens``."""
    begins = F.sequence(F.lit(0), F.greatest(F.length("ids") - 1, F.lit(0)), F.lit(4 * size))
    pieces = tokens.where(F.length("ids") > 0).select(
        key, "ids", F.explode(begins).alias("_begin"), F.floor(F.length("ids") / 4).alias("doc_tokens"))
    cut = pieces.select(key, F.floor(F.col("_begin") / 4).alias("start"),
                        F.substr("ids", F.col("_begin") + 1, F.lit(4 * size)).alias("ids"), "doc_tokens")
    return cut.select(key, "start", F.floor(F.length("ids") / 4).alias("length"), "ids", "doc_tokens")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces put together: ``sequence_id, ids``, without padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
