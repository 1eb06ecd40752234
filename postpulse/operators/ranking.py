"""Keyed counts and top-k leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, out: str = "total") -> DataFrame:
    """Occurrences per key. Partial aggregation runs before the shuffle, so a hot
    key costs one row per map task, not one per occurrence."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, k: int = 10, total: str = "total", key: Sequence[str] | str = "key",
          rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``total``, ties by ``key`` ascending, numbered 1..n.

    The limit plans as a take-ordered: every partition keeps its own best k, and
    only those candidates meet in one task, so ranking at most k rows is cheap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(total).desc()] + [F.col(c).asc() for c in keys]
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, k: int, order: Sequence,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..n per group."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
