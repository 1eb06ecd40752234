"""Tokenising posts the way the counting jobs see them, and watch-list matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import tokens


def tokenize(df: DataFrame, text: str = "text", keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``token_no`` (1-based over the whole post,
    empty tokens included), ``token`` as written and ``key`` lower-cased.

    Lines are cut at CR LF, CR or LF and each line at every single space; tabs do
    not cut. Null text yields no tokens.
    """
    exploded = df.where(F.col(text).isNotNull()).select(
        *keep, F.posexplode(tokens(F.col(text))).alias("_pos", "token"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("token_no"), "token",
                           F.lower("token").alias("key"))


def watched_keys(df: DataFrame, terms, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Lower-cased tokens equal to a watched term, one row per occurrence.

    The token array is filtered before it is exploded, so only matching tokens become rows.
    """
    wanted = sorted({t.lower() for t in terms})
    keys = F.transform(tokens(F.col(text)), lambda t: F.lower(t))
    hits = F.filter(keys, lambda k: k.isin(wanted)) if wanted else F.array().cast("array<string>")
    return df.where(F.col(text).isNotNull()).select(*keep, F.explode(hits).alias("key"))


def filter_watched(token_rows: DataFrame, terms: Sequence[str], key: str = "key") -> DataFrame:
    """Token rows whose key equals a watched term exactly."""
    wanted = sorted({t.lower() for t in terms})
    return token_rows.where(F.col(key).isin(wanted))


def watched_set(text, terms: Sequence[str]):
    """Sorted distinct watched terms a text contains as exact lower-cased tokens."""
    wanted = sorted({t.lower() for t in terms})
    keys = F.transform(tokens(F.col(text) if isinstance(text, str) else text), lambda t: F.lower(t))
    if not wanted:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isin(wanted))))


def sorted_pairs(arr, left: str = "a", right: str = "b"):
    """All pairs ``(x, y)`` with x before y in an already sorted, distinct array column."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
        lambda y: F.struct(x.alias(left), y.alias(right)))))
