"""Published text layouts of a leaderboard: console lines, snapshot lines and the
dashboard payload. Expressions work on any ranked ``(rank, key, total)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width the topic sentiment console pads keys to (longer keys are never cut).
CONSOLE_KEY_WIDTH = 40
# The archive's separator rule after every post: 42 hyphens.
ARCHIVE_RULE = "-" * 42


def padded_line(key: Column, total: Column) -> Column:
    """Key left-aligned in 40 columns, one space, then the total."""
    return F.format_string(f"%-{CONSOLE_KEY_WIDTH}s %d", key, total)


def colon_line(key: Column, total: Column) -> Column:
    """``key: total``, the hashtag and keyword console and snapshot layout."""
    return F.format_string("%s: %d", key, total)


def archive_line(text: Column) -> Column:
    """Archive layout of one post: its text, a line break, then the rule."""
    return F.concat(text, F.lit("\n" + ARCHIVE_RULE))


def dashboard_payload(ranked: DataFrame, rank: str = "rank", key: str = "key",
                      total: str = "total") -> DataFrame:
    """One row ``(label, data)``: rank-aligned list strings of keys and totals.

    ``label`` is like ``['negative|Orvix', 'neutral|Orvix']`` and ``data`` like
    ``[12, 7]``; both are ``[]`` when there are no rows. ``ranked`` holds at most
    k rows, so gathering them into one row is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(rank), F.col(key), F.col(total))))
    label = F.concat(F.lit("["), F.array_join(
        F.transform(entries, lambda e: F.concat(F.lit("'"), e[key], F.lit("'"))), ", "), F.lit("]"))
    data = F.concat(F.lit("["), F.array_join(
        F.transform(entries, lambda e: e[total].cast("string")), ", "), F.lit("]"))
    return ranked.agg(label.alias("label"), data.alias("data"))


def payload_strings(rows) -> tuple[str, str]:
    """The same payload built from already collected ``(key, total)`` rows."""
    keys = "[" + ", ".join(f"'{r[0]}'" for r in rows) + "]"
    totals = "[" + ", ".join(str(int(r[1])) for r in rows) + "]"
    return keys, totals
