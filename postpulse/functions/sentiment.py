"""Lexicon polarity scoring with negation, and the three-way label.

Scoring follows the lexicon-based method of Taboada et al. (2011) in its
simplest form: every scorer token found in the lexicon contributes twice its
weight, or minus its weight when the token before it is a negator. Weights are
integers in thousandths, so sums are exact and the label (the sign of the sum)
does not depend on partitioning.

The lexicon is compiled into the plan (``Lexicon``) as a constant hash table, which
the optimizer builds once: an array of places, each with the few terms whose hash
leads there. A token so costs the same with a hundred terms as with a hundred thousand.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F


LABELS = ("positive", "neutral", "negative")
# Control characters that part terms and weights; no token holds them.
END, IS = "\x01", "\x02"


class Lexicon:
    """A polarity lexicon plus the negators that flip a word's contribution."""

    def __init__(self, weights: dict[str, int], negators: list[str] | tuple[str, ...]):
        self.weights = dict(weights)
        self.negators = sorted(set(negators))
        # A power of two, and about two places for each term, so that a place holds one or two terms.
        self._places = 1 << max(4, (2 * len(self.weights) - 1).bit_length())
        places: list[str | None] = [None] * self._places
        for term, weight in self.weights.items():
            at = zlib.crc32(term.encode()) % self._places
            places[at] = f"{places[at] or END}{term}{IS}{weight}{END}"
        self._table = json.dumps(places)

    def contains(self, token: Column) -> Column:
        return self.weight(token).isNotNull()

    def weight(self, token: Column) -> Column:
        """Weight of ``token``, null when it is not in the lexicon: one hashed lookup at any size of the lexicon."""
        table = F.from_json(F.lit(self._table), "array<string>")
        place = F.get(table, F.crc32(token.cast("binary")).bitwiseAND(self._places - 1).cast("int"))
        entry = F.concat(F.lit(END), token, F.lit(IS))
        return F.when(F.contains(place, entry), F.split_part(F.split_part(place, entry, F.lit(2)), F.lit(END), F.lit(1)).cast("int"))

    def attach_weights(self, rows, term: str = "term"):
        """Rows whose ``term`` is in the lexicon, with its ``weight`` added."""
        return rows.withColumn("weight", self.weight(F.col(term))).where(F.col("weight").isNotNull())

    def missing(self, rows, term: str = "term"):
        """Rows whose ``term`` is not in the lexicon."""
        return rows.where(~self.contains(F.col(term)))

    def contribution(self, token: Column, prev: Column) -> Column:
        """Contribution in thousandths of ``token`` after ``prev``; null when unmatched."""
        factor = F.when(self.is_negator(prev), F.lit(-1)).otherwise(F.lit(2))
        return (self.weight(token) * factor).cast("long")

    def is_negator(self, token: Column) -> Column:
        return F.coalesce(token.isin(self.negators), F.lit(False)) if self.negators else F.lit(False)

    def hits(self, toks: Column) -> Column:
        """Per scorer token: ``struct(term, prev, weight, negated, contribution)``.

        ``weight`` and ``contribution`` are null for tokens outside the lexicon.
        """
        def one(tok: Column, prev: Column) -> Column:
            weight = self.weight(tok)
            negated = self.is_negator(prev)
            contribution = (weight * F.when(negated, F.lit(-1)).otherwise(F.lit(2))).cast("long")
            return F.struct(tok.alias("term"), prev.alias("prev"), weight.alias("weight"),
                            negated.alias("negated"), contribution.alias("contribution"))

        return F.zip_with(toks, previous(toks), one)

    def contributions(self, toks: Column) -> Column:
        """Per scorer token, its contribution in thousandths, null when unmatched."""
        def one(tok: Column, prev: Column) -> Column:
            factor = F.when(self.is_negator(prev), F.lit(-1)).otherwise(F.lit(2))
            return (self.weight(tok) * factor).cast("long")

        return F.zip_with(toks, previous(toks), one)


def token_pairs(toks: Column) -> Column:
    """``array<struct<term, prev>>``: every scorer token with the token before it."""
    return F.zip_with(toks, previous(toks), lambda t, p: F.struct(t.alias("term"), p.alias("prev")))


def previous(toks: Column) -> Column:
    """The token before each token (null for the first), aligned with ``toks``.

    Pairing the two arrays with ``zip_with`` keeps every lambda free of references
    to the outer array, which the optimizer could otherwise re-evaluate per element.
    """
    shifted = F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0)))
    return F.concat(F.array(F.lit(None).cast("string")), shifted)


def matched_count(contributions: Column) -> Column:
    return F.size(F.filter(contributions, lambda c: c.isNotNull())).cast("int")


def score_sum(contributions: Column) -> Column:
    return F.aggregate(contributions, F.lit(0).cast("long"),
                       lambda acc, c: acc + F.coalesce(c, F.lit(0).cast("long")))


def polarity(matched: Column, total: Column) -> Column:
    """``total / (2000 * matched)``, 0 when nothing matched."""
    return F.when(matched > 0, total / (F.lit(2000.0) * matched)).otherwise(F.lit(0.0))


def label(total: Column) -> Column:
    """Three-way label from the sign of the score sum; null stays null."""
    return (F.when(total > 0, F.lit("positive"))
            .when(total == 0, F.lit("neutral"))
            .when(total < 0, F.lit("negative")))
