"""Subscription filters: language, tracked terms and bounding box.

A subscription keeps a post when its language is accepted AND (its text mentions
a tracked term OR its point lies in the box). All of it is a row-local predicate,
so it runs before any shuffle and unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import words
from postpulse.sources.tables import Subscription


def language_ok(lang: Column, languages: Sequence[str]) -> Column:
    """Exact match against the accepted codes; a null language never passes.

    Left as a plain ``IN`` (null for a null language, which a filter drops) so
    the optimizer can push it into the Parquet scan.
    """
    return lang.isin(list(languages)) if languages else F.lit(False)


def _track_terms(track: Sequence[str]) -> tuple[list[str], bool]:
    """Exact words a track list matches, and whether it matches any hashtag."""
    exact: set[str] = set()
    any_hashtag = False
    for term in (t.lower() for t in track):
        if term == "#":
            any_hashtag = True
        elif term.startswith("#"):
            exact.add(term)
        elif term:
            exact.update((term, "#" + term))
    return sorted(exact), any_hashtag


def words_match(ws: Column, track: Sequence[str]) -> Column:
    """True when a word of the word array ``ws`` matches a tracked term."""
    wanted, any_hashtag = _track_terms(track)
    if not wanted and not any_hashtag:
        return F.lit(False)

    def matches(w: Column) -> Column:
        cond = w.isin(wanted) if wanted else None
        if any_hashtag:
            cond = w.startswith("#") if cond is None else cond | w.startswith("#")
        return cond

    return F.coalesce(F.exists(ws, matches), F.lit(False))


def track_ok(text: Column, track: Sequence[str]) -> Column:
    """True when a word of the text matches a tracked term.

    Words are ``WORD`` matches of the lower-cased text. A ``#tag`` term matches an
    equal word, a bare term matches itself or itself with a leading '#', and the
    term '#' alone matches any hashtag.
    """
    return words_match(words(text), track)


def box_ok(lon: Column, lat: Column, bbox) -> Column:
    """Point inside ``(west, south, east, north)``, edges inclusive; nulls never pass."""
    if bbox is None:
        return F.lit(False)
    west, south, east, north = bbox
    return F.coalesce(lon.between(west, east) & lat.between(south, north), F.lit(False))


def subscription_ok(sub: Subscription, lang: Column, text: Column, lon: Column, lat: Column) -> Column:
    """Language AND (tracked term OR box); null (dropped by a filter) when the language is null."""
    return language_ok(lang, sub.languages) & (track_ok(text, sub.track) | box_ok(lon, lat, sub.bbox))


def subscribe(df: DataFrame, sub: Subscription, text: str = "text", lang: str = "lang",
              lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows of ``df`` passing one subscription.

    The text's words come out of a one-element ``explode``: the optimizer still
    pushes the cheap language predicate into the scan, but keeps the word
    extraction (a regular expression per row) where the rows are, rather than
    pushing it below a repartition that spreads a small input over the cores.
    """
    cols = {c: F.col(c) if c in df.columns else F.lit(None) for c in (text, lang, lon, lat)}
    staged = df.select("*", F.explode(F.array(words(cols[text]))).alias("_words"))
    ok = language_ok(cols[lang], sub.languages) & (
        words_match(F.col("_words"), sub.track) | box_ok(cols[lon], cols[lat], sub.bbox))
    return staged.where(ok).drop("_words")


def filter_language(df: DataFrame, languages: Sequence[str] = ("en",), lang: str = "lang") -> DataFrame:
    """Rows whose language is one of ``languages`` (pushed into the scan)."""
    return df.where(language_ok(F.col(lang), languages))


def match_subscriptions(df: DataFrame, subs: Sequence[Subscription], text: str = "text",
                        lang: str = "lang", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row per (input row, passing subscription), in a single scan.

    Adds ``sub_id``, ``job``, ``by_terms`` and ``by_box`` (which branch let the row through).
    """
    l, x, y = F.col(lang), F.col(lon), F.col(lat)
    staged = df.select("*", F.explode(F.array(words(F.col(text)))).alias("_words"))
    checks = []
    for s in subs:
        lang_ok = F.coalesce(language_ok(l, s.languages), F.lit(False))
        by_terms = lang_ok & words_match(F.col("_words"), s.track)
        by_box = lang_ok & box_ok(x, y, s.bbox)
        checks.append(F.when(by_terms | by_box, F.struct(F.lit(s.sub_id).cast("bigint").alias("sub_id"),
                                                         F.lit(s.job).alias("job"),
                                                         by_terms.alias("by_terms"),
                                                         by_box.alias("by_box"))))
    passed = F.explode(F.array_compact(F.array(*checks))).alias("_sub")
    return staged.select("*", passed).select(*[F.col(c) for c in df.columns], "_sub.*")
