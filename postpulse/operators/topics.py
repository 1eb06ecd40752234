"""Topic matching: a post mentions a topic when its lower-cased text contains any
of the topic's tags as a substring (so '#dotnet' mentions the topic of '#dot').

A post counts once per mentioned topic however many of its tags match. The whole
dictionary is evaluated in one projection, so tagging every topic costs a single
pass over the posts instead of one filtered scan per topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mentions(text: Column, tags: Sequence[str]) -> Column:
    """True when ``text``, lower-cased, contains any of ``tags``."""
    return F.coalesce(_with_lowered(text, lambda lowered: _contains_any(lowered, tags)), F.lit(False))


def _with_lowered(text: Column, test) -> Column:
    """``test`` of the lower-cased text, which is bound first so that no tag lower-cases it again."""
    return F.transform(F.array(F.lower(text)), test)[0]


def _contains_any(lowered: Column, tags: Sequence[str]) -> Column:
    """One flat test whatever the number of tags: the tags are an array, not a chain of conditions."""
    if not tags:
        return F.lit(False)
    return F.exists(F.array(*[F.lit(tag.lower()) for tag in tags]), lambda tag: F.contains(lowered, tag))


def topics_of(text: Column, topics: dict[str, Sequence[str]]) -> Column:
    """Sorted array of the topics ``text`` mentions (empty for null text)."""
    none = F.array().cast("array<string>")
    if not topics:
        return none
    return F.coalesce(_with_lowered(text, lambda lowered: F.array_compact(F.array(*[
        F.when(_contains_any(lowered, tags), F.lit(topic)) for topic, tags in sorted(topics.items())]))), none)


def with_topics(df: DataFrame, topics: dict[str, Sequence[str]], text: str = "text", out: str = "_topics") -> DataFrame:
    """``df`` plus the topics each text mentions.

    The array comes out of a one-element ``explode``: filters on it then read the
    column, where the optimizer would otherwise test all tags a second time.
    """
    return df.select("*", F.explode(F.array(topics_of(F.col(text), topics))).alias(out))


def filter_topic(df: DataFrame, tags: Sequence[str], text: str = "text") -> DataFrame:
    """Rows whose text mentions one topic, given by its tags."""
    return df.where(mentions(F.col(text), tags))


def tag_topics(df: DataFrame, topics: dict[str, Sequence[str]], text: str = "text", out: str = "topic") -> DataFrame:
    """One row per (input row, mentioned topic)."""
    return with_topics(df, topics, text).select(*df.columns, F.explode("_topics").alias(out))
