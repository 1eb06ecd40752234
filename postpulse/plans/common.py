"""Shared loading for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.sentiment import Lexicon
from postpulse.sources.tables import Dictionaries, read_table

# Jobs, as named in the subscriptions table.
TOPIC_SENTIMENT = "topic_sentiment"
HASHTAG_COUNTS = "hashtag_counts"
KEYWORD_COUNTS = "keyword_counts"


def posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "status_posts")


def dicts(spark: SparkSession, base: str) -> Dictionaries:
    return Dictionaries(spark, base)


def lexicon(d: Dictionaries) -> Lexicon:
    """The scorer's lexicon."""
    return Lexicon(d.lexicon(), d.watchlist("negators"))
