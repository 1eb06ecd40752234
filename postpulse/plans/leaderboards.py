"""The three leaderboard jobs over typed posts, plus their published layouts.

* topic sentiment: subscribed posts are labelled by the lexicon scorer and
  counted once per mentioned topic, keyed ``label|Topic``;
* hashtag counts: occurrences of watched hashtags as exact single-space tokens;
* keyword counts: the same over watched wellbeing keywords, with an archive of
  every subscribed post.

Each result is the top 10 by total, ties by key, ranked 1..n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.payload import archive_line, colon_line, dashboard_payload as payload_of
from postpulse.functions.payload import padded_line
from postpulse.operators.counting import term_occurrences, topic_sentiment_pairs
from postpulse.operators.ranking import count_by, top_k
from postpulse.operators.subscribe import subscribe
from postpulse.plans.common import HASHTAG_COUNTS, KEYWORD_COUNTS, TOPIC_SENTIMENT, dicts, lexicon, posts


def topic_sentiment_totals(spark: SparkSession, base: str, source: DataFrame | None = None) -> DataFrame:
    """All-time ``(key, label, topic, total)`` of subscribed (post, topic) pairs."""
    d = dicts(spark, base)
    pairs = topic_sentiment_pairs(source if source is not None else posts(spark, base),
                                  d.subscription(TOPIC_SENTIMENT), d.topics(), lexicon(d))
    return count_by(pairs, "key", "label", "topic")


def topic_sentiment_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top label|topic keys by number of subscribed posts per label and topic."""
    return top_k(topic_sentiment_totals(spark, base).select("key", "total"), k)


def term_totals(spark: SparkSession, base: str, job: str, list_name: str,
                source: DataFrame | None = None) -> DataFrame:
    """All-time ``(key, total)`` of watched terms in posts passing ``job``'s subscription."""
    d = dicts(spark, base)
    occ = term_occurrences(source if source is not None else posts(spark, base),
                           d.subscription(job), d.watchlist(list_name))
    return count_by(occ, "key")


def hashtag_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top watched hashtags as exact tokens in subscribed posts."""
    return top_k(term_totals(spark, base, HASHTAG_COUNTS, "hashtags"), k)


def keyword_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top watched wellbeing keywords in subscribed posts."""
    return top_k(term_totals(spark, base, KEYWORD_COUNTS, "keywords"), k)


def post_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery passing the keyword subscription, in the archive's text layout."""
    d = dicts(spark, base)
    subscribed = subscribe(posts(spark, base).where(F.col("text").isNotNull()),
                           d.subscription(KEYWORD_COUNTS))
    return subscribed.select("post_id", "received_at", "text",
                             archive_line(F.col("text")).alias("archive_line"))


def console_leaderboard_lines(spark: SparkSession, base: str) -> DataFrame:
    """Console text of each job's leaderboard: padded for topic sentiment, ``key: n`` otherwise."""
    topic = topic_sentiment_leaderboard(spark, base).select(
        F.lit(TOPIC_SENTIMENT).alias("job"), "rank", padded_line(F.col("key"), F.col("total")).alias("line"))
    tags = hashtag_leaderboard(spark, base).select(
        F.lit(HASHTAG_COUNTS).alias("job"), "rank", colon_line(F.col("key"), F.col("total")).alias("line"))
    words = keyword_leaderboard(spark, base).select(
        F.lit(KEYWORD_COUNTS).alias("job"), "rank", colon_line(F.col("key"), F.col("total")).alias("line"))
    return topic.unionByName(tags).unionByName(words)


def snapshot_lines(spark: SparkSession, base: str) -> DataFrame:
    """The hashtag snapshot file's lines in rank order."""
    return hashtag_leaderboard(spark, base).select(
        "rank", colon_line(F.col("key"), F.col("total")).alias("line"))


def dashboard_payload(spark: SparkSession, base: str) -> DataFrame:
    """The topic sentiment top 10 as the dashboard's ``label`` and ``data`` strings."""
    return payload_of(topic_sentiment_leaderboard(spark, base))
