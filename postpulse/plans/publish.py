"""The three jobs run once over stored tables, publishing like a micro-batch.

``run_once`` computes a job's leaderboard, collects its k rows once, and hands
them to the sinks with failures isolated. The keyword job also appends every
subscribed post to its archive, and jobs over raw records report per-status
record counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from postpulse.operators.counting import term_occurrences, topic_sentiment_pairs
from postpulse.operators.ranking import count_by, top_k
from postpulse.plans import feed
from postpulse.plans.common import HASHTAG_COUNTS, KEYWORD_COUNTS, TOPIC_SENTIMENT, dicts, lexicon, posts
from postpulse.plans.streams import AVAILABLE_NOW, archive_rows
from postpulse.sources import feed as ingest
from postpulse.streaming import jobs
from postpulse.streaming.sinks import publish_all
from postpulse.streaming.sources import table_stream


def _source(spark: SparkSession, base: str, source: str):
    if source == "feed":
        records, observation = ingest.observe_statuses(feed.records(spark, base), "ingest_statuses")
        return ingest.parse_posts(records), observation
    return posts(spark, base), None


def leaderboard(spark: SparkSession, base: str, job: str, source: str = "posts", k: int = 10):
    """``(ranked DataFrame, status observation or None)`` of one job's leaderboard."""
    d = dicts(spark, base)
    rows, observation = _source(spark, base, source)
    if job == TOPIC_SENTIMENT:
        keyed = topic_sentiment_pairs(rows, d.subscription(job), d.topics(), lexicon(d))
    else:
        terms = d.watchlist("hashtags" if job == HASHTAG_COUNTS else "keywords")
        keyed = term_occurrences(rows, d.subscription(job), terms)
    return top_k(count_by(keyed, "key"), k), observation


def append_archive(spark: SparkSession, base: str, path: str, source: str = "posts") -> None:
    """Append every post passing the keyword subscription to the archive at ``path``.

    The archive remembers which files of the table it holds, so a further run adds
    only what has been delivered since.
    """
    table, key = ("feed_records", "rec_id") if source == "feed" else ("status_posts", "post_id")
    rows = table_stream(spark, f"{base.rstrip('/')}/{table}.parquet")
    if source == "feed":
        rows = ingest.parse_posts(rows)
    jobs.run_until_idle(jobs.start_archive(
        archive_rows(spark, base, rows, [key, "received_at"]), "archive_of_tables", path, f"{path}/_checkpoint",
        AVAILABLE_NOW))


def run_once(spark: SparkSession, base: str, job: str, sinks: Sequence, source: str = "posts",
             archive: str | None = None, k: int = 10) -> dict:
    """Run one job over the stored tables and publish its top ``k``.

    Returns ``{"top": rows, "published": [(sink, ok)], "statuses": counts or None}``.
    """
    if job == KEYWORD_COUNTS and archive:
        append_archive(spark, base, archive, source)
    ranked, observation = leaderboard(spark, base, job, source, k)
    top = [(r.key, r.total) for r in ranked.orderBy("rank").collect()]
    published = publish_all(top, sinks)
    return {"top": top, "published": published, "statuses": observation.get if observation else None}
