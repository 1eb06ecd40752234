"""Queries over raw feed records: ingest status, typed parsing, quarantine,
redelivery and the three jobs end to end from raw JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.counting import term_occurrences, topic_sentiment_pairs, with_label
from postpulse.operators.merge import merge_keyed, read_merged
from postpulse.operators.protocol import DELIM, export_lines, frame_lines
from postpulse.operators.ranking import count_by, top_k
from postpulse.operators.subscribe import subscribe
from postpulse.plans.common import HASHTAG_COUNTS, KEYWORD_COUNTS, TOPIC_SENTIMENT, dicts, lexicon
from postpulse.session import run_dir
from postpulse.sources import feed as ingest
from postpulse.sources.tables import read_table


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_records")


def feed_posts(spark: SparkSession, base: str) -> DataFrame:
    """Typed posts parsed from every ok record (repeated records stay repeated)."""
    return ingest.parse_posts(records(spark, base))


def feed_ingest_status(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record classified as ok, malformed, no_text or bad_text."""
    return ingest.with_status(records(spark, base)).select("rec_id", "status")


def feed_parse_posts(spark: SparkSession, base: str) -> DataFrame:
    """Typed posts from every ok raw record, fields read with the fixed record schema."""
    return feed_posts(spark, base)


def feed_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw records per ingest status, all four statuses present, so rejects stay visible."""
    return ingest.reject_counts(records(spark, base))


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record that cannot become a post, with its status and original value."""
    return ingest.quarantine(records(spark, base))


def feed_redelivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per parsed post id: first delivering record, its time, and delivery count.

    ``min_by`` picks the first record's fields inside the aggregate, so a post
    redelivered many times still costs one partial row per map task.
    """
    p = feed_posts(spark, base).where(F.col("post_id").isNotNull())
    first = F.min_by(F.struct("rec_id", "received_at", "text", "lang"), F.col("rec_id"))
    grouped = p.groupBy("post_id").agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
    return grouped.select("post_id", F.col("f.rec_id").alias("first_rec_id"),
                          F.col("f.received_at").alias("first_received_at"), "deliveries",
                          F.col("f.text").alias("text"), F.col("f.lang").alias("lang"))


def feed_posts_after_deletes(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Posts of the feed that the service has not deleted, from a table kept across runs.

    Each run merges its records into ``table`` (a new one unless given). Of a deleted post the
    table keeps nothing but the id, which keeps later deliveries out. Runs may come in any
    order and may repeat records.
    """
    table = table or f"{run_dir(spark, 'feed_posts')}/posts"
    keep_posts(spark, records(spark, base), table)
    return kept_posts(spark, table)


def keep_posts(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge raw records into a table of posts and remembered deletions."""
    deleted = F.max("deleted")
    merge_keyed(spark, ingest.post_changes(batch), table, "post_id",
                [deleted.alias("deleted"), F.when(~deleted, F.min("first")).alias("first")])


def kept_posts(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table).where(~F.col("deleted")).select("post_id", "first.*")


def topic_sentiment_from_feed(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The topic sentiment leaderboard computed from raw records."""
    d = dicts(spark, base)
    pairs = topic_sentiment_pairs(feed_posts(spark, base), d.subscription(TOPIC_SENTIMENT), d.topics(), lexicon(d))
    return top_k(count_by(pairs, "key"), k)


def hashtag_leaderboard_from_feed(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The hashtag leaderboard computed from raw records (language and box subscription)."""
    d = dicts(spark, base)
    occ = term_occurrences(feed_posts(spark, base), d.subscription(HASHTAG_COUNTS), d.watchlist("hashtags"))
    return top_k(count_by(occ, "key"), k)


def keyword_leaderboard_from_feed(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The keyword leaderboard computed from raw records."""
    d = dicts(spark, base)
    occ = term_occurrences(feed_posts(spark, base), d.subscription(KEYWORD_COUNTS), d.watchlist("keywords"))
    return top_k(count_by(occ, "key"), k)


def feed_to_labelled_lines(spark: SparkSession, base: str, export: str | None = None) -> DataFrame:
    """Producer side of topic sentiment on raw records: text, delimiter and label, cut into lines.

    With ``export``, the lines are also written there as text, in record and line order.
    """
    lines = labelled_lines_from_feed(spark, base)
    if export:
        export_lines(lines, export, ["rec_id", "line_no"])
    return lines


def labelled_lines_from_feed(spark: SparkSession, base: str) -> DataFrame:
    d = dicts(spark, base)
    p = subscribe(feed_posts(spark, base).where(F.col("text").isNotNull()), d.subscription(TOPIC_SENTIMENT))
    labelled = with_label(p.select("rec_id", "text"), lexicon(d))
    framed = labelled.select("rec_id", F.concat("text", F.lit(DELIM), "label").alias("wire"))
    return frame_lines(framed, text="wire", keep=("rec_id",), line="value")


def feed_to_plain_lines(spark: SparkSession, base: str, export: str | None = None) -> DataFrame:
    """Producer side of the hashtag and keyword jobs: subscribed raw text relayed as lines.

    With ``export``, each job's lines are also written to ``<export>/<job>`` as text, in order.
    """
    lines = plain_lines_from_feed(spark, base)
    if export:
        for job in (HASHTAG_COUNTS, KEYWORD_COUNTS):
            export_lines(lines.where(F.col("job") == job), f"{export}/{job}", ["rec_id", "line_no"])
    return lines


def plain_lines_from_feed(spark: SparkSession, base: str) -> DataFrame:
    d = dicts(spark, base)
    p = feed_posts(spark, base).where(F.col("text").isNotNull())
    out = None
    for job in (HASHTAG_COUNTS, KEYWORD_COUNTS):
        lines = frame_lines(subscribe(p, d.subscription(job)), keep=("rec_id",), line="value")
        lines = lines.select(F.lit(job).alias("job"), "rec_id", "line_no", "value")
        out = lines if out is None else out.unionByName(lines)
    return out


def topic_sentiment_line_protocol_from_feed(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Producer and consumer composed on raw records, keeping the line protocol's losses."""
    from postpulse.plans.wire import wire_topic_pairs
    lines = labelled_lines_from_feed(spark, base)
    pairs = wire_topic_pairs(lines, dicts(spark, base).topics())
    return top_k(count_by(pairs, "key"), k)
