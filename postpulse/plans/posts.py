"""Queries over typed posts: filters, text, tokens, topics and activity reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import hashtags, words
from postpulse.operators.counting import with_label, with_scores
from postpulse.operators.protocol import frame_lines
from postpulse.operators.ranking import count_by, top_k
from postpulse.operators.subscribe import (box_ok, filter_language, match_subscriptions,
                                           subscribe, words_match)
from postpulse.operators.tokens import filter_watched, tokenize
from postpulse.operators.topics import filter_topic, mentions, tag_topics, with_topics
from postpulse.plans.common import dicts, lexicon, posts
from postpulse.sources.tables import read_table


# ---------------------------------------------------------------- subscription filters

def language_filter(spark: SparkSession, base: str, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Posts whose language is one of the accepted codes (English by default)."""
    return filter_language(posts(spark, base), languages).select("post_id", "user_id", "lang", "text")


def track_filter(spark: SparkSession, base: str, sub_id: int | None = None) -> DataFrame:
    """Posts mentioning a tracked term of a subscription (every subscription when ``sub_id`` is None)."""
    subs = [s for s in dicts(spark, base).subscriptions() if sub_id is None or s.sub_id == sub_id]
    p = posts(spark, base).where(F.col("text").isNotNull())
    p = p.select("post_id", "text", F.explode(F.array(words(F.col("text")))).alias("_words"))
    hits = [F.when(words_match(F.col("_words"), s.track), F.lit(s.sub_id).cast("bigint")) for s in subs]
    return p.select(F.explode(F.array_compact(F.array(*hits))).alias("sub_id"), "post_id", "text")


def bbox_filter(spark: SparkSession, base: str) -> DataFrame:
    """For every subscription with a box, the posts whose point lies inside it."""
    subs = [s for s in dicts(spark, base).subscriptions() if s.bbox is not None]
    p = posts(spark, base).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    hits = [F.when(box_ok(F.col("lon"), F.col("lat"), s.bbox), F.lit(s.sub_id).cast("bigint")) for s in subs]
    return p.select(F.explode(F.array_compact(F.array(*hits))).alias("sub_id"), "post_id", "lon", "lat")


def subscription_filter(spark: SparkSession, base: str) -> DataFrame:
    """Each job's full subscription, all subscriptions in one scan: one row per passing pair."""
    matched = match_subscriptions(posts(spark, base), dicts(spark, base).subscriptions())
    return matched.select("sub_id", "job", "post_id")


def subscription_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, distinct posts and the branch (terms or box) each subscription lets through."""
    subs = dicts(spark, base).subscriptions()
    matched = match_subscriptions(posts(spark, base), subs)
    counts = matched.groupBy("sub_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("post_id").alias("posts"),
        F.count(F.when(F.col("by_terms"), 1)).alias("by_terms"),
        F.count(F.when(F.col("by_box"), 1)).alias("by_box"))
    all_subs = read_table(spark, base, "subscriptions").select("sub_id", "job")
    return all_subs.join(counts, "sub_id", "left").select(
        "sub_id", "job", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("deliveries", "posts", "by_terms", "by_box")])


# ---------------------------------------------------------------- text and scoring

def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Post text with mentions and glued URLs scrubbed and white space normalised."""
    from postpulse.functions.text import clean
    p = posts(spark, base).where(F.col("text").isNotNull())
    return p.select("post_id", clean(F.col("text")).alias("clean"))


def polarity_score(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon polarity of every post's cleaned text, with negation."""
    p = posts(spark, base).where(F.col("text").isNotNull()).select("post_id", "text")
    return with_scores(p, lexicon(dicts(spark, base))).select("post_id", "matched", "score_sum", "polarity")


def sentiment_label(spark: SparkSession, base: str) -> DataFrame:
    """Three-way label of every post from the sign of its polarity."""
    p = posts(spark, base).where(F.col("text").isNotNull()).select("post_id", "text")
    return with_label(p, lexicon(dicts(spark, base))).select("post_id", "label")


def distinct_posts(df: DataFrame) -> DataFrame:
    """One row per post_id; repeated deliveries are identical copies.

    Deduplication is a hash aggregate, so repeats collapse map-side before the shuffle.
    """
    return df.dropDuplicates(["post_id"])


def scored_posts(spark: SparkSession, base: str) -> DataFrame:
    """One scored row per distinct post: cleaned text, polarity and label."""
    p = distinct_posts(posts(spark, base).where(F.col("text").isNotNull()))
    scored = with_scores(p.select("post_id", "created_at", "user_id", "lang", "text"),
                         lexicon(dicts(spark, base)))
    return scored.select("post_id", "created_at", "user_id", "lang", "clean", "polarity", "label")


def scored_posts_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the scored posts table (idempotent overwrite) and read it back.

    Without ``path`` the table goes to a fresh folder under the shared folder.
    """
    from postpulse.session import run_dir
    target = path or f"{run_dir(spark, 'scored_posts')}/table"
    scored_posts(spark, base).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- tokens and watch lists

def tokenize_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every token the counting jobs see: position, token as written, lower-cased key."""
    return tokenize(posts(spark, base))


def watchlist_token_filter(spark: SparkSession, base: str, list_name: str = "hashtags") -> DataFrame:
    """Tokens equal (ignoring case) to a term of one watch list."""
    terms = dicts(spark, base).watchlist(list_name)
    return filter_watched(tokenize(posts(spark, base)), terms).select("post_id", "token_no", "key")


def watchlist_semi_join(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and posts of every hashtag and keyword watch term, the list held as a table.

    Spark broadcasts the list in the join while its size allows;
    terms never seen keep zero counts through an outer join on the tiny result.
    """
    watch = read_table(spark, base, "watch_terms").where(F.col("list_name").isin("hashtags", "keywords"))
    watch = watch.select("list_name", F.lower("term").alias("term"))
    toks = tokenize(posts(spark, base)).select("post_id", "key")
    terms = watch.select(F.col("term").alias("key")).distinct()
    hits = toks.join(terms, "key", "left_semi")
    counts = hits.groupBy("key").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.countDistinct("post_id").alias("posts"))
    return watch.join(counts, watch.term == counts.key, "left").select(
        "list_name", "term", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often every non-empty lower-cased token occurs."""
    toks = tokenize(posts(spark, base)).where(F.col("key") != "")
    return count_by(toks, "key")


def post_line_split(spark: SparkSession, base: str) -> DataFrame:
    """Every post as the physical lines a line-oriented consumer receives."""
    return frame_lines(posts(spark, base))


# ---------------------------------------------------------------- topics

def topic_match_single(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    """Posts mentioning one topic (the first topic by name when none is given)."""
    topics = dicts(spark, base).topics()
    name = topic or sorted(topics)[0]
    return filter_topic(posts(spark, base).where(F.col("text").isNotNull()), topics[name]).select(
        "post_id", "text")


def topic_tagging(spark: SparkSession, base: str) -> DataFrame:
    """One row per (post delivery, mentioned topic)."""
    return tag_topics(posts(spark, base).select("post_id", "text"), dicts(spark, base).topics()).select(
        "post_id", "topic")


def topic_post_counts(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, distinct posts and distinct authors mentioning each topic (zeros kept)."""
    topics = dicts(spark, base).topics()
    tagged = tag_topics(posts(spark, base).select("post_id", "user_id", "text"), topics)
    counts = tagged.groupBy("topic").agg(F.count(F.lit(1)).alias("deliveries"),
                                         F.countDistinct("post_id").alias("posts"),
                                         F.countDistinct("user_id").alias("authors"))
    names = spark.createDataFrame([(t,) for t in topics], "topic string")
    return names.join(counts, "topic", "left").select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("deliveries", "posts", "authors")])


def multi_topic_posts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts mentioning two or more topics, with their sorted topic list."""
    p = posts(spark, base).where(F.col("text").isNotNull()).select("post_id", "text")
    withtopics = with_topics(p, dicts(spark, base).topics(), out="topics").select("post_id", "topics")
    # Topics are derived per delivery; only multi-topic (post, topics) rows are deduplicated.
    withtopics = distinct_posts(withtopics.where(F.size("topics") >= 2))
    return withtopics.select(
        "post_id", "topics", F.size("topics").cast("int").alias("n_topics"))


def untagged_hashtags(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most used hashtags no topic tag covers: candidates for the topic dictionary."""
    topics = dicts(spark, base).topics()
    all_tags = sorted({t for tags in topics.values() for t in tags})
    tags = posts(spark, base).select("post_id", F.explode(hashtags(F.col("text"))).alias("hashtag"))
    tags = tags.where(~mentions(F.col("hashtag"), all_tags))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"),
                                         F.countDistinct("post_id").alias("posts"))
    return top_k(counts, k, total="occurrences", key="hashtag")


# ---------------------------------------------------------------- activity reports

def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How late deliveries arrive after posting, per UTC day of posting."""
    p = posts(spark, base).select(
        F.to_date("created_at").alias("day"),
        (F.unix_micros("received_at") - F.unix_micros("created_at")).alias("delay_us"))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_us") > 60_000_000, 1)).alias("late_1m"),
        F.count(F.when(F.col("delay_us") > 3_600_000_000, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay_us") > 86_400_000_000, 1)).alias("late_1d"),
        F.floor(F.max("delay_us") / 1_000_000).cast("long").alias("max_delay_s"))


def user_activity_top(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most active authors, their share of all posts and how many distinct texts they wrote."""
    p = distinct_posts(posts(spark, base).select("post_id", "user_id", "text"))
    per_user = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"),
                                        F.countDistinct("text").alias("distinct_texts"))
    all_posts = p.agg(F.count(F.lit(1))).scalar()
    best = top_k(per_user, k, total="posts", key="user_id")
    return best.select("rank", "user_id", "posts", (F.col("posts") / all_posts).alias("share"),
                       "distinct_texts")


def posts_upsert_by_id(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge deliveries, batch by batch in arrival order, into a post table keyed by post id.

    The first batch is merged a second time at the end: a rerun changes nothing.
    """
    from postpulse.operators.merge import read_merged, upsert
    from postpulse.session import run_dir
    from postpulse.streaming.sources import arrival_slices
    run = run_dir(spark, "posts_upsert")
    table = target or f"{run}/posts"
    arrivals = list(arrival_slices(posts(spark, base), "received_at", 4))
    for arrived in arrivals + arrivals[:1]:
        upsert(spark, arrived, table, "post_id", "received_at")
    cols = ["post_id", "created_at", "received_at", "user_id", "lang", "text", "lon", "lat"]
    return read_merged(spark, table).select(*cols)
