"""Topic sentiment reports beyond the leaderboard: daily mix, per-author counts
and event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import SPACES
from postpulse.operators.counting import topic_sentiment_pairs, with_label
from postpulse.operators.protocol import decoded_label, has_delim
from postpulse.operators.subscribe import subscription_ok
from postpulse.operators.topics import with_topics
from postpulse.plans.common import TOPIC_SENTIMENT, dicts, lexicon, posts
from postpulse.sources import feed as ingest
from postpulse.sources.tables import read_table

# Posts arriving more than this long after they were written are discarded by windowed counts.
MAX_LATENESS = "1 hour"
WINDOW = "10 minutes"
# Ways that posts come in.
PATHS = ("typed", "raw", "wire")


def _pairs(spark: SparkSession, base: str, source: DataFrame, keep) -> DataFrame:
    d = dicts(spark, base)
    return topic_sentiment_pairs(source, d.subscription(TOPIC_SENTIMENT), d.topics(), lexicon(d), keep=keep)


def sentiment_by_topic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day and topic, distinct subscribed posts of each label and their share.

    Labels and topics are derived per delivery (row-local); only the small
    (day, topic, label, post) tuples are deduplicated, never the post texts.
    """
    p = posts(spark, base).withColumn("day", F.to_date("created_at"))
    pairs = _pairs(spark, base, p, keep=("day", "post_id")).select("day", "topic", "label", "post_id")
    counts = pairs.dropDuplicates().groupBy("day", "topic", "label").agg(F.count(F.lit(1)).alias("posts"))
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("day", "topic"))
    return counts.withColumn("share", share)


def topic_negative_alerts(spark: SparkSession, base: str, hours: int = 24, least_negative: int = 5) -> DataFrame:
    """Topics and hours, with an alert where negative posts take twice their share of the ``hours`` before or more.

    Only (topic, hour, label, post) tuples are deduplicated. The window before an hour is a
    range of clock hours over the hourly totals, so hours without posts take up their place.
    """
    p = posts(spark, base).withColumn("hour", F.date_trunc("hour", "created_at"))
    once = _pairs(spark, base, p, keep=("hour", "post_id")).select("topic", "hour", "label", "post_id").dropDuplicates()
    hourly = once.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("label") == "negative", 1)).alias("negative"))
    before = Window.partitionBy("topic").orderBy(F.expr("unix_seconds(hour) div 3600")).rangeBetween(-hours, -1)
    known = hourly.select("*", F.coalesce(F.sum("posts").over(before), F.lit(0)).alias("before_posts"),
                          F.coalesce(F.sum("negative").over(before), F.lit(0)).alias("before_negative"))
    alert = (F.col("negative") >= least_negative) & (F.col("before_posts") > 0) & (
        F.col("negative") * F.col("before_posts") >= 2 * F.col("before_negative") * F.col("posts"))
    return known.withColumn("alert", alert)


def text_pattern(text: Column) -> Column:
    """The lower-cased text without links and mentions, each number as 0: alike for posts made from one template."""
    words = F.split(F.regexp_replace(F.lower(text), SPACES, " "), " ")
    kept = F.filter(words, lambda w: (w != "") & ~w.contains("://") & ~w.startswith("@"))
    return F.regexp_replace(F.array_join(kept, " "), "[0-9]+", "0")


def topic_sentiment_organic(spark: SparkSession, base: str, mass: int = 10) -> DataFrame:
    """Topic sentiment over all subscribed posts and over those that are not mass-produced.

    A post is mass-produced if its author has ``mass`` posts of its pattern or more. Texts never
    leave the scan's task: what moves is a row per post with a digest of its pattern. It is
    written once, as both the patterns' counts and the posts read it; counting collapses a
    busy author's posts before the shuffle, and only patterns of mass production are joined back.
    """
    d = dicts(spark, base)
    sub = d.subscription(TOPIC_SENTIMENT)
    p = posts(spark, base).where(F.col("text").isNotNull())
    subscribed = F.coalesce(subscription_ok(sub, *map(F.col, ("lang", "text", "lon", "lat"))), F.lit(False))
    tagged = with_topics(p.select("*", F.md5(text_pattern(F.col("text")).cast("binary")).alias("pattern")), d.topics())
    counted = with_label(tagged, lexicon(d), when=subscribed & (F.size("_topics") > 0))
    once = counted.select("post_id", "user_id", "pattern", "label", F.when(F.col("label").isNotNull(), F.col("_topics")).alias("topics"))
    once = once.dropDuplicates(["post_id"]).checkpoint()
    produced = once.groupBy("user_id", "pattern").count().where(F.col("count") >= mass).select("user_id", "pattern", F.lit(True).alias("mass"))
    pairs = once.where("label IS NOT NULL").join(produced, ["user_id", "pattern"], "left").select(
        F.explode("topics").alias("topic"), "label", "mass")
    counts = pairs.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("mass").isNull(), 1)).alias("organic"))
    topic = Window.partitionBy("topic")
    organic = F.sum("organic").over(topic)
    return counts.select("*", (F.col("posts") / F.sum("posts").over(topic)).alias("share"),
                         F.when(organic > 0, F.col("organic") / organic).alias("organic_share"))


def topic_sentiment_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Topic sentiment of the same posts as each ingest path delivered them, and what the raw and wire paths lose.

    One scan: every item is read by its path's own rules into a text and, for wire lines, the
    label that came with it; tagging, scoring and counting are then the same for all.
    """
    ingest.accept_repeated_names(spark)
    d, path, value = dicts(spark, base), F.col("path"), F.col("value")
    items = read_table(spark, base, "path_trial").where(path.isin(*PATHS))
    raw = F.transform(F.array(ingest.parse_record(F.when(path == "raw", value))), lambda v: F.when(
        ingest.status_of(v) == "ok", F.try_variant_get(v, "$.text", "string")))[0]
    read = items.select("path", F.explode(F.array(
        F.when(path == "typed", value).when(path == "raw", raw).when(has_delim(value), value))).alias("text"))
    tagged = with_topics(read.where(F.col("text").isNotNull()), d.topics())
    scored = with_label(tagged, lexicon(d), when=(path != "wire") & (F.size("_topics") > 0))
    label = F.when(path == "wire", decoded_label(F.col("text"))).otherwise(F.col("label"))
    pairs = scored.select("path", label.alias("label"), F.explode("_topics").alias("topic"))
    counts = pairs.groupBy("label", "topic").agg(*[F.count(F.when(path == name, 1)).alias(name) for name in PATHS])
    return counts.select("*", (F.col("typed") - F.col("raw")).alias("raw_lost"), (F.col("typed") - F.col("wire")).alias("wire_lost"))


def author_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per (author, topic, label): counted pairs and distinct posts.

    One automated account writes a large share of all rows. Pairs are first
    counted per (author, topic, label, post): that shuffle is keyed by the post
    too, so the hot account's rows spread over all partitions, and repeated
    deliveries collapse map-side. The second step sums those per-post counts and
    counts the posts, with at most one partial row per key and task.
    """
    pairs = _pairs(spark, base, posts(spark, base), keep=("user_id", "post_id"))
    per_post = pairs.groupBy("user_id", "topic", "label", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("user_id", "topic", "label").agg(
        F.sum("n").cast("long").alias("total"), F.count(F.lit(1)).alias("posts"))


def windowed_counts(pairs: DataFrame) -> DataFrame:
    """Distinct posts per (ten-minute window of created_at, topic, label)."""
    w = F.window("created_at", WINDOW)
    return pairs.groupBy(w.alias("w"), "topic", "label").agg(
        F.countDistinct("post_id").alias("posts")).select(
        F.col("w.start").alias("window_start"), "topic", "label", "posts")


def on_time(df: DataFrame) -> DataFrame:
    """Deliveries that arrived at most an hour after they were written."""
    return df.where(F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {MAX_LATENESS}"))


def windowed_topic_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Event-time sentiment counts per topic in ten-minute windows, late posts discarded (batch form)."""
    p = on_time(posts(spark, base).where(F.col("text").isNotNull()))
    return windowed_counts(_pairs(spark, base, p, keep=("post_id", "created_at")))
