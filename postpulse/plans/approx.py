"""Approximate answers that stay cheap at very large scale: sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.counting import with_label
from postpulse.operators.topics import tag_topics
from postpulse.plans.common import dicts, lexicon, posts
from postpulse.plans.hashtags import hashtag_keys

# HyperLogLog++ relative standard deviation for distinct-author estimates.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: report keys with at least this share of all occurrences.
HEAVY_SHARE = 0.01
# Keys reported at most (no more can hold the share), and counters per frequent-items sketch.
HEAVY_KEYS = 100
SKETCH_COUNTERS = 10_000
# Fraction of distinct posts drawn by the label-mix sample.
SAMPLE_FRACTION = 0.01


def approx_distinct_users_per_topic(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors mentioning each topic (0 for unmentioned topics).

    Sketches merge map-side, so repeated deliveries and hot authors cost nothing extra.
    """
    topics = dicts(spark, base).topics()
    tagged = tag_topics(posts(spark, base).select("user_id", "text"), topics)
    est = tagged.groupBy("topic").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("authors_est"))
    names = spark.createDataFrame([(t,) for t in topics], "topic string")
    return names.join(est, "topic", "left").select(
        "topic", F.coalesce("authors_est", F.lit(0)).cast("double").alias("authors_est"))


def approx_heavy_hitter_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag keys holding at least 1% of all hashtag occurrences, with estimated counts.

    One pass over the tokens with Spark's frequent-items sketch, which merges map-side.
    """
    return heavy_hitters(hashtag_keys(posts(spark, base)))


def heavy_hitters(keys: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """``key, est_total`` for every ``key`` estimated to hold at least ``share`` of all rows with a key."""
    top = F.expr(f"approx_top_k(key, {HEAVY_KEYS}, {SKETCH_COUNTERS})")
    found = keys.agg(F.count("key").alias("n"), top.alias("top")).select("n", F.explode("top").alias("entry"))
    return found.where((F.col("entry.count") >= share * F.col("n")) & F.col("entry.item").isNotNull()).select(
        F.col("entry.item").alias("key"), F.col("entry.count").cast("double").alias("est_total"))


def approx_text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile text length (code points) per language."""
    p = posts(spark, base).where(F.col("text").isNotNull()).select("lang", F.length("text").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = p.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("lang", "rows", *[F.col("q")[i].cast("double").alias(name)
                                        for i, name in enumerate(("p50", "p90", "p99"))])


def sample_posts(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each post id independently with probability ``fraction``.

    The decision is a hash of (post id, seed), so it is reproducible, identical
    for every delivery of a post, and independent of partitioning and retries.
    """
    bucket = F.pmod(F.xxhash64(F.col("post_id"), F.lit(seed)), F.lit(1_000_000))
    return df.where(bucket < int(round(fraction * 1_000_000)))


def sampled_sentiment_share(spark: SparkSession, base: str, seed: int = 42,
                            fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Label mix of English posts estimated from a ~1% sample of distinct posts.

    Only sampled posts are deduplicated and scored.
    """
    en = posts(spark, base).where((F.col("lang") == "en") & F.col("text").isNotNull())
    sampled = sample_posts(en.select("post_id", "text"), fraction, seed).dropDuplicates(["post_id"])
    labelled = with_label(sampled, lexicon(dicts(spark, base)))
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("sampled"))
    size = labelled.agg(F.count(F.lit(1))).scalar()
    return counts.select("label", "sampled", (F.col("sampled") / size).alias("share_est"))
