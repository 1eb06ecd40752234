"""Hashtag co-occurrence graph: pairs, clusters and topic dictionary growth."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import graph as G
from postpulse.operators.topics import with_topics
from postpulse.plans.common import dicts, posts
from postpulse.plans.posts import distinct_posts

# Pairs must share at least this many posts to count as an edge.
MIN_PAIR_POSTS = 5
# A hashtag joins a topic when it occurs in this many posts and at least this share mention the topic.
EXPANSION_MIN_POSTS = 20
EXPANSION_MIN_SHARE = 0.5


def _tag_sets(spark: SparkSession, base: str) -> DataFrame:
    """One ``(post_id, tags)`` row per distinct post; tag sets are built per delivery
    and only they, not the texts, are deduplicated."""
    p = posts(spark, base).select("post_id", "text").where(F.col("text").isNotNull())
    return distinct_posts(G.post_hashtag_sets(p))


def hashtag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag pairs together in at least five posts, with their Jaccard similarity."""
    return G.cooccurring_pairs(_tag_sets(spark, base), MIN_PAIR_POSTS)


def hashtag_cooccurrence_components(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of hashtags connected through frequent co-occurrence."""
    edges = hashtag_cooccurrence(spark, base).select("tag_a", "tag_b")
    comps = G.connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def topic_dictionary_expansion(spark: SparkSession, base: str) -> DataFrame:
    """Grow each topic's tags with hashtags that mostly co-occur with it, until nothing changes.

    Every round re-tags the posts with the current dictionary (compiled into the
    plan) and counts, per (hashtag, topic), the hashtag's posts that mention the
    topic. Only the pairs that belong to a topic reach the driver; like the dictionary
    they extend, they are few. A round adds at least one pair, so the rounds end.
    """
    topics = {t: list(tags) for t, tags in dicts(spark, base).topics().items()}
    joined_round = {(t, tag): 0 for t, tags in topics.items() for tag in tags}
    p = distinct_posts(posts(spark, base).select("post_id", "text").where(F.col("text").isNotNull()))
    singles = G.post_hashtag_sets(p).select("post_id", F.explode("tags").alias("tag"))
    frequent = singles.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_posts")).where(
        F.col("tag_posts") >= EXPANSION_MIN_POSTS).checkpoint()
    # Posts holding a frequent hashtag, with those hashtags: the only rows a round needs.
    holders = singles.join(frequent.select("tag"), "tag", "left_semi").groupBy("post_id").agg(
        F.collect_list("tag").alias("ftags"))
    candidates = p.join(holders, "post_id").select("text", "ftags").checkpoint()
    for round_no in count(1):
        mentioned = with_topics(candidates, topics, out="topics").where("size(topics) > 0").select(
            F.explode("ftags").alias("tag"), "topics")
        rows = mentioned.select("tag", F.explode("topics").alias("topic")).groupBy("tag", "topic").agg(
            F.count(F.lit(1)).alias("with_topic"))
        rows = rows.join(frequent, "tag").where(F.col("with_topic") >= EXPANSION_MIN_SHARE * F.col("tag_posts"))
        new = [(r.topic, r.tag) for r in rows.collect()
               if (r.topic, r.tag) not in joined_round]
        if not new:
            break
        for topic, tag in new:
            joined_round[(topic, tag)] = round_no
            topics[topic].append(tag)
    out = [(t, tag, r) for (t, tag), r in sorted(joined_round.items())]
    return spark.createDataFrame(out, "topic string, tag string, round int")
