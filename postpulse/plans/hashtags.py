"""Hashtag and keyword reports beyond the leaderboards: reach, language split,
hourly trends, open-vocabulary top-k and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import hashtags, tokens
from postpulse.operators.ranking import count_by, top_k
from postpulse.operators.tokens import sorted_pairs, tokenize, watched_keys, watched_set
from postpulse.plans.common import dicts, posts
from postpulse.plans.posts import distinct_posts


def hashtag_counts_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Watched hashtag occurrences per post language, without any subscription."""
    terms = dicts(spark, base).watchlist("hashtags")
    occ = watched_keys(posts(spark, base), terms, keep=("lang",))
    return count_by(occ, "lang", "key")


def hashtag_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Per watched hashtag: occurrences, distinct authors and the top author's share.

    Counting goes per (key, author) first, so a very active account is one row per
    task before the shuffle and one row per key afterwards.
    """
    terms = dicts(spark, base).watchlist("hashtags")
    per_author = count_by(watched_keys(posts(spark, base), terms, keep=("user_id",)), "key", "user_id", out="n")
    per_key = per_author.groupBy("key").agg(F.sum("n").alias("occurrences"),
                                            F.count(F.lit(1)).alias("authors"),
                                            F.max("n").alias("top"))
    names = spark.createDataFrame([(t,) for t in terms], "key string")
    return names.join(per_key, "key", "left").select(
        "key", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
        (F.col("top") / F.col("occurrences")).alias("top_author_share"))


def _in(terms):
    wanted = sorted(terms)
    return lambda k: k.isin(wanted)


def hashtag_keys(df: DataFrame, keep=("post_id",)) -> DataFrame:
    """Token keys that start with '#' and are longer than one character."""
    toks = tokenize(df, keep=keep)
    return toks.where(F.col("key").startswith("#") & (F.length("key") > 1))


def top_k_hashtags_all(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most used hashtag tokens of English posts, any hashtag (punctuation kept)."""
    en = posts(spark, base).where(F.col("lang") == "en")
    return top_k(count_by(hashtag_keys(en), "key"), k)


def hourly_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Watched hashtag occurrences per posting hour, each post once."""
    terms = dicts(spark, base).watchlist("hashtags")
    p = posts(spark, base).withColumn("hour", F.date_trunc("hour", "created_at"))
    # Watched keys per delivery (row-local), then one small (post, hour, keys) row per post.
    keys = p.where(F.col("text").isNotNull()).select(
        "post_id", "hour", F.filter(F.transform(tokens(F.col("text")), F.lower), _in(terms)).alias("keys"))
    once = distinct_posts(keys.where(F.size("keys") > 0))
    return count_by(once.select("hour", F.explode("keys").alias("key")), "hour", "key")


def trending_hashtags(spark: SparkSession, base: str, k: int = 5, min_now: int = 20) -> DataFrame:
    """Per hour, the hashtags whose use jumps most against the previous hour."""
    p = posts(spark, base).where(F.col("text").isNotNull()).withColumn("hour", F.date_trunc("hour", "created_at"))
    # Hashtag keys per delivery (row-local), then one small (post, hour, keys) row per post.
    keys = p.select("post_id", "hour", F.filter(F.transform(tokens(F.col("text")), F.lower),
                                                lambda k: k.startswith("#") & (F.length(k) > 1)).alias("keys"))
    once = distinct_posts(keys.where(F.size("keys") > 0))
    hourly = count_by(once.select("hour", F.explode("keys").alias("key")), "hour", "key", out="now")
    before = hourly.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "key",
                           F.col("now").alias("before"))
    joined = hourly.where(F.col("now") >= min_now).join(before, ["hour", "key"], "left")
    scored = joined.select("hour", "key", "now", F.coalesce("before", F.lit(0)).cast("long").alias("before"))
    scored = scored.withColumn("lift", (F.col("now") + 1) / (F.col("before") + 1))
    w = Window.partitionBy("hour").orderBy(F.col("lift").desc(), F.col("now").desc(), F.col("key").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("hour", "rank", "key", "now", "before", "lift")


def keyword_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """How often pairs of watched keywords occur in the same post.

    A post's distinct watched keywords form a short sorted array (never longer than
    the bounded watch list) and its pairs are generated inside the row, so the only
    shuffles are the post dedup and the pair count.
    """
    terms = dicts(spark, base).watchlist("keywords")
    p = posts(spark, base).where(F.col("text").isNotNull())
    sets = p.select("post_id", watched_set(F.col("text"), terms).alias("keys")).where(F.size("keys") >= 2)
    keys = distinct_posts(sets).select("keys")
    pairs = keys.select(F.explode(sorted_pairs("keys", "term_a", "term_b")).alias("pair")).select("pair.*")
    return count_by(pairs, "term_a", "term_b", out="posts")
