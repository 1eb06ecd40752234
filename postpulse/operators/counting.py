"""The counting cores of the three jobs, shared by batch and streaming plans.

Each takes posts (any DataFrame with the post columns), applies the job's
subscription, and returns keyed rows ready for ``groupBy().count()``. They are
row-local, so partial aggregation collapses them before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import sentiment as S
from postpulse.functions.text import clean, lex_tokens
from postpulse.operators.subscribe import subscribe
from postpulse.operators.tokens import watched_keys
from postpulse.operators.topics import with_topics
from postpulse.sources.tables import Subscription


def with_scores(df: DataFrame, lexicon, text: str = "text") -> DataFrame:
    """Adds ``clean``, ``matched``, ``score_sum``, ``polarity`` and ``label``.

    Tokens and per-token contributions are materialised as columns once and
    reused, so no regular expression runs more than once per row.
    """
    staged = df.withColumn("clean", clean(F.col(text)))
    staged = staged.withColumn("_toks", lex_tokens(F.col("clean")))
    staged = staged.withColumn("_contrib", lexicon.contributions(F.col("_toks")))
    staged = staged.withColumn("matched", S.matched_count(F.col("_contrib"))).withColumn(
        "score_sum", S.score_sum(F.col("_contrib"))).drop("_toks", "_contrib")
    return staged.withColumn("polarity", S.polarity(F.col("matched"), F.col("score_sum"))).withColumn(
        "label", S.label(F.col("score_sum")))


def with_label(df: DataFrame, lexicon, text: str = "text", out: str = "label",
               when: Column | None = None) -> DataFrame:
    """Adds only the three-way label of the cleaned text.

    With ``when``, rows where it is false get a null label without being scored.
    """
    toks = lex_tokens(clean(F.col(text)))
    toks = toks if when is None else F.when(when, toks)
    staged = df.withColumn("_toks", toks)
    staged = staged.withColumn("_sum", S.score_sum(lexicon.contributions(F.col("_toks"))))
    return staged.withColumn(out, S.label(F.col("_sum"))).drop("_toks", "_sum")


def topic_sentiment_pairs(posts: DataFrame, sub: Subscription, topics,
                          lexicon: S.Lexicon, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (subscribed post delivery, mentioned topic) with its label and key.

    Topics are matched first, so only posts that mention a topic are scored.
    """
    subscribed = subscribe(posts.where(F.col("text").isNotNull()), sub)
    tagged = with_topics(subscribed.select(*dict.fromkeys([*keep, "text"])), topics)
    labelled = with_label(tagged, lexicon, when=F.size("_topics") > 0)
    return labelled.select(*keep, "label", F.explode("_topics").alias("topic")).select(
        *keep, "label", "topic", F.concat("label", F.lit("|"), "topic").alias("key"))


def term_occurrences(posts: DataFrame, sub: Subscription | None, terms,
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per occurrence of a watched term in (subscribed) post text."""
    rows = posts.where(F.col("text").isNotNull())
    if sub is not None:
        rows = subscribe(rows, sub)
    return watched_keys(rows, terms, keep=keep)
