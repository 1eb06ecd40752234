"""What the lexicon scorer sees: coverage, negation and the terms behind each topic's sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import token_pairs
from postpulse.functions.text import clean, lex_tokens
from postpulse.operators.counting import with_scores
from postpulse.operators.ranking import top_k, top_k_per_group
from postpulse.operators.subscribe import subscribe
from postpulse.operators.topics import with_topics
from postpulse.plans.common import TOPIC_SENTIMENT, dicts, lexicon, posts


def lexicon_coverage(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The most frequent English tokens the lexicon misses, and the share of posts it can score."""
    lx = lexicon(dicts(spark, base))
    en = posts(spark, base).where((F.col("lang") == "en") & F.col("text").isNotNull()).select("text")
    coverage = with_scores(en, lx).agg(F.avg((F.col("matched") > 0).cast("double"))).scalar()
    toks = en.select(lex_tokens(clean(F.col("text"))).alias("_toks"))
    occ = lx.missing(toks.select(F.explode("_toks").alias("token")), "token").groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"))
    best = top_k(occ, k, total="occurrences", key="token")
    per_row = toks.select(F.explode(F.array_distinct("_toks")).alias("token"))
    rows_with = per_row.join(best.select("token"), "token", "left_semi").groupBy("token").agg(
        F.count(F.lit(1)).alias("posts"))
    return best.join(rows_with, "token").select("rank", "token", "occurrences", "posts",
                                                coverage.alias("coverage"))


def _token_rows(df: DataFrame, toks: Column, keep=()) -> DataFrame:
    """One row per scorer token: ``keep`` columns, ``term`` and ``prev``.

    Tokens are exploded as plain pairs and looked up afterwards in ordinary
    (code-generated) column expressions rather than inside array lambdas.
    """
    return df.select(*keep, F.explode(token_pairs(toks)).alias("tp")).select(*keep, "tp.term", "tp.prev")


def negation_hits(spark: SparkSession, base: str) -> DataFrame:
    """Negated lexicon words per negator, and how negation shifts their contribution."""
    lx = lexicon(dicts(spark, base))
    p = posts(spark, base).where(F.col("text").isNotNull())
    rows = _token_rows(p, lex_tokens(clean(F.col("text")))).where(lx.is_negator(F.col("prev")))
    negated = lx.attach_weights(rows)
    grouped = negated.groupBy(F.col("prev").alias("negator"), "term").agg(
        F.count(F.lit(1)).alias("hits"), F.first("weight").alias("weight"))
    return grouped.select("negator", "term", "hits", (F.col("hits") * -3 * F.col("weight")).cast("long").alias("shift"))


def term_contributions_by_topic(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per topic, the lexicon words with the largest total signed contribution."""
    d = dicts(spark, base)
    lx = lexicon(d)
    p = subscribe(posts(spark, base).where(F.col("text").isNotNull()), d.subscription(TOPIC_SENTIMENT))
    tagged = with_topics(p.select("text"), d.topics())
    # Only posts that mention a topic are tokenised; the others yield no token rows.
    toks = F.when(F.size("_topics") > 0, lex_tokens(clean(F.col("text"))))
    rows = lx.attach_weights(_token_rows(tagged, toks, keep=("_topics",)))
    factor = F.when(lx.is_negator(F.col("prev")), F.lit(-1)).otherwise(F.lit(2))
    rows = rows.select(F.explode("_topics").alias("topic"), "term",
                       (F.col("weight") * factor).cast("long").alias("contribution"))
    sums = rows.groupBy("topic", "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("contribution").cast("long").alias("contribution"))
    ranked = top_k_per_group(sums, "topic", k, [F.abs("contribution").desc(), F.col("term").asc()])
    return ranked.select("topic", "rank", "term", "occurrences", "contribution")
