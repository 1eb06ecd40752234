"""Queries over the line protocol: encoding, decoding, label audit, loss and the
consumer's counts over lines exactly as received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.counting import with_label
from postpulse.operators.protocol import (decode_labelled, decoded_label, frame_lines, has_delim,
                                          last_line, labelled_text)
from postpulse.operators.ranking import count_by, top_k
from postpulse.operators.subscribe import subscribe
from postpulse.operators.topics import mentions, with_topics
from postpulse.plans.common import TOPIC_SENTIMENT, dicts, lexicon, posts
from postpulse.sources.tables import read_table

VALID_LABELS = ("positive", "neutral", "negative")


def wire(spark: SparkSession, base: str, channel: str) -> DataFrame:
    return read_table(spark, base, "wire_lines").where(F.col("channel") == channel)


def labelled_line_encode(spark: SparkSession, base: str) -> DataFrame:
    """Subscribed posts labelled and framed as text, five pipes, label, cut into lines."""
    d = dicts(spark, base)
    p = subscribe(posts(spark, base).where(F.col("text").isNotNull()), d.subscription(TOPIC_SENTIMENT))
    labelled = with_label(p.select("post_id", "text"), lexicon(d))
    framed = labelled.select("post_id", labelled_text(F.col("text"), F.col("label")).alias("wire"))
    return frame_lines(framed, text="wire", line="value")


def labelled_line_decode(spark: SparkSession, base: str) -> DataFrame:
    """Received sentiment lines carrying the delimiter, split into text and (unvalidated) label."""
    return decode_labelled(wire(spark, base, "sentiment"))


def wire_label_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many delivered lines carry each label string, and whether it is a valid label."""
    decoded = decode_labelled(wire(spark, base, "sentiment"))
    return count_by(decoded, "label", out="lines").withColumn("valid", F.col("label").isin(*VALID_LABELS))


def wire_topic_pairs(lines: DataFrame, topics, value: str = "value") -> DataFrame:
    """Consumer side: one row per (delimited line, topic it mentions) keyed label|topic."""
    v = F.col(value)
    kept = with_topics(lines.where(has_delim(v)).select(decoded_label(v).alias("label"), value), topics, value)
    return kept.select("label", F.explode("_topics").alias("topic")).select(
        F.concat("label", F.lit("|"), "topic").alias("key"), "label", "topic")


def topic_sentiment_wire(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top label|topic keys over sentiment lines exactly as received, losses and junk labels included."""
    pairs = wire_topic_pairs(wire(spark, base, "sentiment"), dicts(spark, base).topics())
    return top_k(count_by(pairs, "key"), k)


def wire_term_counts(lines: DataFrame, terms, value: str = "value") -> DataFrame:
    """Occurrences of watched terms among single-space tokens of each received line."""
    wanted = sorted({t.lower() for t in terms})
    keys = F.transform(F.split(F.col(value), " ", -1), lambda t: F.lower(t))
    return lines.select(F.explode(F.filter(keys, lambda k: k.isin(wanted))).alias("key"))


def hashtag_leaderboard_wire(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top watched hashtags over the hashtag channel's lines as received."""
    terms = dicts(spark, base).watchlist("hashtags")
    return top_k(count_by(wire_term_counts(wire(spark, base, "hashtags"), terms), "key"), k)


def keyword_leaderboard_wire(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top watched keywords over the keyword channel's lines as received."""
    terms = dicts(spark, base).watchlist("keywords")
    return top_k(count_by(wire_term_counts(wire(spark, base, "keywords"), terms), "key"), k)


def line_protocol_loss(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: mentions in whole texts, in last lines only, and the difference lost."""
    d = dicts(spark, base)
    topics = d.topics()
    p = subscribe(posts(spark, base).where(F.col("text").isNotNull()), d.subscription(TOPIC_SENTIMENT))
    lt, ll = F.lower(F.col("text")), F.lower(last_line(F.col("text")))
    aggs = []
    for i, (topic, tags) in enumerate(topics.items()):
        aggs += [F.count(F.when(mentions(lt, tags), 1)).alias(f"w{i}"),
                 F.count(F.when(mentions(ll, tags), 1)).alias(f"l{i}")]
    counts = p.agg(*aggs)
    rows = [F.struct(F.lit(t).alias("topic"), F.col(f"w{i}").alias("whole"), F.col(f"l{i}").alias("last_line"))
            for i, t in enumerate(topics)]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("lost", F.col("whole") - F.col("last_line"))


def _equals(term: str):
    return lambda x: x == F.lit(term)


def leaderboard_replay_by_interval(spark: SparkSession, base: str, k: int = 10,
                                   interval_s: int = 2) -> DataFrame:
    """The hashtag leaderboard as published at the end of every two-second interval with input.

    Each interval row carries one count per watched term (the list is bounded), so
    the all-time total of every term at every interval end is a running sum. The
    running sum is computed in two levels to stay parallel over long time spans:
    per (term, day) totals are summed up to each day, and inside each (term, day)
    partition a window adds the running count within the day to that offset.
    """
    from pyspark.sql import Window
    terms = dicts(spark, base).watchlist("hashtags")
    lines = wire(spark, base, "hashtags")
    end_s = (F.floor(F.unix_micros("received_at") / (interval_s * 1_000_000)) + 1) * interval_s
    keys = F.transform(F.split("value", " ", -1), lambda t: F.lower(t))
    per_line = lines.select(F.timestamp_seconds(end_s).alias("interval_end"),
                            *[F.size(F.filter(keys, _equals(t))).alias(f"c{i}") for i, t in enumerate(terms)])
    per_interval = per_line.groupBy("interval_end").agg(
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(terms))])
    cells = per_interval.select(
        "interval_end", F.to_date("interval_end").alias("day"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("key"), F.col(f"c{i}").alias("n"))
                            for i, t in enumerate(terms)])).alias("c")).select("interval_end", "day", "c.*")
    day_totals = cells.groupBy("key", "day").agg(F.sum("n").alias("day_n"))
    before_day = day_totals.withColumn(
        "offset", F.sum("day_n").over(Window.partitionBy("key").orderBy("day")) - F.col("day_n"))
    within = Window.partitionBy("key", "day").orderBy("interval_end").rowsBetween(Window.unboundedPreceding, 0)
    totals = cells.join(before_day.select("key", "day", "offset"), ["key", "day"]).withColumn(
        "total", (F.col("offset") + F.sum("n").over(within)).cast("long")).where(F.col("total") > 0)
    rw = Window.partitionBy("interval_end").orderBy(F.col("total").desc(), F.col("key").asc())
    ranked = totals.withColumn("rank", F.row_number().over(rw).cast("int")).where(F.col("rank") <= k)
    return ranked.select("interval_end", "rank", "key", "total")
