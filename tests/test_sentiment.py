import pytest
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon
from postpulse.operators.counting import with_label, with_scores

# A small test vocabulary with invented weights (thousandths).
LEXICON = Lexicon({"good": 500, "slow": -500, "bad": -600, "love": 600, "meh": 0},
                  ["not", "no", "never"])

CASES = [
    ("not good", 1, -500, -0.25, "negative"),
    ("good but slow", 2, 0, 0.0, "neutral"),
    ("depression is not bad", 1, 600, 0.3, "positive"),
    ("I love it", 1, 1200, 0.6, "positive"),
    ("@good just news", 0, 0, 0.0, "neutral"),
    ("", 0, 0, 0.0, "neutral"),
    ("meh", 1, 0, 0.0, "neutral"),
    ("GOOD good", 2, 2000, 0.5, "positive"),
    ("not, good", 1, -500, -0.25, "negative"),
    ("isn't good", 1, 1000, 0.5, "positive"),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "post_id long, text string")
    return {r.post_id: r for r in with_scores(df, LEXICON).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_scores(scored, i):
    text, matched, total, polarity, label = CASES[i]
    row = scored[i]
    assert (row.matched, row.score_sum, row.label) == (matched, total, label), text
    assert row.polarity == pytest.approx(polarity)


def test_label_only_path_agrees(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "post_id long, text string")
    got = {r.post_id: r.label for r in with_label(df, LEXICON).collect()}
    assert got == {i: c[4] for i, c in enumerate(CASES)}


def test_null_text_has_null_label(spark):
    df = spark.createDataFrame([(1, None)], "post_id long, text string")
    assert with_label(df, LEXICON).first().label is None


def test_empty_lexicon_scores_neutral(spark):
    df = spark.createDataFrame([(1, "good")], "post_id long, text string")
    row = with_scores(df, Lexicon({}, [])).first()
    assert (row.matched, row.score_sum, row.label) == (0, 0, "neutral")


def test_large_lexicon_scores_like_a_dictionary(spark):
    weights = {f"w{a}{b}{c}": (7 * i) % 1801 - 900 for i, (a, b, c) in enumerate(
        (a, b, c) for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz" for c in "abcdefghijklmnopqrstuvwxyz'")}
    lexicon = Lexicon(weights, ["not"])
    words = [*list(weights)[::50], "w", "wa", "waaaa", "other"]
    rows = spark.createDataFrame([(word,) for word in words], "word string")
    found = rows.select("word", lexicon.weight(F.col("word")).alias("weight"), lexicon.contains(F.col("word")).alias("known")).collect()
    assert {r.word: r.weight for r in found} == {word: weights.get(word) for word in words}
    assert all(r.known == (r.word in weights) for r in found)
