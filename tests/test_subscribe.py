from pyspark.sql import functions as F

from postpulse.operators.subscribe import box_ok, match_subscriptions, subscribe, track_ok
from postpulse.sources.tables import Subscription


def flags(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r.ok for r in df.select(expr.alias("ok")).collect()]


def test_track_rules(spark):
    texts = ["#Orvix rocks", "#orvixfan", "I like orvix", "x#orvix", "#orvix,", None, "plain", "#other"]
    assert flags(spark, texts, track_ok(F.col("text"), ["#orvix"])) == [True, False, False, True, True, False, False, False]
    assert flags(spark, texts, track_ok(F.col("text"), ["orvix"])) == [True, False, True, True, True, False, False, False]
    assert flags(spark, texts, track_ok(F.col("text"), ["#"])) == [True, True, False, True, True, False, False, True]
    assert flags(spark, texts, track_ok(F.col("text"), [])) == [False] * len(texts)


def test_box_edges_inclusive_and_nulls_fail(spark):
    box = (-10.0, -5.0, 10.0, 5.0)
    df = spark.createDataFrame([(-10.0, -5.0), (10.0, 5.0), (10.0001, 0.0), (None, 0.0), (0.0, None)],
                               "lon double, lat double")
    got = [r.ok for r in df.select(box_ok(F.col("lon"), F.col("lat"), box).alias("ok")).collect()]
    assert got == [True, True, False, False, False]


def test_language_exact_and_null(spark):
    from postpulse.operators.subscribe import filter_language
    df = spark.createDataFrame([(1, "en"), (2, "EN"), (3, "und"), (4, None), (5, "en")], "id int, lang string")
    assert sorted(r.id for r in filter_language(df).collect()) == [1, 5]
    assert sorted(r.id for r in filter_language(df, ["en", "und"]).collect()) == [1, 3, 5]
    assert filter_language(df, []).count() == 0


def test_subscription_language_and_terms_or_box(spark):
    sub = Subscription(7, "hashtag_counts", ("#",), ("en",), (0.0, 0.0, 1.0, 1.0))
    rows = [(1, "en", "#a", None, None), (2, "en", "none", 0.5, 0.5), (3, "fr", "#a", 0.5, 0.5),
            (4, "en", None, 0.5, 0.5), (5, "en", "none", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "post_id long, lang string, text string, lon double, lat double")
    assert sorted(r.post_id for r in subscribe(df, sub).collect()) == [1, 2, 4]
    matched = match_subscriptions(df, [sub, Subscription(8, "k", ("none",), ("en",), None)])
    got = sorted((r.post_id, r.sub_id, r.by_terms, r.by_box) for r in matched.collect())
    assert got == [(1, 7, True, False), (2, 7, False, True), (2, 8, True, False), (4, 7, False, True),
                   (5, 8, True, False)]
