"""Alerts, mass-produced posts, deletions and learned lexicons on small tables, all made up for the test."""

import json
import random


from pyspark.sql import functions as F

from postpulse.plans import feed, posts, topics
from postpulse.session import run_dir
from tables import POSTS_SCHEMA, at, post, write_tables

DICTIONARIES = {
    "topic_tags": ([("Alpha", "#alpha"), ("Beta", "#beta")], "topic string, tag string"),
    "watch_terms": ([("negators", "not")], "list_name string, term string"),
    "lexicon": ([("good", 500), ("bad", -500)], "term string, weight int"),
    "subscriptions": ([(1, "topic_sentiment", ["#"], ["en"], None)],
                      "sub_id long, job string, track array<string>, languages array<string>, "
                      "bbox struct<west:double,south:double,east:double,north:double>"),
}
MOODS = {"positive": "good", "negative": "bad", "neutral": "so so"}


def test_alerts_equal_brute_force_over_hours_with_gaps(spark):
    rng, rows = random.Random(4), []
    hours = sorted(rng.sample(range(200), 60)) + [400]
    for hour in hours:
        for _ in range(rng.choice([1, 3, 12])):
            mood = rng.choice(["negative", "positive", "neutral"] if hour % 5 else ["negative"])
            topic = rng.choice(["#alpha", "#beta"])
            rows.append((hour, topic, mood))
    given = [post(i, f"{topic} {MOODS[mood]}", minutes=60 * hour + i % 60) for i, (hour, topic, mood) in enumerate(rows)]
    folder = write_tables(spark, {**DICTIONARIES, "status_posts": (given + given[::3], POSTS_SCHEMA)})
    found = {(r.topic, r.hour): tuple(r)[2:] for r in topics.topic_negative_alerts(spark, folder).collect()}
    assert len(found) == len({(topic, hour) for hour, topic, _ in rows}) and any(x[-1] for x in found.values())
    for (topic, hour), values in found.items():
        at_hour = [mood for h, tag, mood in rows if at(60 * h) == hour and tag == f"#{topic.lower()}"]
        now = next(h for h in hours if at(60 * h) == hour)
        before = [mood for h, tag, mood in rows if now - 24 <= h < now and tag == f"#{topic.lower()}"]
        n, bad, all_before, bad_before = len(at_hour), at_hour.count("negative"), len(before), before.count("negative")
        assert values == (n, bad, all_before, bad_before, bad >= 5 and all_before > 0 and bad * all_before >= 2 * bad_before * n)


def test_mass_produced_posts_of_a_busy_author_are_not_organic(spark):
    bulk = [post(i, f"Buy {i} #alpha bad  http://x.y/{i} @u{i}", user=7) for i in range(40)]
    few = [post(100 + i, f"Buy {i} #alpha bad", user=8) for i in range(9)]
    mixed = [post(200 + i, "fine #alpha good" + "!" * i, user=7) for i in range(5)]
    foreign = [post(300 + i, f"Hola {i} #beta", user=9, lang="es" if i else "en") for i in range(10)]
    folder = write_tables(spark, {**DICTIONARIES, "status_posts": (bulk * 2 + few + mixed + foreign + [post(400, None)], POSTS_SCHEMA)})
    found = {(r.topic, r.label): tuple(r)[2:] for r in topics.topic_sentiment_organic(spark, folder).collect()}
    assert found == {("Alpha", "negative"): (49, 9, 49 / 54, 9 / 14), ("Alpha", "positive"): (5, 5, 5 / 54, 5 / 14),
                     ("Beta", "neutral"): (1, 0, 1.0, None)}


def feed_records():
    def delivery(number, text):
        return json.dumps({"id": number, "text": text, "lang": "en", "user": {"id": 5}, "created_at": "Sun Mar 01 00:06:08 +0000 2026"})

    values = [delivery(n, f"secret {n}") for n in range(12)] * 2
    values += [json.dumps({"delete": {"status": {"id": n}}}) for n in (1, 3, 3, 5, 99)]
    values += ['{"delete": {"status": {"id": "7"}}}', '{"text": "x", "delete": {"status": {"id": 8}}}', "{cut", '{"limit": {}}', delivery(99, "late")]
    return [(i, value) for i, value in enumerate(values)]


def test_deleted_posts_stay_out_in_any_order_and_split(spark):
    rows = feed_records()
    expected = {(n, n, f"secret {n}") for n in range(12) if n not in (1, 3, 5)}
    for seed, runs in ((0, 1), (1, 3), (2, 4)):
        random.Random(seed).shuffle(rows)
        table = f"{run_dir(spark, 'test_posts')}/posts"
        for run in range(runs):
            feed.keep_posts(spark, spark.createDataFrame(rows[run::runs], "rec_id long, value string"), table)
        kept = feed.kept_posts(spark, table)
        assert {(r.post_id, r.first_rec_id, r.text) for r in kept.collect()} == expected
        stored = {r[0] for r in spark.read.parquet(table).select(F.to_json("first")).collect()}
        assert not any(text and ('secret 3"' in text or "late" in text) for text in stored)
