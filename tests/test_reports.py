import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from postpulse.operators.merge import read_merged, upsert
from postpulse.plans import approx, posts, wire
from postpulse.session import run_dir

from tables import POSTS_SCHEMA, post, write_tables

WATCH = [("hashtags", "#orvix"), ("hashtags", "#nimbra"), ("keywords", "panic")]


def brute_replay(lines, terms, k=10, interval=2):
    out = []
    ends = sorted({(int(ts.timestamp()) // interval + 1) * interval for ts, ch, _ in lines if ch == "hashtags"})
    for end in ends:
        totals = Counter()
        for ts, ch, value in lines:
            if ch == "hashtags" and ts.timestamp() < end:
                totals.update(t.lower() for t in value.split(" ") if t.lower() in terms)
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(end, i + 1, key, n) for i, (key, n) in enumerate(ranked)]
    return out


def test_replay_by_interval_matches_brute_force(spark):
    t0 = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
    # Made-up received lines across interval edges, other channels, empty and odd tokens.
    raw = [(0.5, "hashtags", "#Orvix x"), (1.99, "hashtags", "#orvix #nimbra"), (2.0, "hashtags", ""),
           (2.5, "keywords", "#orvix"), (7.1, "hashtags", "#NIMBRA #nimbra #nimbra,"), (7.2, "hashtags", "#orvix\t#nimbra"),
           (86399.0, "hashtags", "#orvix"), (86401.0, "hashtags", "#nimbra #orvix")]
    lines = [(t0 + dt.timedelta(seconds=s), ch, v) for s, ch, v in raw]
    rows = [(i, ts.replace(tzinfo=None), ch, v) for i, (ts, ch, v) in enumerate(lines)]
    base = write_tables(spark, {"wire_lines": (rows, "line_id long, received_at timestamp, channel string, value string"),
                                "watch_terms": (WATCH, "list_name string, term string")})
    got = [(int(r.interval_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.key, r.total)
           for r in wire.leaderboard_replay_by_interval(spark, base).collect()]
    assert sorted(got) == sorted(brute_replay(lines, {"#orvix", "#nimbra"}))


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [post(1, "a", 0), post(2, "b", 1), post(3, "c", 2), post(1, "a", 0), post(4, None, 3)]
    df = spark.createDataFrame(rows, POSTS_SCHEMA)
    first, second = df.where(F.col("post_id") <= 2), df.where(F.col("post_id") > 2)
    runs = []
    for order in ([first, second, first], [second, first, second, first]):
        target = f"{run_dir(spark, 'test_upsert')}/t"
        for batch in order:
            upsert(spark, batch, target, "post_id", "received_at", buckets=4)
        runs.append(sorted(tuple(r) for r in read_merged(spark, target).select(*df.columns).collect()))
    assert runs[0] == runs[1] == sorted(set(tuple(r) for r in df.collect()))


def test_upsert_writes_only_what_changes(spark, tmp_path):
    target = str(tmp_path / "posts")

    def merge(*rows):
        upsert(spark, spark.createDataFrame(rows, POSTS_SCHEMA), target, "post_id", "received_at", buckets=4)
        return {str(path) for path in (tmp_path / "posts").rglob("*.parquet")}

    old = [post(n, f"text {n}", n) for n in range(40)] + [post(None, "no id", 1)]
    before = merge(*old)
    assert merge(*old[:40]) == before
    assert merge(post(100, "new", 50)) > before
    # A later delivery replaces the post, an earlier one doesn't; moving a null also makes another row.
    merge(post(7, "later", 7, delay=5), post(8, "earlier", 8, delay=0.5), post(9, "text 9", 9, lon=1.0), post(None, "no id", 2))
    merge(post(9, "text 9", 9, delay=2, lat=1.0))
    got = {row.post_id: row for row in read_merged(spark, target).collect()}
    assert read_merged(spark, target).count() == len(got) == 42
    assert (got[7].text, got[8].text, got[100].text) == ("later", "text 8", "new")
    assert (got[9].lon, got[9].lat) == (None, 1.0)


def test_posts_upsert_by_id_holds_each_post_once(spark, small):
    got = posts.posts_upsert_by_id(spark, small)
    want = posts.posts(spark, small).dropDuplicates(["post_id"])
    assert got.count() == want.count() == got.select("post_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_approx_distinct_authors_within_five_percent(spark, medium):
    est = {r.topic: r.authors_est for r in approx.approx_distinct_users_per_topic(spark, medium).collect()}
    exact = {r.topic: r.authors for r in posts.topic_post_counts(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_heavy_hitters_contract(spark, medium):
    from postpulse.plans.hashtags import hashtag_keys
    from postpulse.operators.ranking import count_by
    exact = {r.key: r.total for r in count_by(hashtag_keys(posts.posts(spark, medium)), "key").collect()}
    n = sum(exact.values())
    got = {r.key: r.est_total for r in approx.approx_heavy_hitter_hashtags(spark, medium).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_length_quantiles_rank_within_one_percent(spark, medium):
    lengths = {}
    for r in posts.posts(spark, medium).where(F.col("text").isNotNull()).select("lang", F.length("text").alias("n")).collect():
        lengths.setdefault(r.lang, []).append(r.n)
    for r in approx.approx_text_length_quantiles(spark, medium).collect():
        values = sorted(lengths[r.lang])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v) / len(values)
            hi = sum(1 for x in values if x <= v) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01


def test_sample_is_reproducible_and_per_post(spark, medium):
    a = approx.sampled_sentiment_share(spark, medium, seed=7).collect()
    b = approx.sampled_sentiment_share(spark, medium, seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert math.isclose(sum(r.share_est for r in a), 1.0)
    english = posts.posts(spark, medium).where((F.col("lang") == "en") & F.col("text").isNotNull())
    sampled = approx.sample_posts(english, 0.01, 7).select("post_id").distinct().count()
    assert sampled == sum(r.sampled for r in a) > 0


def test_heavy_hitters_with_more_keys_than_counters(spark):
    # Made-up keys: three heavy ones over a tail of 30,000 that occur once.
    tail = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    heavy = spark.range(9_000).select(F.concat(F.lit("h"), F.col("id") % 3).alias("key"))
    got = {r.key: r.est_total for r in approx.heavy_hitters(tail.union(heavy).repartition(6), 0.04).collect()}
    assert set(got) == {"h0", "h1", "h2"} and all(abs(n - 3000) <= 40 for n in got.values())
