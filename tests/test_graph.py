import itertools
import re
from collections import Counter, defaultdict

from postpulse.operators.graph import connected_components
from postpulse.plans import graph

from tables import POSTS_SCHEMA, post, write_tables


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("g", "h"), ("h", "g"), ("c", "z"), ("y", "x")]
    df = spark.createDataFrame(edges, "tag_a string, tag_b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def posts_with_tags():
    # Made-up posts: a chain of co-occurring tags, an isolated pair, repeats and odd rows.
    rows, pid = [], 0
    for text, copies in [("#a #b", 6), ("#b #c x", 5), ("#c #d", 7), ("#x #y", 5), ("#A #b #a", 2),
                         ("#solo", 9), ("#d #e", 4), ("", 1), (None, 1), ("#a#b", 3)]:
        for _ in range(copies):
            pid += 1
            rows.append(post(pid, text, minutes=pid))
    rows.append(rows[0])  # a repeated delivery
    return rows


def brute_pairs(rows, min_posts=5):
    per_post = {}
    for r in rows:
        if r[5] is not None:
            per_post[r[0]] = sorted(set(re.findall(r"#\w+", r[5].lower())))
    tag_posts = Counter(t for tags in per_post.values() for t in tags)
    pairs = Counter(p for tags in per_post.values() for p in itertools.combinations(tags, 2))
    return {(a, b): (n, n / (tag_posts[a] + tag_posts[b] - n)) for (a, b), n in pairs.items() if n >= min_posts}


def test_cooccurrence_and_components_match_brute_force(spark):
    rows = posts_with_tags()
    base = write_tables(spark, {"status_posts": (rows, POSTS_SCHEMA)})
    got = {(r.tag_a, r.tag_b): (r.posts, round(r.jaccard, 9)) for r in graph.hashtag_cooccurrence(spark, base).collect()}
    want = {k: (n, round(j, 9)) for k, (n, j) in brute_pairs(rows).items()}
    assert got == want and want
    comps = {r.tag: (r.component, r.size) for r in graph.hashtag_cooccurrence_components(spark, base).collect()}
    labels = union_find(list(want))
    sizes = Counter(labels.values())
    assert comps == {t: (c, sizes[c]) for t, c in labels.items()}


def brute_expansion(rows, topics, min_posts=20, share=0.5):
    texts = {r[0]: r[5] for r in rows if r[5] is not None}
    tags_of = {pid: set(re.findall(r"#\w+", t.lower())) for pid, t in texts.items()}
    dictionary = {t: set(tags) for t, tags in topics.items()}
    joined = {(t, tag): 0 for t, tags in topics.items() for tag in tags}
    counts = Counter(tag for tags in tags_of.values() for tag in tags)
    round_no = 0
    while True:
        round_no += 1
        new = []
        for topic, tags in dictionary.items():
            mentions = {pid for pid, t in texts.items() if any(tag in t.lower() for tag in tags)}
            for h, n in counts.items():
                if n < min_posts or (topic, h) in joined:
                    continue
                with_topic = sum(1 for pid in mentions if h in tags_of[pid])
                if with_topic >= share * n:
                    new.append((topic, h))
        if not new:
            return joined
        for topic, h in new:
            joined[(topic, h)] = round_no
            dictionary[topic].add(h)


def test_dictionary_expansion_matches_brute_force(spark):
    rows, pid = [], 0
    # Made-up posts: '#fan' rides with '#orvix' and joins first; '#fan' is a substring of
    # '#fanclub', so '#fanclub' posts mention the topic once '#fan' has joined.
    for text, copies in [("#orvix #fan", 12), ("#fan", 8), ("#fanclub", 20),
                         ("#other #nimbra", 25), ("#other", 30), ("#orvix", 3), (None, 2)]:
        for _ in range(copies):
            pid += 1
            rows.append(post(pid, text, minutes=pid))
    topics = {"Orvix": ["#orvix"], "Nimbra": ["#nimbra"]}
    tag_rows = [(t, tag) for t, tags in topics.items() for tag in tags] + [("Orvix", "#orvix")]
    base = write_tables(spark, {"status_posts": (rows, POSTS_SCHEMA),
                                "topic_tags": (tag_rows, "topic string, tag string")})
    got = {(r.topic, r.tag): r.round for r in graph.topic_dictionary_expansion(spark, base).collect()}
    want = brute_expansion(rows, topics)
    assert got == want and max(want.values()) >= 2


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1500).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected_components(edges, "a", "b").collect()} == {0}
