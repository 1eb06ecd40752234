from pyspark.sql import functions as F

from postpulse.operators.protocol import decode_labelled, frame_lines
from postpulse.operators.ranking import top_k
from postpulse.operators.topics import filter_topic, tag_topics

TOPICS = {"Apple": ["#iphonexs", "#ipad", "#apple"], "Microsoft": ["#excel", "#xbox"],
          "Amazon": ["#aws"], "Google": ["#google"], "Ibm": ["#db2"]}


def test_topic_substring_matching(spark):
    cases = [("#iPhoneXS #ipad", ["Apple"]), ("#excellent", ["Microsoft"]), ("#microsoft", []),
             ("#google #AWS", ["Amazon", "Google"]), ("a#db2x", ["Ibm"]), ("apple #samsung", []),
             (None, [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "post_id long, text string")
    got = {}
    for r in tag_topics(df, TOPICS).collect():
        got.setdefault(r.post_id, []).append(r.topic)
    assert {i: sorted(got.get(i, [])) for i in range(len(cases))} == {i: w for i, (_, w) in enumerate(cases)}


def test_tagging_equals_union_of_single_topic_filters(spark):
    texts = ["#ipad #xbox", "#google", "#ipad #ipad", "x", "#aws #db2 #apple", "#ipad"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    tagged = sorted((r.post_id, r.topic) for r in tag_topics(df, TOPICS).collect())
    union = sorted((r.post_id, t) for t, tags in TOPICS.items() for r in filter_topic(df, tags).collect())
    assert tagged == union


def test_decode_second_field_unvalidated(spark):
    rows = [(1, "#ipad ok|||||positive"), (2, "#ipad"), (3, "#ipad ||||||neutral"),
            (4, "#ipad|||||x|||||neutral"), (5, "#ipad|||||"), (6, "")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r.line_id: (r.text, r.label) for r in decode_labelled(df).collect()}
    assert got == {1: ("#ipad ok", "positive"), 3: ("#ipad ", "|neutral"), 4: ("#ipad", "x"), 5: ("#ipad", "")}


def test_frame_lines(spark):
    df = spark.createDataFrame([(1, "a\nb"), (2, ""), (3, None), (4, "x\r\n")], "post_id long, text string")
    got = sorted((r.post_id, r.line_no, r.line) for r in frame_lines(df).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, ""), (4, 1, "x"), (4, 2, "")]


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "key string, total long")
    got = [(r.rank, r.key, r.total) for r in top_k(df, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_topic_with_thousands_of_tags_and_tags_without_hash(spark):
    topics = {"Big": [f"#tag{i:04d}" for i in range(5000)], "Plain": ["coffee"]}
    df = spark.createDataFrame([(1, "x #TAG4999 y"), (2, "Coffee #tag0000"), (3, "none"), (4, None)], "post_id long, text string")
    assert sorted((r.post_id, r.topic) for r in tag_topics(df, topics).collect()) == [(1, "Big"), (2, "Big"), (2, "Plain")]


def test_each_topic_array_is_computed_once(spark):
    df = spark.range(1).select(F.col("id").cast("string").alias("text"))
    plan = tag_topics(df, {"T": ["#only"]})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("#only") == 1
