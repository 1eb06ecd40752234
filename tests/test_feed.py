from pyspark.sql import functions as F

from postpulse.sources import feed as ingest

# Raw records made up for the test, including deliberately broken JSON.
RECORDS = [
    (1, '{"text":"a"}', "ok"),
    (2, '{"text":""}', "ok"),
    (3, "{bad", "malformed"),
    (4, '{"limit":{"track":1}}', "no_text"),
    (5, '{"text":null}', "bad_text"),
    (6, '{"text":5}', "bad_text"),
    (7, '[{"text":"a"}]', "malformed"),
    (8, '"just a string"', "malformed"),
    (9, '{"extended_tweet":{"text":"x"}}', "no_text"),
    (10, '{"text":["a"]}', "bad_text"),
    (11, '{"text":"caf\\u00e9 \\n x"}', "ok"),
]


def records(spark):
    rows = [(i, v) for i, v, _ in RECORDS]
    return spark.createDataFrame(rows, "rec_id long, value string").withColumn(
        "received_at", F.current_timestamp())


def test_ingest_status(spark):
    got = {r.rec_id: r.status for r in ingest.with_status(records(spark)).collect()}
    assert got == {i: s for i, _, s in RECORDS}


def test_parse_and_quarantine_partition_the_records(spark):
    df = records(spark)
    parsed = ingest.parse_posts(df).collect()
    quarantined = ingest.quarantine(df).collect()
    assert sorted(r.rec_id for r in parsed) == [1, 2, 11]
    assert sorted(r.rec_id for r in parsed + quarantined) == [i for i, _, _ in RECORDS]
    assert {r.rec_id: r.text for r in parsed}[11] == "café \n x"


def test_typed_fields(spark):
    value = ('{"id": 1200000000000000059, "created_at": "Sun Mar 01 00:06:08 +0000 2026", "text": "t", '
             '"lang": "en", "user": {"id": 42}, "coordinates": {"type": "Point", "coordinates": [-1.5, 2]}}')
    odd = '{"id": "12", "text": "t", "user": {"id": null}, "coordinates": null, "lang": 3}'
    df = spark.createDataFrame([(1, value), (2, odd)], "rec_id long, value string").withColumn(
        "received_at", F.current_timestamp())
    rows = {r.rec_id: r for r in ingest.parse_posts(df).collect()}
    a, b = rows[1], rows[2]
    assert (a.post_id, a.user_id, a.lang, a.lon, a.lat) == (1200000000000000059, 42, "en", -1.5, 2.0)
    assert a.created_at.isoformat() == "2026-03-01T00:06:08"
    assert (b.post_id, b.user_id, b.lang, b.lon, b.created_at) == (None, None, None, None, None)


def test_reject_counts_has_all_statuses(spark):
    got = {r.status: r.records for r in ingest.reject_counts(records(spark)).collect()}
    assert got == {"ok": 3, "malformed": 3, "no_text": 2, "bad_text": 3}


def test_only_a_single_json_text_is_a_record(spark):
    # Made-up damaged records: text, braces or further objects behind the first one.
    cases = {'{"text":"a"}': "ok", ' {"text":"a"} ': "ok", '{"text":"a"} junk': "malformed", '{"text":"a"}}': "malformed",
             '{"text":"a"}{"text":"b"}': "malformed", '{"text":"a"},{"text":"b"}': "malformed", '{"text":"a"}]': "malformed",
             '[{"text":"a"}]': "malformed", "": "malformed", '{"text":"a"},"end of record"': "malformed",
             '{"text":"x"},"end of record"]': "malformed", '{"text":"a","text":"b"}': "ok"}
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert {r.value: r.status for r in ingest.with_status(df).collect()} == cases


def test_repeated_member_names_in_batch_and_stream(spark, tmp_path):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = spark.createDataFrame([(1, '{"text":"a","text":"b"}')], "rec_id long, value string").withColumn("received_at", F.current_timestamp())
    df.write.parquet(str(tmp_path / "in"))
    stream = ingest.parse_posts(spark.readStream.schema(df.schema).parquet(str(tmp_path / "in")))
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert [r.text for r in ingest.parse_posts(df).collect()] == [r.text for r in spark.read.parquet(str(tmp_path / "out")).collect()] == ["b"]
