"""Producers and consumers joined by folders of lines, stopped and started again at different times."""

import pytest
from pyspark.sql import functions as F

from postpulse import cli
from postpulse.plans import streams
from postpulse.plans.common import TOPIC_SENTIMENT
from postpulse.session import run_dir, settings
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs
from postpulse.streaming.sources import append_to, file_stream, land_in_arrival_order


def test_restarts_of_either_side_lose_and_repeat_nothing(spark, small):
    records, run = read_table(spark, small, "feed_records"), run_dir(spark, "test_relay")
    parts = [records.where(F.pmod("rec_id", F.lit(3)) == i) for i in range(3)]
    append_to(parts[0], f"{run}/input")
    stream = file_stream(spark, f"{run}/input", records.schema, None)

    def start():
        return streams.start_relay(spark, small, stream, run, trigger={"processingTime": "0 seconds"})

    streams.drain(*start())
    append_to(parts[1], f"{run}/input")
    producers, consumers = start()
    for query in consumers:
        query.stop()
    streams.drain(producers)  # these lines land while nobody reads
    producers, consumers = start()
    for query in producers:
        query.stop()
    append_to(parts[2], f"{run}/input")
    streams.drain(consumers)
    streams.drain(*start())
    found = {(r.job, r.key): r.total for r in streams.relay_totals(spark, run).collect()}
    whole = {(r.job, r.key): r.total for r in streams.live_relay_all_jobs(spark, small).collect()}
    assert found == whole and len({job for job, _ in found}) == 3

    counts = spark.read.parquet(f"{run}/reject_counts").agg(F.sum("records")).head()[0]
    rejects = spark.read.parquet(f"{run}/quarantine")
    assert counts == records.count() and rejects.count() == rejects.select("rec_id").distinct().count() > 0
    archived = spark.read.parquet(f"{run}/archive")
    assert archived.count() == archived.select("rec_id").distinct().count() > 0
    saved = spark.read.json(f"{run}/{TOPIC_SENTIMENT}/dashboard").head()
    assert saved["label"].startswith("['") and saved["data"].startswith("[")


def test_producer_and_consumer_by_command_line(spark, small, tmp_path):
    common = ["--tables", small, "--interval", "0 seconds", "--run"]
    records = read_table(spark, small, "feed_records")
    records.write.parquet(str(tmp_path / "in"))
    sent = cli.arguments([TOPIC_SENTIMENT, *common, str(tmp_path / "sent"), "--input", str(tmp_path / "in"), "--lines-to", str(tmp_path / "lines")])
    read = cli.arguments([TOPIC_SENTIMENT, *common, str(tmp_path / "read"), "--input", str(tmp_path / "lines"), "--source", "lines"])
    consumer = cli.start(spark, read, [])  # before there is anything to read
    streams.drain(cli.start(spark, sent, []), consumer)
    totals = {r.key: r.total for r in jobs.read_totals(spark, str(tmp_path / "read/totals")).collect()}
    expected = {r.key: r.total for r in streams.live_relay_all_jobs(spark, small).where(F.col("job") == TOPIC_SENTIMENT).collect()}
    assert totals == expected
    with pytest.raises(SystemExit):
        cli.arguments([TOPIC_SENTIMENT, *common, "x", "--input", "y", "--source", "posts", "--lines-to", "z"])


def test_latency_counts_every_batch_and_lands_posts_in_one_pass(spark, small, tmp_path):
    posts = read_table(spark, small, "status_posts")
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": 2}):
        row = streams.stream_latency_10k(spark, small, posts_per_batch=posts.count() // 5).head()
    assert row["input_rows"] == posts.count() and row["batches"] >= 4
    folder = land_in_arrival_order(posts, str(tmp_path / "in"), "received_at", 5, files_per_slice=2)
    files = sorted((tmp_path / "in").glob("part-*"), key=lambda file: file.stat().st_mtime_ns)
    spans = [spark.read.parquet(str(file)).agg(F.min("received_at"), F.max("received_at")).head() for file in files]
    assert len(files) == 10 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert spark.read.parquet(folder).count() == posts.count()
