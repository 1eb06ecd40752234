from pyspark.sql import functions as F

from postpulse import cli
from postpulse.plans import feed, leaderboards, streams, topics
from postpulse.session import run_dir
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs


def as_dict(df, key="key", total="total"):
    return {r[key]: r[total] for r in df.collect()}


def test_stream_totals_equal_batch(spark, small):
    streamed = as_dict(streams.stream_topic_sentiment_totals(spark, small))
    batch = as_dict(leaderboards.topic_sentiment_totals(spark, small))
    assert streamed == batch and streamed


def test_restart_resumes_without_loss_or_double_count(spark, small):
    resumed = as_dict(streams.stream_restart_resume(spark, small))
    assert resumed == as_dict(leaderboards.topic_sentiment_totals(spark, small))


def test_windowed_stream_emits_only_closed_windows(spark, small):
    emitted = {(r.window_start, r.topic, r.label): r.posts
               for r in streams.stream_windowed_topic_sentiment(spark, small).collect()}
    batch = {(r.window_start, r.topic, r.label): r.posts for r in topics.windowed_topic_sentiment(spark, small).collect()}
    assert emitted and all(batch.get(k) == v for k, v in emitted.items())


def test_archive_holds_each_subscribed_delivery_once(spark, small):
    run = run_dir(spark, "test_archive")
    source = streams.replayed_table(spark, small, "status_posts", run)
    rows = streams.archive_rows(spark, small, source, ["post_id", "received_at"])
    for _ in range(2):  # a restart on the same checkpoint adds nothing
        q = jobs.start_archive(rows, "archive", f"{run}/archive", f"{run}/checkpoint_archive", streams.AVAILABLE_NOW)
        jobs.run_until_idle(q)
    archived = spark.read.parquet(f"{run}/archive").select("post_id", "received_at", "text", "archive_line")
    expected = leaderboards.post_archive(spark, small)
    assert archived.count() == expected.count() > 0
    assert archived.exceptAll(expected).count() == 0 and expected.exceptAll(archived).count() == 0
    assert archived.first().archive_line.endswith("\n" + "-" * 42)


def test_stream_ingest_equals_batch_parse(spark, small):
    streamed = streams.stream_feed_ingest(spark, small)
    batch = feed.feed_parse_posts(spark, small)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def run_job(spark, args, sinks=()):
    """Let a long-running job take in what has landed, then stop it."""
    queries = cli.start(spark, args, sinks)
    for query in queries:
        query.processAllAvailable()
    for query in queries:
        query.stop()


def test_long_running_job_over_raw_records_resumes(spark, small):
    run = run_dir(spark, "test_cli_feed")
    args = cli.arguments(["keyword_counts", "--tables", small, "--input", f"{run}/input", "--run", f"{run}/job"])
    records = read_table(spark, small, "feed_records")
    early = F.coalesce(F.col("rec_id") % 2 == 0, F.lit(True))
    for arrived in (records.where(early), records.where(~early)):
        arrived.write.mode("append").parquet(f"{run}/input")
        run_job(spark, args)
    totals = as_dict(jobs.read_totals(spark, f"{run}/job/totals"))
    assert totals and totals == as_dict(feed.keyword_leaderboard_from_feed(spark, small, k=10_000))
    quarantined, expected = spark.read.parquet(f"{run}/job/quarantine"), feed.feed_quarantine(spark, small)
    assert quarantined.count() == expected.count() > 0
    statuses = spark.read.parquet(f"{run}/job/reject_counts").groupBy("status").agg(F.sum("records").alias("records"))
    assert as_dict(statuses, "status", "records") == as_dict(feed.feed_reject_counts(spark, small), "status", "records")
    archived = spark.read.parquet(f"{run}/job/archive")
    assert archived.count() == archived.select("rec_id", "received_at").distinct().count() > 0
