"""The jobs as running streams over the stored tables.

Each query streams the table's files from where they lie with an ``availableNow``
trigger (the same plan a live job runs every two seconds) and returns the job's
final all-time totals, read back from the table its sink maintains. Only the
restart query cuts its table into slices of arrivals first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.payload import archive_line
from postpulse.operators.counting import term_occurrences, topic_sentiment_pairs
from postpulse.operators.subscribe import subscribe
from postpulse.plans.common import HASHTAG_COUNTS, KEYWORD_COUNTS, TOPIC_SENTIMENT, dicts, lexicon
from postpulse.plans.wire import wire_term_counts, wire_topic_pairs
from postpulse.session import hadoop_path, run_dir, settings
from postpulse.sources import feed as ingest
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs
from postpulse.streaming.progress import batch_latency, progress_table
from postpulse.streaming.relay import lines_folder, relayed_lines, start_producer
from postpulse.streaming.sinks import ConsoleSink, DashboardSink, SnapshotSink, save_form
from postpulse.streaming.sources import (append_to, arrival_slices, file_stream, land_in_arrival_order,
                                         table_stream, text_lines)

# Micro-batches a replayed table is cut into.
REPLAY_SLICES = 4
AVAILABLE_NOW = {"availableNow": True}
JOBS = (TOPIC_SENTIMENT, HASHTAG_COUNTS, KEYWORD_COUNTS)


def replayed_table(spark: SparkSession, base: str, table: str, run: str, order: str = "received_at") -> DataFrame:
    """Stored table ``table`` landed in arrival order under ``run`` and read back as a file stream.

    Each arrival slice lands as one file per core and a micro-batch reads that
    many files, so every batch is processed by all cores.
    """
    df = read_table(spark, base, table)
    files = spark.sparkContext.defaultParallelism
    folder = land_in_arrival_order(df, f"{run}/input", order, REPLAY_SLICES, files_per_slice=files)
    return file_stream(spark, folder, df.schema, max_files=files)


def stored(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Table ``table`` as a stream of its stored files."""
    return table_stream(spark, f"{base.rstrip('/')}/{table}.parquet")


def _finish(spark: SparkSession, run: str, *queries) -> DataFrame:
    jobs.run_until_idle(*queries)
    return jobs.read_totals(spark, f"{run}/totals")


# ---------------------------------------------------------------- topic sentiment

def topic_sentiment_stream(spark: SparkSession, base: str, source: DataFrame, run: str,
                           sinks=None, trigger=None):
    """Start the topic sentiment totals query over a stream of typed posts."""
    d = dicts(spark, base)
    pairs = topic_sentiment_pairs(source, d.subscription(TOPIC_SENTIMENT), d.topics(), lexicon(d))
    counted = jobs.running_totals(pairs, ["key", "label", "topic"])
    publisher = jobs.TotalsPublisher(f"{run}/totals", sinks if sinks is not None else [ConsoleSink("padded")])
    return jobs.start_totals(counted, "topic_sentiment", f"{run}/checkpoint", publisher, trigger), publisher


def stream_topic_sentiment_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time label|topic totals of the topic sentiment stream over status_posts."""
    run = run_dir(spark, "stream_topic_sentiment")
    q, _ = topic_sentiment_stream(spark, base, stored(spark, base, "status_posts"), run,
                                  trigger=AVAILABLE_NOW)
    return _finish(spark, run, q).select("key", "label", "topic", "total")


def stream_restart_resume(spark: SparkSession, base: str) -> DataFrame:
    """The topic sentiment stream stopped after every slice of arrivals and restarted
    on the same checkpoint; the final totals cover every row exactly once."""
    run = run_dir(spark, "stream_restart")
    posts = read_table(spark, base, "status_posts")
    inbox = f"{run}/input"
    cores = spark.sparkContext.defaultParallelism
    for arrived in arrival_slices(posts, "received_at", REPLAY_SLICES):
        # A new slice of arrivals lands, then the job restarts on its checkpoint.
        append_to(arrived, inbox)
        q, _ = topic_sentiment_stream(spark, base, file_stream(spark, inbox, posts.schema, max_files=cores), run,
                                      trigger=AVAILABLE_NOW)
        jobs.run_until_idle(q)
    return jobs.read_totals(spark, f"{run}/totals").select("key", "total")


def line_stream(spark: SparkSession, base: str, lines: DataFrame, run: str, job: str, sinks, trigger=None):
    """Start a job's totals over a stream of received lines (``value``): labelled ones for topic sentiment."""
    d = dicts(spark, base)
    if job == TOPIC_SENTIMENT:
        keyed = wire_topic_pairs(lines, d.topics()).select("key")
    else:
        keyed = wire_term_counts(lines, d.watchlist("hashtags" if job == HASHTAG_COUNTS else "keywords"))
    publisher = jobs.TotalsPublisher(f"{run}/totals", sinks)
    return jobs.start_totals(jobs.running_totals(keyed), f"{job}_lines", f"{run}/checkpoint", publisher, trigger)


def stream_wire_topic_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Running label|topic totals over labelled wire lines as the consumer reads them."""
    run = run_dir(spark, "stream_wire_topic_sentiment")
    lines = stored(spark, base, "wire_lines").where(F.col("channel") == "sentiment")
    q = line_stream(spark, base, lines, run, TOPIC_SENTIMENT, [ConsoleSink("padded")], AVAILABLE_NOW)
    return _finish(spark, run, q).select("key", "total")


def stream_topic_sentiment_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """The flagship job on raw records: ingest, quarantine rejects, score, tag, count."""
    run = run_dir(spark, "stream_topic_sentiment_feed")
    records, _ = ingest.observe_statuses(stored(spark, base, "feed_records"), "ingest_statuses")
    rejects = jobs.start_archive(ingest.quarantine(records), "feed_quarantine", f"{run}/quarantine",
                                 f"{run}/checkpoint_quarantine", AVAILABLE_NOW)
    q, _ = topic_sentiment_stream(spark, base, ingest.parse_posts(records), run, trigger=AVAILABLE_NOW)
    return _finish(spark, run, q, rejects).select("key", "total")


# ---------------------------------------------------------------- hashtag and keyword counts

def term_stream(spark: SparkSession, base: str, source: DataFrame, run: str, job: str, list_name: str,
                sinks, trigger=None):
    d = dicts(spark, base)
    occ = term_occurrences(source, d.subscription(job), d.watchlist(list_name))
    publisher = jobs.TotalsPublisher(f"{run}/totals", sinks)
    return jobs.start_totals(jobs.running_totals(occ), job, f"{run}/checkpoint", publisher, trigger)


def stream_hashtag_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time watched hashtag totals, with the snapshot file rewritten every batch."""
    run = run_dir(spark, "stream_hashtags")
    sinks = [ConsoleSink("colon"), SnapshotSink(spark, f"{run}/snapshot")]
    q = term_stream(spark, base, stored(spark, base, "status_posts"), run, HASHTAG_COUNTS,
                    "hashtags", sinks, AVAILABLE_NOW)
    return _finish(spark, run, q).select("key", "total")


def archive_rows(spark: SparkSession, base: str, source: DataFrame, keep) -> DataFrame:
    d = dicts(spark, base)
    subscribed = subscribe(source.where(F.col("text").isNotNull()), d.subscription(KEYWORD_COUNTS))
    return subscribed.select(*keep, "text", archive_line(F.col("text")).alias("archive_line"))


def stream_keyword_totals_with_archive(spark: SparkSession, base: str) -> DataFrame:
    """Two queries on one stream: the append-only archive and the keyword totals."""
    run = run_dir(spark, "stream_keywords")
    source = stored(spark, base, "status_posts")
    archive = jobs.start_archive(archive_rows(spark, base, source, ["post_id", "received_at"]), "keyword_archive",
                                 f"{run}/archive", f"{run}/checkpoint_archive", AVAILABLE_NOW)
    q = term_stream(spark, base, source, run, KEYWORD_COUNTS, "keywords", [ConsoleSink("colon")], AVAILABLE_NOW)
    return _finish(spark, run, q, archive).select("key", "total")


def stream_hashtag_counts_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """The hashtag job as a stream over raw records: rejects quarantined, totals checkpointed, snapshot each batch."""
    run = run_dir(spark, "stream_hashtags_feed")
    records, _ = ingest.observe_statuses(stored(spark, base, "feed_records"), "ingest_statuses")
    rejects = jobs.start_archive(ingest.quarantine(records), "feed_quarantine", f"{run}/quarantine",
                                 f"{run}/checkpoint_quarantine", AVAILABLE_NOW)
    sinks = [ConsoleSink("colon"), SnapshotSink(spark, f"{run}/snapshot")]
    q = term_stream(spark, base, ingest.parse_posts(records), run, HASHTAG_COUNTS, "hashtags", sinks, AVAILABLE_NOW)
    return _finish(spark, run, q, rejects).select("key", "total")


def stream_keyword_counts_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """The keyword job as a stream over raw records: quarantine, archive and totals, each with its own checkpoint."""
    run = run_dir(spark, "stream_keywords_feed")
    records, _ = ingest.observe_statuses(stored(spark, base, "feed_records"), "ingest_statuses")
    posts = ingest.parse_posts(records)
    rejects = jobs.start_archive(ingest.quarantine(records), "feed_quarantine", f"{run}/quarantine",
                                 f"{run}/checkpoint_quarantine", AVAILABLE_NOW)
    archive = jobs.start_archive(archive_rows(spark, base, posts, ["rec_id"]), "keyword_archive",
                                 f"{run}/archive", f"{run}/checkpoint_archive", AVAILABLE_NOW)
    q = term_stream(spark, base, posts, run, KEYWORD_COUNTS, "keywords", [ConsoleSink("colon")], AVAILABLE_NOW)
    return _finish(spark, run, q, rejects, archive).select("key", "total")


def stream_wire_term_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running watched-term totals over the hashtag and keyword line channels."""
    run = run_dir(spark, "stream_wire_terms")
    d = dicts(spark, base)
    lists = {"hashtags": d.watchlist("hashtags"), "keywords": d.watchlist("keywords")}
    lines = stored(spark, base, "wire_lines").where(F.col("channel").isin(*lists))
    keys = F.transform(F.split("value", " ", -1), lambda t: F.lower(t))
    watched = None
    for channel, terms in lists.items():
        hits = F.filter(keys, _member_of(terms))
        is_channel = F.col("channel") == channel
        watched = F.when(is_channel, hits) if watched is None else watched.when(is_channel, hits)
    keyed = lines.select("channel", F.explode(watched).alias("key"))
    publisher = jobs.TotalsPublisher(f"{run}/totals", [ConsoleSink("colon")])
    q = jobs.start_totals(jobs.running_totals(keyed, ["channel", "key"]), "wire_term_totals",
                          f"{run}/checkpoint", publisher, AVAILABLE_NOW)
    return _finish(spark, run, q).select("channel", "key", "total")


def _member_of(terms):
    wanted = sorted(terms)
    return lambda k: k.isin(wanted)


# ---------------------------------------------------------------- producers and consumers together

def line_producer(spark: SparkSession, base: str, records: DataFrame, run: str, job: str, folder: str, trigger=None):
    """Start a job's producer: its lines of the raw ``records`` go to ``folder``."""
    d = dicts(spark, base)
    lines = relayed_lines(ingest.parse_posts(records), d.subscription(job), lexicon(d) if job == TOPIC_SENTIMENT else None)
    return start_producer(lines, f"{job}_producer", folder, f"{run}/checkpoint_producer", trigger)


def line_consumer(spark: SparkSession, base: str, run: str, job: str, folder: str, sinks, trigger=None):
    """Start a job's totals over the lines that land in ``folder``."""
    return line_stream(spark, base, text_lines(spark, lines_folder(spark, folder), None), run, job, sinks, trigger)


def relay_sinks(spark: SparkSession, run: str, job: str, dashboard: str | None = None) -> list:
    """Where a job publishes its top 10 after each batch."""
    if job == TOPIC_SENTIMENT:
        feed = DashboardSink(dashboard) if dashboard else DashboardSink(f"{run}/dashboard", post=save_form(spark))
        return [ConsoleSink("padded"), feed]
    return [ConsoleSink("colon"), *([SnapshotSink(spark, f"{run}/snapshot")] if job == HASHTAG_COUNTS else [])]


def start_relay(spark: SparkSession, base: str, records: DataFrame, run: str, dashboard: str | None = None,
                trigger=None) -> tuple[list, list]:
    """Start the whole system on a stream of raw records: ``(producers, consumers)``, all named queries.

    Beside the three producers, bad records are set aside and counted, and the posts of the keyword
    job are archived. Started again with the same ``run``, every query resumes where it stopped.
    """
    producers = [line_producer(spark, base, records, f"{run}/{job}", job, f"{run}/{job}/lines", trigger) for job in JOBS]
    producers.append(start_rejects(records, run, trigger))
    rows = archive_rows(spark, base, ingest.parse_posts(records), ["rec_id", "received_at"])
    producers.append(jobs.start_archive(rows, "keyword_archive", f"{run}/archive", f"{run}/checkpoint_archive", trigger))
    consumers = [line_consumer(spark, base, f"{run}/{job}", job, f"{run}/{job}/lines",
                               relay_sinks(spark, f"{run}/{job}", job, dashboard), trigger) for job in JOBS]
    return producers, consumers


def drain(*sides: list) -> None:
    """Let each side in turn catch up with its input, then stop all queries."""
    try:
        for queries in sides:
            for query in queries:
                query.processAllAvailable()
    finally:
        for queries in sides:
            for query in queries:
                query.stop()


def relay_totals(spark: SparkSession, run: str) -> DataFrame:
    """``job, key, total``: the newest totals of all jobs that have counted anything yet."""
    found = spark.createDataFrame([], "job string, key string, total long")
    for job in JOBS:
        files, totals = hadoop_path(spark, f"{run}/{job}/totals")
        if files.exists(totals):
            found = found.unionByName(jobs.read_totals(spark, f"{run}/{job}/totals").select(F.lit(job).alias("job"), "key", "total"))
    return found


def live_relay_all_jobs(spark: SparkSession, base: str, run: str | None = None, dashboard: str | None = None) -> DataFrame:
    """Producers and consumers of all three jobs at work together until the feed is used up.

    Every query runs live, with its two-second trigger. The result is every key that was
    counted, with its all-time total. What the jobs publish lies in ``run``.
    """
    run = run or run_dir(spark, "relay")
    drain(*start_relay(spark, base, stored(spark, base, "feed_records"), run, dashboard))
    return relay_totals(spark, run)


def stream_latency_10k(spark: SparkSession, base: str, posts_per_batch: int = 10_000) -> DataFrame:
    """Seconds that warm micro-batches of about 10,000 posts take in the topic sentiment stream.

    The stored posts land in order of arrival, cut into slices of that size. The stream has as
    many state partitions as a live job, and the progress of every batch is kept.
    """
    run, posts = run_dir(spark, "latency"), read_table(spark, base, "status_posts")
    cores, slices = spark.sparkContext.defaultParallelism, max(3, round(posts.count() / posts_per_batch))
    folder = land_in_arrival_order(posts, f"{run}/input", "received_at", slices, files_per_slice=cores)
    with settings(spark, {"spark.sql.shuffle.partitions": jobs.STATE_PARTITIONS,
                          "spark.sql.streaming.numRecentProgressUpdates": 2 * slices + 10}):
        query, _ = topic_sentiment_stream(spark, base, file_stream(spark, folder, posts.schema, max_files=cores), run, sinks=[],
                                          trigger=AVAILABLE_NOW)
        jobs.run_until_idle(query)
        progress = query.recentProgress
    return batch_latency(progress_table(spark, progress))


# ---------------------------------------------------------------- ingest

def feed_ingest_batch(run: str, posts: bool = True):
    """``foreachBatch`` callback writing one batch's typed posts (if wanted), quarantine and reject counts.

    Each batch overwrites only its own ``batch=<id>`` partition of each table, so a
    batch replayed after a failure rewrites the same rows instead of adding copies.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if posts:
                ingest.parse_posts(df).write.mode("overwrite").parquet(f"{run}/posts/batch={batch_id}")
            ingest.quarantine(df).write.mode("overwrite").parquet(f"{run}/quarantine/batch={batch_id}")
            ingest.reject_counts(df).write.mode("overwrite").parquet(f"{run}/reject_counts/batch={batch_id}")
        finally:
            df.unpersist()
    return write


def start_rejects(records: DataFrame, run: str, trigger=None):
    """Keep the raw records that a job cannot use in ``quarantine``, and count all by status in ``reject_counts``."""
    return (records.writeStream.queryName("feed_rejects").option("checkpointLocation", f"{run}/checkpoint_rejects")
            .foreachBatch(feed_ingest_batch(run, posts=False)).trigger(**(trigger or jobs.DEFAULT_TRIGGER)).start())


def stream_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw records continuously ingested into a typed post table and a quarantine."""
    run = run_dir(spark, "stream_feed_ingest")
    records = stored(spark, base, "feed_records")
    q = (records.writeStream.queryName("feed_ingest").option("checkpointLocation", f"{run}/checkpoint")
         .foreachBatch(feed_ingest_batch(run))
         .trigger(availableNow=True).start())
    jobs.run_until_idle(q)
    return spark.read.parquet(f"{run}/posts").drop("batch")


# ---------------------------------------------------------------- event-time windows

def windowed_topic_sentiment_stream(spark: SparkSession, base: str, source: DataFrame, run: str,
                                    trigger=None):
    """Ten-minute event-time windows of distinct posts per topic and label, as a stream.

    Rows more than an hour late are discarded; the watermark on ``created_at``
    closes a window an hour after its end, emits it once in append mode and
    releases its state, and bounds the state that drops repeated deliveries.
    """
    from postpulse.plans.topics import MAX_LATENESS, WINDOW, on_time
    d = dicts(spark, base)
    timely = on_time(source.where(F.col("text").isNotNull())).withWatermark("created_at", MAX_LATENESS)
    once = timely.dropDuplicatesWithinWatermark(["post_id"])
    pairs = topic_sentiment_pairs(once, d.subscription(TOPIC_SENTIMENT), d.topics(), lexicon(d),
                                  keep=("created_at",))
    counts = pairs.groupBy(F.window("created_at", WINDOW).alias("w"), "topic", "label").agg(
        F.count(F.lit(1)).alias("posts")).select(F.col("w.start").alias("window_start"), "topic", "label", "posts")
    return jobs.start_archive(counts, "windowed_topic_sentiment", f"{run}/windows", f"{run}/checkpoint", trigger)


def stream_windowed_topic_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Ten-minute topic sentiment windows as the watermarked stream emits them.

    Returns the windows the stream has closed and emitted once each; windows
    still open at the end of the replay (within the watermark delay of the
    newest post) are not yet emitted.
    """
    run = run_dir(spark, "stream_windowed_topic_sentiment")
    q = windowed_topic_sentiment_stream(spark, base, stored(spark, base, "status_posts"), run,
                                        AVAILABLE_NOW)
    jobs.run_until_idle(q)
    return spark.read.parquet(f"{run}/windows")
