"""Run a counting job by name until stopped.

    python -m postpulse.cli topic_sentiment --tables DIR --input DIR --run DIR \
        [--source posts|feed|lines] [--dashboard URL] [--snapshot PATH] [--once]

``--tables`` holds the dictionary tables (topic_tags, watch_terms, lexicon,
subscriptions); ``--input`` is the folder new post, feed-record or line files
land in, or ``HOST:PORT`` of a socket that sends lines; ``--run`` is a folder on
shared storage for the checkpoint and the job's tables: ``totals``, ``archive``
(keywords), and for raw records ``quarantine`` and ``reject_counts``. A restart
with the same ``--run`` resumes from the checkpoint.

With ``--lines-to FOLDER`` the job is a producer: instead of counting, it writes the lines that
its consumer (``--source lines --input FOLDER``, started in any order) reads.
"""

from __future__ import annotations

import argparse
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.plans import streams
from postpulse.plans.common import HASHTAG_COUNTS, KEYWORD_COUNTS, TOPIC_SENTIMENT
from postpulse.plans.publish import run_once
from postpulse.session import build_session
from postpulse.sources import feed as ingest
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs
from postpulse.streaming.progress import ProgressLog
from postpulse.streaming.sinks import ConsoleSink, DashboardSink, SnapshotSink
from postpulse.streaming.sources import file_stream, socket_lines

JOBS = (TOPIC_SENTIMENT, HASHTAG_COUNTS, KEYWORD_COUNTS)


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="postpulse")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True)
    parser.add_argument("--input", help="needed unless --once is given")
    parser.add_argument("--run", required=True)
    parser.add_argument("--source", choices=("posts", "feed", "lines"), default="feed")
    parser.add_argument("--dashboard")
    parser.add_argument("--snapshot")
    parser.add_argument("--lines-to", help="write the job's lines to this folder instead of counting; reads feed records")
    parser.add_argument("--progress", help="append the size and duration of every micro-batch to a table at this path")
    parser.add_argument("--interval", default="2 seconds")
    parser.add_argument("--state-partitions", type=int, default=jobs.STATE_PARTITIONS,
                        help="partitions of the totals' state, fixed by the first start; a task sends one row per key")
    parser.add_argument("--once", action="store_true",
                        help="run once over the stored tables in --tables instead of streaming --input")
    args = parser.parse_args(argv)
    if not args.once and not args.input:
        parser.error("--input is needed to stream")
    if args.once and args.source == "lines":
        parser.error("--once reads posts or feed records")
    if args.lines_to and (args.once or args.source != "feed"):
        parser.error("--lines-to streams feed records")
    return args


def start(spark: SparkSession, args: argparse.Namespace, sinks: Sequence) -> list[StreamingQuery]:
    """Start the queries of a job; the first one keeps the totals."""
    trigger = {"processingTime": args.interval}
    if args.source == "lines":
        socket = re.fullmatch(r"([^/:]+):(\d+)", args.input)
        if not socket:
            return [streams.line_consumer(spark, args.tables, args.run, args.job, args.input, sinks, trigger)]
        lines = socket_lines(spark, socket[1], int(socket[2]))
        return [streams.line_stream(spark, args.tables, lines, args.run, args.job, sinks, trigger)]

    table, key = ("feed_records", "rec_id") if args.source == "feed" else ("status_posts", "post_id")
    source = file_stream(spark, args.input, read_table(spark, args.tables, table, spread=False).schema, max_files=None)
    others = []
    if args.lines_to:
        return [streams.line_producer(spark, args.tables, source, args.run, args.job, args.lines_to, trigger),
                streams.start_rejects(source, args.run, trigger)]
    if args.source == "feed":
        others.append(streams.start_rejects(source, args.run, trigger))
        source = ingest.parse_posts(source)
    if args.job == TOPIC_SENTIMENT:
        totals, _ = streams.topic_sentiment_stream(spark, args.tables, source, args.run, sinks, trigger)
    else:
        words = "hashtags" if args.job == HASHTAG_COUNTS else "keywords"
        totals = streams.term_stream(spark, args.tables, source, args.run, args.job, words, sinks, trigger)
    if args.job == KEYWORD_COUNTS:
        rows = streams.archive_rows(spark, args.tables, source, [key, "received_at"])
        others.append(jobs.start_archive(rows, "keyword_archive", f"{args.run}/archive",
                                         f"{args.run}/checkpoint_archive", trigger))
    return [totals, *others]


def main(argv: Sequence[str] | None = None) -> None:
    args = arguments(argv)
    conf = {} if args.once else {"spark.sql.shuffle.partitions": str(args.state_partitions)}
    spark = build_session(f"postpulse-{args.job}", conf=conf)
    spark.sparkContext.setLogLevel("ERROR")
    sinks = [ConsoleSink("padded" if args.job == TOPIC_SENTIMENT else "colon")]
    if args.dashboard:
        sinks.append(DashboardSink(args.dashboard))
    if args.snapshot:
        sinks.append(SnapshotSink(spark, args.snapshot))
    if args.once:
        result = run_once(spark, args.tables, args.job, sinks, args.source, archive=f"{args.run}/archive_of_tables")
        if result["statuses"]:
            print("records by status:", result["statuses"])
        return
    if args.progress:
        spark.streams.addListener(ProgressLog(spark, args.progress))
    start(spark, args, sinks)
    jobs.run_forever(spark)


if __name__ == "__main__":
    main()
