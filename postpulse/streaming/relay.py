"""The line protocol live: producers turn raw records into text lines, consumers count them.

A producer is a stream from raw records to text files, one folder per job; a consumer is a
stream over that folder. The file sink keeps a log of the files that each of its batches
committed, and the file source reads only what that log names. So a line arrives exactly once, wherever either
side stops and restarts, and neither knows more of the other than the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.counting import with_label
from postpulse.operators.protocol import frame_lines, labelled_text
from postpulse.operators.subscribe import subscribe
from postpulse.session import hadoop_path
from postpulse.sources.tables import Subscription
from postpulse.streaming.jobs import DEFAULT_TRIGGER


def relayed_lines(posts: DataFrame, sub: Subscription, lexicon=None) -> DataFrame:
    """``value``: the lines a job's producer sends of the posts it subscribes to.

    With a lexicon, each post is followed by the delimiter and its label. Line breaks in a
    post are not escaped, so it may arrive as several lines.
    """
    passing = subscribe(posts.where(F.col("text").isNotNull()), sub).select("text")
    if lexicon is not None:
        passing = with_label(passing, lexicon).select(labelled_text(F.col("text"), F.col("label")).alias("text"))
    return frame_lines(passing, keep=(), line="value").select("value")


def start_producer(lines: DataFrame, name: str, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write lines to ``folder`` as they come in, as text files."""
    writer = (lines.writeStream.queryName(name).outputMode("append").format("text")
              .option("path", folder).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def lines_folder(spark, path: str) -> str:
    """``path``, made if need be: a consumer may then start before its producer has sent anything."""
    files, folder = hadoop_path(spark, path)
    files.mkdirs(folder)
    return path
