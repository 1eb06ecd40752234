"""The three counting jobs as long-running Structured Streaming queries.

A job is a row-local plan (ingest, subscribe, score, tag, key) followed by one
streaming aggregation in complete mode, whose state store keeps the all-time
total per key and is checkpointed, so a restarted query resumes where it
stopped. Every micro-batch with input, ``foreachBatch`` writes the full totals
as a table (the job's result), collects the top k once, and publishes it to the
sinks with failures isolated.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import hadoop_path
from postpulse.streaming.sinks import publish_all

log = logging.getLogger("postpulse.jobs")

# Leaderboards are published every two seconds of processing time.
DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
# Keys are bounded by the dictionaries, so a few state partitions do.
STATE_PARTITIONS = 8
# Totals of earlier batches that stay for readers that have just found them.
EARLIER_TOTALS = 2


@dataclass
class TotalsPublisher:
    """``foreachBatch`` callback: persist the totals table, then publish the top k.

    Each batch writes its own folder, so a reader never meets a half-written table
    (``read_totals`` finds the newest whole one). Older folders of this run go.
    """

    totals_path: str
    sinks: Sequence = ()
    k: int = 10
    key: str = "key"
    total: str = "total"
    outcomes: list = field(default_factory=list)
    written: list[int] = field(default_factory=list)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        # The totals write and the top-k collect run outside any try: if they fail
        # the batch fails and is retried, so state is never committed unwritten.
        spark, folder = df.sparkSession, f"{self.totals_path}/batch={batch_id}"
        df.write.mode("overwrite").parquet(folder)
        top = [(r[self.key], r[self.total]) for r in spark.read.schema(df.schema).parquet(folder).orderBy(
            F.col(self.total).desc(), F.col(self.key).asc()).limit(self.k).collect()]
        when = datetime.now(timezone.utc)
        self.outcomes.append((batch_id, publish_all(top, self.sinks, when)))
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > EARLIER_TOTALS + 1:
            files, old = hadoop_path(spark, f"{self.totals_path}/batch={self.written.pop(0)}")
            files.delete(old, True)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest completely written totals table of a job."""
    files, folder = hadoop_path(spark, totals_path)
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    whole = [int(name.removeprefix("batch=")) for name in names
             if name.startswith("batch=") and files.exists(hadoop_path(spark, f"{totals_path}/{name}/_SUCCESS")[1])]
    if not whole:
        raise FileNotFoundError(f"no totals have been written to {totals_path} yet")
    return spark.read.parquet(f"{totals_path}/batch={max(whole)}")


def start_totals(counted: DataFrame, name: str, checkpoint: str, publisher: TotalsPublisher,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a complete-mode totals query with its own checkpoint location.

    The first start fixes the number of state partitions: the session's
    ``spark.sql.shuffle.partitions`` at that time.
    """
    writer = (counted.writeStream.queryName(name).outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publisher))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def running_totals(keyed: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    """All-time occurrences per key of a stream of keyed rows."""
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))


def start_archive(rows: DataFrame, name: str, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append-only parquet archive; the file sink's log makes every row land exactly once."""
    writer = (rows.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_until_idle(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to consume their input and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_forever(spark: SparkSession) -> None:
    """Block until any query stops; the long-running mode of a job."""
    spark.streams.awaitAnyTermination()
