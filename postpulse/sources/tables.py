"""Table access and the small dictionaries the jobs are configured with.

Dictionaries (topic tags, watch lists, lexicon, subscriptions) are configuration:
they stay the same size however much post data arrives. They are collected
and compiled into column expressions, so every task evaluates them in the JVM
with no join and no shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Text work (regular expressions, JSON parsing, scoring) is CPU-bound per row.
    A small table whose files hold fewer row groups than there are cores, so that some
    cores would get no rows, is spread round-robin over all cores.
    Every other table keeps its scan partitioning and is never shuffled here.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.repartition(spark.sparkContext.defaultParallelism) if spread and few_row_groups(df) else df


def few_row_groups(stored: DataFrame) -> bool:
    """Whether a stored Parquet table has fewer row groups than the session has cores.

    A scan can cut a file between row groups only, whatever its number of partitions.
    Footers are read of tables of few files alone, fewer than there are cores.
    """
    spark = stored.sparkSession
    cores, files = spark.sparkContext.defaultParallelism, stored._jdf.inputFiles()
    return len(files) < cores and sum(row_groups(spark, file) for file in files) < cores


def row_groups(spark: SparkSession, file: str) -> int:
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
    source = spark._jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(hadoop, spark._jsc.hadoopConfiguration())
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def topics_from(df: DataFrame) -> dict[str, list[str]]:
    """Topic dictionary ``{topic: sorted distinct lower-cased tags}`` from ``(topic, tag)`` rows."""
    rows = df.select("topic", F.lower("tag").alias("tag")).where(
        F.col("topic").isNotNull() & F.col("tag").isNotNull()).distinct().collect()
    topics: dict[str, set[str]] = {}
    for row in rows:
        topics.setdefault(row.topic, set()).add(row.tag)
    return {topic: sorted(tags) for topic, tags in sorted(topics.items())}


def watchlist_from(df: DataFrame, list_name: str) -> list[str]:
    """Sorted distinct lower-cased terms of one named watch list."""
    rows = df.where(F.col("list_name") == list_name).select(F.lower("term").alias("term")).collect()
    return sorted({row.term for row in rows if row.term is not None})


def lexicon_from(df: DataFrame) -> dict[str, int]:
    """Polarity lexicon ``{term: weight in thousandths}``."""
    rows = df.select("term", "weight").where(F.col("term").isNotNull()).collect()
    return {row.term: int(row.weight) for row in rows if row.weight is not None}


@dataclass(frozen=True)
class Subscription:
    """The filter a counting job subscribes with."""

    sub_id: int
    job: str
    track: tuple[str, ...]
    languages: tuple[str, ...]
    bbox: tuple[float, float, float, float] | None  # west, south, east, north


def subscriptions_from(df: DataFrame) -> list[Subscription]:
    """All subscriptions, ordered by ``sub_id``."""
    rows = sorted(df.collect(), key=lambda r: r.sub_id)
    subs = []
    for row in rows:
        box = row.bbox
        bbox = None if box is None else (box.west, box.south, box.east, box.north)
        subs.append(Subscription(int(row.sub_id), row.job, tuple(row.track or ()),
                                 tuple(row.languages or ()), bbox))
    return subs


class Dictionaries:
    """Lazy access to the dictionary tables stored beside the post tables.

    Each dictionary is collected once per object, so a changed table takes effect
    with the next plan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self._loaded: dict = {}

    def _get(self, key, build):
        if key not in self._loaded:
            self._loaded[key] = build()
        return self._loaded[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, spread=False)

    def topics(self) -> dict[str, list[str]]:
        return self._get("topics", lambda: topics_from(self.table("topic_tags")))

    def watchlist(self, list_name: str) -> list[str]:
        return self._get(("watch", list_name),
                         lambda: watchlist_from(self.table("watch_terms"), list_name))

    def lexicon(self) -> dict[str, int]:
        return self._get("lexicon", lambda: lexicon_from(self.table("lexicon")))

    def subscriptions(self) -> list[Subscription]:
        return self._get("subs", lambda: subscriptions_from(self.table("subscriptions")))

    def subscription(self, job: str) -> Subscription:
        subs = [s for s in self.subscriptions() if s.job == job]
        if len(subs) != 1:
            raise ValueError(f"expected one subscription for job {job!r}, found {len(subs)}")
        return subs[0]
