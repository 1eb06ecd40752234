"""Streaming sources: tables read as file streams, raw line sockets, and replays of
stored tables in arrival order."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import hadoop_path
from postpulse.sources.tables import few_row_groups


def file_stream(spark: SparkSession, folder: str, schema, max_files: int | None = 1,
                glob: str | None = None) -> DataFrame:
    """A parquet folder read as a stream, ``max_files`` files per micro-batch.

    The file source is replayable, so checkpointed queries on it are exactly-once.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stored parquet table (a file or a folder of files) streamed from where it lies.

    A micro-batch reads one file per core. A table of few row groups is spread over
    the cores, as in batch.
    """
    stored, cores = spark.read.parquet(path), spark.sparkContext.defaultParallelism
    files, found = hadoop_path(spark, path)
    # A stream reads folders: of a table that is one file, it watches the folder for that name.
    folder, name = (path, None) if files.getFileStatus(found).isDirectory() else path.rsplit("/", 1)
    stream = file_stream(spark, folder, stored.schema, cores, name)
    return stream.repartition(cores) if few_row_groups(stored) else stream


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``value STRING``: the line protocol's live source.

    Not replayable, so totals built on it restart from the checkpointed state but
    lose lines received while the query was down. Prefer landing lines to files.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def text_lines(spark: SparkSession, folder: str, max_files: int | None = 1) -> DataFrame:
    """Landed line files read as a stream of ``value STRING``; lines end with CR LF, CR or LF."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder)


def land_in_arrival_order(df: DataFrame, folder: str, order: str, slices: int,
                          files_per_slice: int) -> str:
    """Write ``df`` into ``folder`` as ``slices`` consecutive ranges of ``order``.

    Each range is cut into ``files_per_slice`` files. File times follow arrival
    order, so a file stream reading ``files_per_slice`` files per trigger replays
    the table as it arrived. All are written in one pass, whatever their number.
    """
    df.repartitionByRange(slices * files_per_slice, order).write.mode("append").parquet(folder)
    files, path = hadoop_path(df.sparkSession, folder)
    # Files are named by their place in the order, but are written in any.
    landed = sorted((found.getPath() for found in files.listStatus(path) if found.getPath().getName().startswith("part-")),
                    key=lambda file: file.getName())
    newest = int(time.time() * 1000)
    for age, file in enumerate(reversed(landed)):
        files.setTimes(file, newest - age, -1)
    return folder


def arrival_slices(df: DataFrame, order: str, slices: int) -> Iterator[DataFrame]:
    """``df`` cut into about equal, consecutive ranges of ``order``, earliest first."""
    micros = F.unix_micros(F.col(order))
    cuts = df.select(micros.alias("_t")).approxQuantile("_t", [i / slices for i in range(1, slices)], 0.001)
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        part = df
        if low is not None:
            part = part.where(micros >= int(low))
        if high is not None:
            part = part.where(micros < int(high))
        yield part


def append_to(df: DataFrame, folder: str) -> None:
    """Add ``df`` to a stream's input folder as new files."""
    df.write.mode("append").parquet(folder)
