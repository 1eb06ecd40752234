"""Keyed upsert of delivered rows into a persistent parquet table.

The target is partitioned by a hash bucket of the key and holds one row per key. A merge
compares the delivered rows with the target by key and a hash of the row: known rows are
left out, rows of new keys are appended, and only buckets in which a known key may change
are rewritten (dynamic partition overwrite, after a reliable checkpoint). So a merge moves
about as much as it delivers, however large the target has become. Merging the same batch
again, or batches in another order, leaves the same rows, because the survivor per key
depends only on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from postpulse.session import hadoop_path

BUCKET = "_bucket"


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _exists(spark: SparkSession, path: str) -> bool:
    files, folder = hadoop_path(spark, path)
    return files.exists(folder)


def _parts(value: Column, kind: DataType) -> list[Column]:
    """A column's plain values, each led by whether it is null, as hashes pass over nulls."""
    inner = [part for f in kind for part in _parts(value[f.name], f.dataType)] if isinstance(kind, StructType) else [value]
    return [value.isNull(), *inner]


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[part for f in df.schema if f.name != BUCKET for part in _parts(F.col(f.name), f.dataType)])


def _write(rows: DataFrame, target: str, mode: str) -> None:
    """Write whole buckets or add to them; large ones are written by several tasks."""
    (rows.hint("rebalance", BUCKET).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target))


def merge_keyed(spark: SparkSession, batch: DataFrame, target: str, key: str, combined: Sequence[Column],
                buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``target``, where ``combined`` makes one row of all rows of a key.

    ``combined`` are aggregates named like the columns of ``batch`` other than ``key``. As long
    as they don't depend on the order, grouping or repetition of rows (minimum, maximum, first
    by a column), neither does the table.
    """
    cols = [*batch.columns, BUCKET]

    def one_per_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(BUCKET, key).agg(*combined).select(*cols)

    incoming = one_per_key(_bucketed(batch, key, buckets))
    if not _exists(spark, target):
        _write(incoming, target, "append")
        return
    current = spark.read.parquet(target).select(*cols)
    held = current.select(BUCKET, key, _row_hash(current).alias("_held"))
    # A null key finds no partner in the join, so its bucket always counts as changed.
    news = incoming.withColumn("_hash", _row_hash(incoming)).join(held, [BUCKET, key], "left").where(
        "_held IS NULL OR _held != _hash").select(
        *cols, (F.col("_held").isNotNull() | F.col(key).isNull()).alias("_known")).persist()
    try:
        changed = [row[0] for row in news.where("_known").select(BUCKET).distinct().collect()]  # at most ``buckets`` numbers
        in_changed = F.col(BUCKET).isin(changed)
        merged = one_per_key(current.where(in_changed).unionByName(news.where(in_changed).select(*cols))).checkpoint() if changed else None
        _write(news.where(~in_changed).select(*cols), target, "append")
        if merged:
            _write(merged, target, "overwrite")
    finally:
        news.unpersist()


def upsert(spark: SparkSession, batch: DataFrame, target: str, key: str, latest: str,
           buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``target``: one row per ``key``, largest ``latest`` wins."""
    others = [c for c in batch.columns if c != key]
    order = F.struct(F.col(latest), *[F.col(c) for c in others if c != latest])
    merge_keyed(spark, batch, target, key, [F.max_by(F.col(c), order).alias(c) for c in others], buckets)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(BUCKET)
