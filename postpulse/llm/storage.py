"""Intermediate tables of a job, kept in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from postpulse.session import hadoop_path, run_dir


class Scratch:
    """Tables that one run writes below ``spark.checkpoint.dir`` and drops when nothing reads them any more.

    A saved table cuts the lineage: after the loss of an executor, later steps read
    it again instead of computing it again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)

    def save(self, table: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run saved."""
        for name in names:
            files, path = hadoop_path(self.spark, f"{self.folder}/{name}")
            files.delete(path, True)


@F.pandas_udf(BinaryType())
def squeezed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A string column compressed value by value, for texts that have to be shuffled whole."""
    press = zstandard.ZstdCompressor(level=3)
    for texts in batches:
        yield texts.map(lambda text: press.compress(text.encode()), na_action="ignore")
