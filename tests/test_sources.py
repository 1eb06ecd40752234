"""How stored tables and landed files are read."""

from collections import Counter

from pyspark.sql import functions as F

from postpulse.sources.tables import few_row_groups, read_table
from postpulse.streaming.sources import text_lines


def filled_partitions(df):
    return df.groupBy(F.spark_partition_id().alias("part")).count().count()


def test_one_row_group_feeds_all_cores(spark, tmp_path):
    rows = spark.range(1000)
    rows.coalesce(1).write.parquet(str(tmp_path / "small.parquet"))
    cores = spark.sparkContext.defaultParallelism
    # Small partitions, of which only one would have the file's single row group.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert few_row_groups(spark.read.parquet(str(tmp_path / "small.parquet")))
        assert filled_partitions(read_table(spark, str(tmp_path), "small")) == cores
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tables_of_many_files_are_not_shuffled(spark, tmp_path):
    spark.range(1000).repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(str(tmp_path / "large.parquet"))
    plan = read_table(spark, str(tmp_path), "large")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_landed_lines_end_as_any_system_writes_them(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"sad day\r\nday sad\rsad\n")
    query = text_lines(spark, str(tmp_path / "in")).writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")).format("parquet").start(str(tmp_path / "out"))
    query.awaitTermination()
    found = Counter(row["value"] for row in spark.read.parquet(str(tmp_path / "out")).collect())
    assert found == Counter(["sad day", "day sad", "sad"])
