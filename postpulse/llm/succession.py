"""Rows beside their successors in a global order, without putting all rows in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a range of keys that is put in order as a whole.
RANGE_ROWS = 2_000


def with_next(rows: DataFrame, key: str, columns: list[str], out: str = "next") -> DataFrame:
    """``rows`` with a struct of ``columns`` of the next row by falling ``key``; the first row follows the last.

    Keys are whole numbers, each once and never null. Rows are dealt into ranges of keys. The first row of each range
    also goes, as a copy, to the end of the range before it, so every row meets its
    successor after one shuffle. Only one key per range passes the driver.
    """
    ranges = rows.count() // RANGE_ROWS + 2
    cuts = rows.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.001)
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    keys = Bucketizer(splits=splits, inputCol="_key", outputCol="_range")
    ranged = keys.transform(rows.withColumn("_key", F.col(key).cast("double"))).withColumn("_range", F.col("_range").cast("int")).drop("_key")
    heads = sorted(((row[1], row[0]) for row in ranged.groupBy("_range").agg(F.max(key)).collect()), reverse=True)
    before = [(head, heads[i - 1][1]) for i, (head, _) in enumerate(heads)]
    copied = F.broadcast(rows.sparkSession.createDataFrame(before, "_head long, _before int"))
    places = F.array_compact(F.array(F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range")),
                                     F.when(F.col("_before").isNotNull(), F.struct(F.lit(True).alias("copy"), F.col("_before").alias("range")))))
    dealt = ranged.join(copied, F.col(key) == F.col("_head"), "left").select(*rows.columns, F.explode(places).alias("_place"))
    order = Window.partitionBy("_place.range").orderBy("_place.copy", F.desc(key))
    return dealt.withColumn(out, F.lead(F.struct(*columns)).over(order)).where(~F.col("_place.copy")).drop("_place")
