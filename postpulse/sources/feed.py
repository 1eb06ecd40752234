"""Raw post records from the post service: classification and typed parsing.

Each record is one JSON text. It is parsed once into Spark's VARIANT type, which
tells apart malformed JSON, a missing member, a JSON null and the JSON kind of a
value, so no record can fail the job. Typed fields are then read with an explicit
schema: each column has a JSON path, a Spark type and the JSON kinds it accepts;
a member that is absent, null or of another kind becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATUSES = ("ok", "malformed", "no_text", "bad_text")

# Fixed record schema: output column, JSON path, Spark type, accepted JSON kinds.
_NUMBER = ("BIGINT", "DOUBLE", "DECIMAL", "INT", "SMALLINT", "TINYINT", "FLOAT")
POST_RECORD_SCHEMA = (
    ("post_id", "$.id", "bigint", ("BIGINT", "INT", "SMALLINT", "TINYINT")),
    ("created_at_text", "$.created_at", "string", ("STRING",)),
    ("user_id", "$.user.id", "bigint", ("BIGINT", "INT", "SMALLINT", "TINYINT")),
    ("lang", "$.lang", "string", ("STRING",)),
    ("text", "$.text", "string", ("STRING",)),
    ("lon", "$.coordinates.coordinates[0]", "double", _NUMBER),
    ("lat", "$.coordinates.coordinates[1]", "double", _NUMBER),
)
# The service's timestamp layout without the weekday, which Spark cannot parse:
# 'Sun Mar 01 00:00:10 +0000 2026' is read from 'Mar 01 ...'.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def ingest_status(value: Column) -> Column:
    """'malformed', 'no_text', 'bad_text' or 'ok' for one raw record."""
    return F.transform(F.array(parse_record(value)), status_of)[0]


def parse_record(value: Column) -> Column:
    """The record as a VARIANT; null unless ``value`` is exactly one JSON text.

    The parser stops at the end of the first JSON text. Inside an array with a mark
    behind the record, anything that follows it either breaks the array or moves the mark.
    The mark is the record's own SHA-256 digest, which no record can contain.
    """
    def framed(mark: Column) -> Column:
        return F.struct(mark.alias("mark"), F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]'))).alias("v"))

    def record(r: Column) -> Column:
        alone = (F.try_variant_get(r["v"], "$[1]", "string") == r["mark"]) & F.try_variant_get(r["v"], "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(r["v"], "$[0]", "variant"))

    return F.transform(F.transform(F.array(F.sha2(value.cast("binary"), 256)), framed), record)[0]


def status_of(v: Column) -> Column:
    """Ingest status of an already parsed record (null variant when malformed)."""
    text = F.try_variant_get(v, "$.text", "variant")
    return (F.when(v.isNull() | (_kind(v) != "OBJECT"), F.lit("malformed"))
            .when(text.isNull(), F.lit("no_text"))
            .when(_kind(text) != "STRING", F.lit("bad_text"))
            .otherwise(F.lit("ok")))


def _typed(v: Column, path: str, spark_type: str, kinds) -> Column:
    member = F.try_variant_get(v, path, "variant")
    return F.when(_kind(member).isin(list(kinds)), F.try_variant_get(v, path, spark_type))


def parse_created_at(text: Column) -> Column:
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit(CREATED_AT_FORMAT))


def accept_repeated_names(spark: SparkSession) -> None:
    """Let records repeat a member name; like common JSON readers, the last one wins. Batch and stream readers start here."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_variant(records: DataFrame, value: str = "value", keep=None, out: str = "_v") -> DataFrame:
    """``keep`` columns plus the record parsed once into a VARIANT column ``out``.

    The parse is emitted through a one-element ``explode``: a generated column
    cannot be replaced by its defining expression, so filters that the optimizer
    pushes down (status, subscription) read the parsed value instead of parsing
    the JSON text again for every field they touch.
    """
    accept_repeated_names(records.sparkSession)
    cols = records.columns if keep is None else list(keep)
    return records.select(*cols, F.explode(F.array(parse_record(F.col(value)))).alias(out))


def with_status(records: DataFrame, value: str = "value") -> DataFrame:
    parsed = with_variant(records, value)
    return parsed.withColumn("status", status_of(F.col("_v"))).drop("_v")


def parse_posts(records: DataFrame, value: str = "value",
                keep: tuple[str, ...] = ("rec_id", "received_at")) -> DataFrame:
    """Typed posts from the records whose status is 'ok'; repeated records stay repeated."""
    parsed = with_variant(records, value, keep)
    v = F.col("_v")
    fields = {name: _typed(v, path, t, kinds) for name, path, t, kinds in POST_RECORD_SCHEMA}
    staged = parsed.select(*keep, status_of(v).alias("_status"),
                           *[c.alias(n) for n, c in fields.items()])
    return staged.where(F.col("_status") == "ok").select(
        *keep, "post_id", parse_created_at(F.col("created_at_text")).alias("created_at"),
        "user_id", "lang", "text", "lon", "lat")


def post_changes(records: DataFrame, value: str = "value") -> DataFrame:
    """``post_id, deleted, first``: what each record says about a post, from one parse of the feed.

    A delivery carries the post in ``first``, led by its ``first_rec_id``; a delete notice only
    names the post. Other records say nothing and are left out.
    """
    v, integers = F.col("_v"), POST_RECORD_SCHEMA[0][3]
    fields = {name: _typed(v, path, t, kinds) for name, path, t, kinds in POST_RECORD_SCHEMA}
    staged = with_variant(records, value, ["rec_id"]).select(
        "rec_id", status_of(v).alias("_status"), _typed(v, "$.delete.status.id", "bigint", integers).alias("_deleted"),
        *[fields[name].alias(name) for name in ("post_id", "created_at_text", "user_id", "lang", "text")])
    first = F.struct(F.col("rec_id").alias("first_rec_id"), parse_created_at(F.col("created_at_text")).alias("created_at"),
                     "user_id", "lang", "text")
    delivered = F.col("_status") == "ok"
    post_id = F.when(delivered, F.col("post_id")).when(F.col("_status") == "no_text", F.col("_deleted"))
    return staged.select(post_id.alias("post_id"), (~delivered).alias("deleted"), F.when(delivered, first).alias("first")).where(
        F.col("post_id").isNotNull())


def quarantine(records: DataFrame, value: str = "value",
               keep: tuple[str, ...] = ("rec_id", "received_at")) -> DataFrame:
    """Records that cannot become posts, with their status and the original value."""
    parsed = with_variant(records, value, [*keep, value])
    return parsed.select(*keep, status_of(F.col("_v")).alias("status"), value).where(
        F.col("status") != "ok")


def reject_counts(records: DataFrame, value: str = "value") -> DataFrame:
    """Records per status, all four statuses present (0 when none)."""
    counts = with_status(records.select(value), value).groupBy("status").count()
    spark = records.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("records"))


def observe_statuses(records: DataFrame, name: str, value: str = "value"):
    """``records`` with per-status record counts attached as observed metrics.

    On a stream, ``name`` names the metrics in every micro-batch's progress; in
    batch an ``Observation`` is returned whose ``get`` holds the counts once an
    action has run. Counting happens inside the same scan, with no extra job.
    """
    from pyspark.sql import Observation
    staged = with_variant(records, value).select(*records.columns, F.explode(F.array(status_of(F.col("_v")))).alias("_status"))
    metrics = [F.count(F.when(F.col("_status") == s, 1)).alias(s) for s in STATUSES]
    if records.isStreaming:
        return staged.observe(name, *metrics).drop("_status"), None
    observation = Observation(name)
    return staged.observe(observation, *metrics).drop("_status"), observation
