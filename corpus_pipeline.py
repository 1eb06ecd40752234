"""From raw documents to packed training sequences: the corpus operators one after the other.

Each stage reads what the one before it wrote. Run ``run(spark, tables_folder)``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postpulse.llm.jaccard import similar_documents
from postpulse.llm.queries import held_out, pack_texts, table
from postpulse.llm.repeats import remove_repeats
from postpulse.llm.storage import Scratch
from postpulse.llm.toxicity import score_toxicity, train_toxicity

#: A repeated passage shorter than this many bytes is left in place, so that stock phrases don't tear texts apart.
LEAST_PASSAGE = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model holds to be clean."""
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model, score="_toxicity").where(F.col("_toxicity") < 0.5).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group linked by five-word shingles at 0.8.

    Documents without an id are in no group and all stay.
    """
    others = similar_documents(docs.where("doc_id IS NOT NULL")).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


@F.pandas_udf(StringType())
def whole_characters(texts: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without what is left of characters that a cut went through."""
    return texts.map(lambda text: text.decode("utf-8", "ignore"), na_action="ignore")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds; a document of which no text is left goes."""
    left = remove_repeats(docs, least_run=LEAST_PASSAGE).where("cardinality(spans) > 0").select(
        "doc_id", whole_characters("kept").alias("_kept"))
    cut = docs.join(left, "doc_id", "left").withColumn("text", F.coalesce("_kept", "text")).where("_kept IS NULL OR trim(text) != ''")
    return cut.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(
        F.char_length("text")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
