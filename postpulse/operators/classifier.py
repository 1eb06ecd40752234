"""A trained sentiment classifier: multinomial logistic regression in Spark ML.

Features come from the post text only: the lexicon's own evidence (its label and
polarity) plus a bag of the lexicon words the text contains, each marked when it
is negated. The model thus starts from the lexicon's decision and learns, per
word, where rater consensus departs from it; regularisation keeps it close to the
lexicon where the judgements give little evidence. Posts whose id is divisible by
five are held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.sentiment import LABELS, Lexicon
from postpulse.functions.text import lex_tokens
from postpulse.operators.counting import with_scores

# Label order fixed as class indices 0, 1, 2.
CLASS_LABELS = list(LABELS)
HOLDOUT_MODULUS = 5


def features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``polarity``, ``lexicon_label``, ``lexicon_index`` and ``lexicon_words`` from ``text``.

    ``lexicon_words`` lists the matched lexicon words, prefixed ``not_`` when negated.
    """
    if not isinstance(lexicon, Lexicon):
        raise ValueError("the classifier's word features need a lexicon within the dictionary bound")
    scored = with_scores(df, lexicon).withColumnRenamed("label", "lexicon_label")
    scored = scored.withColumn("_toks", lex_tokens(F.col("clean")))
    matched = F.filter(lexicon.hits(F.col("_toks")), lambda h: h["weight"].isNotNull())
    words = F.transform(matched, lambda h: F.concat(
        F.when(h["negated"], F.lit("not_")).otherwise(F.lit("")), h["term"]))
    return scored.withColumn("lexicon_words", words).withColumn(
        "lexicon_index", F.array_position(F.array(*[F.lit(x) for x in CLASS_LABELS]),
                                          F.col("lexicon_label")) - 1).drop("_toks")


def _target(df: DataFrame) -> DataFrame:
    return df.withColumn("target", (F.array_position(
        F.array(*[F.lit(x) for x in CLASS_LABELS]), F.col("consensus")) - 1).cast("double"))


def split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.col("post_id") % HOLDOUT_MODULUS == 0
    return examples.where(~test), examples.where(test)


def train(examples: DataFrame, lexicon: Lexicon) -> PipelineModel:
    """Fit on the training split of ``examples`` (``post_id, text, consensus``)."""
    train_rows, _ = split(examples)
    data = _target(features(train_rows, lexicon))
    stages = [
        OneHotEncoder(inputCol="lexicon_index", outputCol="lexicon_vec", dropLast=False,
                      handleInvalid="keep"),
        CountVectorizer(inputCol="lexicon_words", outputCol="word_counts", minDF=1),
        VectorAssembler(inputCols=["lexicon_vec", "polarity", "word_counts"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="target", family="multinomial",
                           maxIter=100, regParam=0.1, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(data)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``label`` and ``confidence`` (the model's probability of that label)."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features(posts, lexicon))
    probs = vector_to_array(F.col("probability"))
    return scored.select(*posts.columns, F.element_at(F.array(*[F.lit(x) for x in CLASS_LABELS]),
                                                      F.col("prediction").cast("int") + 1).alias("label"),
                         F.array_max(probs).alias("confidence"))


def evaluate(model: PipelineModel, examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row: split sizes, held-out accuracy, macro F1 and the lexicon's accuracy."""
    train_rows, test_rows = split(examples)
    predicted = score(model, test_rows, lexicon).withColumnRenamed("label", "predicted")
    predicted = predicted.join(features(test_rows, lexicon).select("post_id", "lexicon_label"), "post_id")
    per_class = []
    for lab in CLASS_LABELS:
        tp = F.count(F.when((F.col("predicted") == lab) & (F.col("consensus") == lab), 1))
        fp = F.count(F.when((F.col("predicted") == lab) & (F.col("consensus") != lab), 1))
        fn = F.count(F.when((F.col("predicted") != lab) & (F.col("consensus") == lab), 1))
        per_class.append(F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0)))
    metrics = predicted.agg(
        F.count(F.lit(1)).alias("test_posts"),
        F.avg((F.col("predicted") == F.col("consensus")).cast("double")).alias("accuracy"),
        (sum(per_class, F.lit(0.0)) / len(CLASS_LABELS)).alias("macro_f1"),
        F.avg((F.col("lexicon_label") == F.col("consensus")).cast("double")).alias("baseline_accuracy"))
    train_count = train_rows.agg(F.count(F.lit(1))).scalar()
    return metrics.select(train_count.cast("long").alias("train_posts"), F.col("test_posts").cast("long"),
                          "accuracy", "macro_f1", "baseline_accuracy")
