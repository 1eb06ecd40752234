"""Toxicity scores from a sparse linear model learned online.

The model is logistic regression over hashed word unigrams, bigrams and one-word
skip-grams, fitted by FTRL-Proximal (McMahan et al., 2013, "Ad click prediction: a
view from the trenches"). Every coordinate has its own learning rate, and the L1
term keeps almost all weights at exactly zero, so the fitted model is a short list
of (feature, weight) that is broadcast to the scoring tasks.

Null and empty texts have no features; their score is that of the intercept alone.
Rows whose label is null are not learned from. Repeated rows count as often as they
occur. Without any labelled row the model is empty and every score is 0: nothing is
known to be toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.hashing import (ASCII_NON_WORD, byte_table, mix, shingle_hashes, stem_hashes, text_blocks,
                                   word_hashes)
from postpulse.llm.memory import tidy

FEATURE_BITS = 22
#: The most labelled rows (in expectation) that a model is fitted on: they are drawn by hash when there are more.
TRAINING_ROWS = 20_000
#: Words also count by their first bytes, which joins the inflected forms of a word.
STEM_BYTES = 5


def document_features(texts: pa.Array | pa.ChunkedArray, bits: int = FEATURE_BITS) -> Iterator[np.ndarray]:
    """Each text's distinct hashed unigrams (whole and stemmed), bigrams and skip-grams (a word and the next but one)."""
    table = byte_table(ASCII_NON_WORD)
    shift = np.uint64(64 - bits)
    for _, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets, table)
        stems = stem_hashes(data, offsets, table, STEM_BYTES)
        pairs, pair_bounds = shingle_hashes(words, bounds, 2)
        skips = mix(words[:-2] * np.uint64(3) + words[2:] * np.uint64(5))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            grams = [words[a:b], stems[a:b], pairs[pair_bounds[i]:pair_bounds[i + 1]], skips[a:max(a, b - 2)]]
            yield np.unique(np.concatenate(grams) >> shift).astype(np.uint32)


@dataclass(frozen=True)
class SparseModel:
    """The features with non-zero weight, ascending, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int = FEATURE_BITS

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits, np.float32)
        out[self.features] = self.weights
        return out


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner: step size ``alpha``, its smoothing ``beta``, and the two penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    epochs: int = 4

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, bits: int = FEATURE_BITS) -> SparseModel:
        """Learn from rows one by one, in the order given, ``epochs`` times over."""
        bias = 1 << bits
        z, n = np.zeros(bias + 1), np.zeros(bias + 1)
        for _ in range(self.epochs):
            for row, label in zip(rows, labels):
                parts = [(at, np.sqrt(n[at])) for at in (row, slice(bias, None))]
                weights = [self.weights(z[at], root, l1) for (at, root), l1 in zip(parts, (self.l1, 0.0))]
                margin = weights[0].sum() + weights[1].sum()
                gradient = 1 / (1 + np.exp(-np.clip(margin, -35, 35))) - label
                for (at, root), w in zip(parts, weights):
                    grown = np.sqrt(root * root + gradient * gradient)
                    z[at] += gradient - (grown - root) / self.alpha * w
                    n[at] = grown * grown
        seen = np.flatnonzero(n[:bias])
        w = self.weights(z[seen], np.sqrt(n[seen]), self.l1)
        intercept = self.weights(z[bias:], np.sqrt(n[bias:]), 0.0)[0]
        return SparseModel(seen[w != 0].astype(np.uint32), w[w != 0].astype(np.float32), float(intercept), bits)

    def weights(self, z: np.ndarray, root: np.ndarray, l1: float) -> np.ndarray:
        """Weights for the sums ``z`` and the gradients' length so far; only the intercept goes without ``l1``."""
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((self.beta + root) / self.alpha + self.l2))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                   text: str = "text", learner: Ftrl = Ftrl(), max_rows: int = TRAINING_ROWS) -> SparseModel:
    """Fit the model on the texts of ``docs`` that ``labels`` judges: 1 toxic, 0 clean.

    At most about ``max_rows`` judged rows are learned from. Where there are more,
    a hash of the key draws them, so the same tables always give the
    same model. That bound lets the keys be broadcast, which leaves the texts where
    they are. Features are extracted in parallel, then one task learns from them.
    """
    judged = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"), F.xxhash64(key).alias("_draw"))
    share = min(1.0, max_rows / max(1, judged.count()))
    drawn = judged.where(F.pmod("_draw", F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text")).join(
        F.broadcast(drawn), "_key").select("_draw", "_label", "_text")

    def extract(batches):
        for batch in tidy(batches):
            found = [row.tobytes() for row in document_features(batch["_text"])]
            yield pa.record_batch([batch["_draw"], batch["_label"], pa.array(found, pa.binary())],
                                  ["draw", "label", "features"])

    def learn(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table.select(["draw", "label"]), [("draw", "ascending"), ("label", "ascending")])
        # Views of the column's own memory, so that no row is copied.
        rows = [np.frombuffer(row.as_buffer(), np.uint32) for part in table["features"].chunks for row in part]
        model = learner.fit([rows[i] for i in order.to_pylist()], table["label"].take(order).to_numpy())
        return pa.table({"features": pa.array([model.features.tobytes()], pa.binary()),
                         "weights": pa.array([model.weights.tobytes()], pa.binary()),
                         "intercept": [model.intercept]})

    fitted = rows.mapInArrow(extract, "draw long, label double, features binary").groupBy().applyInArrow(
        learn, "features binary, weights binary, intercept double").collect()
    if not fitted:
        return SparseModel(np.zeros(0, np.uint32), np.zeros(0, np.float32), -np.inf)
    return SparseModel(np.frombuffer(fitted[0]["features"], np.uint32),
                       np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["intercept"])


def score_toxicity(docs: DataFrame, model: SparseModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the model's probability that the whole text is toxic; a column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, intercept = shared.value.dense(), shared.value.intercept
        for texts in tidy(batches):
            rows = document_features(pa.array(texts, pa.string(), from_pandas=True))
            margins = np.array([intercept + float(weights[row].sum()) for row in rows])
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -35, 35))), dtype="float64")

    return docs.withColumn(score, probability(F.col(text).cast("string")))
