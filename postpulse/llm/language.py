"""The language of texts, by how short each language's model can write them.

Every language has a context tree over bytes, as in prediction by partial matching (Cleary and
Witten, 1984, with the escape probabilities of Moffat, 1990). A byte is coded in its longest
known context; where it never followed that context, an escape is paid and the context gets one byte
shorter. Statistics are frozen after learning, so a byte's cost depends only on the bytes
before it, and the exact code length of a text is a sum of looked-up costs. The language
with the shortest code, plus the bits for its own share among the learned texts, wins.

Letters A-Z count as a-z, and each run of other ASCII characters as one space. Learning
counts byte strings in all texts that have a language. The trees keep the most frequent strings, as many
as ``MODEL_CELLS`` allows, which bounds what is broadcast. Texts that are null or have no letter,
and all texts if nothing was learned, are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.hashing import text_blocks
from postpulse.llm.storage import Scratch

#: Bytes of context at most.
ORDER = 4
#: Numbers in a model at most: kept strings times languages.
MODEL_CELLS = 1 << 22
#: Bytes that are looked at together.
SLICE = 1 << 17
SLOT_BITS = 21
UNKNOWN = "und"

_SYMBOLS = np.arange(256, dtype=np.uint8)
_SYMBOLS[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(128)]


def last_bytes(size: int) -> int:
    """The mask that cuts a packed string to its last ``size`` bytes."""
    return (1 << 8 * size) - 1


def byte_strings(texts: pa.Array | pa.ChunkedArray, order: int = ORDER) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte with the ``order`` bytes before it in its text, packed into one number, the byte itself lowest.

    Yields numbers, and for each row that they belong to, its number and where it begins among them.
    """
    for first, data, offsets in text_blocks(texts):
        symbols = _SYMBOLS[data]
        letters = symbols != ord(" ")
        keep = letters.copy()
        keep[1:] |= letters[:-1]
        firsts = offsets[:-1][offsets[:-1] < len(keep)]
        keep[firsts] = letters[firsts]
        places = np.concatenate([[0], np.cumsum(keep)])[offsets]
        symbols = symbols[keep]
        for a in range(0, len(symbols), SLICE):
            b, low = min(a + SLICE, len(symbols)), max(0, a - order)
            part = symbols[low:b].astype(np.int64)
            strings = part.copy()
            starts = places[np.searchsorted(places, low):np.searchsorted(places, b)] - low
            for back in range(1, order + 1):
                before = np.concatenate([np.zeros(back, np.int64), part[:-back]])[:len(part)]
                for after in range(back):
                    at = starts + after
                    before[at[at < len(part)]] = 0
                strings |= before << (8 * back)
            # Rows whose beginnings coincide are empty but for the last of them.
            row = np.searchsorted(places, a, "right") - 1
            rows = np.arange(row, np.searchsorted(places, b))
            rows = rows[places[rows + 1] > np.maximum(places[rows], a)]
            yield strings[a - low:], first + rows, np.maximum(places[rows], a) - a


def count_strings(docs: DataFrame, languages: list[str], order: int = ORDER) -> DataFrame:
    """``size, string, counts``: how often each byte string of 1 to ``order + 1`` bytes occurs, by language."""
    def count(batches):
        for batch in batches:
            for language in batch["_lang"].unique():
                texts = batch["_text"].filter(pc.equal(batch["_lang"], language))
                for strings, _, _ in byte_strings(texts, order):
                    found, n = np.unique(strings, return_counts=True)
                    yield pa.record_batch({"lang": pa.array([language.as_py()] * len(found), pa.string()),
                                           "string": pa.array(found), "n": pa.array(n)})

    longest = docs.mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    ends = F.array(*[F.col("string").bitwiseAND(last_bytes(size)) for size in range(1, order + 2)])
    return longest.select("lang", "n", F.posexplode(ends).alias("size", "string")).groupBy("size", "string").agg(
        F.array(*[F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)) for language in languages]).alias("counts"))


@dataclass(frozen=True)
class Tree:
    """All known strings of one length: what their last byte costs, and what it costs to leave their context."""

    strings: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @cached_property
    def slots(self) -> np.ndarray:
        """A place among the strings for each hash: where two share one, the search by halves finds the other."""
        slots = np.zeros(1 << SLOT_BITS, np.int32)
        slots[slot(self.strings)] = np.arange(len(self.strings))
        return slots

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each string is, and whether it is there at all."""
        at = self.slots.take(slot(wanted).view(np.int64))
        missed = np.flatnonzero(self.strings.take(at) != wanted)
        at[missed] = np.minimum(np.searchsorted(self.strings, wanted[missed]), len(self.strings) - 1)
        return at, self.strings.take(at) == wanted


def slot(strings: np.ndarray) -> np.ndarray:
    return (strings.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def grow(strings: np.ndarray, counts: np.ndarray, shorter: list[Tree]) -> Tree:
    """Costs in bits, a column per language, of strings (ascending) that occurred ``counts`` times."""
    contexts, starts = np.unique(strings >> 8, return_index=True)
    inside = np.repeat(np.arange(len(contexts)), np.diff(np.append(starts, len(strings))))
    seen = np.add.reduceat(counts, starts).astype(np.float64)
    kinds = np.add.reduceat((counts > 0).astype(np.float64), starts)
    with np.errstate(divide="ignore", invalid="ignore"):
        escapes = np.where(kinds > 0, -np.log2(kinds / (seen + kinds)), 0.0)
        costs = -np.log2(counts / (seen + kinds)[inside])
    # A string's own end is at least as frequent, so the tree of shorter strings has it.
    below = shorter[-1].costs[np.searchsorted(shorter[-1].strings, strings & last_bytes(len(shorter)))] if shorter else 8.0
    return Tree(strings, np.where(counts > 0, costs, escapes[inside] + below).astype(np.float32), contexts, escapes.astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the bits that naming each one takes, and their common trees from one byte up."""

    languages: list[str]
    prior: np.ndarray
    trees: list[Tree]

    def costs(self, strings: np.ndarray) -> np.ndarray:
        """Bits that each string's last byte takes after the bytes before it, a column per language."""
        at, known = self.trees[-1].find(strings & last_bytes(len(self.trees)))
        out, left = self.trees[-1].costs.take(at, axis=0), np.flatnonzero(~known)
        out[left] = self.escapes(strings[left], len(self.trees))
        for size in range(len(self.trees) - 1, 0, -1):
            at, known = self.trees[size - 1].find(strings[left] & last_bytes(size))
            out[left[known]] += self.trees[size - 1].costs[at[known]]
            left = left[~known]
            out[left] += self.escapes(strings[left], size)
        out[left] += 8
        return out

    def escapes(self, strings: np.ndarray, size: int) -> np.ndarray:
        """Bits for leaving the contexts of strings of ``size`` bytes; none where the context itself is unknown."""
        tree, wanted = self.trees[size - 1], (strings & last_bytes(size)) >> 8
        at = np.minimum(np.searchsorted(tree.contexts, wanted), len(tree.contexts) - 1)
        return np.where((tree.contexts[at] == wanted)[:, None], tree.escapes[at], np.float32(0))

    def code_lengths(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Bits that each whole text takes, a column per language."""
        bits = np.tile(self.prior, (len(texts), 1))
        for strings, rows, starts in byte_strings(texts, len(self.trees) - 1):
            bits[rows] += np.add.reduceat(self.costs(strings), starts, dtype=np.float64)
        return bits


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER,
                    cells: int = MODEL_CELLS) -> LanguageModel | None:
    """Fit the trees on every document that has a text and a language; None if there is none."""
    known = docs.select(F.col(lang).cast("string").alias("_lang"), F.col(text).cast("string").alias("_text")).where(
        "_lang IS NOT NULL AND _text IS NOT NULL")
    shares = {row["_lang"]: row["count"] for row in known.groupBy("_lang").count().collect()}
    languages = sorted(shares)
    if not languages:
        return None
    scratch = Scratch(docs.sparkSession, "languages")
    counted = scratch.save(count_strings(known, languages, order), "strings").withColumn(
        "level", F.floor(F.log2(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)) * 16))
    levels, kept, least = sorted(counted.groupBy("level").count().collect(), reverse=True), 0, None
    for row in levels:
        kept += row["count"]
        if least is not None and kept * len(languages) > cells:
            break
        least = row["level"]
    if least is None:
        return None
    found = counted.where(F.col("level") >= least).select("size", "string", "counts").toArrow()
    sizes, strings = found["size"].to_numpy(), found["string"].to_numpy()
    counts = np.asarray(found["counts"].combine_chunks().flatten()).reshape(-1, len(languages))
    trees = []
    for size in range(order + 1):
        at = np.flatnonzero(sizes == size)
        at = at[np.argsort(strings[at])]
        if not len(at):
            break
        trees.append(grow(strings[at], counts[at], trees))
    total = sum(shares.values())
    return LanguageModel(languages, np.array([-np.log2(shares[name] / total) for name in languages]), trees)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text", label: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of every whole text and its probability; columns of these names are replaced."""
    rest = [name for name in docs.columns if name not in (label, score)]
    if model is None:
        return docs.select(*rest, F.lit(UNKNOWN).alias(label), F.lit(0.0).alias(score))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        bits = model.code_lengths(pa.array(texts, pa.large_string(), from_pandas=True))
        share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        lettered = np.array([isinstance(one, str) and any(map(str.isalpha, one)) for one in texts], bool)
        names = np.array([*model.languages, UNKNOWN], object)
        return pd.DataFrame({"lang": names[np.where(lettered, bits.argmin(axis=1), -1)],
                             "score": np.where(lettered, share, 0.0)})

    found = docs.withColumn("_found", identify(F.col(text).cast("string")))
    return found.select(*rest, F.col("_found.lang").alias(label), F.col("_found.score").alias(score))
