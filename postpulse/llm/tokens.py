"""Token ids of whole texts by a public tokenizer file, fast where words recur.

The tokenizers this module serves split at white space before anything else, so a
text's ids are those of its space-separated parts, one after the other. Each part is
encoded once by the tokenizers library and then looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.memory import kept

#: Parts remembered per process before the later half is forgotten.
REMEMBERED = 1 << 19


class WordEncoder:
    """Encodes texts with a ``tokenizers`` BPE model that marks word ends and drops white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}
        self.stops = {stop: self.ids(stop).tobytes() for stop in ",."}
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The encoder of this process, so that tasks that follow each other share what it remembers."""
        return kept((cls.__name__, hash(definition)), lambda: cls(definition))

    def learn(self, parts: set[str]) -> None:
        """Encode the parts not known yet: a word and the comma or full stop behind it are separate to the model."""
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))  # frequent parts came first
        known, words, others = self.known, {}, []
        for part in parts:
            if part not in known:
                word = part[:-1] if part[-1] in ",." else part
                # Composition splits some letters into a letter and a mark, which the model takes for separate words.
                folded = (word if word.isascii() else normalize("NFC", word)).lower()
                if folded.isalpha():
                    words[part] = folded if word.isascii() else word
                else:
                    others.append(part)
        self.learn_words([word for word in set(words.values()) if word not in known])
        for part, word in words.items():
            known[part] = known[word] + self.stops[part[-1]] if part[-1] in ",." else known[word]
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[part] = np.array(found.ids, "<u4").tobytes()

    def learn_words(self, words: list[str]) -> None:
        """Encode words of letters only in one call; the token that ends a word says so in the vocabulary."""
        ids = self.ids(" ".join(words))
        ends = (np.flatnonzero(self.final[ids]) + 1).tolist()
        raw = ids.tobytes()
        self.known |= {word: raw[4 * a:4 * b] for word, a, b in zip(words, [0, *ends][:-1], ends, strict=True)}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            self.learn(set(parts))
        return b"".join([self.known[part] for part in parts])


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids``: each whole text's ids, then ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizers JSON file that the calling process can
    read. Strings that look like special tokens are ordinary text. Null reads as empty.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found = [encoder.encode(x.as_py() or "") + end for x in part["text"]]
                yield pa.record_batch([part["id"], pa.array(found, pa.binary())], ["id", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, f"id {kind}, ids binary").withColumnRenamed("id", key)
