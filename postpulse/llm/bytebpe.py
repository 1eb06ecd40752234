"""Byte-level BPE through sentencepiece, from nothing but a vocabulary of ranks.

A sentencepiece BPE model merges the adjacent pair whose piece scores highest. With
every byte mapped to a letter of its own, and each token scored by its negative rank,
that is byte-level BPE. The model file is written here field by field; its normaliser
changes nothing. Texts are first split by the vocabulary's pattern, and each match is
encoded separately. Decoding looks up the bytes of each id.

Null and empty texts have no ids. The ids of a text decode to exactly its bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.memory import kept

#: How the vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before something visible always starts a new match, so parts between such places can be looked up whole.
PARTS = re.compile(r" (?=\S)")
REMEMBERED = 1 << 19
#: Bytes become the 256 letters from U+0100 on.
LETTERS = {byte: 0x100 + byte for byte in range(256)}


def read_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file, base64 and rank on each line, in the order of their ranks."""
    pairs = [line.split() for line in lines.splitlines() if line]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float, or bytes."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece numbers are the tokens' ranks.

    Field numbers: model (1 piece, 2 trainer, 3 normaliser), piece (1 text, 2 score,
    3 type: 2 is unknown), trainer (3 type: 2 is BPE, 4 size, 40 unknown id), normaliser
    (1 name, 3 dummy prefix, 4 remove extra spaces, 5 escape spaces).
    """
    pieces = [field(1, field(1, letters(token).encode()) + field(2, float(-rank))) for rank, token in enumerate(tokens)]
    unknown = field(1, field(1, b"<unk>") + field(2, 0.0) + field(3, 2))
    trainer = field(3, 2) + field(4, len(tokens) + 1) + field(40, len(tokens))
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join([*pieces, unknown, field(2, trainer), field(3, normaliser)])


def letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(LETTERS)


class ByteEncoder:
    """Encodes texts and remembers the ids of parts that recur."""

    def __init__(self, ranks: bytes):
        tokens = read_ranks(ranks)
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, ranks: bytes) -> ByteEncoder:
        return kept((cls.__name__, hash(ranks)), lambda: cls(ranks))

    def encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        for match in self.pattern.findall(part):
            raw = match.encode()
            rank = self.whole.get(raw)
            ids += self.pieces.encode(letters(raw)) if rank is None else [rank]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *parts = PARTS.split(text)
        try:
            return self.encode_part(first) + b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known = dict(islice(self.known.items(), REMEMBERED // 2))  # frequent parts came first
        for part in set(parts):
            if part not in self.known:
                self.known[part] = self.encode_part(" " + part)
        return self.encode_part(first) + b"".join([self.known[part] for part in parts])


def encode_bytes(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids``: each whole text's token ids. ``ranks`` is the content of a rank file."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder.of(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found = [encoder.encode(x.as_py() or "") for x in part["text"]]
                bounds = np.cumsum([0, *(len(x) // 4 for x in found)])
                values = np.frombuffer(b"".join(found), np.int32)
                yield pa.record_batch([part["id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))],
                                      ["id", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, f"id {kind}, ids array<int>").withColumnRenamed("id", key)


def decode_bytes(tokens: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each id list stands for; null ids give null."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = np.array(read_ranks(shared.value), dtype=object)
        for lists in batches:
            yield lists.map(lambda found: b"".join(pieces[found]), na_action="ignore")

    return tokens.withColumn(into, decode(ids))
