"""Binary token files in which every document can be read on its own.

A file holds one Zstandard frame per document, in ascending key order, then an index:

    frames | keys int64[n] | frame ends int64[n] | token counts int64[n] | SHA-256 of the dictionary | n int64

All numbers are little-endian. The frames share a dictionary trained on token ids, kept
once beside the files; it makes short documents small although each is compressed
alone. Readers check its hash. A null or empty id list is a frame of no tokens. Rows of
equal key are kept, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.session import hadoop_path

#: About this many documents, drawn by a hash of their key, train the dictionary.
DICTIONARY_DOCUMENTS = 2_000
DICTIONARY_BYTES = 64 << 10
#: Of one document, at most this many bytes of ids go into the training of the dictionary.
DICTIONARY_SAMPLE_BYTES = 16 << 10
DICTIONARY_FILE = "dictionary.zstd"
LEVEL = 3


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for id arrays; empty where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def save_dictionary(spark: SparkSession, folder: str, dictionary: bytes) -> None:
    """Keep the dictionary beside the files that need it."""
    files, path = hadoop_path(spark, f"{folder}/{DICTIONARY_FILE}")
    out = files.create(path, False)
    out.write(bytearray(dictionary))
    out.close()


def load_dictionary(spark: SparkSession, folder: str) -> bytes:
    """The dictionary of the token files in ``folder``."""
    return bytes(spark.read.format("binaryFile").load(f"{folder}/{DICTIONARY_FILE}").head()["content"])


def write_token_files(tokens: DataFrame, folder: str, dictionary: bytes, key: str = "doc_id") -> DataFrame:
    """Write ``key, ids`` (sorted within partitions, which are ranges of keys) as one file per partition, and the dictionary.

    Returns ``file, first, documents, tokens`` per file. Every attempt of a task writes
    a file of its own, and only the files of attempts that succeeded are returned, so the
    result must be stored before it is used twice.
    """
    digest = hashlib.sha256(dictionary).digest()
    save_dictionary(tokens.sparkSession, folder, dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        context = TaskContext.get()
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}.tokens"
        keys, ends, counts, end = [], [], [], 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for number, ids in zip(batch["id"].to_pylist(), batch["ids"]):
                    ids = ids.as_py() or b""
                    frame = compressor.compress(ids)
                    out.write(frame)
                    end += len(frame)
                    keys.append(number), ends.append(end), counts.append(len(ids) // 4)
            out.write(np.array([keys, ends, counts], "<i8").tobytes() + digest + np.array([len(keys)], "<i8").tobytes())
        if keys:
            yield pa.record_batch([[name], [keys[0]], [len(keys)], [sum(counts)]], ["file", "first", "documents", "tokens"])

    return tokens.select(F.col(key).cast("long").alias("id"), "ids").mapInArrow(
        write, "file string, first long, documents long, tokens long")


def read_token_files(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """``key, start, ids`` of every document in ``files``; ``start`` counts the ids of all documents before it."""
    dictionary, tasks = load_dictionary(files.sparkSession, folder), int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = F.sum("tokens").over(Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    digest = hashlib.sha256(dictionary).digest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        source, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                with source.open_input_file(f"{root}/{name}") as file:
                    keys, ends, counts = read_index(file, digest)
                    starts = start + np.cumsum(counts) - counts
                    file.seek(0)
                    for at in range(0, len(keys), 500):
                        sizes = np.diff(ends[at:at + 500], prepend=ends[at - 1] if at else 0)
                        ids = [decompressor.decompress(file.read(int(size))) for size in sizes]
                        yield pa.record_batch([pa.array(keys[at:at + 500]), pa.array(starts[at:at + 500]),
                                               pa.array(ids, pa.binary())], ["id", "start", "ids"])

    # A given number of partitions is kept, however short the list of files is.
    return placed.repartition(tasks).mapInArrow(read, "id long, start long, ids binary").withColumnRenamed("id", key)


def read_index(file: pa.NativeFile, digest: bytes) -> np.ndarray:
    """Keys, frame ends and token counts of a token file."""
    size = file.size()
    file.seek(size - 40)
    found, count = file.read(32), int(np.frombuffer(file.read(8), "<i8")[0])
    if found != digest:
        raise ValueError("the token file was written with another dictionary")
    file.seek(size - 40 - 24 * count)
    return np.frombuffer(file.read(24 * count), "<i8").reshape(3, count)


def read_document(file: pa.NativeFile, dictionary: bytes, key: int) -> np.ndarray:
    """The ids of one document, read without its neighbours."""
    keys, ends, _ = read_index(file, hashlib.sha256(dictionary).digest())
    at = int(np.searchsorted(keys, key))
    if at == len(keys) or keys[at] != key:
        raise KeyError(key)
    begin = int(ends[at - 1]) if at else 0
    file.seek(begin)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared).decompress(file.read(int(ends[at]) - begin)), "<u4")
