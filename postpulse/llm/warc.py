"""WARC archives with a shared Zstandard dictionary, written and read in parallel.

An archive begins with a skippable frame that holds the dictionary, trained on archived
payloads; every record after it is a frame of its own, so readers can start at any
record. A payload that occurs more than once is stored once: one page is a ``response``,
the others are ``revisit`` records that name it.

Null payloads are empty. Of pages with equal payloads of at least ``least_bytes`` bytes,
the one with the largest id is the response; shorter payloads are always stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import Scratch

#: The first of the magic numbers for skippable frames that announce a dictionary.
DICTIONARY_FRAME = bytes.fromhex("5D2A4D18")
#: About this many payloads, drawn by a hash of their id, train the dictionary.
DICTIONARY_PAGES = 500
DICTIONARY_BYTES = 64 << 10
#: Revisits of one payload are spread over this many keys when they look for their response.
SALTS = 64
LEVEL = 3
SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def record(page: dict, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has no block."""
    block = page["payload"] if page["record_type"] == "response" else b""
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "X-Payload-Length": page["payload_bytes"],
    }
    if page["refers_to"] is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    headers |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` (``page_id, url, payload``) with sizes, digests, and which page holds each payload."""
    sized = pages.withColumn("payload_bytes", F.length("payload").cast("long")).withColumn("payload_digest", F.sha1("payload"))
    scratch = Scratch(pages.sparkSession, "payloads")
    kept = scratch.save(sized.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("pages")).where("pages > 1"), "holders")
    spread = kept.select("payload_digest", "payload_bytes", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = sized.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(
        spread, ["payload_digest", "payload_bytes", "salt"], "left")
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    return found.withColumn("refers_to", refers_to).withColumn(
        "record_type", F.when(refers_to.isNull(), "response").otherwise("revisit")).drop("holder", "salt")


def payload_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on a bounded draw of payloads; empty where there is too little to learn from."""
    share = DICTIONARY_PAGES / max(1, pages.count())
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        F.substr("payload", F.lit(1), F.lit(DICTIONARY_BYTES)))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(row[0]) for row in drawn.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 1000) -> DataFrame:
    """Write one archive per partition of ``page_id, url, payload``; returns ``file, records``.

    Only the files of task attempts that succeeded are returned, so the result must be
    stored before it is used twice.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("payload"), F.lit(b"")).alias("payload"))
    dictionary = payload_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        context, records = TaskContext.get(), 0
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}.warc.zst"
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
            for batch in batches:
                for page in batch.to_pylist():
                    out.write(compressor.compress(record(page, date)))
                    records += 1
        yield pa.record_batch([[name], [records]], ["file", "records"])

    return with_revisits(pages, least_bytes).mapInArrow(write, "file string, records long")


def read_records(source: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive, one by one, with the dictionary that it begins with."""
    if source.read(4) != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = source.read(int.from_bytes(source.read(4), "little"))
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    frame, raw, left = decompressor.decompressobj(), [], b""
    while left or (left := source.read(1 << 20)):
        raw.append(frame.decompress(left))
        left = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield parse(b"".join(raw))
            frame, raw = decompressor.decompressobj(), []


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in ``file``: its page, type, reference, and the payload's size and digest.

    Stored payloads are checked against their digest.
    """
    def page(name: str) -> int:
        return int(name.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        names = [field.strip().split(" ")[0] for field in SCHEMA.split(",")]
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}") as source:
                    for headers, block in read_records(source):
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        stored = headers["WARC-Type"] == "response"
                        if stored and hashlib.sha1(block).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                        rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                     None if stored else page(headers["WARC-Refers-To"]),
                                     len(block) if stored else int(headers["X-Payload-Length"]), digest))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    # A given number of partitions is kept, however short the list of files is.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("file").repartition(tasks).mapInArrow(read, SCHEMA)
