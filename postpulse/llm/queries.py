"""The corpus operators applied to whole tables: each function takes ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.bytebpe import decode_bytes, encode_bytes
from postpulse.llm.conversations import RepairedConversations, text_digests
from postpulse.llm.jaccard import Similarity, similar_documents
from postpulse.llm.language import identify_languages, learn_languages
from postpulse.llm.licences import licence_notices
from postpulse.llm.neighbours import near_vectors
from postpulse.llm.packing import cut_tokens, pack
from postpulse.llm.repeats import remove_repeats
from postpulse.llm.storage import Scratch
from postpulse.llm.tokenfiles import (DICTIONARY_DOCUMENTS, DICTIONARY_SAMPLE_BYTES, read_token_files, train_dictionary,
                                      write_token_files)
from postpulse.llm.tokens import token_ids
from postpulse.llm.toxicity import score_toxicity, train_toxicity
from postpulse.llm.warc import read_archives, write_archives
from postpulse.llm.whitening import whiten


#: Tokens in a training sequence, and the token that ends a document.
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id"):
    """A fifth of all documents, by a hash of their id, from whose labels nothing is learned."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity: learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by nine tenths or more."""
    return similar_documents(table(spark, folder, "documents"), Similarity(size=3, percent=90))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document holds."""
    left = remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence, with a checksum of its token ids."""
    return pack_texts(table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    tokens = token_ids(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    pieces = cut_tokens(tokens, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = Scratch(docs.sparkSession, "packing").save(pieces, "pieces")
    return pack(pieces, SEQUENCE_TOKENS, ["doc_id", "start"])


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text they decode to, as digests."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as source:
        ranks = source.read()
    tokens = decode_bytes(encode_bytes(table(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files in ascending order, and list what the files hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scratch = Scratch(spark, "tokens")
    path, tokenizer = f"{scratch.folder}/files", tokenizer_file("word_bpe_49k.json")
    share = DICTIONARY_DOCUMENTS / max(1, docs.count())
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    samples = token_ids(drawn, tokenizer, END_OF_TEXT).select(F.substr("ids", F.lit(1), F.lit(DICTIONARY_SAMPLE_BYTES)))
    dictionary = train_dictionary([bytes(row[0]) for row in samples.collect()])
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = scratch.save(write_token_files(token_ids(ordered, tokenizer, END_OF_TEXT), path, dictionary), "list")
    return read_token_files(files, path).select(
        "doc_id", "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed WARC archives and list the records that these hold."""
    pages = table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    scratch = Scratch(spark, "archives")
    path = f"{scratch.folder}/files"
    archives = scratch.save(write_archives(pages, path), "list")
    return read_archives(archives, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more; the smallest id of each is kept."""
    return near_vectors(table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents: its line, family, probability and likeness to the family's templates."""
    return licence_notices(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 16 principal components, from entries in steps of 1/64 as whole numbers."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("_raw"))
    finite = rows.where(F.forall("_raw", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    return whiten(finite.select("vec_id", F.transform("_raw", lambda c: F.floor(c * 64) + 1_000_000).alias("vector")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents; the others are held out."""
    docs = table(spark, folder, "documents")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text for each ``conv_id`` of ``conversations``.

    Conversations without any turn have no faults, no edits and an empty text.
    """
    repaired = RepairedConversations(turns)
    found = repaired.audits.join(text_digests(repaired.turns), "conv", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return conversations.select("conv_id").distinct().join(found.withColumnRenamed("conv", "conv_id"), "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
