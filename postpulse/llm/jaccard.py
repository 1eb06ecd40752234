"""Similarity join of documents by the Jaccard index of their word n-gram sets.

The join is size-aware (after Deng, Tao and Li, 2018, "Overlap set similarity joins
with theoretical guarantees"). Two sets that reach the threshold must share a number
of n-grams that follows from their sizes:

* Small sets enumerate all their subsets of that number; partners share one.
* Large sets are looked up in inverted lists. A set is listed under its rarest
  n-grams only, as many as guarantee that two partners meet in one list.

The size that parts small from large is where the two together cost least, given how
many documents have each size. Most candidates share too little: n-grams counted in a few
buckets bound from above how many two sets can share, which settles them from short
digests. The rest are compared exactly, from whole texts.

No list is expanded into all its pairs. First every member is compared with the
list's first one, which joins copies and near copies into components; after that only
members of different components are compared, which finds every link that is left.

Texts that are null, empty or without words have no n-grams and link with nothing.
A text of fewer words than ``size`` has its whole word sequence as its only n-gram.
Rows with equal n-gram sets are linked without comparison. N-grams are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.hashing import (ASCII_SPACE, byte_table, mix, shingle_hashes, shingle_sets, text_blocks,
                                   word_hashes)
from postpulse.llm.memory import tidy
from postpulse.llm.storage import Scratch
from postpulse.operators.graph import connected_components

#: N-gram frequencies are counted in this many hash buckets; they only decide in which order n-grams are listed.
FREQUENCY_BITS = 20
SLICE = 1 << 14
#: Largest set size for which subsets are considered at all.
LARGEST_SMALL = 40
#: A listed n-gram costs as much as this many subsets, because what it finds has yet to be compared.
LISTING_COST = 4


@dataclass(frozen=True)
class Similarity:
    """Sets of ``size``-word n-grams are linked when 100 * intersection >= ``percent`` * union."""

    size: int = 5
    percent: int = 80

    def partner_sizes(self, n: int) -> range:
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def overlap(self, n: int, m: int) -> int:
        """The least intersection of linked sets of sizes ``n`` and ``m``."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def listed(self, n: int) -> int:
        """Under how many of its rarest n-grams a set is listed."""
        return n - -(-self.percent * n // 100) + 1

    def subset_sizes(self, n: int, largest: int) -> set[int]:
        return {self.overlap(n, m) for m in self.partner_sizes(n) if m <= largest}

    def boundary(self, documents_by_size: np.ndarray) -> int:
        """The largest size of sets that enumerate subsets, by least total cost."""
        def cost(largest: int) -> int:
            small = sum(int(count) * comb(n, o) for n, count in enumerate(documents_by_size[:largest + 1]) if n
                        for o in self.subset_sizes(n, largest))
            return small + sum(int(count) * self.listed(n) * LISTING_COST
                               for n, count in enumerate(documents_by_size) if n > largest)
        return min(range(len(documents_by_size)), key=cost)


def subset_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """One hash for each subset of ``size`` values, whatever their order."""
    left_out = np.array(list(combinations(range(len(values)), len(values) - size)), dtype=np.int64)
    spread = mix(values)
    total = spread.sum(keepdims=True) + np.uint64(size)
    return mix(total - spread[left_out].sum(axis=1, dtype=np.uint64))


def bucket_counts(grams: np.ndarray) -> bytes:
    """How many of a set's n-grams fall in each bucket of hashes: one byte for each two to four n-grams."""
    bits = max(4, (max(1, len(grams)) - 1).bit_length() - 2)
    return np.minimum(np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def most_shared(first: bytes, second: bytes) -> int:
    """An upper bound of the intersection of two sets, from their buckets; a full byte stands for any number."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (first, second))
    a, b = (np.where(x == 255, 1 << 40, x) for x in (a, b))
    buckets = min(len(a), len(b))
    return int(np.minimum(a.reshape(buckets, -1).sum(axis=1), b.reshape(buckets, -1).sum(axis=1)).sum())


def corpus_statistics(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram frequencies over all texts, and how many texts have 0 .. ``LARGEST_SMALL`` n-grams."""
    def count(batches):
        table = byte_table(ASCII_SPACE)
        frequency = np.zeros(1 << FREQUENCY_BITS, np.int64)
        sizes = np.zeros(SLICE, np.int64)
        for batch in tidy(batches):
            for _, data, offsets in text_blocks(batch["text"]):
                grams, bounds = shingle_hashes(*word_hashes(data, offsets, table), size)
                np.add.at(frequency, (grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
                found = np.diff(bounds)
                sizes[:LARGEST_SMALL + 1] += np.bincount(found[found <= LARGEST_SMALL], minlength=LARGEST_SMALL + 1)
        slices = [*frequency.reshape(-1, SLICE), sizes]
        yield pa.record_batch([pa.array(range(len(slices)), pa.int32()),
                               pa.array([x.astype(np.int64).tobytes() for x in slices], pa.binary())], ["slice", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum((np.frombuffer(x.as_py(), np.int64) for x in parts["counts"]), np.zeros(SLICE, np.int64))
        return pa.table({"slice": parts["slice"][:1].cast(pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, counts binary"
    rows = texts.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    slices = {row["slice"]: np.frombuffer(row["counts"], np.int64) for row in rows}
    last = (1 << FREQUENCY_BITS) // SLICE
    if not slices:
        return np.zeros(1 << FREQUENCY_BITS, np.uint32), np.zeros(LARGEST_SMALL + 1, np.int64)
    frequency = np.concatenate([slices[i] for i in range(last)])
    return np.minimum(frequency, 0xFFFFFFFF).astype(np.uint32), slices[last][:LARGEST_SMALL + 1]


def gram_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``id, n, same, buckets, listed, tokens``: set size, a hash and bucket counts of the set, and the keys under which partners meet.

    The first ``listed`` tokens are n-grams, rarest first; the others stand for subsets.
    """
    frequency, sizes = corpus_statistics(docs.select("text"), similarity.size)
    largest = similarity.boundary(sizes)
    shared = docs.sparkSession.sparkContext.broadcast(frequency)
    least_listed = similarity.partner_sizes(largest + 1).start

    def rarest(grams: np.ndarray) -> np.ndarray:
        order = np.argsort(shared.value[grams >> np.uint64(64 - FREQUENCY_BITS)], kind="stable")
        return grams[order[:similarity.listed(len(grams)) if len(grams) >= least_listed else 0]]

    def subsets(grams: np.ndarray) -> list[np.ndarray]:
        sizes = similarity.subset_sizes(len(grams), largest) if 0 < len(grams) <= largest else ()
        return [subset_hashes(grams, size) for size in sorted(sizes)]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(ASCII_SPACE)
        for batch in tidy(batches):
            counts, same, buckets, listed, keys = [], [], [], [], []
            for grams in shingle_sets(batch["text"], similarity.size, table):
                counts.append(len(grams))
                same.append(mix(grams).sum(dtype=np.uint64))
                buckets.append(bucket_counts(grams))
                listed.append(len(rare := rarest(grams)))
                keys.append(np.concatenate([rare, *subsets(grams)]).view(np.int64))
            lengths = np.cumsum([0, *map(len, keys)])
            yield pa.record_batch(
                [batch["id"], pa.array(counts, pa.int32()), pa.array(mix(np.array(same, np.uint64)).view(np.int64)),
                 pa.array(buckets, pa.binary()), pa.array(listed, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))],
                ["id", "n", "same", "buckets", "listed", "tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {kind}, n int, same bigint, buckets binary, listed int, tokens array<bigint>")


def possible(pairs: DataFrame, profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose bucket counts leave room for a link."""
    def kept(batches):
        for batch in batches:
            sizes = zip(*(batch[name].to_pylist() for name in ("n_a", "n_b", "buckets_a", "buckets_b")))
            yield batch.select(["a", "b"]).filter(pa.array(
                [most_shared(x, y) >= similarity.overlap(n, m) for n, m, x, y in sizes], pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("buckets").alias(f"buckets_{end}")), end)
    return pairs.mapInArrow(kept, pairs.select("a", "b").schema)


def compare(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of ``pairs`` (``a, b``) that are linked, found from the whole texts of both."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(named, "id")

    def linked(batches):
        table = byte_table(ASCII_SPACE)
        for batch in tidy(batches):
            sets = zip(shingle_sets(batch["text_a"], similarity.size, table),
                       shingle_sets(batch["text_b"], similarity.size, table))
            shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            kept = pa.array([100 * both >= similarity.percent * (total - both) for both, total in shared], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(linked, pairs.schema)


def similar_documents(docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row: its set size and the smallest key reachable by links."""
    scratch = Scratch(docs.sparkSession, "jaccard")
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    profiles = scratch.save(gram_profiles(docs, similarity), "profiles")
    fits = f"100 * least(n, other_n) >= {similarity.percent} * greatest(n, other_n)"

    first = scratch.save(profiles.where("n > 0").groupBy("n", "same").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "equal")
    equal = scratch.save(profiles.select("id", "n", "same").join(first, ["n", "same"]).where("id > first").select(
        F.col("first").alias("a"), F.col("id").alias("b")), "copies")

    listed = profiles.join(equal.select(F.col("b").alias("id")), "id", "left_anti").select(
        "id", "n", "listed", F.posexplode("tokens").alias("place", "token")).select(
        "id", "n", "token", F.when(F.col("place") < F.col("listed"), F.col("place")).alias("place"))
    heads = scratch.save(listed.groupBy("token").agg(
        F.min(F.struct("id", "n")).alias("head"), F.count("*").alias("members")).where("members > 1"), "heads")
    lists = scratch.save(listed.join(heads.select("token", "head"), "token"), "lists")
    stars = lists.select("id", "n", F.col("head.id").alias("head"), F.col("head.n").alias("other_n")).where(
        f"id > head AND {fits}").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    stars = scratch.save(stars, "stars")
    links = scratch.save(compare(scratch.save(possible(stars, profiles, similarity), "possible"), docs, similarity), "links")
    scratch.drop("heads", "possible")
    components = scratch.save(connected_components(links, "a", "b"), "components")

    members = lists.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "token", "id", "n", "place", F.coalesce("component", "id").alias("component"))
    members = scratch.save(members, "members")
    scratch.drop("lists", "components")
    mixed = scratch.save(members.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token"), "mixed")
    open_lists = scratch.save(members.join(mixed, "token"), "open")
    scratch.drop("members", "mixed")
    others = open_lists.select("token", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "component")))
    # Of n-grams in the same order, no more can be shared than follow the one under which two sets meet.
    reachable = (f"(100 + {similarity.percent}) * (1 + least(n - 1 - place, other_n - 1 - other_place)) "
                 f">= {similarity.percent} * (n + other_n)")
    across = open_lists.join(others, "token").where(
        f"component < other_component AND {fits} AND coalesce({reachable}, true)").select(
        F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    across = scratch.save(possible(across.join(stars, ["a", "b"], "left_anti"), profiles, similarity), "across")
    scratch.drop("open", "stars")
    more = scratch.save(compare(across, docs, similarity), "more")

    classes = connected_components(links.union(more).union(equal), "a", "b")
    return profiles.select("id", F.col("n").cast("long").alias("n_shingles")).join(
        classes.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
