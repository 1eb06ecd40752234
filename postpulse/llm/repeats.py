"""Removal of strings that repeat an earlier document, found in a collection's suffix order.

Segments that can hold a repeated string are brought together by key (``segments``).
For each group of them, the Burrows-Wheeler transform of the whole collection is built
column by column (after Bauer, Cox and Rosone, 2013, "Lightweight algorithms for
constructing and inverting the BWT of string collections"): every round puts one more
symbol in front of the current suffix of each string and inserts the longer suffixes
into the order. Between rounds the transform lies in files, which are read and written
from front to back. Suffixes that begin with the same ``length`` bytes end up side by
side, so the smallest document of each such run is known.

Texts are compared as UTF-8 bytes; matches never cross documents and are judged on the
input. Null and empty texts, and texts shorter than ``length``, keep everything. Of
equal rows of text, the one with the smallest key stays whole. Keys are integers. Rows
whose key is null have no place in that order: they stay whole, and nothing is removed
for their sake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.hashing import BLOCK_BYTES, mix, text_blocks
from postpulse.llm.memory import with_room
from postpulse.llm.segments import MOST_WINDOWS, byte_gram_hashes, segments
from postpulse.session import run_dir

#: Text that one group of documents or segments is cut for; a task holds one group at a time.
GROUP_BYTES = 8 << 20
#: Stands for "no symbol left"; UTF-8 never uses this byte.
END = 0xFF


def spread(keys: np.ndarray, groups: int) -> np.ndarray:
    """A group number for every 64-bit key. The keys are minima, so they are spread anew."""
    return ((mix(keys) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)


def by_group(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of each group, in their order."""
    order = np.argsort(groups, kind="stable")
    bounds = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1)) if len(order) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield int(groups[order[a]]), [column[order[a:b]] for column in columns]


def packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """One row per group: its number, then each column's values as bytes."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(columns[0], pa.int32())] + [
        pa.array([x if isinstance(x, bytes) else x.tobytes() for x in column], pa.binary()) for column in columns[1:]], names)


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]] or [np.zeros(0, kind)])


class Transform:
    """The transform of a growing suffix order: per suffix, in order, the symbol before it, where it starts in the
    concatenated text, and whether it shares ``length`` bytes with the suffix above."""

    COLUMNS = {"before": np.uint8, "start": np.int32, "shared": np.uint8}

    def __init__(self, files: FileSystem, folder: str):
        self.files, self.folder, self.round = files, folder, 0
        files.create_dir(folder)

    def write(self, **columns: np.ndarray) -> None:
        self.round += 1
        with self.files.open_output_stream(f"{self.folder}/{self.round}") as out:
            for name, kind in self.COLUMNS.items():
                out.write(np.ascontiguousarray(columns[name], kind))
        if self.round > 1:
            self.files.delete_file(f"{self.folder}/{self.round - 1}")

    def read(self, rows: int) -> list[np.ndarray]:
        with self.files.open_input_stream(f"{self.folder}/{self.round}") as source:
            return [np.frombuffer(source.read(rows * np.dtype(kind).itemsize), kind) for kind in self.COLUMNS.values()]

    def close(self) -> None:
        self.files.delete_dir(self.folder)


def suffix_order(text: np.ndarray, ends: np.ndarray, length: int, transform: Transform) -> tuple[np.ndarray, np.ndarray]:
    """Start and ``shared`` flag of every suffix, in the order of the whole collection.

    ``text`` holds the strings one after the other, each followed by ``END`` at one of the places ``ends``.
    """
    begins = np.concatenate([[0], ends[:-1] + 1])
    rows = len(ends)
    transform.write(before=text[ends - 1], start=ends, shared=np.zeros(rows))
    active, at = np.arange(rows), np.arange(rows)
    reach = np.arange(length)
    taken = 0
    while len(active):
        before, start, shared = transform.read(rows)
        taken += 1
        # A suffix keeps its place among those that get the same symbol in front.
        order = np.argsort(before, kind="stable")
        rank = np.empty(rows, np.int64)
        rank[order] = np.arange(rows)
        places = len(ends) + rank[at]
        rows += len(active)
        old = np.ones(rows, bool)
        old[places] = False
        grown = [np.empty(rows, kind) for kind in Transform.COLUMNS.values()]
        for column, values in zip(grown, (before, start, shared)):
            column[old] = values
        begin = ends[active] - taken
        more = begin > begins[active]
        grown[0][places] = np.where(more, text[begin - 1], END)
        grown[1][places] = begin
        grown[2][places] = 0
        if taken >= length:
            # Only suffixes of the sought length can share it; the new ones and those below them have a new neighbour.
            touched = np.unique(np.concatenate([places, np.minimum(places + 1, rows - 1)]))
            upper, lower = grown[1][touched - 1], grown[1][touched]
            grown[2][touched] = 0
            fits = np.flatnonzero(np.maximum(upper, lower) + length <= len(text))
            same = fits[text[upper[fits]] == text[lower[fits]]]
            for chunk in np.array_split(same, len(same) // 65536 + 1):
                equal = (text[upper[chunk, None] + reach] == text[lower[chunk, None] + reach]).all(axis=1)
                whole = room(upper[chunk], ends) >= length
                whole &= room(lower[chunk], ends) >= length
                grown[2][touched[chunk]] = equal & whole
        transform.write(**dict(zip(Transform.COLUMNS, grown)))
        active, at = active[more], places[more]
    _, start, shared = transform.read(rows)
    return start, shared.astype(bool)


def room(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes from each start to the end of its string; an empty suffix has none."""
    return ends[np.searchsorted(ends, starts)] - starts


def joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings one after the other, each followed by ``END``, and the places of those."""
    text = np.frombuffer(b"".join(x + bytes([END]) for x in strings), np.uint8)
    return text, np.flatnonzero(text == END)


def candidate_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the parts of strings whose windows may occur in another string as well, by hash.

    Every string has at least ``length`` bytes.
    """
    if len(text) <= length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Hashes are made and looked up block by block: only the hashes themselves span the whole text.
    hashes = np.empty(len(text) - length + 1, np.uint64)
    blocks = range(0, len(hashes), BLOCK_BYTES)
    for a in blocks:
        hashes[a:a + BLOCK_BYTES] = byte_gram_hashes(text[a:a + BLOCK_BYTES + length - 1], length)
    several = np.zeros(len(hashes) + 1, np.int8)
    several[np.concatenate([[0], ends[:-1] + 1])] = 1
    several[ends - length + 1] = -1
    inside = np.cumsum(several[:-1], dtype=np.int8) > 0
    values = hashes[inside]
    values.sort()
    repeated = np.unique(values[1:][values[1:] == values[:-1]])
    del values
    likely = np.zeros(1 << 20, bool)
    likely[repeated >> np.uint64(44)] = True
    several[:] = 0
    for a in blocks:
        block = hashes[a:a + BLOCK_BYTES]
        at = np.flatnonzero(likely[block >> np.uint64(44)] & inside[a:a + BLOCK_BYTES])
        several[a + at] = repeated[np.minimum(np.searchsorted(repeated, block[at]), len(repeated) - 1)] == block[at]
    edges = np.diff(several, prepend=0)
    starts = np.flatnonzero(edges > 0)
    return starts, np.flatnonzero(edges < 0) - starts + length - 1


def earliest_documents(strings: list[bytes], documents: np.ndarray, length: int, transform: Transform) -> np.ndarray:
    """For each string and each window in it, the smallest of the ``documents`` that hold the window.

    ``documents`` has the smallest document of each string; the strings are distinct.
    Only the parts that may occur in several strings are put in order: other windows
    are in no other string.
    """
    text, ends = joined(strings)
    begins = np.concatenate([[0], ends[:-1] + 1])
    windows = ends - begins - length + 1
    out = np.where(np.arange(MOST_WINDOWS) < windows[:, None], documents[:, None], np.iinfo(np.int64).max)
    starts, sizes = candidate_runs(text, ends, length)
    if not len(starts):
        return out
    raw, number = text.tobytes(), {}
    which = np.array([number.setdefault(raw[a:a + n], len(number)) for a, n in zip(starts.tolist(), sizes.tolist())])
    holder = np.searchsorted(ends, starts)
    first = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(first, which, documents[holder])

    part, part_ends = joined(list(number))
    start, shared = suffix_order(part, part_ends, length, transform)
    owner = np.searchsorted(part_ends, start)
    whole = part_ends[owner] - start >= length
    start, shared, owner = start[whole], shared[whole], owner[whole]
    runs = np.flatnonzero(~shared)
    least = np.full(len(part), np.iinfo(np.int64).max)
    least[start] = np.repeat(np.minimum.reduceat(first[owner], runs), np.diff(np.append(runs, len(start))))

    counts = sizes - length + 1
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    part_begins = np.concatenate([[0], part_ends[:-1] + 1])
    out[np.repeat(holder, counts), np.repeat(starts - begins[holder], counts) + nth] = least[
        np.repeat(part_begins[which], counts) + nth]
    return out


def in_order(texts: pa.Table) -> pa.Table:
    """The rows of a part as every step numbers them."""
    return texts.sort_by([("id", "ascending"), ("text", "ascending")])


class Occurrences:
    """The segments of a part's texts whose key is among ``marked``, in order: ``row``, ``start`` in the text, ``count`` of
    windows, ``key``, and ``which`` of the distinct ``strings`` it is.

    The same texts and keys always give the same numbers. ``first`` has each string's first segment, which
    lies in the smallest document, as the texts are in order.
    """

    def __init__(self, texts: pa.Table, marked: np.ndarray, length: int):
        number: dict[bytes, int] = {}
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for first, data, offsets in text_blocks(texts["text"]) if len(marked) else ():
            rows, starts, counts, keys = segments(data, offsets, length)
            kept = marked[np.minimum(np.searchsorted(marked, keys), len(marked) - 1)] == keys
            rows, starts, counts, keys = rows[kept], starts[kept], counts[kept], keys[kept]
            raw = data.tobytes()
            which = [number.setdefault(raw[a:b], len(number)) for a, b in zip(
                starts.tolist(), (starts + counts + length - 1).tolist())]
            found.append((first + rows, starts - offsets[rows], counts, keys, np.array(which, np.int64)))
        self.row, self.start, self.count, self.key, self.which = map(np.concatenate, zip(*found))
        self.strings = list(number)
        self.first = np.unique(self.which, return_index=True)[1]


def repeated_windows(docs: DataFrame, length: int, groups: int) -> DataFrame:
    """``part, keys, numbers, windows``: which windows of a part's distinct strings start in a smaller document as well.

    ``docs`` has ``id, text, part``; the part follows from the id. A string that occurs in
    many documents leaves each part once, with the smallest of its documents there: for the
    others in the part, that one is an earlier source of the whole string. So what meets in
    one task grows with the number of parts, not with that of occurrences. Keys are matched
    first, so that only strings whose key occurs in several documents move.
    """
    folder = run_dir(docs.sparkSession, "suffixes")

    def keys(texts: pa.Table) -> pa.Table:
        ids, found = texts["id"].to_numpy(), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for first, data, offsets in text_blocks(texts["text"]):
            rows, _, _, own = segments(data, offsets, length)
            found.append((own, ids[first + rows]))
        own, holders = map(np.concatenate, zip(*found))
        order = np.argsort(own, kind="stable")
        own, holders = own[order], holders[order]
        starts = np.flatnonzero(np.diff(own, prepend=~own[:1]))
        several = np.zeros(0, bool)
        if len(starts):
            several = np.minimum.reduceat(holders, starts) != np.maximum.reduceat(holders, starts)
        origin = np.full(1, texts["part"][0].as_py(), np.int32)
        return pa.Table.from_batches([packed([(group, origin, *columns) for group, columns in by_group(
            spread(own[starts], groups), own[starts], several)], ["part", "origin", "keys", "several"])])

    def met(table: pa.Table) -> pa.Table:
        found, several = unpacked(table, "keys", np.uint64), unpacked(table, "several", bool)
        origins = np.repeat(unpacked(table, "origin", np.int32), [len(x.as_py()) // 8 for x in table["keys"]])
        _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
        # Different parts hold different documents.
        shared = counts > 1
        shared[which[several]] = True
        kept = shared[which]
        return pa.Table.from_batches([packed([(part, *columns) for part, columns in by_group(origins[kept], found[kept])],
                                             ["part", "keys"])])

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        texts, out = in_order(texts), []
        found = Occurrences(texts, np.unique(unpacked(marks, "keys", np.uint64)), length)
        at, ids = found.first, texts["id"].to_numpy()
        for group, (numbers, own, least, counts) in by_group(
                spread(found.key[at], groups), np.arange(len(at), dtype=np.int32), found.key[at], ids[found.row[at]],
                found.count[at].astype(np.uint8)):
            out.append((group, np.full(1, texts["part"][0].as_py(), np.int32), numbers, own, least, counts,
                        zstandard.compress(b"".join([found.strings[i] for i in numbers.tolist()]), 3)))
        return pa.Table.from_batches([packed(out, ["part", "origin", "numbers", "keys", "ids", "counts", "strings"])])

    def judge(table: pa.Table) -> pa.Table:
        from pyspark import TaskContext

        ids, counts = unpacked(table, "ids", np.int64), unpacked(table, "counts", np.uint8)
        sizes = counts.astype(np.int64) + length - 1
        raw, ends = b"".join(zstandard.decompress(x.as_py()) for x in table["strings"]), np.cumsum(sizes)
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(raw[b - n:b], len(number)) for b, n in zip(ends.tolist(), sizes.tolist())])
        first = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(first, which, ids)
        files, root = FileSystem.from_uri(folder)
        transform = Transform(files, f"{root}/{table['part'][0]}-{TaskContext.get().taskAttemptId()}")
        earliest = earliest_documents(list(number), first, length, transform)
        transform.close()
        windows = np.concatenate([
            np.packbits(earliest[which[a:a + 65536]] < ids[a:a + 65536, None], axis=1, bitorder="little").view(np.uint32)[:, 0]
            for a in range(0, len(ids), 65536)])
        origins = np.repeat(unpacked(table, "origin", np.int32), [len(x.as_py()) for x in table["counts"]])
        return pa.Table.from_batches([packed([(part, *columns) for part, columns in by_group(
            origins, unpacked(table, "keys", np.uint64), unpacked(table, "numbers", np.int32), windows)],
            ["part", "keys", "numbers", "windows"])])

    asked = docs.groupBy("part").applyInArrow(
        lambda texts: with_room(keys, texts), "part int, origin binary, keys binary, several binary")
    marks = asked.groupBy("part").applyInArrow(lambda table: with_room(met, table), "part int, keys binary")
    cuts = docs.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(
        lambda texts, marks: with_room(cut, texts, marks),
        "part int, origin binary, numbers binary, keys binary, ids binary, counts binary, strings binary")
    return cuts.groupBy("part").applyInArrow(
        lambda table: with_room(judge, table), "part int, keys binary, numbers binary, windows binary")


def remove_repeats(docs: DataFrame, length: int = 50, least_run: int = 1, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key, n_bytes, kept, spans``: what is left of each text, as bytes, and the removed ``[start, end)`` runs.

    Removed is every byte under a string of ``length`` bytes that also starts in a
    document with a smaller key. Runs of fewer than ``least_run`` bytes stay.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"),
                       F.pmod(F.col(key).cast("long"), F.lit(groups)).cast("int").alias("part"))
    whole = F.coalesce("text", F.lit("")).cast("binary")
    keyless = docs.where("id IS NULL").select("id", F.length(whole).cast("long"), whole, F.array().cast("array<array<long>>"))
    docs = docs.where("id IS NOT NULL")

    def remove(texts: pa.Table, marks: pa.Table) -> pa.Table:
        texts = in_order(texts)
        ids = texts["id"].to_numpy()
        found = Occurrences(texts, np.unique(unpacked(marks, "keys", np.uint64)), length)
        repeated = np.zeros(len(found.strings), np.uint32)
        repeated[unpacked(marks, "numbers", np.int32)] = unpacked(marks, "windows", np.uint32)
        found.strings.clear()  # From here on, their numbers do.
        # Of the documents that hold a string, all but the smallest repeat the whole of it.
        later = ids[found.row] > ids[found.row[found.first]][found.which]
        windows = np.where(later, np.uint32(0xFFFFFFFF) >> (MOST_WINDOWS - found.count).astype(np.uint32), repeated[found.which])
        own, starts, windows = (column[windows != 0] for column in (found.row, found.start, windows))
        windows = np.unpackbits(windows.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").astype(bool)
        sizes, kept, spans = [], [], []
        for first, data, offsets in text_blocks(texts["text"]):
            for row in range(len(offsets) - 1):
                whole = data[offsets[row]:offsets[row + 1]]
                a, b = np.searchsorted(own, [first + row, first + row + 1])
                steps = np.zeros(len(whole) + 1, np.int32)
                if a < b:
                    removed = (starts[a:b, None] + np.arange(MOST_WINDOWS))[windows[a:b]]
                    steps += np.bincount(removed, minlength=len(steps))
                    steps -= np.bincount(removed + length, minlength=len(steps))
                edges = np.diff((np.cumsum(steps[:-1]) > 0).astype(np.int8), prepend=0, append=0)
                runs = np.stack([np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)], axis=1)
                runs = runs[runs[:, 1] - runs[:, 0] >= least_run]
                pieces = np.split(whole, runs.ravel())[::2]
                sizes.append(len(whole))
                kept.append(b"".join(x.tobytes() for x in pieces))
                spans.append(runs.tolist())
        return pa.table({"id": texts["id"], "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()),
                         "spans": pa.array(spans, pa.list_(pa.list_(pa.int64())))})

    marks = repeated_windows(docs, length, groups)
    return docs.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(
        lambda texts, marks: with_room(remove, texts, marks),
        "id long, n_bytes long, kept binary, spans array<array<long>>").union(keyless).withColumnRenamed("id", key)
