"""Damaged conversations, repaired with the cheapest edits.

A sound conversation is an optional system turn followed by user and assistant turns in
strict alternation, the last one by the assistant. Turns may be kept, given another role, deleted, or
inserted without text. Blank and repeated turns have to go; a turn that breaks off in
mid-sentence costs extra unless it goes.

What a turn costs depends only on its role and fault, so a conversation is a short string of
such symbols. Many conversations end alike: in an automaton that shares common endings, each node
stands for one ending, and what remains to be paid from there is the same for all
conversations that reach it. Conversations are therefore sorted by their strings read backwards. Neighbours
then share their longest common ending, of which the costs and the best edits are already
known, and only the nodes before it are new.

A turn's faults count in the order of ``FAULTS``; white space is the ASCII kind. Null roles and texts
read as one space, null turn numbers come first, and turns with equal numbers follow each
other by a hash of their role and text. Rows without conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import Scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
#: What edits cost: another role, deletion, insertion; and each turn that stays although it breaks off.
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 1, 2, 5, 5

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: A turn's symbol: its role's initial in upper case while it has no fault, else by fault; other roles are O.
SYMBOLS = {None: {"s": "S", "u": "U", "a": "A", "": "O"}, "truncated": {"s": "s", "u": "u", "a": "a", "": "o"},
           "blank": {"s": "0", "u": "1", "a": "2", "": "3"}, "duplicate": {"s": "4", "u": "5", "a": "6", "": "7"}}
MEANING = {symbol: (initial, fault) for fault, by_role in SYMBOLS.items() for initial, symbol in by_role.items()}
#: Where the repaired conversation stands: nothing written yet, or the last role. The role that may come next, besides a system turn at the start.
STATES = ("", "s", "u", "a")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


# ---------------------------------------------------------------- the automaton of endings

@cache
def node(symbol: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """What is left to pay in each state before a turn, given the costs ``after`` it, and each state's best edit.

    Of equally cheap edits, the first in the alphabet is taken; the state and the edit's letter fix the rest.
    """
    rest, (initial, fault) = dict(zip(STATES, after)), MEANING[symbol]
    options = {}
    for state in STATES:
        options[state] = {"D": DELETE + rest[state]}
        if fault not in ("blank", "duplicate"):
            extra = STAYS_TRUNCATED if fault else 0
            options[state]["R"] = REROLE + extra + rest[NEXT[state]]
            if initial == NEXT[state] or (initial == "s" and state == ""):
                options[state]["K"] = extra + rest[initial]
    return with_insertions(options)


def with_insertions(options: dict[str, dict[str, int]]) -> tuple[tuple[int, ...], str]:
    """Costs and letters when turns may also be inserted first; two insertions lead from u or a back to itself."""
    cheapest = {state: min(found.values(), default=1 << 30) for state, found in options.items()}
    costs = {state: min(cheapest[state], INSERT + cheapest[NEXT[state]], 2 * INSERT + cheapest[NEXT[NEXT[state]]])
             for state in STATES}
    letters = [min(letter for letter, cost in [*options[state].items(), ("I", INSERT + costs[NEXT[state]])]
                   if cost == costs[state]) for state in STATES]
    return tuple(costs.values()), "".join(letters)


#: After the last turn: nothing to pay if there is no conversation or the assistant spoke last.
END = with_insertions({"": {".": 0}, "s": {}, "u": {}, "a": {".": 0}})


class Endings:
    """The path of nodes of one conversation, of which the next one keeps the common ending."""

    def __init__(self):
        self.symbols, self.paid, self.nodes = "", [0], [END]

    def repair(self, backwards: str) -> tuple[int, str]:
        """Least cost and edits of a conversation, given its symbols from last to first."""
        shared, most = 0, min(len(backwards), len(self.symbols))
        while shared < most and backwards[shared] == self.symbols[shared]:
            shared += 1
        del self.nodes[shared + 1:], self.paid[shared + 1:]
        self.symbols = backwards
        for symbol in backwards[shared:]:
            # Costs are kept relative to the cheapest state, so that few different nodes exist at all.
            costs, _ = self.nodes[-1]
            least = min(costs)
            self.paid.append(self.paid[-1] + least)
            self.nodes.append(node(symbol, tuple(cost - least for cost in costs)))
        return self.paid[-1] + self.nodes[-1][0][0], "".join(self.edits())

    def edits(self) -> Iterator[str]:
        at, state = len(self.symbols), ""
        while (letter := self.nodes[at][1][STATES.index(state)]) != ".":
            yield letter
            if letter != "I":
                at -= 1
            if letter != "D":
                state = MEANING[self.symbols[at]][0] if letter == "K" else NEXT[state]


# ---------------------------------------------------------------- turns as symbols

def initial(role: Column) -> Column:
    return F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)).otherwise(F.lit(""))


def ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together in one partition, in order of ``first``, turn number and hash."""
    return turns.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "same")


def with_symbols(turns: DataFrame) -> DataFrame:
    """``conv, turn, same, symbol`` without the texts."""
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = turns.select("conv", "turn", "same", initial(F.col("role")).alias("initial"), (text == "").alias("blank"),
                        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    earlier = F.row_number().over(Window.partitionBy("conv", "same").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("truncated"), "truncated").otherwise("")
    names = F.create_map(*[F.lit(x) for fault, by_role in SYMBOLS.items() for initial, symbol in by_role.items()
                           for x in ((fault or "") + ":" + initial, symbol)])
    return rows.select("conv", "turn", "same", F.concat(fault, F.lit(":"), "initial").alias("name")).select(
        "conv", "turn", "same", names[F.col("name")].alias("symbol"))


def conversations_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of ordered turns: its symbols from last to first, and the gaps in its numbers."""
    def row(conv, symbols, turns):
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        return {"conv": conv, "backwards": "".join(symbols)[::-1], "gaps": gaps}

    now, symbols, turns, done = None, [], [0, 0, 0], []
    for batch in batches:
        for conv, turn, symbol in zip(*(batch[name].to_pylist() for name in ("conv", "turn", "symbol"))):
            if conv != now:
                if symbols:
                    done.append(row(now, symbols, turns))
                now, symbols, turns = conv, [], [0, 0, 0]
            symbols.append(symbol)
            if turn is not None and (not turns[2] or turn != turns[1]):
                turns = [turns[0] if turns[2] else turn, turn, turns[2] + 1]
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("conv", batch["conv"].type), ("backwards", pa.string()), ("gaps", pa.int64())]))
            done = []
    if symbols:
        yield pa.RecordBatch.from_pylist([row(now, symbols, turns)], schema=pa.schema(
            [("conv", batch["conv"].type), ("backwards", pa.string()), ("gaps", pa.int64())]))


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, least cost and edits of each conversation; cheapest if they come sorted by ``backwards``."""
    endings = Endings()
    for batch in batches:
        found = {name: [] for name in (*FAULTS, "illegal", "cost", "audit")}
        for backwards in batch["backwards"].to_pylist():
            cost, audit = endings.repair(backwards)
            turns = [MEANING[symbol] for symbol in reversed(backwards)]
            for fault in FAULTS:
                found[fault].append(sum(own == fault for _, own in turns))
            found["illegal"].append(sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)))
            found["cost"].append(cost)
            found["audit"].append(audit)
        yield pa.record_batch({"conv": batch["conv"], "gaps": batch["gaps"], **found})


# ---------------------------------------------------------------- applying the edits

def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns in order. Each conversation's edits come first, as a row of their own, then its turns."""
    edits, state, now = iter(""), "", None

    def write(letter, role, text):
        nonlocal state
        state = role[:1] if letter == "K" else NEXT[state]
        return now, letter, role if letter == "K" else ROLES[state], "" if letter == "I" else text

    for batch in batches:
        done = []
        for conv, audit, role, text in zip(*(batch[name].to_pylist() for name in ("conv", "audit", "role", "text"))):
            if audit is not None:
                done += [write(letter, None, None) for letter in edits]  # insertions behind the last turn
                edits, state, now = iter(audit), "", conv
                continue
            while (letter := next(edits)) == "I":
                done.append(write(letter, None, None))
            if letter != "D":
                done.append(write(letter, role, text))
        yield repaired_batch(done, batch["conv"].type)
    if rest := [write(letter, None, None) for letter in edits]:
        yield repaired_batch(rest, batch["conv"].type)


def repaired_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(columns[0], conv_type), *(pa.array(column, pa.string()) for column in columns[1:])],
                           ["conv", "edit", "role", "text"])


class RepairedConversations:
    """Repair of all conversations of a table of turns.

    ``audits``: per conversation ``conv``, gaps in its turn numbers, its ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours, the least ``cost`` and the edits (Keep, Rerole, Delete, Insert).
    ``turns``: the repaired turns ``conv, edit, role, text``; a conversation's turns follow
    each other in one partition, in order, and are never held in memory together.
    """

    def __init__(self, turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        read = turns.where(F.col(conv).isNotNull()).select(
            F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
        rows = read.withColumn("same", F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")))
        kind, scratch = read.schema["conv"].dataType.simpleString(), Scratch(turns.sparkSession, "conversations")
        strings = scratch.save(ordered(with_symbols(rows)).mapInArrow(
            conversations_backwards, f"conv {kind}, backwards string, gaps long"), "strings")
        self.audits = scratch.save(strings.repartitionByRange("backwards", "conv").sortWithinPartitions("backwards").mapInArrow(
            judge, f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "audits")
        both = rows.select("conv", F.lit(None).cast("string").alias("audit"), "turn", "same", "role", "text").unionByName(
            self.audits.select("conv", "audit"), allowMissingColumns=True)
        self.turns = ordered(both.withColumn("own", F.col("audit").isNull()), "own").mapInArrow(
            apply_edits, f"conv {kind}, edit string, role string, text string")


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv, sha256`` of each repaired conversation, written as ``role:text`` lines."""
    def digest(batches):
        now, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[name].to_pylist() for name in ("conv", "role", "text"))):
                line = f"{role}:{text}".encode()
                if state is None or conv != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield digest_batch(done, batch["conv"].type)
        if state is not None:
            yield digest_batch([(now, state.hexdigest())], batch["conv"].type)

    return turns.mapInArrow(digest, f"conv {turns.schema['conv'].dataType.simpleString()}, sha256 string")


def digest_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([row[0] for row in rows], conv_type), pa.array([row[1] for row in rows], pa.string())],
                           ["conv", "sha256"])
