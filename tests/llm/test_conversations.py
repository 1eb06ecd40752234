"""Repaired conversations against a shortest-path search over all edits."""

import hashlib
import heapq
import random

import pytest

from postpulse.llm.conversations import Endings, RepairedConversations, SYMBOLS, text_digests
from postpulse.llm.queries import conversation_audits

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
AFTER = {"": "us", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        left = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not left else "duplicate" if (role, text) in seen else None if left[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, found):
    """Least cost, edits and repaired turns; of equally cheap edits the first in the alphabet."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        spoken = [role for role in ("user", "assistant") if role[0] in AFTER[state]]
        for role in spoken:
            heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*out, (role, ""))))
        if i == len(rows):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
        if found[i] not in ("blank", "duplicate"):
            (role, text), kept = rows[i], cost + 5 * (found[i] == "truncated")
            if role[:1] and role[0] in AFTER[state]:
                heapq.heappush(heap, (kept, audit + "K", i + 1, role[0], (*out, (role, text))))
            for new in spoken:
                heapq.heappush(heap, (kept + 1, audit + "R", i + 1, new[0], (*out, (new, text))))


def test_endings_give_the_cheapest_edits():
    rng, symbols = random.Random(1), {s: (i, f) for f, row in SYMBOLS.items() for i, s in row.items()}
    strings = sorted("".join(rng.choices("SSUUUAAAOsua0o5", k=rng.randint(1, 9))) for _ in range(3000))
    endings = Endings()
    for backwards in strings:
        turns = [symbols[s] for s in reversed(backwards)]
        cost, audit, _ = cheapest([(initial, "") for initial, _ in turns], [fault for _, fault in turns])
        assert endings.repair(backwards) == (cost, audit)


def test_repair_of_odd_conversations(spark):
    # Made-up turns: sound, empty, repeated and broken-off ones, with roles that don't exist.
    rng = random.Random(2)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", ""], ["Yes.", "No!", "And so", " ", "", "Why?\n", "ok", "é."]
    rows = [(conv, turn, rng.choice(roles), rng.choice(texts), "x") for conv in range(150) for turn in range(rng.randint(1, 9))]
    rows += [(500, turn, "user" if turn % 2 else "assistant", f"Turn {turn}.", None) for turn in range(3, 6000)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    repaired = RepairedConversations(table)
    audits = {row["conv"]: row for row in repaired.audits.collect()}
    turns, digests = {}, {row["conv"]: row["sha256"] for row in text_digests(repaired.turns).collect()}
    for row in repaired.turns.collect():
        turns.setdefault(row["conv"], []).append((row["role"], row["text"]))
    for conv in {row[0] for row in rows}:
        given = [(row[2], row[3]) for row in rows if row[0] == conv]
        found = faults(given)
        cost, audit, out = cheapest(given, found)
        row = audits[conv]
        assert (row["cost"], row["audit"], turns.get(conv, [])) == (cost, audit, out)
        assert [row["blank"], row["duplicate"], row["truncated"]] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)


def test_nulls_gaps_and_conversations_without_turns(spark):
    rows = [(1, None, None, None, None), (1, 4, "user", "Hi.", None), (1, 9, "assistant", "Hello.", None),
            (1, 9, "assistant", "Hello.", None), (2, None, "user", "Anyone?", None), (None, 1, "user", "Lost.", None)]
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    found = {row["conv_id"]: row for row in conversation_audits(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"], found[1]["audit"]) == (4, 1, 1, "DKKD")
    assert (found[2]["gaps"], found[2]["cost"], found[2]["audit"]) == (0, 2, "D")
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 0, 0, "") and found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("conversations", [0, 1])
def test_no_turns(spark, conversations):
    ids = spark.createDataFrame([(1,)] * conversations, "conv_id long")
    assert conversation_audits(spark.createDataFrame([], SCHEMA), ids).count() == conversations
