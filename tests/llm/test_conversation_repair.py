"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from basketlift.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, chunk string"
ROLES = {"u": "user", "a": "assistant"}
ORDER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """The same result for one conversation, by trying all edits."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        """Cost, letters and lines from turn i on, when the turn before begins with ``last``."""
        found = []
        if i == len(rows):
            if last in ("", "a"):
                return 0, "", ()
        else:
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, last, 0)
            found.append((cost + 3, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                stays = faults[i] == "truncated"
                for new in [role, "user", "assistant"]:
                    if new[:1] and new[0] in ORDER[last]:
                        cost, letters, lines = best(i + 1, new[0], 0)
                        found.append((cost + stays, "K" + letters, (f"{role}:{text}", *lines)) if new is role
                                     else (cost + 2 + stays, "R" + letters, (f"{new}:{text}", *lines)))
        if inserted < 3:
            for new in "ua":
                if new in ORDER[last]:
                    cost, letters, lines = best(i, new, inserted + 1)
                    found.append((cost + 2, "I" + letters, (f"{ROLES[new]}:", *lines)))
        return min(found, key=lambda f: f[:2], default=(999, "", ()))

    cost, letters, lines = best(0, "", 0)
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Well. ", "é?\t", None, "x" * 30000 + "."]
    found = {1: [(0, "user", "Hi."), (1, "assistant", "Hello.")], 2: [(None, None, None)], 3: [(None, "assistant", "A."), (7, "tool", "B.")]}
    for conv in range(4, 120):
        found[conv] = []
        for turn in range(rng.choice([1, 2, 3, 5, 9, 30])):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.7 else rng.choice(["system", "user", "assistant", "tool", "", None])
            found[conv].append((turn if rng.random() < 0.9 else None, role, rng.choice(texts) if rng.random() < 0.4 else f"Turn {turn}."))
        if conv % 3 == 0:
            found[conv] = [(i, role, text) for i, (_, role, text) in enumerate(found[conv])]
    # texts of turns that share a number are told apart by role only, so keep those apart
    for conv, rows in found.items():
        found[conv] = list({(turn, role or " "): (turn, role, text) for turn, role, text in rows}.values())
        if conv % 5 == 0:
            found[conv] += found[conv][:2]  # repeated rows
    return found


@pytest.mark.parametrize("chunk_rows", [1, 5, 4096])
def test_equals_a_search_over_all_edits(spark, chunk_rows):
    made = made_up_conversations()
    table = spark.createDataFrame([(c, *row, "x", "y") for c, rows in made.items() for row in rows], SCHEMA).repartition(3)
    found = {r[0]: tuple(r) for r in conversation_repair.repair_conversations(table, chunk_rows=chunk_rows).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
    assert found == {c: (c, *plain_repair(rows)) for c, rows in made.items()}


def test_ids_without_turns_and_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_conversations(nothing).count() == 0
    ids = spark.createDataFrame([(5,), (None,), (5,)], "conv_id long")
    found = conversation_repair.repair_conversations(nothing, ids).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r.conv_id or 0, r.cost, r.audit, r.repaired_sha256) for r in found) == [(0, 0, "", empty), (5, 0, "", empty)]
    one = spark.createDataFrame([(None, 1, "user", "Hi.", None, None)], SCHEMA)
    assert [(r.conv_id, r.audit) for r in conversation_repair.repair_conversations(one).collect()] == [(None, "KI")]
