"""Repair conversations so that turns alternate, with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Edits are written as letters: K keeps a turn, R gives it the role user or
assistant (cost 2), D deletes it (3), I inserts an empty user or assistant turn (2). Blank turns
and repeats of an earlier turn must go. A truncated turn costs 1 more if it stays.

The cheapest edits are a shortest path over four states. All turns lie in one global order, cut
into chunks of equal length that may start anywhere in a conversation. Each chunk finds
its costs backwards, from a guess of what follows. Chunks whose guess was wrong run again
with the costs of the chunk behind them. Costs that differ only by a constant lead to the same
edits, so one or two passes settle nearly all. Then each chunk traces its edits forwards.
Texts play no part in this; they are read once, in order, for the digest of the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.operators.ranking import prefix_scan
from basketlift.session import stored

BLANKS = " \t\n\x0b\x0c\r"
NO_ID = -(2**63)

# States: nothing so far, after system, after user, after assistant. Kinds of turns: s, u, a, other.
NEXT = {0: (1, None, None, None), 1: (2, 2, None, 2), 2: (None, None, 3, None), 3: (None,) * 4}
WANTED = (2, 2, 3, 2)
END = (0, 4, 2, 0)
ROLES = {2: "user", 3: "assistant"}
MUST_GO, TRUNCATED = 4, 8
LETTER_COST = {"D": 3, "I": 2, "K": 0, "R": 2}
LEGAL = {(0, 1), (1, 2), (2, 1)}


def normalised(costs: list[int]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def moved(letter: str, state: int, turn: int) -> int:
    """The state after an edit."""
    return state if letter == "D" else NEXT[turn & 3][state] if letter == "K" else WANTED[state]


@lru_cache(maxsize=None)
def step(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Costs before a turn, given those after it, and the first letter to write in each state.
    Both sets of costs start from 0, so only a few of them exist."""
    options = []
    for state in range(4):
        found = {"D": 3 + after[state]}
        if not turn & MUST_GO:
            stays = 1 if turn & TRUNCATED else 0
            found["R"] = 2 + stays + after[WANTED[state]]
            if NEXT[turn & 3][state] is not None:
                found["K"] = stays + after[NEXT[turn & 3][state]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(3):  # an insertion may follow another
        costs = [min(costs[s], 2 + costs[WANTED[s]]) for s in range(4)]
    for state in range(4):
        options[state]["I"] = 2 + costs[WANTED[state]]
    letters = tuple(min(x for x, cost in options[s].items() if cost == costs[s]) for s in range(4))
    return normalised(costs), letters


def backwards(turns: list[int], convs: list[int], after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[str, ...]]]:
    """Costs before the first of ``turns``, and the letters to write at each of them."""
    letters = []
    for i in range(len(turns) - 1, -1, -1):
        if i + 1 < len(turns) and convs[i] != convs[i + 1]:
            after = END
        after, own = step(turns[i], after)
        letters.append(own)
    return after, letters[::-1]


def forwards(turns: list[int], convs: list[int], letters: list[tuple[str, ...]], state: int, ends: bool) -> tuple[int, list[tuple[int, str, int]]]:
    """The state after the last turn, and (conversation, edits, cost) of each conversation."""
    found, audit, cost = [], [], 0
    for i, turn in enumerate(turns):
        letter = "I"
        while letter == "I":
            letter = letters[i][state]
            audit.append(letter)
            cost += LETTER_COST[letter] + (1 if letter in "KR" and turn & TRUNCATED else 0)
            state = moved(letter, state, turn)
        if (ends if i + 1 == len(turns) else convs[i] != convs[i + 1]):
            audit.append("I" * (END[state] // 2))
            found.append((convs[i], "".join(audit), cost + END[state]))
            audit, cost, state = [], 0, 0
    if audit:
        found.append((convs[-1], "".join(audit), cost))
    return state, found


ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def by_row(table: DataFrame, one: Callable[..., dict], columns: list[str], schema: str) -> DataFrame:
    """Apply ``one`` to ``columns`` of each row; it returns lists of output columns."""
    target = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(columns).to_pylist():
                yield pa.RecordBatch.from_pydict(one(**row), schema=target)

    return table.mapInArrow(run, schema)


def start_costs(chunk: int, turns: list[int], convs: list[int], after: list[int]) -> dict:
    before, _ = backwards(turns, convs, tuple(after))
    return {"chunk": [chunk], "after": [after], "before": [list(before)]}


def settled_costs(chunks: DataFrame) -> DataFrame:
    """For each chunk the costs that follow it, up to a constant."""
    schema = "chunk long, after array<int>, before array<int>"
    columns = ["chunk", "turns", "convs", "after"]
    guess = F.array(*[F.lit(c) for c in END]).alias("after")
    costs = stored(by_row(chunks.select("chunk", "turns", "convs", guess), start_costs, columns, schema), "turn-costs")
    continued = chunks.where("continues").select("chunk")
    while True:
        given = costs.join(continued, "chunk").select((F.col("chunk") - 1).alias("chunk"), F.col("before").alias("given"))
        wrong = stored(costs.join(given, "chunk").where("given != after").select("chunk", F.col("given").alias("after")), "wrong-guesses")
        if wrong.isEmpty():
            return costs.select("chunk", "after")
        again = by_row(chunks.select("chunk", "turns", "convs").join(wrong, "chunk"), start_costs, columns, schema)
        costs = stored(costs.join(wrong, "chunk", "left_anti").unionByName(again), "turn-costs")


def exit_states(chunk: int, turns: list[int], convs: list[int], after: list[int], continues: bool) -> dict:
    _, letters = backwards(turns, convs, tuple(after))
    if not continues or convs[0] != convs[-1]:
        return {"chunk": [chunk], "exits": [[forwards(turns, convs, letters, 0, False)[0]] * 4]}
    return {"chunk": [chunk], "exits": [[forwards(turns, convs, letters, s, False)[0] for s in range(4)]]}


def entry_states(chunks: DataFrame) -> DataFrame:
    """The state in which each chunk begins. A chunk that ends in the same state wherever it
    begins settles the next one; others are joined with those before them, twice as many each time."""
    columns = ["chunk", "turns", "convs", "after", "continues"]
    exits = stored(by_row(chunks, exit_states, columns, "chunk long, exits array<int>"), "turn-states")
    distance = 1
    while not exits.where(F.array_min("exits") != F.array_max("exits")).isEmpty():
        earlier = exits.select((F.col("chunk") + distance).alias("chunk"), F.col("exits").alias("earlier"))
        through = F.transform("earlier", lambda s: F.element_at("exits", s + 1))
        exits = stored(exits.join(earlier, "chunk", "left").select("chunk", F.coalesce(through, "exits").alias("exits")), "turn-states")
        distance *= 2
    return exits.select((F.col("chunk") + 1).alias("chunk"), F.element_at("exits", 1).alias("entry"))


def edits(chunk: int, turns: list[int], convs: list[int], after: list[int], entry: int, last: int | None, ends: bool) -> dict:
    """Edits and cost of each conversation of a chunk, and its neighbours that may not follow one another."""
    _, letters = backwards(turns, convs, tuple(after))
    _, found = forwards(turns, convs, letters, entry, ends)
    illegal = dict.fromkeys(convs, 0)
    previous = last
    for i, turn in enumerate(turns):
        if i and convs[i] != convs[i - 1]:
            previous = None
        illegal[convs[i]] += previous is not None and (previous & 3, turn & 3) not in LEGAL
        previous = turn
    names, audits, costs = zip(*found)
    return {"conv": names, "chunk": [chunk] * len(names), "audit": audits, "cost": costs, "illegal": [illegal[c] for c in names]}


def ordered_turns(turns: DataFrame) -> DataFrame:
    """What the repair needs to know of each turn, with its place in the order of all turns."""
    trimmed = F.btrim("text", F.lit(BLANKS))
    facts = turns.select(
        "conv", "turn", "role", "text_a", "text_b", F.monotonically_increasing_id().alias("row"),
        (trimmed == "").alias("is_blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("is_cut"),
    )
    placed = prefix_scan(facts, [(c, True) for c in ("conv", "turn", "role", "text_a", "text_b", "row")])
    firsts = placed.groupBy("conv", "role", "text_a", "text_b").agg(F.min("position").alias("position"))
    placed = placed.join(firsts.select("position", F.lit(True).alias("is_first")), "position", "left")
    fault = F.when(F.col("is_blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("is_cut"), "truncated")
    return placed.select("conv", "turn", "role", "position", fault.alias("fault"))


def in_chunks(placed: DataFrame, chunk_rows: int) -> DataFrame:
    """One row for each ``chunk_rows`` turns in a row, which knows how its neighbours join on."""
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    chunk = F.floor((F.col("position") - 1) / chunk_rows)
    packed = placed.groupBy(chunk.alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("position", "conv", (kind + fault).alias("turn")))).alias("rows"))
    packed = stored(packed.select("chunk", F.col("rows.turn").alias("turns"), F.col("rows.conv").alias("convs")), "turn-chunks")
    before = packed.select((F.col("chunk") + 1).alias("chunk"), F.element_at("convs", -1).alias("_conv"), F.element_at("turns", -1).alias("last"))
    behind = packed.select((F.col("chunk") - 1).alias("chunk"), F.element_at("convs", 1).alias("_next"))
    continues = F.coalesce(F.col("_conv") == F.element_at("convs", 1), F.lit(False))
    ends = F.coalesce(F.col("_next") != F.element_at("convs", -1), F.lit(True))
    return packed.join(before, "chunk", "left").join(behind, "chunk", "left").select(
        "chunk", "turns", "convs", continues.alias("continues"), F.when(continues, F.col("last")).alias("last"), ends.alias("ends")
    )


def cheapest_edits(placed: DataFrame, chunk_rows: int = 4096) -> DataFrame:
    """Audit, cost and illegal neighbours of each conversation of ``ordered_turns``."""
    chunks = stored(in_chunks(placed, chunk_rows), "turn-chunks")
    chunks = stored(chunks.join(settled_costs(chunks), "chunk"), "turn-chunks")
    entry = F.when(F.col("continues"), F.col("entry")).otherwise(0)
    known = chunks.join(entry_states(chunks), "chunk", "left").withColumn("entry", entry)
    columns = ["chunk", "turns", "convs", "after", "entry", "last", "ends"]
    pieces = by_row(known, edits, columns, "conv long, chunk long, audit string, cost long, illegal long")
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "audit"))), lambda x: x["audit"]), "")
    return pieces.groupBy("conv").agg(whole.alias("audit"), F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))


def repaired_digests(audits: DataFrame, turns: DataFrame) -> DataFrame:
    """Apply the edits of each conversation to its turns, read one by one in order.

    Memory does not grow with the length of a conversation, but for its audit."""
    order = ["turn", "role", "text_a", "text_b"]
    heads = audits.select("conv", F.lit(0).alias("part"), "audit", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in [*order, "text"]])
    bodies = turns.select("conv", F.lit(1).alias("part"), F.lit(None).cast("string").alias("audit"), *order, "text")
    rows = heads.unionByName(bodies).repartition("conv").sortWithinPartitions("conv", "part", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = Writer()
        for batch in batches:
            done = []
            for conv, audit, role, text in zip(*(batch.column(c) for c in ("conv", "audit", "role", "text"))):
                if audit.is_valid:
                    done += writer.finish()
                    writer.begin(conv.as_py(), audit.as_py())
                else:
                    writer.turn(role.as_py(), text.as_py())
            yield writer.batch(done)
        yield writer.batch(writer.finish())

    return rows.select("conv", "audit", "role", "text").mapInArrow(run, "conv long, repaired_sha256 string")


class Writer:
    """Writes repaired conversations as ``role:text`` lines, of which it keeps a digest."""

    def __init__(self) -> None:
        self.conv: int | None = None

    def begin(self, conv: int, audit: str) -> None:
        self.conv, self.audit, self.at, self.state, self.lines = conv, audit, 0, 0, 0
        self.digest = hashlib.sha256()

    def line(self, role: str, text: str) -> None:
        self.digest.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
        self.lines += 1

    def inserted(self) -> None:
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.at += 1
            self.state = WANTED[self.state]
            self.line(ROLES[self.state], "")

    def turn(self, role: str, text: str) -> None:
        self.inserted()
        letter = self.audit[self.at]
        self.at += 1
        self.state = moved(letter, self.state, "sua".find(role[:1]) & 3 if role else 3)
        if letter != "D":
            self.line(ROLES[self.state] if letter == "R" else role, text)

    def finish(self) -> list[tuple[int, str]]:
        if self.conv is None:
            return []
        self.inserted()
        return [(self.conv, self.digest.hexdigest())]

    @staticmethod
    def batch(done: list[tuple[int, str]]) -> pa.RecordBatch:
        convs, digests = zip(*done) if done else ((), ())
        return pa.record_batch([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], ["conv", "repaired_sha256"])


def _or_space(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None, chunk_rows: int = 4096) -> DataFrame:
    """Find the cheapest repair of each conversation: one row for each conv_id.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    turn number, nulls first; rows that share a number, by role. A null role or text counts as
    one space, and rows without conv_id form one conversation. ``conversations`` may list
    further ids, which get an empty repair. Of several cheapest repairs, the one whose letters
    come first in the alphabet is taken.

    Returns gaps (missing turn numbers), the numbers of blank, duplicate and truncated turns,
    illegal (neighbouring turns that may not follow one another), cost, audit (the edits) and
    repaired_sha256 (of the repaired ``role:text`` lines).
    """
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv")
    turns = rows.select(conv, F.col("turn").cast("long").alias("turn"), _or_space("role"), _or_space("text"))
    turns = turns.withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")})
    placed = stored(ordered_turns(turns), "turns")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    found = placed.groupBy("conv").agg(gaps.alias("gaps"), *counts).join(cheapest_edits(placed, chunk_rows), "conv")
    ids = turns.select("conv") if conversations is None else turns.select("conv").union(conversations.select(conv))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    summary = ids.distinct().join(found, "conv", "left").select(
        "conv", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit")
    )
    summary = stored(summary, "repairs")
    digests = repaired_digests(summary, turns)
    conv_id = F.when(F.col("conv") != NO_ID, F.col("conv")).alias("conv_id")
    return summary.join(digests, "conv").select(conv_id, *numbers, "audit", "repaired_sha256")
