"""Repeated lines against a plain version, on small texts made up for the tests."""

import random
from collections import defaultdict

import pytest

from basketlift.llm import line_dedup
from basketlift.session import work_path

SCHEMA = "doc_id long, text string, id string, dropped string"
BLANKS = " \t\n\x0b\x0c\r"


def plain_version(rows, shortest=20, min_docs=3):
    def key(line):
        return "".join(c.lower() if c < "\x80" else c for c in line.strip(BLANKS))

    low = -1
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(low if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < shortest or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == (low if doc_id is None else doc_id)
        ]
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def made_up_rows():
    rng = random.Random(5)
    common = [f"This line is number {i} of those that repeat, é{'ß' * i}" for i in range(30)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "short\nshort"), (4, "short"), (5, "short"), (None, common[0]), (None, common[1])]
    for doc_id in range(6, 150):
        lines = []
        for _ in range(rng.randint(0, 12)):
            line = rng.choice(common[: rng.randint(1, 30)]) if rng.random() < 0.6 else f"A line of its own: {rng.random()}"
            lines.append(rng.choice(["", "  ", "\t"]) + (line.upper() if rng.random() < 0.2 else line) + rng.choice(["", " \r"]))
        rows.append((doc_id, "\n".join(lines)))
    return rows + [(150, "\n".join(common * 200)), (151, common[0]), (151, common[0]), (152, "y" * 19), (153, "y" * 19), (154, "y" * 19)]


@pytest.mark.parametrize("batches", [1, 8])
def test_equals_plain_version(spark, batches):
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    found = line_dedup.remove_repeated_lines(table, batches=batches).collect()
    assert sorted([tuple(r) for r in found], key=repr) == plain_version(rows)


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_compacted_and_found_again(spark):
    path = work_path(spark, "runs")
    for number in range(6):
        batch = spark.createDataFrame([(bytes([k]), 100 - number) for k in range(number, 10)], "key binary, id long")
        line_dedup.LineRuns(spark, path, min_docs=3, fan=2).add(batch)  # opened anew for each batch
    runs = line_dedup.LineRuns(spark, path, min_docs=3, fan=2)
    assert [(r.first, r.end) for r in runs.runs] == [(0, 4), (4, 6)]
    counts = {r.key[0]: (r.docs, r.last_id) for r in runs.entries().collect()}
    # the first three documents settle a key; later ones are not counted
    assert counts == {k: (min(k + 1, 3), 100) for k in range(10)}
