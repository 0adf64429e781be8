"""Phrases against a plain version that counts everything, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from basketlift.llm import phrase_mining

SCHEMA = "doc_id long, text string, lang string, phrase string, words string, f string"


def plain_version(rows, top, min_count, percent):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        gone = {
            p[i : i + n] for p, b in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * b >= percent * f[p[i : i + n]]
        }
        ranked = []
        for p, a in often.items():
            if p not in gone:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdé漢") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    fixed = [[rng.choice(vocabulary) for _ in range(rng.randint(2, 6))] for _ in range(25)]
    rows = [(None, "en"), ("", None), (" . ,\t", "en"), ("One", "rare"), ("x" * 50000, "en")]
    for i in range(400):
        words = []
        while len(words) < 80:
            words += rng.choice(fixed) if rng.random() < 0.4 else [vocabulary[int(rng.random() ** 3 * 60)]]
            if rng.random() < 0.1:
                words[-1] += rng.choice([",", ".", "\n", "\x0b", "!?"])
        text = " ".join(w.upper() if rng.random() < 0.1 else w for w in words)
        rows.append((text, ["en", "fr", None][i % 3]))
    return rows + rows[50:60] * 20


@pytest.mark.parametrize("top,ahead", [(5, 1), (40, 2), (2000, 2)])
def test_equals_plain_version(spark, rows, top, ahead):
    table = spark.createDataFrame([(i, *row, "x", "y", "z") for i, row in enumerate(rows)], SCHEMA).repartition(3)
    found = phrase_mining.mine_phrases(table, top=top, ahead=ahead).collect()
    assert sorted(tuple(r) for r in found) == plain_version(rows, top, 30, 80)


def test_tables_without_phrases(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_mining.mine_phrases(spark.createDataFrame([(1, "a b", "en", None, None, None)], SCHEMA)).count() == 0
