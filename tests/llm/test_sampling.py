"""What language samples and source draws rest on, with texts and numbers made up for the tests."""

import random

import numpy as np
import pytest

from basketlift.llm import language_id, source_mixing


def test_languages_that_differ_after_a_common_opening(spark):
    """All texts begin alike for 600 characters, and both languages use the same letters."""
    rng = random.Random(4)
    words = {lang: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)] for lang in ("one", "two")}
    opening = "the same opening " * 36

    def text(lang, n=200):
        return " ".join(rng.choice(words[lang]) for _ in range(n))

    rows = [(i, opening + text(lang), lang) for i in range(40) for lang in ("one", "two")]
    rows += [(100 + i, rows[0][1], "one") for i in range(500)]  # copies of one text
    table = spark.createDataFrame(rows + [(900, None, "one"), (901, "abc", None)], "doc_id long, text string, lang string")
    samples = language_id.language_samples(table, texts=20, chars=300)
    assert {lang: len(sample) for lang, sample in samples.items()} == {"one": 20 * 301 - 1, "two": 20 * 301 - 1}
    new = spark.createDataFrame([(i, text(["one", "two"][i % 2], 40)) for i in range(40)], "doc_id long, text string")
    assert all(r.lang_pred == ["one", "two"][r.doc_id % 2] for r in language_id.languages(new, samples).collect())
    assert language_id.language_samples(table.limit(0)) == {}


@pytest.mark.parametrize("own,others,places", [(5, 7, 4), (1000, 9000, 3000), (3 * 10**10, 7 * 10**10, 2 * 10**10)])
def test_draws_of_any_size(own, others, places):
    drawn = np.array([source_mixing.number_drawn(np.random.default_rng(i), own, others, places) for i in range(4000)])
    whole, part = own + others, own / (own + others)
    spread = (places * part * (1 - part) * (whole - places) / (whole - 1)) ** 0.5
    assert abs(drawn.mean() - places * part) < 5 * spread / 4000**0.5
    assert drawn.std() == pytest.approx(spread, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 15_000_000_000])
def test_permutation_runs_backwards(size):
    index = np.unique(np.linspace(0, size - 1, 1000).astype(np.int64))
    there = source_mixing.permuted(index, size, key=99)
    assert len(np.unique(there)) == len(index) and there.min() >= 0 and there.max() < size
    assert (source_mixing.permuted(there, size, key=99, backwards=True) == index).all()
    assert source_mixing.permuted(np.array([source_mixing.last_place(size, 99)]), size, 99)[0] == size - 1
