"""Product bundles against a count of all sets, on invoices made up for the test."""

import os
import random
from collections import Counter
from itertools import combinations
from math import prod

import numpy as np
import pytest

from basketlift.operators.baskets import product_bundles
from basketlift.operators.frequent_sets import frequent_sets, larger_sets
from basketlift.plans import retail

from tables import data_root


@pytest.mark.parametrize("support,share", [(5, "0.005"), (1, "0.1"), (500, "0")])
def test_equals_a_count_of_all_sets(spark, support, share):
    rng = random.Random(9)
    codes = [f"{10000 + i}" for i in range(12)]
    baskets = [{c for c in rng.choice([codes[:5], codes[4:9], codes]) if rng.random() < 0.5} for _ in range(120)]
    rows = [(f"{i}", code) for i, basket in enumerate(baskets) for code in basket]
    found = product_bundles(spark.createDataFrame(rows + rows[:50], "invoiceno string, stockcode string"), support, share).collect()
    n = len({invoice for invoice, _ in rows})
    sets = Counter(s for basket in baskets for k in range(1, len(basket) + 1) for s in combinations(sorted(basket), k))
    want = {s: c for s, c in sets.items() if len(s) >= 3 and c >= support and c >= n * float(share)}
    assert {tuple(r.products): r.invoices for r in found} == want and len(found) == len(want)
    for r in found:
        assert r["size"] == len(r.products) and r.share == pytest.approx(r.invoices / n)
        assert r.lift == pytest.approx(r.share / prod(sets[(p,)] / n for p in r.products))


def test_subsets_of_bundles_are_listed(spark):
    found = {tuple(r.products): r.invoices for r in retail.product_bundles(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert found
    for products, invoices in found.items():
        for i in range(len(products) if len(products) > 3 else 0):
            assert found[products[:i] + products[i + 1 :]] >= invoices


def test_larger_sets_have_only_parts_that_are_given():
    pairs = np.array([(0, 1), (0, 2), (0, 3), (1, 2), (2, 3)], dtype=np.int32)
    assert larger_sets(pairs).tolist() == [[0, 1, 2], [0, 2, 3]]


def test_sets_are_counted_in_every_stored_piece(spark):
    baskets = spark.createDataFrame([([0, 1, 2],)] * 70 + [([1, 2],)] * 7 + [([0, 3],)] * 3, "items array<int>").repartition(5)
    found = [(sets.tolist(), counts.tolist()) for sets, counts in frequent_sets(baskets, 4, 5)]
    assert found == [([[0, 1], [0, 2], [1, 2]], [70, 70, 77]), ([[0, 1, 2]], [70])]
