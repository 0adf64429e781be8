"""Co-purchase pairs against a brute-force count, with baskets far larger than
the pairing block so that the chunked path carries most of the pairs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlift.operators import baskets


def _lines():
    # Made-up invoice lines: one giant basket holding most of the catalogue,
    # a few mid-sized ones, many small ones, repeated lines and null codes.
    rng = random.Random(7)
    codes = [f"{c:05d}" for c in range(60)] + ["85123A", "85123a", "POST"]
    rows = [("G1", c) for c in codes[:55]]
    rows += [("G1", codes[3])] * 4
    for i in range(6):
        rows += [(f"M{i}", c) for c in rng.sample(codes, 20)]
    for i in range(200):
        rows += [(f"S{i}", c) for c in rng.sample(codes, rng.randint(1, 5))]
    rows += [("S1", None), (None, codes[0]), (None, None), ("S2", codes[1]), ("S2", codes[1])]
    return rows


def _brute(rows, min_support):
    baskets_of = {}
    for inv, code in rows:
        if inv is not None and code is not None:
            baskets_of.setdefault(inv, set()).add(code)
    per_product = Counter(c for b in baskets_of.values() for c in b)
    counts = Counter()
    for b in baskets_of.values():
        kept = sorted(c for c in b if per_product[c] >= min_support)
        counts.update(itertools.combinations(kept, 2))
    return {p: n for p, n in counts.items() if n >= min_support}


@pytest.mark.parametrize("block", [2, 3, 7, 1024])
@pytest.mark.parametrize("min_support", [1, 3])
def test_pairs_equal_brute_force(spark, block, min_support):
    rows = _lines()
    df = spark.createDataFrame(rows, "invoiceno string, stockcode string")
    got = {(r[0], r[1]): r[2] for r in baskets.co_purchase_pairs(df, min_support, block=block).collect()}
    assert got == _brute(rows, min_support)
    assert all(a < b for a, b in got)


def test_large_basket_is_spread_over_tasks(spark):
    rows = [("G", f"{c:04d}") for c in range(400)]
    df = spark.createDataFrame(rows, "invoiceno string, stockcode string")
    pairs = baskets.co_purchase_pairs(df, min_support=1, block=50)
    assert pairs.count() == 400 * 399 // 2
    grouped = df.groupBy(F.col("invoiceno").alias("basket")).agg(F.array_sort(F.collect_list("stockcode")).alias("items"))
    units = baskets._pair_units(grouped, 50)
    assert units.count() == 8 * 9 // 2
    assert units.where("size(left) > 50 or size(right) > 50").count() == 0
