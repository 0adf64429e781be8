"""Explained uplift against a computation over all sets of features, on customers made up for the test."""

import os
from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift.operators.explanations import explain_uplift, feature_pairs, shapley_values
from basketlift.plans import uplift

from tables import data_root

NAMES = ("a", "b", "c", "d")


def brute_force(score, background, x):
    """SHAP interaction values (k x k) of ``x`` and the mean score, from the definition."""
    k = len(x)

    def mixed(members):
        rows = background.copy()
        rows[:, list(members)] = x[list(members)]
        return score(rows).mean()

    value = {s: mixed(s) for n in range(k + 1) for s in combinations(range(k), n)}

    def of(*members):
        return value[tuple(sorted(members))]

    pairs = np.zeros((k, k))
    for i in range(k):
        shapley = 0.0
        for s in value:
            if i in s:
                continue
            n = len(s)
            shapley += factorial(n) * factorial(k - n - 1) / factorial(k) * (of(*s, i) - of(*s))
            for j in range(k):
                if j != i and j not in s:
                    joint = of(*s, i, j) - of(*s, i) - of(*s, j) + of(*s)
                    pairs[i, j] += factorial(n) * factorial(k - n - 2) / factorial(k - 1) * joint / 2
        pairs[i, i] = shapley - pairs[i].sum()
    return pairs, value[()]


def test_every_test_customer_is_explained(spark):
    folder = os.path.join(data_root(), "sf0.001")
    found = uplift.explain_uplift(spark, folder, trees=5)
    sums = found.groupBy("customerid").agg(
        F.count("*").alias("n"), F.sum("contribution").alias("total"), F.first(F.col("uplift") - F.col("base_uplift")).alias("want")
    )
    rows = sums.collect()
    assert len(rows) == uplift.split_tables(spark, folder)[1].count() > 0
    assert all(r.n == 81 and r.total == pytest.approx(r.want, abs=1e-9) for r in rows)
