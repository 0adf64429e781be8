"""Why a customer has high or low uplift: exact Shapley interaction values of tree ensembles.

The value of a set of features is the mean score over all background customers once they
take the explained customer's values of these features. A score is a sum over leaves, and a leaf
only asks of each feature on its path whether it lies within bounds. So all that matters of a
customer is which of a leaf's few features are within bounds: their *pattern*. The background
customers are counted by leaf and pattern, in one pass. These counts give what each pattern adds to
each pair of features, and a second pass looks up the patterns of the customers to explain. The
work is one pass over each table, not one for each pair of customers or set of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.boosting import BoostedModel
from basketlift.operators.uplift import UpliftSuite

ROWS_PER_TASK = 5000


class Leaf(NamedTuple):
    """What a leaf adds to the score of rows with lower < value <= upper in each of its features."""

    features: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    value: float

    def patterns(self, rows: np.ndarray) -> np.ndarray:
        """For each row, a number whose bit i tells whether the leaf's i-th feature is within bounds."""
        own = rows[:, self.features]
        return ((own > self.lower) & (own <= self.upper)) @ (1 << np.arange(len(self.features)))


def leaves(model: BoostedModel, share: float = 1.0) -> list[Leaf]:
    """All leaves of a boosted-tree model, whose scores count by ``share``."""
    found = []
    for feature, threshold, value, weight in zip(model.feature, model.threshold, model.value, model.weight):
        nodes: list[tuple[int, dict[int, tuple[float, float]]]] = [(0, {})]
        while nodes:
            node, bounds = nodes.pop()
            if node >= len(feature):
                limits = np.array(list(bounds.values()), dtype=float).reshape(-1, 2)
                found.append(Leaf(np.array(list(bounds), dtype=int), limits[:, 0], limits[:, 1], share * weight * value[node - len(feature)]))
            elif np.isinf(threshold[node]):  # not split: all rows go left
                nodes.append((2 * node + 1, bounds))
            else:
                own, cut = int(feature[node]), threshold[node]
                low, high = bounds.get(own, (-np.inf, np.inf))
                nodes.append((2 * node + 1, bounds | {own: (low, min(high, cut))}))
                nodes.append((2 * node + 2, bounds | {own: (max(low, cut), high)}))
    return found


def interaction_weights(m: int) -> np.ndarray:
    """How the value of each set of ``m`` features counts in the interaction of each pair (m x m x sets).

    Sets are numbers whose bit i stands for the i-th feature. A pair has half its Shapley interaction
    index each way round; a feature with itself has its Shapley value less its pairs with the others.
    """
    weights = np.zeros((m, m, 1 << m))
    for held in range(1 << m):
        size, absent = held.bit_count(), [i for i in range(m) if not held >> i & 1]
        for i in absent:
            alone = factorial(size) * factorial(m - size - 1) / factorial(m)
            weights[i, i, held | 1 << i] += alone
            weights[i, i, held] -= alone
            for j in absent:
                if i != j:
                    joint = factorial(size) * factorial(m - size - 2) / factorial(m - 1) / 2
                    for members, sign in ((held | 1 << i | 1 << j, 1), (held | 1 << i, -1), (held | 1 << j, -1), (held, 1)):
                        weights[i, j, members] += sign * joint
                        weights[i, i, members] -= sign * joint
    return weights


def set_values(leaf: Leaf, counts: np.ndarray) -> np.ndarray:
    """The leaf's value of each set of its features that the explained customer has within bounds: the
    share of background customers with all its other features within bounds, times what it adds."""
    m = len(leaf.features)
    sets = np.arange(1 << m)
    others = (1 << m) - 1 - sets
    return leaf.value * ((sets & others[:, None]) == others[:, None]) @ counts / counts.sum()


def pattern_counts(background: DataFrame, features: Sequence[str], found: list[Leaf]) -> list[np.ndarray]:
    """The number of rows of ``background`` with each pattern, for each leaf. What reaches the driver has at most
    one number for each leaf and pattern, however many rows there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(1 << len(leaf.features), dtype=np.int64) for leaf in found]
        for batch in batches:
            rows = batch.to_numpy(dtype=float)
            for leaf, total in zip(found, totals):
                total += np.bincount(leaf.patterns(rows), minlength=len(total))
        held = [np.flatnonzero(total) for total in totals]
        yield pd.DataFrame({
            "leaf": np.repeat(np.arange(len(found)), [len(h) for h in held]),
            "pattern": np.concatenate(held), "n": np.concatenate([total[h] for total, h in zip(totals, held)]),
        })

    counted = background.select(*features).mapInPandas(count, "leaf int, pattern int, n long").groupBy("leaf", "pattern").agg(F.sum("n").alias("n"))
    counts = [np.zeros(1 << len(leaf.features)) for leaf in found]
    for leaf, pattern, n in counted.toPandas().itertuples(index=False):
        counts[leaf][pattern] = n
    return counts


def explain_uplift(suite: UpliftSuite, background: DataFrame, customers: DataFrame, treated_share: float) -> DataFrame:
    """The X-learner's uplift of ``customers``, split over all pairs of features.

    The score is that of ``suite`` (boosted trees) with the constant propensity ``treated_share``, before it is
    limited to -1 to 1. Returns customerid, uplift, base_uplift (the mean over ``background``) and
    contributions, an array with one number for each pair of features, row by row in the order of the suite's features.
    They sum to uplift - base_uplift. An empty background raises ValueError.
    """
    features, k = list(suite.features), len(suite.features)
    found = leaves(suite.models["tau0"], treated_share) + leaves(suite.models["tau1"], 1 - treated_share)
    counts = pattern_counts(background, features, found)
    if not counts or not counts[0].sum():
        raise ValueError("cannot explain uplift without background customers and trees")
    values = [set_values(leaf, count) for leaf, count in zip(found, counts)]
    base = float(sum(value[0] for value in values))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = {m: interaction_weights(m) for m in {len(leaf.features) for leaf in found}}
        tables = []  # for each leaf, what each pattern adds to each pair of its features
        for leaf, value in zip(found, values):
            sets = np.arange(len(value))
            within = (sets & ~sets[:, None]) == 0  # the sets that hold only features within bounds
            tables.append(np.einsum("ps,ijs->pij", within * value, weights[len(leaf.features)], optimize=True))
        for batch in batches:
            rows = batch[features].to_numpy(dtype=float)
            uplift, pairs = np.zeros(len(rows)), np.zeros((len(rows), k, k))
            for leaf, table in zip(found, tables):
                pattern = leaf.patterns(rows)
                uplift += leaf.value * (pattern == len(table) - 1)
                pairs[:, leaf.features[:, None], leaf.features] += table[pattern]
            yield pd.DataFrame({"customerid": batch["customerid"], "uplift": uplift, "contributions": list(pairs.reshape(len(rows), k * k))})

    tasks = max(1, -(-customers.count() // ROWS_PER_TASK))
    explained = customers.select("customerid", *features).repartition(tasks).mapInPandas(explain, "customerid long, uplift double, contributions array<double>")
    return explained.select("customerid", "uplift", F.lit(base).alias("base_uplift"), "contributions")


def feature_pairs(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row for each customer of ``explain_uplift`` and pair of features."""
    names, k = F.array(*map(F.lit, features)), len(features)
    each = explained.select("customerid", "uplift", "base_uplift", F.posexplode("contributions").alias("at", "contribution"))
    return each.select(
        "customerid", names[F.floor(F.col("at") / k).cast("int")].alias("feature"), names[F.col("at") % k].alias("other_feature"),
        "uplift", "base_uplift", "contribution",
    )


def shapley_values(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row for each customer and feature, with the Shapley value: the sum of the feature's pairs."""
    k = len(features)

    def total(i: int):
        return F.aggregate(F.slice("contributions", i * k + 1, k), F.lit(0.0), lambda a, b: a + b)

    each = F.array(*[F.struct(F.lit(name).alias("feature"), total(i).alias("shapley_value")) for i, name in enumerate(features)])
    return explained.select("customerid", "uplift", "base_uplift", F.inline(each))
