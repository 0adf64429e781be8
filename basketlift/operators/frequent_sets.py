"""Sets of items that are often in one basket, counted on bitmaps.

Each item has one bit for each basket. The baskets that hold a whole set are those with a bit in all of its
items, so one pass over the bitmaps counts all candidates of one size. Candidates are made of smaller frequent
sets (Agrawal and Srikant 1994), which loses no set, as all parts of a frequent set are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row

from basketlift.session import stored

SETS_AT_ONCE = 2048


def larger_sets(sets: np.ndarray) -> np.ndarray:
    """Sets with one item more, all of whose parts are in ``sets``: rows of ascending items, in ascending order."""
    m, k = sets.shape
    if not m:
        return np.empty((0, k + 1), sets.dtype)
    starts = np.flatnonzero(np.r_[True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1)])  # of rows alike but for the last item
    partners = np.repeat(np.r_[starts[1:], m], np.diff(np.r_[starts, m])) - np.arange(m) - 1
    first = np.repeat(np.arange(m), partners)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    joined = np.column_stack([sets[first], sets[second, -1]])
    for left_out in range(k - 1):
        joined = joined[np.isin(_keys(np.delete(joined, left_out, axis=1)), _keys(sets))]
    return joined


def _keys(sets: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(sets).view([(f"i{i}", sets.dtype) for i in range(sets.shape[1])]).ravel()


def _bitmaps(n_items: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                held = np.zeros((n_items, -(-len(batch) // 64) * 64), dtype=bool)
                held[np.concatenate(batch["items"].to_numpy()), np.repeat(np.arange(len(batch)), batch["items"].map(len))] = True
                yield pd.DataFrame({"bits": [np.packbits(held, axis=1).tobytes()]})

    return pack


def _counts(smaller: np.ndarray, n_items: int):
    def count(rows: Iterator[Row]) -> Iterator[tuple[int, np.ndarray]]:
        sets = larger_sets(smaller)
        totals = np.zeros(len(sets), dtype=np.int64)
        for row in rows:
            bits = np.frombuffer(row.bits, np.uint64).reshape(n_items, -1)
            for at in range(0, len(sets), SETS_AT_ONCE):
                some = sets[at : at + SETS_AT_ONCE]
                together = bits[some[:, 0]]
                for items in some.T[1:]:
                    together &= bits[items]
                totals[at : at + SETS_AT_ONCE] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        for at in range(0, len(sets), SETS_AT_ONCE):
            yield at, totals[at : at + SETS_AT_ONCE]

    return count


def _often(least: int):
    def often(part: tuple[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        places = np.flatnonzero(part[1] >= least)
        return part[0] + places, part[1][places]

    return often


def frequent_sets(baskets: DataFrame, n_items: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size from 2, the sets that are in at least ``least`` baskets, and in how many.

    ``baskets`` has ``items``, an array of distinct numbers below ``n_items``. The frequent sets themselves pass through the driver, the baskets don't.
    """
    bitmaps = stored(baskets.select("items").mapInPandas(_bitmaps(n_items), "bits binary"), "basket-bitmaps")
    sets = np.arange(n_items, dtype=np.int32)[:, None]
    while len(candidates := larger_sets(sets)):
        counted = bitmaps.rdd.mapPartitions(_counts(sets, n_items)).reduceByKey(np.add).map(_often(least)).collect()
        if not counted:  # no baskets
            return
        places, counts = (np.concatenate(parts) for parts in zip(*sorted(counted, key=lambda part: part[0][:1].tolist())))
        sets = candidates[places]
        yield sets, counts
