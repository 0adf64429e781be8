"""Nearest vectors by cosine similarity with an inverted-file index.

Vectors are dealt to cells around centres that k-means finds on a bounded sample, and every vector
is in one cell. A query looks only into the cells closest to it. How many those are isn't guessed:
a sample of the queries is compared with all vectors, which tells in how close a cell
each true neighbour lies, and the fewest cells that hold the wanted share of them are taken. In the
worst case these are all cells, which is a full comparison.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.session import stored

MOST_CELLS = 4096
SAMPLE_ROWS_PER_CELL = 64
BLOCK_ROWS = 8192
ROWS_AT_ONCE = 256
FOUND = "query long, neighbour long, similarity double"


class Neighbours(NamedTuple):
    """Query, rank from 1, neighbour and similarity; the share of true neighbours among them, measured on
    ``checked`` queries; and the part of the cells that each query looked into."""

    found: DataFrame
    recall: float | None
    checked: int
    cells_read: float


def unit(vector: str) -> Column:
    """The vector at length 1; one of zeros stays as it is, so that its similarity to any other is 0."""
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return F.transform(vector, lambda x: F.when(norm > 0, x / norm).otherwise(0.0))


def centres(vectors: DataFrame, rows: int, seed: int) -> np.ndarray:
    """About the square root of ``rows`` centres, learned from at most 2 x 64 x 4096 vectors."""
    cells = int(min(MOST_CELLS, max(1, rows**0.5)))
    sample = vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(2 * SAMPLE_ROWS_PER_CELL * cells)
    points = stored(sample.select("unit"), "index-sample").select(array_to_vector("unit").alias("features"))
    return np.array(KMeans(k=cells, seed=seed, maxIter=10).fit(points).clusterCenters()) if cells > 1 else np.zeros((1, 1))


def closest_cells(vector: str, middles: np.ndarray, n: int) -> Column:
    """The ``n`` cells whose centres are closest, in that order."""

    @F.pandas_udf("array<int>")
    def closest(vectors: pd.Series) -> pd.Series:
        found = []
        for first in range(0, len(vectors), ROWS_AT_ONCE):
            distance = (middles**2).sum(axis=1) / 2 - np.stack(vectors.iloc[first : first + ROWS_AT_ONCE]) @ middles.T
            found.extend(np.argsort(distance, axis=1, kind="stable")[:, :n].astype(np.int32))
        return pd.Series(found)

    return closest(vector) if len(middles) > 1 else F.array(F.lit(0))


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` most similar candidates of each query, ties to the smaller id."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query": [], "neighbour": [], "similarity": []})
    candidates = candidates.sort_values("id")
    ids, matrix = candidates["id"].to_numpy(), np.stack(candidates["unit"]).T
    found = []
    for first in range(0, len(queries), ROWS_AT_ONCE):
        rows = queries.iloc[first : first + ROWS_AT_ONCE]
        similar = np.stack(rows["unit"]) @ matrix
        best = np.argsort(-similar, axis=1, kind="stable")[:, :k]
        found.append(pd.DataFrame({
            "query": np.repeat(rows["query"].to_numpy(), best.shape[1]), "neighbour": ids[best].ravel(),
            "similarity": np.take_along_axis(similar, best, axis=1).ravel(),
        }))
    return pd.concat(found)


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Compare queries (query, unit, cell) with the candidates (id, unit, cell) of their cells. Large cells
    are cut into blocks of about BLOCK_ROWS queries and candidates each."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # at most one row for each cell
    grid = F.broadcast(blocks(queries, "across").join(blocks(candidates, "down"), "cell"))

    def dealt(rows: DataFrame, key: str, own: str, other: str):
        placed = rows.join(grid, "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).groupBy("cell", "across", "down")

    pairs = dealt(queries, "query", "across", "down").cogroup(dealt(candidates, "id", "down", "across"))
    best = pairs.applyInPandas(lambda q, c: best_in_block(q, c, k), FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("similarity"), "neighbour")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int = 10, exact: bool = False, wanted: float = 0.95, check: int = 1000, seed: int = 42
) -> Neighbours:
    """The ``k`` candidates (id, vector) most similar to each of ``queries`` (id, vector), or all if there are fewer.

    Ids are unique and vectors have one length. ``exact`` compares all. Otherwise the index is set so that it finds the share
    ``wanted`` of the true neighbours of ``check`` queries, drawn by a hash of their ids.
    """
    candidates = stored(candidates.select("id", unit("vector").alias("unit")), "index-vectors")
    queries = stored(queries.select(F.col("id").alias("query"), unit("vector").alias("unit")), "queries")
    everything, whole = candidates.withColumn("cell", F.lit(0)), queries.withColumn("cell", F.lit(0))
    rows = candidates.count()
    if exact or not rows or queries.isEmpty():
        return Neighbours(search(whole, everything, k), 1.0 if exact else None, 0, 1.0)

    middles = centres(candidates, rows, seed)
    indexed = stored(candidates.withColumn("cell", closest_cells("unit", middles, 1)[0]), "index")
    sample = stored(whole.orderBy(F.xxhash64("query", F.lit(seed))).limit(check), "checked-queries")
    true = search(sample, everything, k).join(indexed.select(F.col("id").alias("neighbour"), F.col("cell").alias("home")), "neighbour")
    true = true.join(sample.select("query", closest_cells("unit", middles, len(middles)).alias("cells")), "query")
    depths = true.groupBy(F.array_position("cells", F.col("home")).cast("int").alias("depth")).count().orderBy("depth").collect()
    total, held, probes = sum(r["count"] for r in depths), 0, 0
    for depth, count in depths:
        held, probes = held + count, depth
        if held >= wanted * total:
            break
    asked = queries.withColumn("cell", F.explode(closest_cells("unit", middles, probes)))
    found = search(stored(asked, "asked-cells"), indexed, k)
    return Neighbours(found, held / total, sample.count(), probes / len(middles))
