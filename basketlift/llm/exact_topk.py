"""Exact nearest vectors by inner product, with a three-phase uniform threshold.

The score of a vector is the sum of partial scores, one for each of SEGMENTS parts of
the coordinates. Queries and candidates are dealt over a grid of cells, and each cell
has the partial scores of its own pairs.

1. Each cell names, per query and part, the candidates with the highest partial scores.
   Their full scores give every query a lower bound for its k-th best score.
2. This cutoff goes to all cells of the query. A candidate that reaches it must reach
   cutoff / SEGMENTS in at least one part, so each cell collects the candidates that do.
3. The remaining parts of these are added, and those at or above the cutoff are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.session import stored


SEGMENTS = 4
QUERIES_PER_CELL = 2048
CANDIDATES_PER_CELL = 16384
ROWS_AT_ONCE = 256
RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    limit = F.lit(float("inf"))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < limit))
    return F.when(good, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def partial_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products for each part of the coordinates: parts x queries x candidates."""
    largest = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(candidates).max(initial=0)))
    kind = np.float64 if largest * max(1, queries.shape[1]) < 2**53 else np.int64  # doubles are exact that far, and faster
    cuts = np.array_split(np.arange(queries.shape[1]), min(SEGMENTS, max(1, queries.shape[1])))
    return np.stack([queries[:, c].astype(kind) @ candidates[:, c].astype(kind).T for c in cuts]).astype(np.int64)


def full_scores(parts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Full scores of the candidates ``at`` some places, from the partial scores of one query."""
    return parts[:, at].sum(axis=0)


def best_of_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, final: bool) -> pd.DataFrame:
    """The k best candidates of a cell for each query: in the first phase among those that lead
    a part, in the last among all that can reach the query's cutoff."""
    found = []
    for _, own in queries.groupby(queries["vector"].str.len()):
        same = candidates[candidates["vector"].str.len() == len(own["vector"].iloc[0])].sort_values("vec_id")
        if not len(same):
            continue
        ids, matrix = same["vec_id"].to_numpy(), np.stack(same["vector"].to_numpy())
        for first in range(0, len(own), ROWS_AT_ONCE):
            rows = own.iloc[first : first + ROWS_AT_ONCE]
            parts = partial_scores(np.stack(rows["vector"].to_numpy()), matrix)
            for i, (query, cutoff) in enumerate(zip(rows["query_id"], rows["cutoff"])):
                own_parts = parts[:, i]
                if final:
                    at = np.flatnonzero((own_parts * len(parts) >= cutoff).any(axis=0))
                else:
                    leading = min(k + 1, len(ids))  # one more, as the query itself may lead
                    at = np.unique(np.argpartition(-own_parts, leading - 1, axis=1)[:, :leading])
                at = at[ids[at] != query]
                scores = full_scores(own_parts, at)
                if final:
                    at, scores = at[scores >= cutoff], scores[scores >= cutoff]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_scores(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for each query, ties to the smaller id.

    ``queries``: condition that picks the query rows of ``vectors``. All rows are
    candidates but the query's own id. Components are taken as ``whole_numbers``, so that
    scores are exact. Returns query_id, rank (from 1), vec_id and score; fewer than k rows
    where there are no more candidates. Vectors that are null, or hold null, infinite or
    NaN, take no part, nor do null ids; vectors of different length are not compared. Of
    rows that repeat an id, each is a candidate, but only the least vector asks. An empty
    table gives an empty result.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    usable = stored(usable.where("vec_id is not null and vector is not null"), "vectors")
    counts = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    across, down = max(1, -(-counts["asking"] // QUERIES_PER_CELL)), max(1, -(-counts["all"] // CANDIDATES_PER_CELL))

    def dealt(rows: DataFrame, own: str, own_cells: int, other: str, other_cells: int, key: str) -> DataFrame:
        cell = F.pmod(F.xxhash64(key), F.lit(own_cells)).cast("int")
        return rows.withColumn(own, cell).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_cells - 1))))

    asking = usable.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    candidates = dealt(usable.select("vec_id", "vector"), "down", down, "across", across, "vec_id").groupBy("across", "down")

    def searched(rows: DataFrame, final: bool) -> DataFrame:
        cells = dealt(rows, "across", across, "down", down, "query_id").groupBy("across", "down")
        found = cells.cogroup(candidates).applyInPandas(lambda q, c: best_of_cell(q, c, k, final), RESULT)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    bounds = searched(asking.withColumn("cutoff", F.lit(0).cast("long")), False).where(F.col("rank") == k)
    cutoffs = bounds.select("query_id", F.col("score").alias("cutoff"))
    informed = asking.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-(2**62))))
    return searched(informed, True).select("query_id", "rank", "vec_id", "score")
