"""The index of nearest vectors against a full comparison, on vectors made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift.operators import neighbours
from basketlift.plans import recommend

from tables import data_root

SCHEMA = "id long, vector array<float>"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, [float(x) for x in v]) for i, v in enumerate(vectors)], SCHEMA)


def lists(found):
    rows = found.collect()
    return {(r.query, r["rank"]): (r.neighbour, r.similarity) for r in rows}, len(rows)


def test_index_and_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(25, 8))
    points = middles[rng.integers(0, 25, 1500)] + rng.normal(size=(1500, 8)) / 4
    points[:500] = points[0]  # a third of all in one place
    points[500] = 0
    asked = middles[rng.integers(0, 25, 120)] + rng.normal(size=(120, 8)) / 4
    length = np.linalg.norm(points, axis=1, keepdims=True)
    cosine = (asked / np.linalg.norm(asked, axis=1, keepdims=True)) @ np.divide(points, length, out=np.zeros_like(points), where=length > 0).T
    queries, candidates = table(spark, asked, 10_000), table(spark, points)

    exact, n = lists(neighbours.nearest(queries, candidates, 5, exact=True).found)
    assert n == len(exact) == 600
    best = -np.sort(-cosine, axis=1)
    for (query, rank), (_, similarity) in exact.items():
        assert similarity == pytest.approx(best[query - 10_000, rank - 1], abs=1e-5)

    near = neighbours.nearest(queries, candidates, 5, check=60)
    found, n = lists(near.found)
    assert n == len(found) == 600 and len({(q, v[0]) for (q, _), v in found.items()}) == 600
    for (query, _), (neighbour, similarity) in found.items():
        assert similarity == pytest.approx(cosine[query - 10_000, neighbour], abs=1e-5)
    reached = [similarity >= best[query - 10_000, 4] - 1e-6 for (query, _), (_, similarity) in found.items()]
    assert np.mean(reached) >= 0.9 and near.recall >= 0.95 and near.checked == 60 and near.cells_read < 0.5


def test_few_or_no_rows(spark):
    one, none = table(spark, [[0.0, 0.0]]), table(spark, [])
    assert lists(neighbours.nearest(one, table(spark, [[1.0, 0.0]], 5)).found)[0] == {(0, 1): (5, 0.0)}
    assert neighbours.nearest(none, one).found.isEmpty() and neighbours.nearest(one, none).found.isEmpty()


def test_audience(spark, scratch):
    folder, path = os.path.join(data_root(), "sf0.01"), os.path.join(scratch, "audience")
    found = recommend.lookalike_audience(spark, folder, output=path)
    covered = recommend.resolved_assignments(spark, folder).where("campaign = 'summer_crosssell'").select("customerid")
    assert found.join(covered.withColumnRenamed("customerid", "similar_customerid"), "similar_customerid").isEmpty()
    sizes = found.groupBy("customerid").agg(F.count_distinct("similar_customerid").alias("n"), F.max("rank").alias("last")).collect()
    assert sizes and all(r.n == r["last"] == 10 for r in sizes)
    assert spark.read.parquet(f"{path}/audience").count() == found.select("similar_customerid").distinct().count()
    assert spark.read.parquet(f"{path}/recall").first().recall >= 0.95
