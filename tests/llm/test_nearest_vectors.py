"""Exact search of nearest vectors: repeated ids, odd rows, and the work that its threshold saves.
The vectors are made up for the test."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketlift.llm import exact_topk

SCHEMA = "vec_id long, embedding array<float>"


def test_repeated_ids_ask_once(spark):
    vectors = [(i, [float(i % 7), 1.0]) for i in range(20)]
    table = spark.createDataFrame([*vectors, vectors[0], (None, [9.0, 9.0]), (21, None), (22, [None, 1.0]), (23, [float("nan"), 1.0])], SCHEMA)
    found = exact_topk.top_scores(table, F.col("vec_id") % 10 == 0).collect()
    assert {q: sorted(r["rank"] for r in found if r.query_id == q) for q in (0, 10)} == {0: [1, 2, 3, 4, 5], 10: [1, 2, 3, 4, 5]}
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [1, 2, 3, 4, 5]  # all score alike


def test_empty_table(spark):
    assert exact_topk.top_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_few_candidates_get_a_full_score(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (3000, 32))
    vectors[1::2] = vectors[::2] + rng.integers(-5, 5, (1500, 32))  # each has one close to it
    candidates = pd.DataFrame({"vec_id": np.arange(3000), "vector": list(vectors)})
    queries = candidates.iloc[:50].rename(columns={"vec_id": "query_id"}).assign(cutoff=0)
    scored, plain = [], exact_topk.full_scores
    monkeypatch.setattr(exact_topk, "full_scores", lambda parts, at: scored.append(len(at)) or plain(parts, at))
    first = exact_topk.best_of_cell(queries, candidates, 1, False)
    last = exact_topk.best_of_cell(queries.assign(cutoff=first["score"].to_numpy()), candidates, 1, True)
    totals = vectors[:50] @ vectors.T
    totals[np.arange(50), np.arange(50)] = -(10**9)
    assert last["score"].tolist() == totals.max(axis=1).tolist()
    assert sum(scored) < 50 * 3000 / 4
