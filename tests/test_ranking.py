"""The distributed prefix scan against a brute-force sort and running sum."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlift.operators import ranking
from basketlift.operators.ranking import prefix_scan


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_positions_and_running_sums_match_brute_force(spark, buckets):
    rng = random.Random(7)
    # A third of the rows share one score, as a hot value would.
    rows = [
        (i, rng.choice(["a", "b", "c"]), 0.5 if i % 3 == 0 else round(rng.uniform(-1, 1), 2), rng.randint(0, 5))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "id long, g string, score double, w long")
    got = prefix_scan(
        df, [("score", False), ("id", True)], {"run": F.col("w")}, groups=["g"], totals=True, buckets=buckets
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "score", "w"]).sort_values(
        ["g", "score", "id"], ascending=[True, False, True]
    )
    pdf["position"] = pdf.groupby("g").cumcount() + 1
    pdf["run"] = pdf.groupby("g")["w"].cumsum()
    pdf["group_rows"] = pdf.groupby("g")["id"].transform("count")
    merged = got.merge(pdf, on="id", suffixes=("", "_want"))
    assert len(merged) == 600
    assert (merged["position"] == merged["position_want"]).all()
    assert (merged["run"] == merged["run_want"]).all()
    assert (merged["group_rows"] == merged["group_rows_want"]).all()
    assert (merged["run_total"] == merged.groupby("g")["w"].transform("sum")).all()


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, score double")
    assert prefix_scan(df, [("score", False), ("id", True)]).count() == 0


def test_many_buckets_with_a_hot_repeated_key(spark):
    # A made-up key repeated on 3000 of 5000 rows shares one bucket; positions still
    # cover 1..n in key order.
    hot = 977
    rows = [(hot, i) for i in range(3000)] + [(k, 10_000 + k) for k in range(2000)]
    df = spark.createDataFrame(rows, "key long, row long")
    out = ranking.prefix_scan(df, [("key", True)], {"total": F.col("key")}, buckets=800).toPandas()
    out = out.sort_values("position")
    assert out["position"].tolist() == list(range(1, 5001))
    assert out["key"].is_monotonic_increasing
    assert out["total"].iloc[-1] == sum(k for k, _ in rows)
