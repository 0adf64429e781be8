"""Exact-size samples and stratified splits."""

import os

import pytest
from pyspark.sql import functions as F

from basketlift.operators import experiment, features
from basketlift.operators.experiment import sample_customers, split_quotas, stratified_split
from basketlift.plans import experiments, retail


def test_sample_is_exact_and_nested(spark):
    customers = spark.range(1, 1001).select(F.col("id").alias("customerid"))
    small = {r[0] for r in sample_customers(customers, 100).collect()}
    large = {r[0] for r in sample_customers(customers, 300).collect()}
    assert len(small) == 100 and len(large) == 300 and small <= large
    assert len(sample_customers(customers, 5000).collect()) == 1000
    other = {r[0] for r in sample_customers(customers, 100, seed=7).collect()}
    assert other != small


def test_sample_ignores_repeats_and_nulls(spark):
    rows = [(1,), (1,), (2,), (None,), (3,)]
    customers = spark.createDataFrame(rows, "customerid long")
    assert sorted(r[0] for r in sample_customers(customers, 10).collect()) == [1, 2, 3]


@pytest.mark.parametrize("sizes,test_size", [({0: 1007, 1: 993}, 0.2), ({0: 5, 1: 5}, 0.25), ({0: 1, 1: 2}, 0.5)])
def test_quotas(sizes, test_size):
    import math
    from fractions import Fraction

    q = split_quotas(sizes, test_size)
    n = sum(sizes.values())
    total = math.ceil(Fraction(str(test_size)) * n)
    assert sum(q.values()) == total
    for arm, size in sizes.items():
        assert abs(q[arm] - Fraction(size * total, n)) < 1


def test_split_sizes_and_stability(spark):
    df = spark.range(0, 2003).select(
        F.col("id").alias("customerid"), (F.col("id") % 3 == 0).cast("int").alias("treatment")
    )
    a = stratified_split(df, 0.2, 42).toPandas()
    b = stratified_split(df.repartition(5), 0.2, 42).toPandas()
    assert len(a) == 2003 and a["customerid"].is_unique
    test = a[a["split"] == "test"]
    assert len(test) == 401
    assert set(test["customerid"]) == set(b[b["split"] == "test"]["customerid"])


def test_treatment_dataset_from_stored_ids_equals_direct(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = retail.clean_lines(spark, folder)
    feats = features.customer_features(clean)
    direct = experiment.treatment_dataset(feats, clean, sample_size=30)
    stored = experiments.treatment_dataset(spark, folder, sample_customers=30)
    assert direct.count() == 30
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, stored.collect()))
