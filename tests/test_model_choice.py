"""The doubly robust learner, and the choice among learners and base models."""

import os
import random

import pytest
from pyspark.sql import functions as F
from basketlift.plans import uplift
from basketlift.session import work_path

from tables import data_root


@pytest.fixture(scope="module")
def confounded(spark):
    """Made-up customers: treatment adds 0.2 to everyone's conversion. Those in the middle of ``x``
    convert more and are treated more, which no linear model of the outcome can follow."""
    rng = random.Random(6)
    rows = []
    for i in range(12000):
        x = rng.uniform(-1, 1)
        middle = abs(x) < 0.5
        e = 0.8 if middle else 0.2
        t = int(rng.random() < e)
        rows.append((i, x, float(middle), t, int(rng.random() < 0.1 + 0.5 * middle + 0.2 * t), e))
    return spark.createDataFrame(rows, "customerid long, x double, middle double, treatment int, converted int, e double").cache()


def mean_effect(suite, table, learner):
    fitted = suite.fit(table).fit_robust(table)
    return fitted.predict_uplift(table).agg(F.avg(f"uplift_{learner}_learner")).first()[0]


def test_selection_saves_the_best_learner(spark):
    path = os.path.join(data_root(), "sf0.01")
    model = work_path(spark, "selected")
    found = uplift.select_uplift_model(spark, path, bases=["linear"], model_path=model).collect()
    assert [r.learner for r in sorted(found, key=lambda r: r.learner)] == ["dr", "s", "t", "x"]
    best = max(found, key=lambda r: r.auuc)
    assert [r.selected for r in found] == [r is best for r in found]
    train, test = uplift.split_tables(spark, path)
    assert {(r.train_customers, r.test_customers) for r in found} == {(train.count(), test.count())}
    scores = {r.customerid: r.uplift for r in uplift.selected_score(spark, model, test).collect()}
    again = uplift.suite_for(spark, path, base="linear", robust=True).predict_uplift(test)
    assert scores == {r[0]: r[1] for r in again.select("customerid", f"uplift_{best.learner}_learner").collect()}


def test_base_model_and_features_change_the_scores(spark):
    path = os.path.join(data_root(), "sf0.01")
    all_features = uplift.t_learner(spark, path, base="linear").agg(F.sum("uplift_t_learner")).first()[0]
    two = uplift.t_learner(spark, path, base="linear", features=["recency_days", "total_revenue"]).agg(F.sum("uplift_t_learner")).first()[0]
    assert all_features != two
    with pytest.raises(ValueError, match="unknown base model"):
        uplift.outcome_model(spark, path, base="forest")
