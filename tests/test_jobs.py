"""Whole jobs on the smallest tables, against values counted from the tables or worked out by hand."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from basketlift.operators import recommender, targeting
from basketlift.plans import experiments, landing, recommend, retail, targeting as targeting_plans, uplift
from basketlift.session import finished_attempt, shared_dir, written_once
from tables import data_root, duck_for


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def values(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_written_once_keeps_the_first_complete_attempt(spark, scratch):
    path = f"{scratch}/once"
    spark.range(1).write.parquet(f"{path}/attempt-000")
    os.remove(f"{path}/attempt-000/_SUCCESS")  # as a stopped writer leaves it
    first = written_once(spark, path, lambda: spark.range(3))
    assert spark.read.parquet(first).count() == 3
    assert written_once(spark, path, lambda: spark.range(5)) == first == finished_attempt(spark, path)


def test_target_group_summary(spark):
    # Made-up scores: the top half holds customers 1, 2 and 3, the random half 1, 4 and 5.
    rows = [(1, 0.9, 1, 1), (2, 0.8, 0, 0), (3, 0.7, 1, 1), (4, 0.7, 0, 1), (5, 0.2, 1, 0), (6, -0.1, 0, 0)]
    df = spark.createDataFrame(rows, "customerid long, uplift_x_learner double, treatment int, converted int")
    got = targeting.target_group_summary(df, budget="0.5").first()
    assert tuple(got) == (0.5, 3, 2, 1.0, 0.5, 0.5)


def test_precision_and_recall(spark):
    matrix = spark.createDataFrame(
        [(c, f"{p:05d}", 1 + (c + p) % 4) for c in range(20) for p in range(10) if (c * p) % 4 != 1],
        "customerid long, stockcode string, purchase_count long",
    )
    model = recommender.fit_recommender(recommender.interaction_weights(matrix), rank=4, iterations=3, blocks=2)
    after = spark.createDataFrame([(c, f"{(c + i) % 10:05d}") for c in range(20) for i in range(3)], "customerid long, stockcode string")
    got = recommender.precision_recall_at_k(model, after, 4).first()

    asked = spark.range(20).select(F.col("id").alias("request_id"), F.col("id").alias("customerid"), F.lit(4).alias("top_k"))
    top = {}
    for r in recommender.recommend(model, asked).collect():
        top.setdefault(r["request_id"], set()).add(r["stockcode"])
    hits = [len(top[c] & {f"{(c + i) % 10:05d}" for i in range(3)}) for c in range(20)]
    by_name = got.asDict()
    precision = next(v for k, v in by_name.items() if k.startswith("precision"))
    recall = next(v for k, v in by_name.items() if k.startswith("recall"))
    assert (precision, recall) == pytest.approx((sum(hits) / 80, sum(hits) / 60))


def test_run_metrics(spark, folder):
    got = values(targeting_plans.run_metrics(spark, folder))
    con = duck_for(folder)
    lines, customers, treated, converted = con.execute(
        "SELECT (SELECT count(*) FROM invoice_lines), count(*), avg(treatment), avg(converted) FROM experiment_customers"
    ).fetchone()
    assert (got["raw_lines"], got["experiment_customers"]) == (lines, customers)
    assert (got["experiment_treatment_rate"], got["experiment_conversion_rate"]) == pytest.approx((treated, converted))


def test_budgets_are_a_setting(spark, folder):
    budgets = ["0.25", "0.75"]
    assert [r["budget"] for r in targeting_plans.targeting_policy(spark, folder, budgets=budgets).orderBy("budget").collect()] == [0.25, 0.75]
    assert [r["budget"] for r in targeting_plans.revenue_lift(spark, folder, budgets=budgets).orderBy("budget").collect()] == [0.25, 0.75]


def test_recommendations_for_targets_leave_out_what_they_bought(spark, folder):
    got = recommend.recommend_for_top_targets(spark, folder, k=3).toPandas()
    listed = {r["customerid"] for r in experiments.campaign_target_list(spark, folder).collect()}
    bought = {(r["customerid"], r["stockcode"]) for r in retail.user_product_matrix(spark, folder).collect()}
    assert set(got.customerid) == listed
    assert sorted(got["rank"]) == sorted([1, 2, 3] * len(listed))
    assert not bought & set(zip(got.customerid, got.stockcode))


def test_campaign_uplift_model_scores_the_test_customers_once(spark, folder):
    got = uplift.campaign_uplift_model(spark, folder, trees=2).toPandas()
    people = {r["customerid"] for r in experiments.campaign_experiment_dataset(spark, folder).collect()}
    assert got.customerid.is_unique and set(got.customerid) < people
    assert abs(len(got) - 0.2 * len(people)) <= 2
    assert got.uplift.between(-1, 1).all() and got.uplift.nunique() > 1


def test_every_customer_is_scored_once(spark, folder):
    got = uplift.score_customers(spark, folder, trees=2).toPandas().sort_values("customerid", ignore_index=True)
    assert list(got.customerid) == sorted(r["customerid"] for r in retail.customer_features(spark, folder).collect())
    assert got.drop(columns="customerid").stack().between(-1, 1).all()
    again = uplift.score_customers(spark, folder, trees=2).toPandas().sort_values("customerid", ignore_index=True)
    assert got.equals(again)


def test_feature_snapshot_is_made_once(spark, folder):
    def snapshots():
        return sorted(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/basketlift/customer-state-*/manifest/v=*/attempt-*"))

    first = landing.incremental_customer_features(spark, folder)
    made = snapshots()
    again = landing.incremental_customer_features(spark, folder)
    assert made and snapshots() == made
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
