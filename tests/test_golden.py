"""Small hand-worked tables with known answers: cleaning, features, labels,
pairs and popularity on seven surviving lines, and every targeting measure on
six scored customers. Ranked steps are also run with one row per bucket, so
the answers cannot depend on how rows are partitioned."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketlift.operators import baskets, cleaning, evaluation, experiment, features, recommender, targeting
from basketlift.sources.invoices import INVOICE_SCHEMA, normalize_columns

NAN = float("nan")


def ts(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M")


LINES = [
    ("500001", "85123A", 2, ts("2011-01-01 23:00"), 2.5, 12000.0),
    ("500001", "22752", 3, ts("2011-01-01 23:00"), 1.0, 12000.0),
    ("500002", "85123A", 1, ts("2011-01-02 01:00"), 2.0, 12000.0),
    ("500003", "22752", 4, ts("2011-01-05 00:00"), 1.0, 12001.0),
    ("500003", "22752", 4, ts("2011-01-05 00:00"), 1.0, 12001.0),
    ("500004", "22752", 1, ts("2011-01-03 12:00"), 1.0, 12002.0),
    ("500004", "85123A", 5, ts("2011-01-03 12:00"), 2.0, 12002.0),
    ("C500005", "22752", 1, ts("2011-02-01 00:00"), 1.0, 12000.0),
    ("500006", "22752", 1, ts("2011-02-01 00:00"), 1.0, None),
    ("500007", "22752", 1, ts("2011-02-01 00:00"), 1.0, NAN),
    ("500008", "22752", 0, ts("2011-02-01 00:00"), 1.0, 12000.0),
    ("500009", "22752", 1, ts("2011-02-01 00:00"), 0.0, 12000.0),
    ("500010", "POST", 1, ts("2011-02-01 00:00"), 1.0, 12000.0),
    ("500011", "85123a", 1, ts("2011-02-01 00:00"), 1.0, 12000.0),
    ("500012", "22752\n", 1, ts("2011-02-01 00:00"), 1.0, 12000.0),
    ("500013", "22752", 1, ts("2011-02-01 00:00"), NAN, 12000.0),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [(i, s, "gift", q, d, p, c, "United Kingdom") for i, s, q, d, p, c in LINES]
    raw = spark.createDataFrame(rows, INVOICE_SCHEMA)
    return cleaning.clean_transactions(normalize_columns(raw)).cache()


def test_cleaning_keeps_seven_lines(clean):
    assert clean.count() == 7
    assert clean.schema["customerid"].dataType.simpleString() == "bigint"


def test_rule_counts(spark):
    rows = [(i, s, "gift", q, d, p, c, "UK") for i, s, q, d, p, c in LINES]
    raw = normalize_columns(spark.createDataFrame(rows, INVOICE_SCHEMA))
    got = {r["rule"]: r["lines"] for r in cleaning.clean_rule_counts(raw).collect()}
    assert got == {"anonymous": 2, "cancellation": 1, "not_positive": 3, "not_product": 3, "kept": 7}


EXPECTED = {
    12000: dict(total_invoices=2, total_products=2, total_items=6, total_revenue=10.0, avg_order_value=5.0,
                avg_days_between_ord=0.5, product_diversity=1 / 3, recency_days=2, reorder_ratio=0.5),
    12001: dict(total_invoices=1, total_products=1, total_items=8, total_revenue=8.0, avg_order_value=8.0,
                avg_days_between_ord=1.0, product_diversity=1 / 8, recency_days=0, reorder_ratio=0.0),
    12002: dict(total_invoices=1, total_products=2, total_items=6, total_revenue=11.0, avg_order_value=11.0,
                avg_days_between_ord=1.0, product_diversity=1 / 3, recency_days=1, reorder_ratio=0.0),
}


def test_customer_features(clean):
    got = {r["customerid"]: r.asDict() for r in features.customer_features(clean).collect()}
    assert set(got) == set(EXPECTED)
    for cid, want in EXPECTED.items():
        for k, v in want.items():
            assert got[cid][k] == pytest.approx(v), (cid, k)


def test_labels_and_categories(clean):
    feats = features.customer_features(clean)
    data = {r["customerid"]: r for r in experiment.treatment_dataset(feats, clean).collect()}
    assert {c: (r["treatment"], r["converted"]) for c, r in data.items()} == {
        12000: (1, 1), 12001: (0, 0), 12002: (1, 1)
    }
    primary = {r["customerid"]: r["primary_category"] for r in baskets.primary_category(clean).collect()}
    assert primary == {12000: "22", 12001: "22", 12002: "85"}


def test_pairs_and_popularity(clean):
    pairs = [tuple(r) for r in baskets.co_purchase_pairs(clean, min_support=2).collect()]
    assert pairs == [("22752", "85123A", 2)]
    pop = {r["stockcode"]: r["popularity"] for r in recommender.popularity_fallback(
        baskets.user_product_matrix(clean), k=5).collect()}
    assert pop["22752"] == pytest.approx(math.log(72))
    assert pop["85123A"] == pytest.approx(math.log(24))


SCORED = [
    (1, 0.9, 1, 1, 100.0),
    (2, 0.8, 0, 0, 50.0),
    (3, 0.7, 1, 1, 200.0),
    (4, 0.7, 0, 1, 80.0),
    (5, 0.2, 1, 0, 60.0),
    (6, -0.1, 0, 0, 40.0),
]


@pytest.fixture(scope="module", params=["one_bucket", "many_buckets"])
def scored(spark, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1" if request.param == "one_bucket" else "12")
    df = spark.createDataFrame(
        SCORED, "customerid long, uplift_x_learner double, treatment int, converted int, avg_order_value double"
    )
    yield df
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_qini_and_auuc(scored):
    q = [r["q"] for r in evaluation.qini_curve(scored).orderBy("position").collect()]
    assert q == pytest.approx([1 / 3, 1 / 3, 2 / 3, 1 / 3, 1 / 6, 1 / 3])
    area = evaluation.auuc(scored).collect()
    assert [(r["model"], r["auuc"]) for r in area] == [("uplift_x_learner", pytest.approx(11 / 36))]


def test_observed_lift(scored):
    r = evaluation.observed_lift(scored).first()
    assert (r["treated_conversion"], r["control_conversion"], r["lift"]) == pytest.approx((2 / 3, 1 / 3, 1 / 3))


def test_seeded_random_order(scored):
    groups = [
        sorted(r["customerid"] for r in targeting.select_random_fraction(scored, fraction=f).collect())
        for f in (0.17, 0.34, 0.5, 0.67, 0.84, 1.0)
    ]
    assert groups == [[1], [1, 4], [1, 4, 5], [1, 2, 4, 5], [1, 2, 4, 5, 6], [1, 2, 3, 4, 5, 6]]


def test_targeting_policy(scored):
    rows = {r["budget"]: r for r in targeting.targeting_policy(scored, budgets=["0.1", "0.5"]).collect()}
    half = rows[0.5]
    assert (half["group_size"], half["model_conversion"], half["random_conversion"]) == (3, 1.0, 0.5)
    assert half["control_conversion"] == pytest.approx(1 / 3)
    assert rows[0.1]["group_size"] == 0
    assert rows[0.1]["model_conversion"] is None and rows[0.1]["random_conversion"] is None


def test_revenue_lift(scored):
    rows = {r["budget"]: r for r in targeting.revenue_lift(scored, budgets=["0.5", "1.0"]).collect()}
    assert rows[0.5]["model_revenue_lift"] == pytest.approx(150.0)
    assert rows[0.5]["random_revenue_lift"] == pytest.approx(0.0)
    assert rows[1.0]["model_revenue_lift"] == pytest.approx(120.0)
    assert rows[1.0]["random_revenue_lift"] == pytest.approx(120.0)


def test_histogram_median_correlation(scored):
    hist = evaluation.score_histogram(scored, bins=2, columns=["uplift_x_learner"]).orderBy("bin").collect()
    assert [r["customers"] for r in hist] == [2, 4]
    med = {r["model"]: r["median"] for r in evaluation.score_median(scored, columns=["uplift_x_learner"]).collect()}
    assert med["uplift_x_learner"] == pytest.approx(0.7)
    imp = evaluation.feature_importance(scored, "uplift_x_learner", features=["avg_order_value"]).first()
    assert imp["importance"] == pytest.approx(0.444020, abs=1e-6)


def test_top_fraction_exact_size(spark, scored):
    big = spark.range(2000).select(
        F.col("id").alias("customerid"), (F.col("id") % 7).cast("double").alias("uplift_x_learner"),
        (F.col("id") % 2).cast("int").alias("treatment"), F.lit(0).alias("converted"),
    )
    assert targeting.select_top_fraction(big, fraction=0.5).count() == 1000
    assert targeting.select_top_fraction(scored, fraction=0.01).count() == 1


def test_feature_importance_ranks_nulls_last_and_ties_by_name(spark):
    from basketlift.operators import evaluation

    # Made-up scored rows: "flat" is constant (no correlation, null), "b" and "a"
    # correlate equally with the score, "c" less.
    rows = [(1, 1.0, 5.0, 1.0, 1.0, 3.0), (2, 2.0, 5.0, 2.0, 2.0, 1.0), (3, 3.0, 5.0, 3.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "customerid long, score double, flat double, a double, b double, c double")
    got = [tuple(r) for r in evaluation.feature_importance(df, "score", ["flat", "b", "c", "a"]).collect()]
    assert [(f, rank) for f, _, rank in got] == [("c", 1), ("a", 2), ("b", 3), ("flat", 4)]
    assert got[-1][1] is None and got[1][1] == pytest.approx(1.0)
