"""Uplift modelling jobs: outcome and propensity models, the three learners,
persistence, scoring the customer base, campaign uplift and the training run.

Every job fits on the train part of the stratified split of the experiment
table (test share 0.2, seed 42) and scores the test part. Fitted learners are
saved under the shared folder, keyed by a fingerprint of the experiment files
and the learner settings; a job that finds a complete saved suite for its input
loads it instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators import campaigns, evaluation, experiment, explanations
from basketlift.operators.features import MODEL_FEATURES, customer_features
from basketlift.operators.uplift import UpliftSuite, estimators, outcome_probabilities
from basketlift.plans.experiments import resolved_assignments
from basketlift.plans.retail import clean_lines
from basketlift.session import finished_attempt, input_fingerprint, new_attempt, read_table, shared_dir, stored, work_path, written_once

CAMPAIGN_FEATURES = ("pre_invoices", "pre_revenue")


def split_tables(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42):
    """Write the stratified split of the experiment table; return (train, test)."""
    exp = read_table(spark, tables_dir, "experiment_customers")
    path = _registry_path(spark, "split", exp, {"test_size": test_size, "seed": seed})
    rows = spark.read.parquet(written_once(spark, path, lambda: experiment.stratified_split(exp, test_size, seed), "split"))
    return rows.where(F.col("split") == "train").drop("split"), rows.where(F.col("split") == "test").drop("split")


def _registry_path(spark, kind: str, df: DataFrame, params: dict) -> str:
    key = hashlib.sha1(
        (input_fingerprint(spark, df) + json.dumps(params, sort_keys=True)).encode()
    ).hexdigest()[:16]
    return f"{shared_dir(spark)}/basketlift/models/{kind}-{key}"


def suite_for(
    spark: SparkSession, tables_dir: str, trees: int = 200, seed: int = 42, base: str = "boosted_trees",
    features: Sequence[str] = MODEL_FEATURES, robust: bool = False,
) -> UpliftSuite:
    """The uplift learners fitted on the experiment table's train split (saved once).

    ``base`` names the base model, ``features`` its columns; ``robust`` adds the doubly robust learner."""
    exp = read_table(spark, tables_dir, "experiment_customers")
    settings = {"trees": trees, "seed": seed, "split": [0.2, 42]}
    if (base, tuple(features)) != ("boosted_trees", MODEL_FEATURES):
        settings |= {"base": base, "features": list(features)}
    plain = _registry_path(spark, "uplift-models", exp, settings)

    def fit() -> UpliftSuite:
        train, _ = split_tables(spark, tables_dir)
        if robust and finished_attempt(spark, plain, "meta/_SUCCESS"):
            fitted = suite_for(spark, tables_dir, trees, seed, base, features)
            return replace(fitted, **estimators(base, trees, seed)).fit_robust(train)
        return UpliftSuite(features=tuple(features), **estimators(base, trees, seed)).fit(train, folds=2 if robust else 0)

    return saved_suite(spark, _registry_path(spark, "robust-uplift-models", exp, settings) if robust else plain, fit)


def saved_suite(spark: SparkSession, path: str, fit: Callable[[], UpliftSuite]) -> UpliftSuite:
    """The complete suite saved below ``path``; without one, that of ``fit()``, saved there."""
    found = finished_attempt(spark, path, "meta/_SUCCESS")
    if found is None:
        found = new_attempt(path)
        fit().save(found, spark)
    return UpliftSuite.load(spark, found)


def _test(spark, tables_dir):
    return split_tables(spark, tables_dir)[1]


def outcome_model(
    spark: SparkSession, tables_dir: str, trees: int = 200, seed: int = 42, base: str = "boosted_trees",
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Conversion probability of each test customer from one outcome model."""
    train, test = split_tables(spark, tables_dir)
    scored = outcome_probabilities(train, test, features, estimator=estimators(base, trees, seed)["classifier"])
    return scored.select("customerid", "probability")


def propensity_score(spark: SparkSession, tables_dir: str, clip: float = 0.01) -> DataFrame:
    """Clipped probability of treatment for each test customer (logistic model)."""
    train, test = split_tables(spark, tables_dir)
    suite = UpliftSuite(clip=clip)
    suite.models = {"e": suite._fit_propensity(_features_vector(train))}
    return suite.propensity_scores(test).select("customerid", "propensity")


def _features_vector(df):
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="_x").transform(df)


def predict_uplift(spark: SparkSession, tables_dir: str, **model) -> DataFrame:
    """All three learner scores and their ensemble for every test customer. ``model``: settings of ``suite_for``."""
    scored = suite_for(spark, tables_dir, **model).predict_uplift(_test(spark, tables_dir))
    return scored.select("customerid", "uplift_s_learner", "uplift_t_learner", "uplift_x_learner", "uplift_ensemble")


def s_learner(spark: SparkSession, tables_dir: str, **model) -> DataFrame:
    return predict_uplift(spark, tables_dir, **model).select("customerid", "uplift_s_learner")


def t_learner(spark: SparkSession, tables_dir: str, **model) -> DataFrame:
    return predict_uplift(spark, tables_dir, **model).select("customerid", "uplift_t_learner")


def x_learner(spark: SparkSession, tables_dir: str, **model) -> DataFrame:
    return predict_uplift(spark, tables_dir, **model).select("customerid", "uplift_x_learner")


def persist_uplift(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted learners with their feature list, reload them in a fresh
    session and score the test split with the reloaded learners."""
    suite = suite_for(spark, tables_dir)
    path = model_path or work_path(spark, "uplift-model")
    suite.save(path, spark)
    fresh = spark.newSession()
    reloaded = UpliftSuite.load(fresh, path)
    test = _test(fresh, tables_dir)
    return reloaded.predict_uplift(test).select(
        "customerid", "uplift_s_learner", "uplift_t_learner", "uplift_x_learner", "uplift_ensemble"
    )


def score_customers(spark: SparkSession, tables_dir: str, output: str | None = None, trees: int = 200, **model) -> DataFrame:
    """Score every customer of the invoice table with the saved learners and
    write the scored customer table."""
    suite = suite_for(spark, tables_dir, trees, **model)
    base = customer_features(clean_lines(spark, tables_dir))
    scored = suite.predict_uplift(base).select(
        "customerid", "uplift_s_learner", "uplift_t_learner", "uplift_x_learner", "uplift_ensemble"
    )
    path = output or work_path(spark, "scored-customers")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def select_uplift_model(
    spark: SparkSession, tables_dir: str, bases: Sequence[str] = ("boosted_trees", "linear"), features: Sequence[str] = MODEL_FEATURES,
    trees: int = 200, seed: int = 42, model_path: str | None = None, output: str | None = None,
) -> DataFrame:
    """Compare four learners over several base models by their AUUC on the test customers.

    The comparison is written to ``output``. The best learner is saved below ``model_path`` with its
    features; ``selected_score`` scores other customers with it.
    """
    train, test = split_tables(spark, tables_dir)
    suites = {base: suite_for(spark, tables_dir, trees, seed, base, features, robust=True) for base in bases}
    learners, scored = ("dr", "s", "t", "x"), test
    for base, suite in suites.items():
        names = {f"uplift_{learner}_learner": f"{base}/{learner}" for learner in learners}
        scored = suite.predict_uplift(scored).withColumnsRenamed(names).drop("uplift_ensemble")
    areas = {r.model: r.auuc for r in evaluation.auuc(scored, [f"{base}/{learner}" for base in bases for learner in learners]).collect()}
    sizes = [df.agg(F.count("*"), F.avg("converted")).first() for df in (train, test)]
    best = min(areas, key=lambda model: (-areas[model], *model.split("/")), default=None)
    rows = [(*m.split("/"), sizes[0][0], sizes[1][0], sizes[0][1], sizes[1][1], area, m == best) for m, area in areas.items()]
    schema = (
        "base_model string, learner string, train_customers long, test_customers long, train_conversion_rate double, "
        "test_conversion_rate double, auuc double, selected boolean"
    )
    if best:
        base, learner = best.split("/")
        replace(suites[base], selected=f"uplift_{learner}_learner").save(new_attempt(model_path or work_path(spark, "selected-uplift")), spark)
    path = output or work_path(spark, "uplift-comparison")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def selected_score(spark: SparkSession, model_path: str, customers: DataFrame) -> DataFrame:
    """Score ``customers`` (customerid and features) with the learner saved by ``select_uplift_model``."""
    suite = UpliftSuite.load(spark, finished_attempt(spark, model_path, "meta/_SUCCESS"))
    return suite.predict_uplift(customers).select("customerid", F.col(suite.selected).alias("uplift"))


def explain_uplift(spark: SparkSession, tables_dir: str, trees: int = 200, seed: int = 42, output: str | None = None) -> DataFrame:
    """What each feature and pair of features adds to the X-learner's score of each test customer.
    The Shapley value of each feature is written to ``output``."""
    suite = suite_for(spark, tables_dir, trees, seed)
    train, test = split_tables(spark, tables_dir)
    share = train.agg(F.avg(F.col("treatment").cast("double"))).first()[0]
    explained = stored(explanations.explain_uplift(suite, train, test, share), "explained-uplift")
    explanations.shapley_values(explained, suite.features).write.parquet(output or work_path(spark, "shapley-values"))
    return explanations.feature_pairs(explained, suite.features)


def campaign_uplift_model(
    spark: SparkSession, tables_dir: str, campaign: str = "summer_crosssell", window_days: int = 90,
    trees: int = 200, seed: int = 42,
) -> DataFrame:
    """X-learner uplift of a real campaign from its logged assignments.

    Rows without a logged propensity use the campaign's treatment rate; the
    split is stratified by arm as for the experiment table. The split and the
    fitted learners are saved keyed by the input files and settings.
    """
    data = campaigns.campaign_experiment_dataset(
        resolved_assignments(spark, tables_dir), clean_lines(spark, tables_dir), campaign, window_days
    )
    rate = data.agg(F.avg(F.col("treatment").cast("double"))).scalar()
    data = data.withColumn("propensity", F.coalesce(F.col("propensity"), rate))
    params = {"campaign": campaign, "window_days": window_days, "trees": trees, "seed": seed}
    root = _registry_path(spark, "campaign-uplift", data, params)
    rows = spark.read.parquet(written_once(spark, f"{root}/split", lambda: experiment.stratified_split(data, 0.2, seed), "split"))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    learners = UpliftSuite(
        features=CAMPAIGN_FEATURES,
        propensity="propensity",
        **estimators("boosted_trees", trees, seed),
    )
    suite = saved_suite(spark, f"{root}/model", lambda: learners.fit(train))
    return suite.predict_uplift(test).select("customerid", F.col("uplift_x_learner").alias("uplift"))
