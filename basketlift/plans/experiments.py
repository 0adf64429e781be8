"""Jobs that build and summarise experiment tables and campaign logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.columns import rule_score_expr
from basketlift.operators import campaigns, drift, experiment, features
from basketlift.operators.ranking import prefix_scan
from basketlift.operators.targeting import within_fraction
from basketlift.plans.retail import clean_lines
from basketlift.session import read_table, work_path


def assign_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = features.customer_features(clean_lines(spark, tables_dir))
    return experiment.assign_treatment(feats)


def stored_customer_ids(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """The distinct customer ids of the clean lines, written once to the shared
    folder. An exact-size sample ranks them in three passes (count, key sample,
    ranking); each would otherwise rescan and reshuffle the invoice table."""
    path = work_path(spark, "customer-ids")
    clean.select("customerid").distinct().write.parquet(path)
    return spark.read.parquet(path)


def sample_customers(spark: SparkSession, tables_dir: str, n: int = 30000, seed: int = 42) -> DataFrame:
    clean = clean_lines(spark, tables_dir)
    return experiment.sample_customers(stored_customer_ids(spark, clean), n, seed)


def treatment_dataset(
    spark: SparkSession, tables_dir: str, sample_customers: int = 30000, seed: int = 42, output: str | None = None
) -> DataFrame:
    """Build the experiment table and write it once, so every model fit rereads
    the stored rows instead of recomputing features."""
    clean = clean_lines(spark, tables_dir)
    feats = features.customer_features(clean)
    table = experiment.treatment_dataset(feats, clean, sample_customers, seed, customers=stored_customer_ids(spark, clean))
    path = output or work_path(spark, "experiment")
    table.write.parquet(path)
    return spark.read.parquet(path)


def stratified_split(
    spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42, output: str | None = None
) -> DataFrame:
    """Split experiment customers and write the train and test tables."""
    exp = read_table(spark, tables_dir, "experiment_customers")
    split = experiment.stratified_split(exp, test_size, seed)
    path = output or work_path(spark, "split")
    split.write.partitionBy("split").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("customerid", F.col("treatment").cast("int"), "split")


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment.experiment_summary(read_table(spark, tables_dir, "experiment_customers"))


def resolved_assignments(spark, tables_dir):
    """One resolved assignment per customer and campaign from the log table."""
    return campaigns.resolve_campaign_assignments(read_table(spark, tables_dir, "campaign_assignments"))


def resolve_campaign_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_assignments(spark, tables_dir)


def assignment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "campaign_assignments")
    return campaigns.assignment_balance(log, campaigns.resolve_campaign_assignments(log))


def campaign_experiment_dataset(
    spark: SparkSession, tables_dir: str, campaign: str = "summer_crosssell", window_days: int = 90
) -> DataFrame:
    return campaigns.campaign_experiment_dataset(
        resolved_assignments(spark, tables_dir), clean_lines(spark, tables_dir), campaign, window_days
    )


def campaign_lift(spark: SparkSession, tables_dir: str, window_days: int = 90) -> DataFrame:
    outcomes = campaigns.campaign_outcomes(resolved_assignments(spark, tables_dir), clean_lines(spark, tables_dir), window_days)
    return campaigns.campaign_lift(outcomes)


def campaign_uplift_by_segment(
    spark: SparkSession, tables_dir: str, window_days: int = 90, segments: int = 10
) -> DataFrame:
    """Observed and propensity-weighted uplift of every campaign per scorecard
    decile, scoring each customer on purchases before their assignment: does
    the scorecard pick customers who respond more to a real campaign?"""
    resolved = resolved_assignments(spark, tables_dir)
    clean = clean_lines(spark, tables_dir)
    outcomes = campaigns.campaign_outcomes(resolved, clean, window_days)
    scores = campaigns.pre_campaign_scores(resolved, clean)
    return campaigns.campaign_uplift_by_segment(outcomes, scores, segments)


def campaign_targets(
    features_df: DataFrame, resolved: DataFrame, campaign: str = "autumn_winback", budget=0.30
) -> DataFrame:
    """Best customers by scorecard among those not yet assigned to the campaign."""
    taken = resolved.where(F.col("campaign") == F.lit(campaign)).select("customerid")
    free = features_df.join(taken, on="customerid", how="left_anti")
    scored = free.select("customerid", rule_score_expr().alias("score"))
    ranked = prefix_scan(scored, [("score", False), ("customerid", True)], totals=True)
    return within_fraction(ranked, budget).select(F.col("position").alias("rank"), "customerid", "score")


def campaign_target_list(
    spark: SparkSession, tables_dir: str, campaign: str = "autumn_winback", budget=0.30, output: str | None = None
) -> DataFrame:
    """Contact list for a campaign, written as CSV for the campaign tool."""
    feats = features.customer_features(clean_lines(spark, tables_dir))
    targets = campaign_targets(feats, resolved_assignments(spark, tables_dir), campaign, budget)
    path = output or work_path(spark, f"targets-{campaign}")
    targets.write.option("header", True).csv(path)
    return spark.read.schema("rank long, customerid long, score double").option("header", True).csv(path)


def product_uplift(spark: SparkSession, tables_dir: str, window_days: int = 90) -> DataFrame:
    """Which products each campaign makes customers buy."""
    return campaigns.product_uplift(resolved_assignments(spark, tables_dir), clean_lines(spark, tables_dir), window_days)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether today's customers still resemble those of the experiment table."""
    current = features.customer_features(clean_lines(spark, tables_dir))
    return drift.feature_drift(read_table(spark, tables_dir, "experiment_customers"), current)
