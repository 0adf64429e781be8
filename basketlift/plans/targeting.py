"""Jobs over the scored experiment table: evaluation, targeting, export and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators import calibration, evaluation, intervals, scoring, targeting
from basketlift.operators.experiment import experiment_summary
from basketlift.operators.cleaning import dataset_profile
from basketlift.plans.retail import raw_lines
from basketlift.session import read_table, work_path
from basketlift.sources.sinks import export_csv, write_metrics


def scored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.attach_scores(
        read_table(spark, tables_dir, "experiment_customers"), read_table(spark, tables_dir, "uplift_scores")
    )


def scored_with_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.with_ensemble(scored_table(spark, tables_dir))


def attach_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_table(spark, tables_dir)


def ensemble_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.ensemble_score(scored_table(spark, tables_dir))


def rule_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.rule_score(read_table(spark, tables_dir, "experiment_customers"))


def scored_for(spark, tables_dir, score):
    """The scored table with its ensemble; ``rule_score`` is added when it is the chosen score."""
    scored = scored_with_ensemble(spark, tables_dir)
    if score == "rule_score" and score not in scored.columns:
        from basketlift.functions.columns import rule_score_expr

        scored = scored.withColumn("rule_score", rule_score_expr())
    return scored


def qini_curve(spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner") -> DataFrame:
    return evaluation.qini_curve(scored_for(spark, tables_dir, score), score)


def auuc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.auuc(scored_with_ensemble(spark, tables_dir))


def auuc_intervals(spark: SparkSession, tables_dir: str, resamples: int = 200, seed: int = 42) -> DataFrame:
    """Whether one learner's AUUC is really better than another's, or than random targeting."""
    return intervals.auuc_intervals(scored_with_ensemble(spark, tables_dir), resamples=resamples, seed=seed)


def evaluate_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.evaluate_uplift(scored_table(spark, tables_dir))


def observed_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.observed_lift(read_table(spark, tables_dir, "experiment_customers"))


def uplift_by_segment(spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner") -> DataFrame:
    return evaluation.uplift_by_segment(scored_for(spark, tables_dir, score), score)


def score_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.score_median(scored_table(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return evaluation.score_histogram(scored_table(spark, tables_dir), bins)


def score_histogram_by_arm(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", bins: int = 60
) -> DataFrame:
    return evaluation.score_histogram_by_arm(scored_for(spark, tables_dir, score), score, bins)


def feature_importance(spark: SparkSession, tables_dir: str, score: str = "uplift_ensemble") -> DataFrame:
    return evaluation.feature_importance(scored_for(spark, tables_dir, score), score)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_score_quantiles(scored_table(spark, tables_dir))


def select_top_fraction(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", fraction=0.30
) -> DataFrame:
    return targeting.select_top_fraction(scored_for(spark, tables_dir, score), score, fraction)


def select_random_fraction(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", fraction=0.30, seed: int = 42
) -> DataFrame:
    return targeting.select_random_fraction(scored_for(spark, tables_dir, score), score, fraction, seed)


def targeting_policy(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", min_size: int = 0, seed: int = 42,
    budgets=targeting.REPORT_BUDGETS,
) -> DataFrame:
    return targeting.targeting_policy(scored_for(spark, tables_dir, score), score, budgets, min_size, seed)


def revenue_lift(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", value: str = "avg_order_value", seed: int = 42,
    budgets=targeting.SWEEP_BUDGETS,
) -> DataFrame:
    return targeting.revenue_lift(scored_for(spark, tables_dir, score), score, value, budgets, seed)


def target_group_summary(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", budget=0.30, seed: int = 42
) -> DataFrame:
    return targeting.target_group_summary(scored_for(spark, tables_dir, score), score, budget, seed)


def top_targets(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", budget=0.30, limit: int = 100
) -> DataFrame:
    return targeting.top_targets(scored_for(spark, tables_dir, score), score, budget, limit)


def budget_sweep_all_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return targeting.budget_sweep_all_learners(scored_with_ensemble(spark, tables_dir))


def export_scores(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the scored table with its ensemble as CSV with headers; return what was written."""
    table = scored_with_ensemble(spark, tables_dir)
    return export_csv(table, output or work_path(spark, "scores-csv"))


def metrics_table(lines: DataFrame, experiment: DataFrame, scored: DataFrame) -> DataFrame:
    """One (metric, value) row per data count, experiment statistic and AUUC."""
    profile = dataset_profile(lines)
    profile_cols = ["raw_lines", "anonymous_lines", "clean_lines", "customers", "products", "invoices"]
    profile_rows = profile.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in profile_cols])
        )
    )
    summary = experiment_summary(experiment).where(F.col("scope") == "all")
    summary_rows = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("experiment_customers").alias("metric"), F.col("customers").cast("double").alias("value")),
                F.struct(F.lit("experiment_treatment_rate").alias("metric"), F.col("treatment_rate").alias("value")),
                F.struct(F.lit("experiment_conversion_rate").alias("metric"), F.col("conversion_rate").alias("value")),
            )
        )
    )
    return profile_rows.unionByName(summary_rows).unionByName(evaluation.evaluate_uplift(scored))


def run_metrics(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Gather the run's metrics into one table and write it."""
    table = metrics_table(
        raw_lines(spark, tables_dir), read_table(spark, tables_dir, "experiment_customers"), scored_table(spark, tables_dir)
    )
    return write_metrics(table, output or work_path(spark, "metrics"))


def calibrated_uplift(
    spark: SparkSession, tables_dir: str, score: str = "uplift_x_learner", output: str | None = None
) -> DataFrame:
    """Expected extra conversion and revenue per customer; the effect of each score is written to ``output``."""
    return calibration.calibrated_uplift(scored_for(spark, tables_dir, score), score, output or work_path(spark, "calibration"))
