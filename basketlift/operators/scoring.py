"""Scored tables: experiment customers joined to learner scores, ensembles and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import rule_score_expr

LEARNER_COLUMNS = ("uplift_s_learner", "uplift_t_learner", "uplift_x_learner")
SCORE_COLUMNS = (*LEARNER_COLUMNS, "uplift_ensemble")


def attach_scores(experiment: DataFrame, scores: DataFrame) -> DataFrame:
    """Every experiment row plus its three learner scores (null when not exported).

    Score rows of unknown customers are dropped; model_version is not carried.
    """
    learner = scores.select("customerid", *[F.col(c).cast("double").alias(c) for c in LEARNER_COLUMNS])
    return experiment.join(learner, on="customerid", how="left").select(
        *experiment.columns, *LEARNER_COLUMNS
    )


def ensemble_expr(columns=LEARNER_COLUMNS):
    """Plain mean of the non-null scores among ``columns``; null when all are null."""
    total = None
    count = None
    for c in columns:
        v = F.coalesce(F.col(c), F.lit(0.0))
        n = F.col(c).isNotNull().cast("int")
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.try_divide(total, count.cast("double"))


def with_ensemble(scored: DataFrame) -> DataFrame:
    """The scored table with ``uplift_ensemble`` added."""
    return scored.withColumn("uplift_ensemble", ensemble_expr())


def ensemble_score(scored: DataFrame) -> DataFrame:
    return scored.select("customerid", ensemble_expr().alias("uplift_ensemble"))


def rule_score(customers: DataFrame, **weights) -> DataFrame:
    """A weighted scorecard of customer features, in double precision."""
    return customers.select("customerid", rule_score_expr(**weights).alias("rule_score"))
