"""Uplift scores turned into effects that can be multiplied with money."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.session import stored


def calibrated_uplift(scored: DataFrame, score: str, table_path: str) -> DataFrame:
    """Each customer's expected extra conversion and revenue if treated.

    An outcome is weighed by the inverse share of its arm and, for controls, counted as
    negative, so that its mean is the effect. The calibrated effect is the function of the
    score that never falls and is closest to these outcomes (isotonic regression). It is
    fitted on one row per distinct score. Both figures are null if an arm is empty.

    The effect of each distinct score is written to ``table_path``, for calibrating new scores.
    """
    rows = scored.select("customerid", F.col(score).cast("double").alias("score"), "treatment", "converted", "avg_order_value")
    rows = rows.where("score is not null and not isnan(score) and treatment in (0, 1)")
    of_arm = [F.sum(F.when(F.col("treatment") == arm, F.col("converted")).otherwise(0)).alias(f"converted_{arm}") for arm in (0, 1)]
    scores = stored(rows.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("treatment").alias("treated"), *of_arm), "scores")
    n, treated = scores.agg(F.sum("n"), F.sum("treated")).first()
    if not treated or treated == n:
        unknown = F.lit(None).cast("double")
        scores.select("score", unknown.alias("calibrated_uplift")).write.parquet(table_path)
        return rows.select("customerid", "score", unknown.alias("calibrated_uplift"), unknown.alias("expected_revenue"))
    effect = (F.col("converted_1") / F.lit(treated / n) - F.col("converted_0") / F.lit(1 - treated / n)) / F.col("n")
    regression = IsotonicRegression(featuresCol="score", labelCol="effect", weightCol="weight", predictionCol="calibrated_uplift")
    model = regression.fit(scores.select("score", effect.alias("effect"), F.col("n").cast("double").alias("weight")))
    model.transform(scores.select("score")).write.parquet(table_path)
    return model.transform(rows).select(
        "customerid", "score", "calibrated_uplift", (F.col("calibrated_uplift") * F.col("avg_order_value")).alias("expected_revenue")
    )
