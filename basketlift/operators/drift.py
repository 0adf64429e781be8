"""How far the customers of today differ from those that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.features import MODEL_FEATURES
from basketlift.operators.ranking import prefix_scan


def feature_drift(trained: DataFrame, current: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Per feature: both means, the largest distance between the two cumulative distributions,
    and the share of current customers outside the trained range.

    Customers are counted per distinct value first. One distributed scan over the values of
    all features then gives both distributions. Null and NaN values are left out.
    """

    def values(customers: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return customers.select(F.inline(pairs)).where("value is not null and not isnan(value)").withColumn("side", F.lit(side))

    both = values(trained, "trained").union(values(current, "current"))
    counts = both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "trained").alias("of_trained"), F.count_if(F.col("side") == "current").alias("of_current")
    )
    measures = {"trained": F.col("of_trained"), "current": F.col("of_current")}
    scan = prefix_scan(counts, [("value", True)], measures, groups=["feature"], totals=True)
    below = F.col("trained") == 0
    above = (F.col("trained") == F.col("trained_total")) & (F.col("of_trained") == 0)
    distance = F.abs(F.try_divide("trained", "trained_total") - F.try_divide("current", "current_total"))
    outside = F.sum(F.when(below | above, F.col("of_current")).otherwise(0))
    found = scan.groupBy("feature").agg(
        F.try_divide(F.sum(F.col("value") * F.col("of_trained")), F.sum("of_trained")).alias("trained_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("of_current")), F.sum("of_current")).alias("current_mean"),
        F.max(distance).alias("ks_distance"),
        F.when(F.sum("of_trained") > 0, F.try_divide(outside, F.sum("of_current"))).alias("outside_share"),
    )
    names = trained.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left")
