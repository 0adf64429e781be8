"""Budget groups have exact sizes, whatever the number of decimals."""

import pytest
from pyspark.sql import functions as F

from basketlift.operators import targeting


@pytest.mark.parametrize(
    "customers,budget,size",
    [(3_000_000, "0.1234567", 370_370), (2000, 0.5, 1000), (10, "0.3", 3), (10**12, "0.000000000001", 1), (7, 1, 7), (30, "0.7000000000000001", 21)],
)
def test_group_sizes(spark, customers, budget, size):
    table = targeting.budget_table(spark, [budget]).withColumn("n", F.lit(customers).cast("long"))
    row = table.select("budget", targeting.group_size_expr(F.col("n"), 0).alias("size")).first()
    assert (row.budget, row.size) == (float(budget), size)


def test_top_group_of_a_long_decimal(spark):
    """Made-up scores of 1000 customers; 0.0149999 of them are 14."""
    rows = [(i, i % 2, i % 3 == 0, i / 1000) for i in range(1000)]
    scored = spark.createDataFrame(rows, "customerid long, treatment int, converted boolean, uplift_x_learner double")
    scored = scored.withColumn("converted", F.col("converted").cast("int"))
    assert targeting.select_top_fraction(scored, fraction="0.0149999").count() == 14
    assert targeting.targeting_policy(scored, budgets=["0.0149999"]).first().group_size == 14
