"""Experiment tables: treatment assignment, exact samples, splits and summaries.

Random choices follow a seeded hash order (``md5("<seed>:<purpose>:<id>")``,
then id), so membership is reproducible under any partitioning and a smaller
sample is always inside a larger one for the same seed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import hash_order_key
from basketlift.operators.baskets import cross_category_label
from basketlift.operators.features import FEATURE_COLUMNS
from basketlift.operators.ranking import prefix_scan

EXPERIMENT_COLUMNS = (*FEATURE_COLUMNS, "treatment", "converted")


def assign_treatment(customers: DataFrame, id_col: str = "customerid") -> DataFrame:
    """Parity bucketing: even ids are treated (1), odd ids are controls (0)."""
    return customers.select(
        id_col, (F.pmod(F.col(id_col), F.lit(2)) == 0).cast("int").alias("treatment")
    )


def hash_ranked(df: DataFrame, seed: int, purpose: str, id_col: str = "customerid", groups=()) -> DataFrame:
    """``df`` with ``position``: its rank in the seeded random order (per group)."""
    keyed = df.withColumn("_order_key", hash_order_key(seed, purpose, id_col))
    ranked = prefix_scan(keyed, [("_order_key", True), (id_col, True)], groups=groups)
    return ranked.drop("_order_key")


def sample_customers(customers: DataFrame, n: int = 30000, seed: int = 42, id_col: str = "customerid") -> DataFrame:
    """Exactly ``min(n, customers)`` distinct customers, uniformly, without replacement."""
    distinct = customers.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    ranked = hash_ranked(distinct, seed, "sample", id_col)
    return ranked.where(F.col("position") <= F.lit(n)).select(id_col)


def treatment_dataset(
    features: DataFrame,
    clean: DataFrame,
    sample_size: int = 30000,
    seed: int = 42,
    prefix_length: int = 2,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Sampled customers' features, parity treatment and cross-category outcome.

    The customers of ``features`` are exactly the distinct customers of
    ``clean``; sampling reads that one column rather than the feature pipeline,
    since ranking passes over its input more than once. ``customers`` may give
    those ids already stored, so the passes read a small table instead.
    """
    ids = clean.select("customerid") if customers is None else customers.select("customerid")
    sampled = sample_customers(ids, sample_size, seed)
    chosen = features.join(sampled, on="customerid", how="left_semi")
    lines = clean.join(sampled, on="customerid", how="left_semi")
    label = cross_category_label(lines, sampled, prefix_length)
    return (
        chosen.join(label, on="customerid", how="left")
        .withColumn("treatment", (F.pmod(F.col("customerid"), F.lit(2)) == 0).cast("int"))
        .select(*FEATURE_COLUMNS, "treatment", F.coalesce("converted", F.lit(0)).alias("converted"))
    )


def split_quotas(arm_sizes: dict, test_size) -> dict:
    """Test-set quota per arm: ceil(n * test_size) in total, shared by largest remainder.

    Each arm's quota differs from its exact share by less than one; a tied
    remainder goes to the lower arm value.
    """
    n = sum(arm_sizes.values())
    if n == 0:
        return {}
    total = math.ceil(Fraction(str(test_size)) * n)
    shares = {arm: Fraction(size * total, n) for arm, size in arm_sizes.items()}
    quotas = {arm: math.floor(s) for arm, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(arm_sizes, key=lambda a: (-(shares[a] - quotas[a]), a))
    for arm in order[:left]:
        quotas[arm] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_size: float = 0.2, seed: int = 42, id_col: str = "customerid", arm_col: str = "treatment"
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exact test size, stratified by arm.

    Arm sizes are a tiny grouped count; the quota per arm is applied to each
    arm's seeded random order, ranked in parallel buckets.
    """
    arm = F.coalesce(F.col(arm_col).cast("long"), F.lit(-1))
    keyed = df.withColumn("_arm", arm)
    sizes = {r["_arm"]: r["count"] for r in keyed.groupBy("_arm").count().collect()}
    quotas = split_quotas(sizes, test_size)
    quota = F.lit(0)
    for a, q in quotas.items():
        quota = F.when(F.col("_arm") == F.lit(a), F.lit(q)).otherwise(quota)
    ranked = hash_ranked(keyed, seed, "split", id_col, groups=["_arm"])
    split = F.when(F.col("position") <= quota, "test").otherwise("train")
    return ranked.withColumn("split", split).drop("position", "_arm")


def experiment_summary(experiment: DataFrame) -> DataFrame:
    """Rows 'all', 'treated', 'control': customers, treatment rate, conversion rate."""
    t = F.col("treatment")
    y = F.col("converted").cast("double")
    tr = t.cast("double")
    agg = experiment.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.avg(tr).alias("t_all"),
        F.avg(y).alias("y_all"),
        F.count_if(t == 1).alias("n_t"),
        F.avg(F.when(t == 1, tr)).alias("t_t"),
        F.avg(F.when(t == 1, y)).alias("y_t"),
        F.count_if(t == 0).alias("n_c"),
        F.avg(F.when(t == 0, tr)).alias("t_c"),
        F.avg(F.when(t == 0, y)).alias("y_c"),
    )
    rows = F.array(
        F.struct(F.lit("all").alias("scope"), F.col("n_all").alias("customers"),
                 F.col("t_all").alias("treatment_rate"), F.col("y_all").alias("conversion_rate")),
        F.struct(F.lit("treated").alias("scope"), F.col("n_t").alias("customers"),
                 F.col("t_t").alias("treatment_rate"), F.col("y_t").alias("conversion_rate")),
        F.struct(F.lit("control").alias("scope"), F.col("n_c").alias("customers"),
                 F.col("t_c").alias("treatment_rate"), F.col("y_c").alias("conversion_rate")),
    )
    return agg.select(F.inline(rows)).select(
        "scope", F.col("customers").cast("long"), "treatment_rate", "conversion_rate"
    )
