"""Budget targeting: top and random groups, policy curves, revenue lift and lists.

A budget fraction f of n scored customers gives a group of
``max(min_size, floor(n * f))`` customers, computed with exact decimals (half of
2000 is 1000). One ranked scan per ordering serves every budget: the cumulative
counts at position ``group_size`` describe the whole group, so budgets are an
equi-join against a tiny budget table rather than one pass per budget.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import hash_order_key
from basketlift.operators.evaluation import long_scores
from basketlift.operators.ranking import prefix_scan
from basketlift.operators.scoring import SCORE_COLUMNS

# Budget grids: the report's fractions, and twenty steps of 5% for sweeps.
REPORT_BUDGETS = ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "1.0")
SWEEP_BUDGETS = tuple(f"{i * 5 / 100:.2f}" for i in range(1, 21))


def budget_table(spark, budgets) -> DataFrame:
    """One row for each budget: ``budget`` as a number, and ``part`` of ``whole`` as exact integers."""
    rows = [(float(b), *map(Decimal, exact_fraction(b))) for b in budgets]
    return spark.createDataFrame(rows, "budget double, part decimal(20), whole decimal(20)")


def exact_fraction(budget) -> tuple[int, int]:
    """A budget as the decimal number that it is written as: 0.125 is 1 of 8."""
    return Fraction(str(budget)).as_integer_ratio()


def group_size_expr(n, min_size: int = 1, part="part", whole="whole"):
    """max(min_size, floor(n * part / whole)) in integers, so that no budget is rounded."""
    exact = F.call_function("div", n.cast("decimal(18)") * part_column(part), part_column(whole))
    return F.greatest(F.lit(min_size).cast("long"), exact.cast("long"))


def part_column(value):
    return F.col(value) if isinstance(value, str) else F.lit(Decimal(value)).cast("decimal(20)")


def _scored(scored: DataFrame, score: str, extra=()) -> DataFrame:
    keep = ("treatment", "converted", *extra)
    return long_scores(scored, [score], keep=keep).drop("model")


def _group_measures(value: str | None = None):
    t = F.col("treatment")
    m = {
        "treated": (t == 1).cast("long"),
        "treated_converted": F.when(t == 1, F.col("converted").cast("long")).otherwise(F.lit(0).cast("long")),
    }
    if value is not None:
        m["treated_value"] = F.when(t == 1, F.col(value).cast("double")).otherwise(F.lit(0.0))
    return m


def top_ranked(scored_one: DataFrame, measures=None, groups=()) -> DataFrame:
    """Rank scored customers by score descending, ties by id, with running sums."""
    return prefix_scan(scored_one, [("score", False), ("customerid", True)], measures, groups=groups, totals=True)


def random_ranked(scored_one: DataFrame, seed: int, purpose: str = "random", measures=None) -> DataFrame:
    keyed = scored_one.withColumn("_order_key", hash_order_key(seed, purpose, "customerid"))
    return prefix_scan(keyed, [("_order_key", True), ("customerid", True)], measures, totals=True).drop("_order_key")


def within_fraction(ranked: DataFrame, fraction, min_size: int = 1) -> DataFrame:
    """Rows of a ranked scan (with ``group_rows``) inside max(min_size, floor(n * fraction))."""
    return ranked.where(F.col("position") <= group_size_expr(F.col("group_rows"), min_size, *exact_fraction(fraction)))


def select_top_fraction(scored: DataFrame, score: str = "uplift_x_learner", fraction=0.30) -> DataFrame:
    """The max(1, floor(n f)) highest-scoring scored customers, ties by id."""
    ranked = top_ranked(_scored(scored, score))
    return within_fraction(ranked, fraction).select(
        F.col("position").alias("rank"), "customerid", "score", "treatment", "converted"
    )


def select_random_fraction(scored: DataFrame, score: str = "uplift_x_learner", fraction=0.30, seed: int = 42):
    """A seeded uniform group of the same size; groups nest across fractions."""
    ranked = random_ranked(_scored(scored, score), seed)
    return within_fraction(ranked, fraction).select("customerid")


def _at_size(ranked: DataFrame, sizes: DataFrame, prefix: str, cols) -> DataFrame:
    """Cumulative values of ``ranked`` at position = the group's size (capped at n)."""
    wanted = F.broadcast(sizes.select("_at").distinct())
    picked = ranked.select(F.col("position").alias("_at"), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    hits = picked.join(wanted, on="_at", how="inner")
    return sizes.join(hits, on="_at", how="left")


def _conversion(treated: str, converted: str):
    return F.try_divide(F.col(converted).cast("double"), F.col(treated).cast("double"))


def targeting_policy(
    scored: DataFrame,
    score: str = "uplift_x_learner",
    budgets=REPORT_BUDGETS,
    min_size: int = 0,
    seed: int = 42,
) -> DataFrame:
    """Per budget: treated members and their conversion in the top and random
    groups, against the conversion of all scored controls."""
    one = _scored(scored, score)
    spark = scored.sparkSession
    n = one.agg(F.count(F.lit(1))).scalar()
    control = one.agg(F.avg(F.when(F.col("treatment") == 0, F.col("converted").cast("double")))).scalar()
    sizes = budget_table(spark, budgets).select(
        "budget", group_size_expr(n, min_size).alias("group_size")
    ).withColumn("_at", F.least(F.col("group_size"), n))
    cols = ["treated", "treated_converted"]
    model = top_ranked(one, _group_measures())
    rand = random_ranked(one, seed, "random", _group_measures())
    out = _at_size(model, F.broadcast(sizes), "m_", cols)
    out = _at_size(rand, out, "r_", cols)
    return out.select(
        "budget",
        "group_size",
        F.coalesce(F.col("m_treated"), F.lit(0)).cast("long").alias("model_treated"),
        _conversion("m_treated", "m_treated_converted").alias("model_conversion"),
        F.coalesce(F.col("r_treated"), F.lit(0)).cast("long").alias("random_treated"),
        _conversion("r_treated", "r_treated_converted").alias("random_conversion"),
        control.alias("control_conversion"),
    )


def revenue_lift(
    scored: DataFrame,
    score: str = "uplift_x_learner",
    value: str = "avg_order_value",
    budgets=SWEEP_BUDGETS,
    seed: int = 42,
) -> DataFrame:
    """Expected incremental revenue per budget, for the top group and a random group.

    For a group with mt treated members: max((rate_t - rate_c) * mean value * mt, 0),
    null when mt = 0, where rate_c is the conversion of min(mt, all controls)
    controls drawn in seeded random order from the whole control arm, so the
    treated members are compared with an equally sized control sample.
    """
    spark = scored.sparkSession
    schema = (
        "budget double, group_size long, model_treated long, model_conversion double, "
        "model_order_value double, model_revenue_lift double, random_revenue_lift double"
    )
    if value not in scored.columns:
        return spark.createDataFrame([], schema)
    one = _scored(scored, score, extra=(value,))
    n = one.agg(F.count(F.lit(1))).scalar()
    n_controls = one.agg(F.count_if(F.col("treatment") == 0)).scalar()
    sizes = budget_table(spark, budgets).select("budget", group_size_expr(n, 1).alias("group_size"))
    sizes = sizes.withColumn("_at", F.least(F.col("group_size"), n))
    cols = ["treated", "treated_converted", "treated_value"]
    model = top_ranked(one, _group_measures(value))
    rand = random_ranked(one, seed, "random", _group_measures(value))
    controls = random_ranked(
        one.where(F.col("treatment") == 0), seed, "control", {"conv": F.col("converted").cast("long")}
    )
    out = _at_size(model, F.broadcast(sizes), "m_", cols)
    out = _at_size(rand, out, "r_", cols)
    for prefix in ("m_", "r_"):
        drawn = F.least(F.coalesce(F.col(f"{prefix}treated"), F.lit(0)), n_controls)
        out = out.withColumn("_at", drawn).withColumn(f"{prefix}drawn", drawn)
        out = _at_size(controls, out, f"c{prefix}", ["conv"])

    def lift(prefix):
        mt = F.col(f"{prefix}treated").cast("double")
        rate_t = _conversion(f"{prefix}treated", f"{prefix}treated_converted")
        rate_c = F.try_divide(F.col(f"c{prefix}conv").cast("double"), F.col(f"{prefix}drawn").cast("double"))
        mean_value = F.try_divide(F.col(f"{prefix}treated_value"), mt)
        raw = (rate_t - rate_c) * mean_value * mt
        return F.when(F.coalesce(mt, F.lit(0.0)) == 0, F.lit(None).cast("double")).otherwise(
            F.when(raw < 0, F.lit(0.0)).otherwise(raw)
        )

    return out.select(
        "budget",
        "group_size",
        F.coalesce(F.col("m_treated"), F.lit(0)).cast("long").alias("model_treated"),
        _conversion("m_treated", "m_treated_converted").alias("model_conversion"),
        F.try_divide(F.col("m_treated_value"), F.col("m_treated").cast("double")).alias("model_order_value"),
        lift("m_").alias("model_revenue_lift"),
        lift("r_").alias("random_revenue_lift"),
    )


def target_group_summary(scored: DataFrame, score: str = "uplift_x_learner", budget=0.30, seed: int = 42):
    """Size, treated conversion and gain over random targeting at one budget."""
    policy = targeting_policy(scored, score, budgets=[budget], min_size=1, seed=seed)
    return policy.select(
        "budget",
        "group_size",
        "model_treated",
        "model_conversion",
        "random_conversion",
        (F.col("model_conversion") - F.col("random_conversion")).alias("gain"),
    )


def top_targets(scored: DataFrame, score: str = "uplift_x_learner", budget=0.30, limit: int = 100):
    """The first min(limit, group size) customers of the top group with their key features."""
    features = ("total_invoices", "product_diversity", "reorder_ratio", "avg_order_value")
    one = _scored(scored, score, extra=features)
    ranked = within_fraction(top_ranked(one), budget).where(F.col("position") <= F.lit(limit))
    return ranked.select(
        F.col("position").alias("rank"),
        "customerid",
        *features,
        F.col("score").alias("predicted_uplift"),
        "converted",
    )


def budget_sweep_all_learners(scored_with_ensemble: DataFrame, budgets=SWEEP_BUDGETS, columns=SCORE_COLUMNS):
    """Top-group results of every score at every budget (minimum group size 1)."""
    long = long_scores(scored_with_ensemble, columns)
    ranked = prefix_scan(
        long, [("score", False), ("customerid", True)], _group_measures(), groups=["model"], totals=False
    )
    per_model = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("treatment") == 0, F.col("converted").cast("double"))).alias("control_conversion"),
    )
    exact = [F.struct(F.lit(float(b)).alias("budget"), *[part_column(n).alias(c) for n, c in zip(exact_fraction(b), ("part", "whole"))]) for b in budgets]
    grid = per_model.select("*", F.inline(F.array(*exact)))
    grid = grid.withColumn("group_size", group_size_expr(F.col("n"), 1)).withColumn(
        "_at", F.least(F.col("group_size"), F.col("n"))
    )
    picked = ranked.select("model", F.col("position").alias("_at"), "treated", "treated_converted")
    hits = picked.join(F.broadcast(grid.select("model", "_at").distinct()), on=["model", "_at"], how="inner")
    out = grid.join(hits, on=["model", "_at"], how="left")
    return out.select(
        "model",
        "budget",
        "group_size",
        F.coalesce(F.col("treated"), F.lit(0)).cast("long").alias("model_treated"),
        _conversion("treated", "treated_converted").alias("model_conversion"),
        "control_conversion",
    )
