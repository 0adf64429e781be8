"""Campaign assignment logs: resolution, balance checks, outcomes and lift.

The log may hold the same customer and campaign several times (duplicates
seconds apart, flips days later). The first logged non-null arm wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import category_of, rule_score_expr
from basketlift.operators.features import feature_state, features_from_state
from basketlift.operators.ranking import prefix_scan

RESOLVED_COLUMNS = (
    "customerid", "campaign", "treatment", "propensity", "assigned_at", "entries", "conflicting",
)


def assignment_aggregates():
    """Aggregates that resolve one (customer, campaign) group of log entries.

    They are all mergeable (min, max, count), so the same expressions serve the
    batch job and the streaming state store.
    """
    t = F.col("treatment")
    first = F.min(
        F.when(t.isNotNull(), F.struct("assigned_at", "assignment_id", "treatment", "propensity"))
    ).alias("first")
    return [
        first,
        F.count(F.lit(1)).alias("entries"),
        F.min(t).alias("lowest_arm"),
        F.max(t).alias("highest_arm"),
    ]


def finish_resolution(grouped: DataFrame) -> DataFrame:
    """Turn resolved aggregates into one assignment row per pair with a known arm."""
    return grouped.where(F.col("first").isNotNull()).select(
        "customerid",
        "campaign",
        F.col("first.treatment").cast("int").alias("treatment"),
        F.col("first.propensity").cast("double").alias("propensity"),
        F.col("first.assigned_at").alias("assigned_at"),
        F.col("entries").cast("long"),
        (F.col("lowest_arm") != F.col("highest_arm")).alias("conflicting"),
    )


def resolve_campaign_assignments(log: DataFrame) -> DataFrame:
    """One assignment per (customer, campaign): the earliest entry with a known arm
    (ties to the smallest assignment id) gives arm, propensity and time; all
    entries are counted and differing arms flag a conflict."""
    return finish_resolution(log.groupBy("customerid", "campaign").agg(*assignment_aggregates()))


def assignment_balance(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per campaign: log rows, resolved customers by arm, treatment rate, logged
    propensity and duplicate or conflicting pairs."""
    rows = log.groupBy("campaign").agg(F.count(F.lit(1)).alias("log_rows"))
    t = F.col("treatment")
    stats = resolved.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(t == 1).alias("treated"),
        F.count_if(t == 0).alias("controls"),
        F.avg("propensity").alias("mean_propensity"),
        F.count_if(F.col("propensity").isNull()).alias("missing_propensity"),
        F.count_if(F.col("entries") > 1).alias("duplicated"),
        F.count_if(F.col("conflicting")).alias("conflicting"),
    )
    out = rows.join(stats, on="campaign", how="left")
    zero = F.lit(0).cast("long")
    return out.select(
        "campaign",
        F.col("log_rows").cast("long"),
        F.coalesce(F.col("customers").cast("long"), zero).alias("customers"),
        F.coalesce(F.col("treated").cast("long"), zero).alias("treated"),
        F.coalesce(F.col("controls").cast("long"), zero).alias("controls"),
        F.try_divide(F.col("treated").cast("double"), F.col("customers").cast("double")).alias("treatment_rate"),
        "mean_propensity",
        F.coalesce(F.col("missing_propensity").cast("long"), zero).alias("missing_propensity"),
        F.coalesce(F.col("duplicated").cast("long"), zero).alias("duplicated"),
        F.coalesce(F.col("conflicting").cast("long"), zero).alias("conflicting"),
    )


def campaign_outcomes(resolved: DataFrame, clean: DataFrame, window_days: int = 90, prefix_length: int = 2):
    """Per resolved (customer, campaign): pre-campaign invoices and revenue, revenue
    in the window after assignment, and whether window lines span two or more
    categories. Customers without lines get zeros.

    Lines are joined to assignments on the customer (AQE splits a hot customer's
    partition); the per-customer aggregate is partial, so a heavy buyer is
    reduced map-side.
    """
    people = resolved.select("customerid", "campaign", "treatment", "propensity", "assigned_at")
    lines = clean.select("customerid", "invoiceno", "invoicedate", "revenue", "stockcode")
    joined = lines.join(people.select("customerid", "campaign", "assigned_at"), on="customerid", how="inner")
    start = F.col("assigned_at")
    end = start + F.make_dt_interval(days=F.lit(window_days))
    pre = F.col("invoicedate") < start
    post = (F.col("invoicedate") >= start) & (F.col("invoicedate") < end)
    cat = category_of("stockcode", prefix_length)
    per = joined.groupBy("customerid", "campaign").agg(
        F.count_distinct(F.when(pre, F.col("invoiceno"))).alias("pre_invoices"),
        F.sum(F.when(pre, F.col("revenue"))).alias("pre_revenue"),
        F.sum(F.when(post, F.col("revenue"))).alias("post_revenue"),
        (F.count_distinct(F.when(post, cat)) >= 2).alias("multi"),
    )
    return people.join(per, on=["customerid", "campaign"], how="left").select(
        "customerid",
        "campaign",
        "treatment",
        "propensity",
        F.coalesce(F.col("pre_invoices").cast("long"), F.lit(0).cast("long")).alias("pre_invoices"),
        F.coalesce(F.col("pre_revenue"), F.lit(0.0)).alias("pre_revenue"),
        F.coalesce(F.col("post_revenue"), F.lit(0.0)).alias("post_revenue"),
        F.coalesce(F.col("multi").cast("int"), F.lit(0)).alias("converted"),
    )


def campaign_experiment_dataset(
    resolved: DataFrame, clean: DataFrame, campaign: str = "summer_crosssell", window_days: int = 90
) -> DataFrame:
    """Experiment table of one campaign (exact campaign text)."""
    chosen = resolved.where(F.col("campaign") == F.lit(campaign))
    return campaign_outcomes(chosen, clean, window_days).drop("campaign")


def campaign_lift(outcomes: DataFrame) -> DataFrame:
    """Per campaign: arm sizes, conversion per arm and lift, revenue lift, and an
    inverse-propensity-weighted conversion lift over rows with 0 < propensity < 1."""
    t = F.col("treatment")
    y = F.col("converted").cast("double")
    p = F.col("propensity")
    usable = (p > 0) & (p < 1)
    ipw = y * (t.cast("double") / p - (F.lit(1.0) - t.cast("double")) / (F.lit(1.0) - p))
    agg = outcomes.groupBy("campaign").agg(
        F.count_if(t == 1).alias("treated"),
        F.count_if(t == 0).alias("controls"),
        F.avg(F.when(t == 1, y)).alias("treated_conversion"),
        F.avg(F.when(t == 0, y)).alias("control_conversion"),
        F.avg(F.when(t == 1, F.col("post_revenue"))).alias("_rev_t"),
        F.avg(F.when(t == 0, F.col("post_revenue"))).alias("_rev_c"),
        F.avg(F.when(usable, ipw)).alias("weighted_lift"),
    )
    return agg.select(
        "campaign",
        F.col("treated").cast("long"),
        F.col("controls").cast("long"),
        "treated_conversion",
        "control_conversion",
        (F.col("treated_conversion") - F.col("control_conversion")).alias("conversion_lift"),
        (F.col("_rev_t") - F.col("_rev_c")).alias("revenue_lift"),
        "weighted_lift",
    )


def pre_campaign_scores(resolved: DataFrame, clean: DataFrame) -> DataFrame:
    """Scorecard of each resolved (customer, campaign) from the customer's clean
    lines before their own assignment time, recency measured to that time.

    Features per (customer, campaign) come from the same partial-aggregated
    state as the customer features, so a heavy buyer is reduced map-side.
    Customers with no purchase before assignment get no row.
    """
    people = resolved.select("customerid", "campaign", "assigned_at")
    before = clean.join(people, on="customerid", how="inner").where(F.col("invoicedate") < F.col("assigned_at"))
    keys = ("customerid", "campaign")
    state = feature_state(before, keys).join(people, on=list(keys), how="inner")
    feats = features_from_state(state, snapshot=F.col("assigned_at"), keys=keys)
    return feats.select(*keys, rule_score_expr().alias("score"))


def campaign_uplift_by_segment(outcomes: DataFrame, scores: DataFrame, segments: int = 10) -> DataFrame:
    """Observed uplift of each campaign in equal score groups.

    Within a campaign, scored customers are ordered by score descending, ties by
    id; position i of n goes to segment ceil(segments * i / n). Per segment:
    arm sizes, conversion per arm and their difference, and the inverse-
    propensity-weighted lift over rows with 0 < propensity < 1 (null when there
    is none), which corrects for arms drawn with unequal logged propensities.
    Ranks come from the distributed prefix scan, one ordered range per task.
    """
    scored = outcomes.join(scores, on=["customerid", "campaign"], how="inner").where(F.col("score").isNotNull())
    ranked = prefix_scan(scored, [("score", False), ("customerid", True)], groups=["campaign"], totals=True)
    segment = F.ceil(F.lit(segments) * F.col("position") / F.col("group_rows")).cast("int")
    t = F.col("treatment")
    y = F.col("converted").cast("double")
    p = F.col("propensity")
    usable = (p > 0) & (p < 1)
    ipw = y * (t.cast("double") / p - (F.lit(1.0) - t.cast("double")) / (F.lit(1.0) - p))
    agg = ranked.groupBy("campaign", segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count_if(t == 1).alias("treated"),
        F.count_if(t == 0).alias("controls"),
        F.avg(F.when(t == 1, y)).alias("treated_conversion"),
        F.avg(F.when(t == 0, y)).alias("control_conversion"),
        F.avg(F.when(usable, ipw)).alias("weighted_uplift"),
    )
    return agg.select(
        "campaign",
        "segment",
        F.col("customers").cast("long"),
        "min_score",
        "max_score",
        F.col("treated").cast("long"),
        F.col("controls").cast("long"),
        "treated_conversion",
        "control_conversion",
        (F.col("treated_conversion") - F.col("control_conversion")).alias("uplift"),
        "weighted_uplift",
    )


def product_uplift(resolved: DataFrame, clean: DataFrame, window_days: int = 90) -> DataFrame:
    """Per campaign and product: the share of treated customers and of controls who bought it
    in the window after their assignment, the difference and its standard error.

    Customers without lines count in the arms' sizes. Buyers are made distinct before they are
    counted per product, so that a product that everyone buys is counted map-side.
    """
    people = resolved.where(F.col("treatment").isin(0, 1)).select("customerid", "campaign", "treatment", "assigned_at")
    arms = people.groupBy("campaign").agg(F.count_if(F.col("treatment") == 1).alias("n1"), F.count_if(F.col("treatment") == 0).alias("n0"))
    end = F.col("assigned_at") + F.make_dt_interval(days=F.lit(window_days))
    bought = clean.select("customerid", "stockcode", "invoicedate").join(people, "customerid")
    bought = bought.where((F.col("invoicedate") >= F.col("assigned_at")) & (F.col("invoicedate") < end))
    buyers = bought.select("campaign", "stockcode", "customerid", "treatment").distinct().groupBy("campaign", "stockcode").agg(
        F.count_if(F.col("treatment") == 1).alias("treated_buyers"), F.count_if(F.col("treatment") == 0).alias("control_buyers")
    )
    rates = buyers.join(arms, "campaign").withColumns(
        {"treated_rate": F.try_divide("treated_buyers", "n1"), "control_rate": F.try_divide("control_buyers", "n0")}
    )
    r1, r0 = F.col("treated_rate"), F.col("control_rate")
    return rates.select(
        "campaign", "stockcode", "treated_buyers", "control_buyers", "treated_rate", "control_rate", (r1 - r0).alias("uplift"),
        F.sqrt(F.try_divide(r1 * (1 - r1), F.col("n1")) + F.try_divide(r0 * (1 - r0), F.col("n0"))).alias("standard_error"),
    )
