"""Per-customer recency, frequency, spend, breadth and reorder features.

Definitions over clean lines of one customer:

* total_invoices: distinct invoice numbers; total_products: distinct codes
* total_items: summed quantity; total_revenue: summed revenue
* avg_order_value = total_revenue / total_invoices
* avg_days_between_ord = (whole 24-hour periods from first to last purchase + 1) / total_invoices
* product_diversity = total_products / max(total_items, 1)
* recency_days: whole 24-hour periods from the last purchase to a snapshot time
  (by default the latest purchase in the whole table)
* reorder_ratio: products bought on two or more distinct invoices / total_products

The work is two partial-aggregated shuffles (by customer and product, with the
distinct invoices of each pair deduplicated map-side; by customer and invoice)
and a join of their per-customer results, which are both hash-partitioned by
customer, so the join needs no further exchange. All aggregates are hash
aggregates, and a hot customer is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlift.functions.columns import whole_days
from basketlift.session import stored

FEATURE_COLUMNS = (
    "customerid", "total_invoices", "total_products", "total_items", "total_revenue", "avg_order_value",
    "avg_days_between_ord", "product_diversity", "recency_days", "reorder_ratio",
)

# The nine model covariates: every feature column except the id.
MODEL_FEATURES = FEATURE_COLUMNS[1:]

STATE_COLUMNS = (
    "customerid", "total_invoices", "total_products", "total_items", "total_revenue", "first_purchase",
    "last_purchase", "reorder_products",
)


def feature_state(clean: DataFrame, keys: tuple[str, ...] = ("customerid",)) -> DataFrame:
    """Per-customer totals from which features (and recency at any snapshot) follow.

    ``keys`` names the grouping, ``customerid`` first; extra keys (such as a
    campaign) give one state row per customer and key value.
    """
    keys = list(keys)
    by_product = clean.groupBy(*keys, "stockcode").agg(
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.min("invoicedate").alias("first_purchase"),
        F.max("invoicedate").alias("last_purchase"),
    )
    per_customer = by_product.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum("units").alias("total_items"),
        F.sum("revenue").alias("total_revenue"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.count_if(F.col("invoices") >= 2).alias("reorder_products"),
    )
    invoices = (
        clean.where(F.col("invoiceno").isNotNull())
        .select(*keys, "invoiceno")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_invoices"))
    )
    return per_customer.join(invoices, on=keys, how="left").select(
        *keys,
        F.coalesce("total_invoices", F.lit(0)).cast("long").alias("total_invoices"),
        F.col("total_products").cast("long"),
        F.col("total_items").cast("long"),
        F.col("total_revenue").cast("double"),
        "first_purchase",
        "last_purchase",
        F.col("reorder_products").cast("long"),
    )


def features_from_state(
    state: DataFrame, snapshot: Column | None = None, keys: tuple[str, ...] = ("customerid",)
) -> DataFrame:
    """Feature rows from :func:`feature_state`; recency is measured to ``snapshot``
    (default: the latest purchase of any customer in ``state``), which may also
    be a column of ``state`` such as each row's own cutoff."""
    if snapshot is None:
        snapshot = state.agg(F.max("last_purchase")).scalar()
    invoices = F.col("total_invoices")
    return state.select(
        *keys,
        "total_invoices",
        "total_products",
        "total_items",
        "total_revenue",
        F.try_divide(F.col("total_revenue"), invoices.cast("double")).alias("avg_order_value"),
        F.try_divide(
            (whole_days("first_purchase", "last_purchase") + 1).cast("double"), invoices.cast("double")
        ).alias("avg_days_between_ord"),
        (F.col("total_products").cast("double") / F.greatest(F.col("total_items"), F.lit(1)).cast("double")).alias(
            "product_diversity"
        ),
        whole_days(F.col("last_purchase"), snapshot).cast("long").alias("recency_days"),
        F.try_divide(F.col("reorder_products").cast("double"), F.col("total_products").cast("double")).alias(
            "reorder_ratio"
        ),
    )


def customer_features(clean: DataFrame) -> DataFrame:
    """One feature row per customer of the clean lines.

    The recency snapshot is the latest purchase of all clean lines, a scalar
    subquery over one column that Spark computes with a partial aggregate.
    """
    snapshot = clean.agg(F.max("invoicedate")).scalar()
    return features_from_state(feature_state(clean), snapshot)


def customer_features_as_of(clean: DataFrame, cutoff) -> DataFrame:
    """Features from purchases strictly before ``cutoff``, recency measured to it."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    before = clean.where(F.col("invoicedate") < cut)
    return features_from_state(feature_state(before), snapshot=cut)


def features_at(clean: DataFrame, moments: DataFrame) -> DataFrame:
    """Features of customers at many moments (customerid, at), each from purchases strictly before it.

    Every total of the feature state grows in steps: an invoice counts from its first line on, a
    product from its first purchase, a reordered one from its second invoice. So one pass over
    each customer's steps gives the state at any number of moments. Steps add up within a month
    first and months are carried forward after that, so a customer with very many lines is
    spread over tasks. Moments with no purchase before them give no row.
    """
    moments = moments.where("customerid is not null and at is not null").distinct()
    lines = clean.where("invoicedate is not null").join(moments.select("customerid").distinct(), "customerid", "left_semi")
    lines = stored(lines.select("customerid", "stockcode", "invoiceno", "invoicedate", "quantity", "revenue"), "lines-until")
    bought = F.min("invoicedate").alias("at")
    invoices = lines.where("invoiceno is not null")
    by_product = invoices.groupBy("customerid", "stockcode", "invoiceno").agg(bought)
    nth = F.row_number().over(Window.partitionBy("customerid", "stockcode").orderBy("at"))
    steps = {
        "total_invoices": invoices.groupBy("customerid", "invoiceno").agg(bought).withColumn("total_invoices", F.lit(1)),
        "total_products": lines.groupBy("customerid", "stockcode").agg(bought).withColumn("total_products", F.lit(1)),
        "reorder_products": by_product.withColumn("nth", nth).where("nth = 2").withColumn("reorder_products", F.lit(1)),
    }
    totals = [*steps, "total_items", "total_revenue"]
    timeline = lines.groupBy("customerid", F.col("invoicedate").alias("at")).agg(
        F.sum("quantity").alias("total_items"), F.sum("revenue").alias("total_revenue")
    )
    for name, rows in steps.items():
        timeline = timeline.unionByName(rows.select("customerid", "at", name), allowMissingColumns=True)
    timeline = timeline.withColumn("asked", F.lit(False)).unionByName(moments.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    timeline = stored(timeline.withColumn("month", F.trunc("at", "month")), "feature-steps")

    purchase = F.when(~F.col("asked"), F.col("at"))
    months = timeline.groupBy("customerid", "month").agg(
        *[F.sum(c).alias(c) for c in totals], F.min(purchase).alias("first_purchase"), F.max(purchase).alias("last_purchase")
    )
    earlier = Window.partitionBy("customerid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    merge = {c: F.sum for c in totals} | {"first_purchase": F.min, "last_purchase": F.max}
    carried = months.select("customerid", "month", *[how(c).over(earlier).alias(f"_{c}") for c, how in merge.items()])
    # at equal times moments come first, as only earlier purchases count
    so_far = Window.partitionBy("customerid", "month").orderBy("at", F.desc("asked")).rowsBetween(Window.unboundedPreceding, 0)
    within = timeline.withColumns({"first_purchase": purchase, "last_purchase": purchase})
    within = within.select("customerid", "month", "at", "asked", *[how(c).over(so_far).alias(c) for c, how in merge.items()])
    both = within.where("asked").join(carried, ["customerid", "month"])
    state = both.select(
        "customerid", "at",
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in totals],
        F.least("first_purchase", "_first_purchase").alias("first_purchase"),
        F.greatest("last_purchase", "_last_purchase").alias("last_purchase"),
    )
    return features_from_state(state.where("total_products > 0"), F.col("at"), keys=("customerid", "at"))
