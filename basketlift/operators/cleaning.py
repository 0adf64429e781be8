"""Cleaning rules for invoice lines and load profiles.

The rules, in order: drop anonymous lines (customer id null or NaN), drop
cancellations (invoice number starting with upper-case 'C'), keep positive
quantity and price, keep real product codes. All four are one filter and one
projection; cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import (
    is_anonymous,
    is_cancellation,
    is_not_positive,
    is_product_code,
)

CLEAN_COLUMNS = (
    "invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country",
    "revenue",
)

# The cleaning rules in the order they are applied, then the lines that pass.
RULE_ORDER = ("anonymous", "cancellation", "not_positive", "not_product", "kept")


def is_clean():
    return ~is_anonymous() & ~is_cancellation() & ~is_not_positive() & is_product_code()


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Valid sales lines of identified customers, with ``revenue = quantity * unitprice``.

    ``lines`` has normalised names (see ``scan_transactions``). Repeated lines
    stay repeated; ``customerid`` becomes the truncated integer id.
    """
    return lines.where(is_clean()).select(
        "invoiceno",
        "stockcode",
        "description",
        "quantity",
        "invoicedate",
        "unitprice",
        F.col("customerid").cast("long").alias("customerid"),
        "country",
        (F.col("quantity") * F.col("unitprice")).alias("revenue"),
    )


def rule_of_line():
    """The first cleaning rule a line fails, or 'kept'."""
    return (
        F.when(is_anonymous(), "anonymous")
        .when(is_cancellation(), "cancellation")
        .when(is_not_positive(), "not_positive")
        .when(~is_product_code(), "not_product")
        .otherwise("kept")
    )


def clean_rule_counts(lines: DataFrame) -> DataFrame:
    """Lines removed by each rule in order (each line under its first failed rule), plus kept."""
    spark = lines.sparkSession
    rules = spark.createDataFrame([(r, i + 1) for i, r in enumerate(RULE_ORDER)], "rule string, step int")
    counts = lines.groupBy(rule_of_line().alias("rule")).agg(F.count(F.lit(1)).alias("lines"))
    return (
        rules.join(F.broadcast(counts), on="rule", how="left")
        .select("rule", "step", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
    )


def dataset_profile(lines: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: raw, anonymous and clean line counts, and distinct customers,
    products and invoices over clean lines (approximate counts when asked).

    One pass over the lines: the distinct counts are conditional on the clean
    predicate, so no second scan or join is needed.
    """
    clean = is_clean()

    def distinct(c):
        value = F.when(clean, c)
        if approximate:
            return F.approx_count_distinct(value, rsd).cast("double")
        return F.count_distinct(value)

    return lines.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(is_anonymous()).alias("anonymous_lines"),
        F.count_if(clean).alias("clean_lines"),
        distinct(F.col("customerid").cast("long")).alias("customers"),
        distinct(F.col("stockcode")).alias("products"),
        distinct(F.col("invoiceno")).alias("invoices"),
    )
