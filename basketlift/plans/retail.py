"""Jobs over the invoice table: scans, cleaning, profiles, features, baskets, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.operators import baskets, cleaning, features, products
from basketlift.session import read_table
from basketlift.sources import invoices

DEFAULT_CUTOFF = "2024-06-03 00:00:00"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.scan_transactions(spark, f"{tables_dir.rstrip('/')}/invoice_lines.parquet")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw_lines(spark, tables_dir))


def scan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with normalised names, required columns checked first."""
    return raw_lines(spark, tables_dir)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales lines of identified customers with line revenue."""
    return clean_lines(spark, tables_dir)


def clean_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed by each cleaning rule, in rule order, plus kept lines."""
    return cleaning.clean_rule_counts(raw_lines(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-row profile of the invoice table."""
    return cleaning.dataset_profile(raw_lines(spark, tables_dir))


def approx_dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile with approximate (HyperLogLog++) distinct counts."""
    return cleaning.dataset_profile(raw_lines(spark, tables_dir), approximate=True)


def user_product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.user_product_matrix(clean_lines(spark, tables_dir))


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_items(clean_lines(spark, tables_dir))


def co_purchase_pairs(spark: SparkSession, tables_dir: str, min_support: int = 20) -> DataFrame:
    return baskets.co_purchase_pairs(clean_lines(spark, tables_dir), min_support)


def product_bundles(spark: SparkSession, tables_dir: str, min_support: int = 20, min_share="0.005") -> DataFrame:
    """Sets of three or more products that are often on one invoice."""
    return baskets.product_bundles(clean_lines(spark, tables_dir), min_support, min_share)


def follow_up_purchases(spark: SparkSession, tables_dir: str, window_days: int = 90, min_customers: int = 5) -> DataFrame:
    """What customers go on to buy after first buying a product, and how soon."""
    return baskets.follow_up_purchases(clean_lines(spark, tables_dir), window_days, min_customers)


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_features(clean_lines(spark, tables_dir))


def customer_features_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return features.customer_features_as_of(clean_lines(spark, tables_dir), cutoff)


def primary_category(spark: SparkSession, tables_dir: str, prefix_length: int = 2) -> DataFrame:
    return baskets.primary_category(clean_lines(spark, tables_dir), prefix_length)


def cross_category_label(spark: SparkSession, tables_dir: str, prefix_length: int = 2) -> DataFrame:
    clean = clean_lines(spark, tables_dir)
    customers = clean.select("customerid").distinct()
    return baskets.cross_category_label(clean, customers, prefix_length)


def product_category_mix(spark: SparkSession, tables_dir: str, prefix_length: int = 2) -> DataFrame:
    return baskets.product_category_mix(clean_lines(spark, tables_dir), prefix_length)


def approx_category_mix(spark: SparkSession, tables_dir: str, prefix_length: int = 2) -> DataFrame:
    return baskets.approx_category_mix(clean_lines(spark, tables_dir), prefix_length)


def experiment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "experiment_customers")


def product_association_rules(spark: SparkSession, tables_dir: str, min_support: int = 20) -> DataFrame:
    """Support, confidence both ways and lift of frequently co-purchased pairs."""
    return baskets.product_association_rules(clean_lines(spark, tables_dir), min_support)


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable name, the current price and the selling period of each product."""
    return products.product_catalogue(clean_lines(spark, tables_dir))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier sales that each cancelled line reverses."""
    return products.match_returns(raw_lines(spark, tables_dir))
