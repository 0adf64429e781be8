"""Jobs over landed invoice files: ingest, quarantine, audit, merge and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.operators.cleaning import clean_transactions
from basketlift.session import input_fingerprint, lasting_path, read_table, work_path
from basketlift.sources import landed as landed_rules
from basketlift.sources.feature_store import FeatureStore
from basketlift.sources.invoices import ingest_cached as cached_copy
from basketlift.sources.invoices import normalize_columns
from basketlift.sources.landed import LANDED_SCHEMA, upsert_invoice_lines as merge_lines
from basketlift.sources.landing_store import ingest_run, refresh_features, stored_lines, stored_quarantine


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows with the declared all-text schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/landed_invoice_files.parquet")


def ingest_landed_invoices(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the landing into a restartable store and return its invoice table."""
    store = store or lasting_path(spark, "landing-store", tables_dir)
    ingest_run(landed_rows(spark, tables_dir), store)
    return stored_lines(spark, store)


def quarantine_landed_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the landing and return the quarantine table it wrote."""
    store = store or lasting_path(spark, "landing-store", tables_dir)
    ingest_run(landed_rows(spark, tables_dir), store)
    return stored_quarantine(spark, store)


def landed_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_rules.landed_feed_audit(landed_rows(spark, tables_dir))


def _merged(spark, tables_dir, store=None):
    ingested = ingest_landed_invoices(spark, tables_dir, store)
    return merge_lines(read_table(spark, tables_dir, "invoice_lines"), ingested), ingested


def upsert_invoice_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge the ingested landing into the invoice table and write the merged table."""
    merged, _ = _merged(spark, tables_dir)
    path = output or work_path(spark, "invoice-lines-merged")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def ingest_cached(spark: SparkSession, tables_dir: str, copy_path: str | None = None) -> DataFrame:
    """Typed invoice lines from a stored copy, building it from the landing once."""
    path = copy_path or lasting_path(spark, "typed-copy", tables_dir)
    return cached_copy(spark, landed_rows(spark, tables_dir), path)


def current_features(spark: SparkSession, tables_dir: str) -> FeatureStore:
    """The feature store of the invoice table, refreshed with what landed since. It is filled once
    for each state of the invoice table's files; later runs find it again."""
    base = read_table(spark, tables_dir, "invoice_lines")
    path = lasting_path(spark, "customer-state", input_fingerprint(spark, base))
    features = FeatureStore(spark, path).begin(clean_transactions(normalize_columns(base)))
    landing = lasting_path(spark, "landing-store", tables_dir)
    ingest_run(landed_rows(spark, tables_dir), landing)
    refresh_features(spark, landing, features)
    return features


def incremental_customer_features(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Refresh the feature store and write the feature table."""
    path = output or work_path(spark, "customer-features")
    current_features(spark, tables_dir).features().write.parquet(path)
    return spark.read.parquet(path)
