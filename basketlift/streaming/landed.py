"""Ingest landed invoice files, and keep customer features current, as files arrive.

Each micro-batch is one run of the restartable landing store, named by its
batch id, so a retried batch finds its own output complete or writes it anew, and
files already processed are skipped. The invoice table is resolved when read (newest file per
invoice number), so corrections and late rows land exactly as in the batch job.

The feature job keeps a feature store: a batch reads and rewrites only the parts whose
customers have lines on the invoice numbers it brought in, before or after replacement.
Recency is measured at read time against the latest purchase of the merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.operators.cleaning import clean_transactions
from basketlift.sources.feature_store import FeatureStore
from basketlift.sources.invoices import normalize_columns
from basketlift.sources.landed import INVOICE_FIELDS
from basketlift.sources.landing_store import ingest_run, refresh_features, stored_lines, stored_quarantine


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_landed_stream(landed_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start ingesting a stream of landed rows into ``store``; returns the query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_run(batch, store, run_id=f"b{batch_id:012d}")

    writer = landed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def streamed_lines(spark: SparkSession, store: str) -> DataFrame:
    """Typed lines ingested so far (same rows as the batch ingest of the same files)."""
    return stored_lines(spark, store)


def streamed_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return stored_quarantine(spark, store)


def start_feature_stream(
    base_lines: DataFrame, landed_stream: DataFrame, store: str, state: str, checkpoint: str,
    available_now: bool = True,
):
    """Start keeping customer features of ``base_lines`` plus the landing current in the feature store ``state``."""
    spark = base_lines.sparkSession
    FeatureStore(spark, state).begin(clean_transactions(normalize_columns(base_lines.select(*INVOICE_FIELDS))))

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_run(batch, store, run_id=f"b{batch_id:012d}")
        refresh_features(spark, store, FeatureStore(spark, state))

    writer = landed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def current_features(spark: SparkSession, state: str) -> DataFrame:
    """Customer features from the newest version of the feature store."""
    return FeatureStore(spark, state).features()
