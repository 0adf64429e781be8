"""Resolve the campaign assignment log continuously.

The resolution aggregates (earliest entry with a known arm, entry count,
lowest and highest arm) are mergeable, so Spark's state store keeps them per
(customer, campaign). Each micro-batch emits the groups it changed; they are
appended under their batch id, and the current table is the newest change per
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.campaigns import assignment_aggregates, finish_resolution
from basketlift.session import path_exists


def start_assignment_stream(log_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the resolving query; returns the StreamingQuery."""
    grouped = log_stream.groupBy("customerid", "campaign").agg(*assignment_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        # A retried batch adds the same changes again, of which the reader takes one.
        batch.write.mode("append").parquet(f"{sink}/changes/batch={batch_id}")

    writer = grouped.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def resolved_assignments(spark: SparkSession, sink: str) -> DataFrame:
    """The current resolution: the newest emitted aggregate of each pair."""
    if not path_exists(spark, f"{sink}/changes"):
        return finish_resolution(
            spark.createDataFrame(
                [],
                "customerid long, campaign string, "
                "first struct<assigned_at: timestamp_ntz, assignment_id: long, treatment: int, propensity: double>, "
                "entries long, lowest_arm int, highest_arm int",
            )
        )
    changes = spark.read.parquet(f"{sink}/changes")
    # The newest change of each pair, by a partial hash aggregate (no sort).
    values = [c for c in changes.columns if c not in ("customerid", "campaign", "batch")]
    latest = changes.groupBy("customerid", "campaign").agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_latest")
    )
    return finish_resolution(latest.select("customerid", "campaign", *[F.col(f"_latest.{c}").alias(c) for c in values]))
