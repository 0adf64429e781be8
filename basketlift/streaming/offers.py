"""Learn from live traffic which products each kind of customer clicks.

An offer is a product shown for a request. Spark's state store keeps the few events of each
offer with the time of the micro-batch that brought them. So a click that arrives before its offer, or a
first showing that arrives late, changes the offer's outcome when it comes: the outcome of all its events
is compared with that of the events from earlier batches. Each change is
added to the counts of the customer's segment and the product, and every micro-batch writes a new
version of these counts for the serving side. State and versions go by batch, so a restarted
query neither loses nor repeats an event.

The state holds one small row for each offer. For long histories, set Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.responses import click_rates
from basketlift.session import finished_attempt, newest_version, written_once

COUNTS = "segment string, stockcode string, offers long, clicked long"


def outcome(events: Column, window_days: int) -> tuple[Column, Column]:
    """(offers, clicked) that the events of one product of one request add to the counts."""
    shown = F.array_min(F.transform(F.filter(events, lambda e: e["event"] == "shown"), lambda e: e["event_at"]))
    end = shown + F.make_dt_interval(days=F.lit(window_days))
    clicked = F.exists(events, lambda e: (e["event"] == "click") & (e["event_at"] >= shown) & (e["event_at"] < end))
    return shown.isNotNull().cast("long"), F.coalesce(clicked, F.lit(False)).cast("long")


def offer_changes(events: DataFrame, window_days: int) -> DataFrame:
    """What new events of a stream change in the counts, by request and product."""
    now = F.current_timestamp()  # within a stream, the time of the micro-batch, also when it is retried
    event = F.struct("event", F.col("event_at").cast("timestamp_ntz").alias("event_at"), "arrived")
    arrived = events.where(F.col("event").isin("shown", "click")).withColumn("arrived", now)
    kept = arrived.groupBy("request_id", "stockcode").agg(F.collect_set(event).alias("events")).withColumn("now", now)
    after = outcome(F.col("events"), window_days)
    before = outcome(F.filter("events", lambda e: e["arrived"] != F.col("now")), window_days)
    changes = [(a - b).alias(name) for a, b, name in zip(after, before, ("offers", "clicked"))]
    return kept.select("request_id", "stockcode", *changes).where("offers != 0 or clicked != 0")


def start_offer_stream(
    events: DataFrame, segments: DataFrame, sink: str, checkpoint: str, window_days: int = 7, available_now: bool = True
):
    """Start learning from a stream of recommendation events; returns the query.

    ``segments``: request_id and segment of each request; others count as ``none``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if finished_attempt(spark, f"{sink}/v={batch_id}"):
            batch.write.format("noop").mode("overwrite").save()  # a retried batch must still settle its state
            return
        before = newest_version(spark, sink, before=batch_id)
        new = batch.join(segments, "request_id", "left").select(F.coalesce("segment", F.lit("none")).alias("segment"), "stockcode", "offers", "clicked")
        all_counts = new.unionByName(spark.read.schema(COUNTS).parquet(before)) if before else new
        written_once(spark, f"{sink}/v={batch_id}", lambda: all_counts.groupBy("segment", "stockcode").agg(F.sum("offers").alias("offers"), F.sum("clicked").alias("clicked")))

    writer = offer_changes(events, window_days).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def learned_rates(spark: SparkSession, sink: str) -> DataFrame:
    """The current click rates by segment and product, from the newest version of the counts."""
    path = newest_version(spark, sink)
    counts = spark.read.schema(COUNTS).parquet(path) if path else spark.createDataFrame([], COUNTS)
    return click_rates(counts.where("offers > 0"))
