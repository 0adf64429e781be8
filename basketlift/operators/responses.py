"""What customers did with the recommendations they were shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlift.operators.features import MODEL_FEATURES, features_at
from basketlift.session import stored


def offer_outcomes(events: DataFrame, window_days: int = 7, as_logged: bool = False) -> DataFrame:
    """One row per product shown for a request: when, where and by what it was first shown,
    whether it was clicked or bought within the window after that, and the revenue.

    A missing source counts as ``none`` and a missing position as 0; ``as_logged`` leaves them null.

    Entries that are equal but for ``event_id`` count once. The log is shuffled once, by
    request and product; an offer's few entries then lie together.
    """
    offer = ["request_id", "stockcode"]
    content = [*offer, "event", "position", "source", "revenue", "event_at"]
    entries = events.repartition(*offer).groupBy(*content).agg(F.min("event_id").alias("event_id"))
    shown = F.when(F.col("event") == "shown", F.struct("event_at", "event_id", "source", "position"))
    entries = entries.withColumn("first", F.min(shown).over(Window.partitionBy(*offer))).where("first is not null")
    start = F.col("first.event_at")
    counts = (F.col("event_at") >= start) & (F.col("event_at") < start + F.make_dt_interval(days=F.lit(window_days)))
    bought = counts & (F.col("event") == "purchase")
    return entries.groupBy(*offer).agg(
        start_of("event_at").alias("shown_at"),
        F.coalesce(start_of("source"), F.lit(None if as_logged else "none")).alias("source"),
        F.coalesce(start_of("position"), F.lit(None if as_logged else 0)).cast("int").alias("position"),
        F.max(counts & (F.col("event") == "click")).alias("clicked"),
        F.max(bought).alias("bought"),
        F.sum(F.when(bought, F.nanvl(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0))).otherwise(0.0)).alias("revenue"),
    )


def start_of(field: str):
    """A field of the entry that first showed the offer."""
    return F.min("first")[field]


def recommendation_outcomes(offers: DataFrame) -> DataFrame:
    """Clicks, purchases and revenue of ``offer_outcomes`` by what filled the slot and its position."""
    return offers.groupBy("source", "position").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if("clicked").alias("clicked"),
        F.count_if("bought").alias("bought"),
        F.avg(F.col("clicked").cast("int")).alias("click_rate"),
        F.avg(F.col("bought").cast("int")).alias("purchase_rate"),
        F.sum("revenue").alias("revenue"),
    )


def response_training_data(offers: DataFrame, requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Offers with their customer, the customer's features when the offer was shown, and the response as 0 or 1.

    ``offers``: a stored table of ``offer_outcomes``. ``requests`` names the customer of each request_id. Features
    are null for customers who had bought nothing by then, and for unknown ones.
    """
    customers = requests.groupBy("request_id").agg(F.min("customerid").alias("customerid"))
    offers = stored(offers.join(customers, "request_id", "left"), "offers-by-customer")
    known = features_at(clean, offers.select("customerid", F.col("shown_at").alias("at")))
    return offers.join(known.withColumnRenamed("at", "shown_at"), ["customerid", "shown_at"], "left").select(
        "request_id", "stockcode", "customerid", "shown_at", "source", "position", *MODEL_FEATURES,
        F.coalesce(F.col("clicked").cast("int"), F.lit(0)).alias("clicked"), F.coalesce(F.col("bought").cast("int"), F.lit(0)).alias("bought"),
    )


def click_rates(counts: DataFrame) -> DataFrame:
    """Click rate of each counted product, drawn towards one half while it was offered seldom:
    the mean of Beta(alpha, beta), which starts from Beta(1, 1)."""
    alpha, beta = F.col("clicked") + 1, F.col("offers") - F.col("clicked") + 1
    return counts.select(
        "segment", "stockcode", "offers", "clicked", alpha.alias("alpha"), beta.alias("beta"), (alpha / (alpha + beta)).alias("expected_rate")
    )


def offer_learning(offers: DataFrame, segments: DataFrame) -> DataFrame:
    """Click rates by segment and product over all ``offer_outcomes``. ``segments`` gives the
    segment of each request_id; other requests count as ``none``."""
    named = offers.join(segments, "request_id", "left").withColumn("segment", F.coalesce("segment", F.lit("none")))
    return click_rates(named.groupBy("segment", "stockcode").agg(F.count("*").alias("offers"), F.count_if("clicked").alias("clicked")))
