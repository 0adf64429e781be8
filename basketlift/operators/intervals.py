"""How certain AUUCs are, by resampling customers.

A resample draws as many customers as there are, with replacement. It is kept as the number
of times that each customer was drawn, so one ranked scan of the original customers serves all
resamples: a customer drawn three times fills three places in a row. Each bucket of the ranking
is worked out on its own, given the sums of the buckets before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlift.operators.evaluation import long_scores
from basketlift.operators.ranking import ordered_buckets
from basketlift.operators.scoring import SCORE_COLUMNS
from basketlift.session import stored

BLOCK = 20_000
ROWS_AT_ONCE = 4096
ARMS = ("nt", "yt", "nc", "yc")  # treated, treated who converted, controls, controls who converted


def drawn_counts(customers: DataFrame, resamples: int, seed: int) -> DataFrame:
    """customerid and ``drawn``, one byte for each resample after a first byte of 1 for the original.

    Customers are dealt to blocks by hash. How many draws fall to each block is settled first
    (blocks times resamples numbers), then each block shares its draws among its customers.
    """
    spark = customers.sparkSession
    ids = customers.select("customerid").distinct()
    n = ids.count()
    blocks = max(1, n // BLOCK)
    dealt = stored(ids.withColumn("block", F.pmod(F.xxhash64("customerid"), F.lit(blocks)).cast("int")), "resampled-customers")
    sizes = sorted(dealt.groupBy("block").count().collect())
    if not sizes:
        return spark.createDataFrame([], "customerid long, drawn binary")
    shares = np.random.default_rng(seed).multinomial(n, [s / n for _, s in sizes], size=resamples)
    totals = spark.createDataFrame([(b, shares[:, i].tolist()) for i, (b, _) in enumerate(sizes)], "block int, totals array<long>")

    def draw(part: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("customerid")
        rng = np.random.default_rng([seed, int(part["block"].iloc[0])])
        table = np.ones((len(part), resamples + 1), np.uint8)
        for i, total in enumerate(shares["totals"].iloc[0], 1):
            table[:, i] = np.minimum(np.bincount(rng.integers(len(part), size=total), minlength=len(part)), 255)  # nobody is drawn that often
        return pd.DataFrame({"customerid": part["customerid"], "drawn": [row.tobytes() for row in table]})

    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(draw, "customerid long, drawn binary")


def weights_and_arms(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each customer (row) was drawn in each resample, and their share in the four ARMS."""
    drawn = np.frombuffer(b"".join(part["drawn"]), np.uint8).reshape(len(part), -1).astype(np.int64)
    treated, converted = part["treatment"].to_numpy() == 1, part["converted"].to_numpy()
    control = part["treatment"].to_numpy() == 0
    return drawn, np.stack([treated, treated * converted, control, control * converted]).astype(np.int64)


def bucket_sums(part: pd.DataFrame) -> pd.DataFrame:
    """Customers drawn in one bucket, in all and by arm, for each resample."""
    n, sums = 0, 0
    for start in range(0, len(part), ROWS_AT_ONCE):
        drawn, arms = weights_and_arms(part.iloc[start : start + ROWS_AT_ONCE])
        n, sums = n + drawn.sum(axis=0), sums + arms @ drawn
    rows = pd.DataFrame({"model": part["model"].iloc[0], "__bucket": part["__bucket"].iloc[0], "resample": np.arange(len(n)), "n": n})
    return rows.assign(**dict(zip(ARMS, sums)))


def bucket_areas(part: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    """Sum of the Qini curve over one bucket, and its first point, for each resample.
    ``sums``: what each resample has before the bucket."""
    part = part.sort_values(["score", "customerid"], ascending=[False, True])
    sums = sums.sort_values("resample", ignore_index=True)
    before = sums[list(ARMS)].to_numpy().T.astype(np.int64)
    seen, treated = sums["n"].to_numpy(), np.maximum(sums["treated"].to_numpy(), 1)
    area, first = np.zeros(len(sums)), np.zeros(len(sums))

    def curve(at: np.ndarray, treated: np.ndarray) -> np.ndarray:
        nt, yt, nc, yc = at
        return (yt / np.maximum(nt, 1) - yc / np.maximum(nc, 1)) * nt / treated

    for start in range(0, len(part), ROWS_AT_ONCE):
        drawn, arms = weights_and_arms(part.iloc[start : start + ROWS_AT_ONCE])
        added = arms[:, :, None] * drawn
        running = np.cumsum(added, axis=1) + before[:, None, :]
        earlier = running - added
        for copy in range(1, int(drawn.max()) + 1):  # the places that customers drawn so often fill
            row, resample = np.nonzero(drawn >= copy)
            q = curve(earlier[:, row, resample] + copy * arms[:, row], treated[resample])
            area += np.bincount(resample, q, len(area))
            if copy == 1:
                opens, at = np.unique(resample, return_index=True)
                first[opens] += np.where(seen[opens] == 0, q[at], 0.0)
        before, seen = running[:, -1], seen + drawn.sum(axis=0)
    return pd.DataFrame({"model": part["model"].iloc[0], "resample": sums["resample"], "area": area, "first": first})


def resampled_auucs(scored: DataFrame, columns=SCORE_COLUMNS, resamples: int = 200, seed: int = 42) -> DataFrame:
    """model, resample (0: the original customers), auuc and gain over random targeting.

    The gain is null where an arm is empty, and a resample without scored customers has no row."""
    drawn = stored(drawn_counts(scored, resamples, seed), "resamples")
    long = long_scores(scored, columns).join(drawn, "customerid")
    # explicit numbers of partitions, since rows are few but each takes work in every resample
    tasks = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(tasks, drawn.count() * len(columns) // BLOCK)  # a task holds one bucket at a time
    ranked = ordered_buckets(long, [("score", False), ("customerid", True)], groups=["model"], buckets=buckets)
    ranked = ranked.repartition(buckets, "model", "__bucket")
    number = ", ".join(f"{c} long" for c in ("n", *ARMS))
    sums = ranked.groupBy("model", "__bucket").applyInPandas(bucket_sums, f"model string, __bucket int, resample int, {number}")
    sums = stored(sums, "resample-sums")
    earlier = Window.partitionBy("model", "resample").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    treated = F.sum("nt").over(Window.partitionBy("model", "resample")).alias("treated")
    before = sums.select("model", "__bucket", "resample", treated, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", *ARMS)])
    areas = ranked.groupBy("model", "__bucket").cogroup(before.groupBy("model", "__bucket")).applyInPandas(
        bucket_areas, "model string, resample int, area double, first double"
    )
    areas = areas.groupBy("model", "resample").agg(F.sum("area").alias("area"), F.sum("first").alias("first"))
    whole = sums.groupBy("model", "resample").agg(*[F.sum(c).alias(c) for c in ("n", *ARMS)]).where("n > 0")
    lift = F.try_divide(F.col("yt"), F.col("nt")) - F.try_divide(F.col("yc"), F.col("nc"))
    rates = F.coalesce(F.try_divide(F.col("yt"), F.col("nt")), F.lit(0.0)) - F.coalesce(F.try_divide(F.col("yc"), F.col("nc")), F.lit(0.0))
    last = F.when(F.col("nt") > 0, rates).otherwise(0.0)
    auuc = F.when(F.col("n") == 1, 0.0).otherwise((F.col("area") - (F.col("first") + last) / 2) / F.col("n"))
    return whole.join(areas, ["model", "resample"]).select("model", "resample", auuc.alias("auuc"), (auuc - lift / 2).alias("gain"))


def auuc_intervals(scored: DataFrame, columns=SCORE_COLUMNS, resamples: int = 200, seed: int = 42) -> DataFrame:
    """AUUC of each model and its gain over random targeting, with 95% intervals from ``resamples``
    resamples, which all models share. The same seed gives the same intervals."""
    found = resampled_auucs(scored, columns, resamples, seed)
    original = F.col("resample") == 0
    figures = []
    for name in ("auuc", "gain"):
        again = F.when(~original, F.col(name))
        figures += [
            F.max(F.when(original, F.col(name))).alias(name),
            F.percentile(again, 0.025).alias(f"{name}_lower"), F.percentile(again, 0.975).alias(f"{name}_upper"),
        ]
    return found.groupBy("model").agg(*figures)
