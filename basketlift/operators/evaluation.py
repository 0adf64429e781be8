"""Uplift evaluation: Qini curves, AUUC, lift, deciles, medians, histograms,
quantiles and feature correlations, each returned as a table.

Rankings use the distributed prefix scan, so no step gathers all customers in
one task: scores are ordered descending, ties by customer id ascending, and
customers without a score are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.features import MODEL_FEATURES
from basketlift.operators.ranking import prefix_scan
from basketlift.operators.scoring import LEARNER_COLUMNS, SCORE_COLUMNS


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def long_scores(scored: DataFrame, columns, keep=("treatment", "converted")) -> DataFrame:
    """Unpivot score columns to rows (customerid, *keep, model, score), non-null only."""
    present = [c for c in columns if c in scored.columns]
    if not present:
        schema = "customerid long, model string, score double"
        return scored.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[F.struct(F.lit(c).alias("model"), F.col(c).cast("double").alias("score")) for c in present])
    return (
        scored.select("customerid", *keep, F.inline(pairs))
        .where(_usable("score"))
    )


def _qini_measures():
    t = F.col("treatment")
    y = F.col("converted").cast("long")
    return {
        "nt": (t == 1).cast("long"),
        "yt": F.when(t == 1, y).otherwise(F.lit(0).cast("long")),
        "nc": (t == 0).cast("long"),
        "yc": F.when(t == 0, y).otherwise(F.lit(0).cast("long")),
    }


def _q_expr():
    rate_t = F.coalesce(F.try_divide(F.col("yt").cast("double"), F.col("nt").cast("double")), F.lit(0.0))
    rate_c = F.coalesce(F.try_divide(F.col("yc").cast("double"), F.col("nc").cast("double")), F.lit(0.0))
    big_t = F.col("nt_total").cast("double")
    return F.when(big_t == 0, F.lit(0.0)).otherwise((rate_t - rate_c) * F.col("nt").cast("double") / big_t)


def qini_points(long: DataFrame) -> DataFrame:
    """Qini points per model from long scores: position, x and q for each prefix."""
    ranked = prefix_scan(
        long, [("score", False), ("customerid", True)], _qini_measures(), groups=["model"], totals=True
    )
    return ranked.select(
        "model",
        "position",
        "customerid",
        "score",
        (F.col("position").cast("double") / F.col("group_rows").cast("double")).alias("x"),
        _q_expr().alias("q"),
        "group_rows",
    )


def qini_curve(scored: DataFrame, score: str = "uplift_x_learner") -> DataFrame:
    """Cumulative Qini curve of one score: one row per ranked scored customer."""
    long = long_scores(scored, [score])
    return qini_points(long).select("position", "customerid", "score", "x", "q")


def auuc_from_points(points: DataFrame) -> DataFrame:
    """Trapezoid area from x = 1/n: (sum q - (q_1 + q_n) / 2) / n; 0 when n = 1."""
    agg = points.groupBy("model").agg(
        F.sum("q").alias("sq"),
        F.sum(F.when(F.col("position") == 1, F.col("q"))).alias("q1"),
        F.sum(F.when(F.col("position") == F.col("group_rows"), F.col("q"))).alias("qn"),
        F.max("group_rows").alias("n"),
    )
    area = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        (F.col("sq") - (F.col("q1") + F.col("qn")) / F.lit(2.0)) / F.col("n").cast("double")
    )
    return agg.select("model", area.alias("auuc"))


def auuc(scored: DataFrame, columns=SCORE_COLUMNS) -> DataFrame:
    """AUUC per available score column; all curves come from one ranked scan."""
    return auuc_from_points(qini_points(long_scores(scored, columns)))


def evaluate_uplift(scored: DataFrame) -> DataFrame:
    """AUUC of each present learner and of the naive treatment-flag score."""
    naive = scored.withColumn("_naive", F.col("treatment").cast("double"))
    long = long_scores(naive, [*LEARNER_COLUMNS, "_naive"])
    areas = auuc_from_points(qini_points(long))
    metric = F.when(F.col("model") == "_naive", F.lit("auuc_naive")).otherwise(
        F.regexp_replace(F.col("model"), "^uplift_", "auuc_")
    )
    return areas.select(metric.alias("metric"), F.col("auuc").alias("value"))


def observed_lift(experiment: DataFrame) -> DataFrame:
    """Customers per arm, conversion per arm and their difference."""
    t = F.col("treatment")
    y = F.col("converted").cast("double")
    agg = experiment.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(t == 1).alias("treated"),
        F.count_if(t == 0).alias("controls"),
        F.avg(F.when(t == 1, y)).alias("treated_conversion"),
        F.avg(F.when(t == 0, y)).alias("control_conversion"),
    )
    return agg.select(
        F.col("customers").cast("long"),
        F.col("treated").cast("long"),
        F.col("controls").cast("long"),
        "treated_conversion",
        "control_conversion",
        (F.col("treated_conversion") - F.col("control_conversion")).alias("lift"),
    )


def uplift_by_segment(scored: DataFrame, score: str = "uplift_x_learner", segments: int = 10) -> DataFrame:
    """Observed uplift in equal score groups: position i of n goes to ceil(10 i / n)."""
    long = long_scores(scored, [score])
    ranked = prefix_scan(long, [("score", False), ("customerid", True)], totals=True)
    decile = F.ceil(F.lit(segments) * F.col("position") / F.col("group_rows")).cast("int")
    t = F.col("treatment")
    y = F.col("converted").cast("double")
    agg = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count_if(t == 1).alias("treated"),
        F.count_if(t == 0).alias("controls"),
        F.avg(F.when(t == 1, y)).alias("treated_conversion"),
        F.avg(F.when(t == 0, y)).alias("control_conversion"),
    )
    return agg.select(
        "decile",
        F.col("customers").cast("long"),
        "min_score",
        "max_score",
        F.col("treated").cast("long"),
        F.col("controls").cast("long"),
        "treated_conversion",
        "control_conversion",
        (F.col("treated_conversion") - F.col("control_conversion")).alias("uplift"),
    )


def score_median(scored: DataFrame, columns=LEARNER_COLUMNS) -> DataFrame:
    """Exact median and non-null count per learner column.

    The two middle ranks come from the distributed prefix scan, so no group is
    buffered in one task.
    """
    long = long_scores(scored, columns, keep=())
    ranked = prefix_scan(long, [("score", True), ("customerid", True)], groups=["model"], totals=True)
    n = F.col("group_rows")
    lo = F.floor((n + 1) / 2)
    hi = F.ceil((n + 1) / 2)
    middle = ranked.where((F.col("position") == lo) | (F.col("position") == hi))
    medians = middle.groupBy("model").agg(F.avg("score").alias("median"), F.max("group_rows").alias("scored"))
    spark = scored.sparkSession
    models = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "model string, _i int")
    return (
        models.join(F.broadcast(medians), on="model", how="left")
        .orderBy("_i")
        .select("model", F.coalesce(F.col("scored"), F.lit(0)).cast("long").alias("scored"), "median")
    )


def _edges(long: DataFrame, bins: int, groups=("model",)) -> DataFrame:
    """Per group lo, hi (constant range widened by 0.5 each side) and bin width."""
    rng = long.groupBy(*groups).agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    same = F.col("lo") == F.col("hi")
    return rng.select(
        *groups,
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))


def _lower(b, bins):
    return F.col("lo") + (b - 1).cast("double") * F.col("width")


def _upper(b, bins):
    return F.when(b == bins, F.col("hi")).otherwise(F.col("lo") + b.cast("double") * F.col("width"))


def _bin_of(bins: int):
    """Bin 1..bins holding [lower, upper), the last bin closed; edges as reported."""
    raw = F.floor((F.col("score") - F.col("lo")) / F.col("width")).cast("int") + 1
    b = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    b = F.when((b > 1) & (F.col("score") < _lower(b, bins)), b - 1).otherwise(b)
    return F.when((b < bins) & (F.col("score") >= _upper(b, bins)), b + 1).otherwise(b)


def _bins_table(edges: DataFrame, bins: int, groups) -> DataFrame:
    grid = edges.select(*groups, "lo", "hi", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.select(*groups, "bin", _lower(F.col("bin"), bins).alias("lower"), _upper(F.col("bin"), bins).alias("upper"))


def score_histogram(scored: DataFrame, bins: int = 50, columns=("uplift_x_learner", "uplift_t_learner", "uplift_s_learner")) -> DataFrame:
    """Equal-width histogram per learner column, empty bins included."""
    long = long_scores(scored, columns, keep=())
    edges = _edges(long, bins)
    counts = (
        long.join(F.broadcast(edges), on="model")
        .groupBy("model", _bin_of(bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        _bins_table(edges, bins, ["model"])
        .join(counts, on=["model", "bin"], how="left")
        .select("model", "bin", "lower", "upper", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
    )


def score_histogram_by_arm(scored: DataFrame, score: str = "uplift_x_learner", bins: int = 60) -> DataFrame:
    """One score's histogram on shared edges, counted per treatment arm."""
    long = long_scores(scored, [score], keep=("treatment",))
    edges = _edges(long, bins)
    t = F.col("treatment")
    counts = (
        long.join(F.broadcast(edges), on="model")
        .groupBy(_bin_of(bins).alias("bin"))
        .agg(F.count_if(t == 1).alias("treated"), F.count_if(t == 0).alias("controls"))
    )
    return (
        _bins_table(edges, bins, ["model"])
        .join(counts, on="bin", how="left")
        .select(
            "bin",
            "lower",
            "upper",
            F.coalesce("treated", F.lit(0)).cast("long").alias("treated"),
            F.coalesce("controls", F.lit(0)).cast("long").alias("controls"),
        )
    )


def feature_importance(scored: DataFrame, score: str = "uplift_ensemble", features=MODEL_FEATURES) -> DataFrame:
    """Absolute Pearson correlation of each feature with the score, ranked ascending.

    Only rows where both values are present and not NaN count; the value is null
    with fewer than two such rows or a constant column. Sample covariance over
    the product of sample deviations uses Spark's stable one-pass moments.
    """
    y = F.col(score).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        ok = x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)
        xs, ys = F.when(ok, x), F.when(ok, y)
        aggs += [
            F.covar_samp(xs, ys).alias(f"{f}__cov"),
            F.stddev_samp(xs).alias(f"{f}__sx"),
            F.stddev_samp(ys).alias(f"{f}__sy"),
        ]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.abs(F.try_divide(F.col(f"{f}__cov"), F.col(f"{f}__sx") * F.col(f"{f}__sy"))).alias("importance"),
            )
            for f in features
        ]
    )
    # The one aggregated row holds every feature, so ranks come from sorting its
    # array (importance ascending, nulls last, then name) rather than a window.
    def before(a, b):
        ia, ib = a["importance"], b["importance"]
        by_name = F.when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0)
        return (
            F.when(ia.isNull() & ib.isNull(), by_name)
            .when(ia.isNull(), 1)
            .when(ib.isNull(), -1)
            .when(ia < ib, -1)
            .when(ia > ib, 1)
            .otherwise(by_name)
        )

    ranked = wide.select(F.posexplode(F.array_sort(rows, before)).alias("pos", "f"))
    return ranked.select(
        F.col("f.feature").alias("feature"),
        F.col("f.importance").alias("importance"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def approx_score_quantiles(scored: DataFrame, columns=LEARNER_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles per learner from a bounded quantile sketch per column."""
    long = long_scores(scored, columns, keep=())
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = long.groupBy("model").agg(F.percentile_approx("score", probs, accuracy).alias("values"))
    return agg.select(
        "model",
        F.posexplode("values").alias("i", "value"),
    ).select("model", F.round((F.col("i") + 1) / F.lit(10.0), 1).alias("p"), "value")
