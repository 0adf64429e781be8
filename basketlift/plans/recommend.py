"""Recommendation jobs: dictionaries, weights, fitting, serving and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators import baskets, features, neighbours, offers, recommender, responses
from basketlift.operators.campaigns import campaign_experiment_dataset
from basketlift.operators.cleaning import clean_transactions
from basketlift.operators.recommender import FactorRecommender
from basketlift.plans.experiments import campaign_targets
from basketlift.plans.experiments import resolved_assignments
from basketlift.plans.landing import current_features, ingest_landed_invoices
from basketlift.plans.retail import clean_lines
from basketlift.session import finished_attempt, new_attempt, read_table, stored, work_path
from basketlift.sources.invoices import normalize_columns

DEFAULT_EVAL_CUTOFF = "2024-10-01 00:00:00"


def _matrix(spark, tables_dir):
    return baskets.user_product_matrix(clean_lines(spark, tables_dir))


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommender.encode_ids(_matrix(spark, tables_dir))


def interaction_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommender.interaction_weights(_matrix(spark, tables_dir))


def popularity_fallback(spark: SparkSession, tables_dir: str, k: int = 10, exclude=()) -> DataFrame:
    return recommender.popularity_fallback(_matrix(spark, tables_dir), k, exclude)


def fitted_model(spark: SparkSession, tables_dir: str, model_path: str | None = None, **params) -> FactorRecommender:
    """The model saved below ``model_path``. Without a complete one there, fit on the
    invoice table with ``params`` and save it (factors, dictionaries, popularity)."""
    root = model_path or work_path(spark, "recommender")
    path = finished_attempt(spark, root, "popularity/_SUCCESS")
    if path is None:
        path = new_attempt(root)
        recommender.fit_recommender(recommender.interaction_weights(_matrix(spark, tables_dir)), **params).save(path)
    return FactorRecommender.load(spark, path)


def fit_recommender(spark: SparkSession, tables_dir: str, rank: int = 32, iterations: int = 15, seed: int = 42):
    """Fit, save for serving, and return every learned factor vector."""
    return fitted_model(spark, tables_dir, rank=rank, iterations=iterations, seed=seed).factors()


def item_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommender.item_embeddings(fitted_model(spark, tables_dir))


def user_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommender.user_embeddings(fitted_model(spark, tables_dir))


def recommend_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fitted_model(spark, tables_dir)
    return recommender.recommend_top_k(model, read_table(spark, tables_dir, "recommendation_requests"))


def recommendation_batch(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Clean lines, build interactions, fit and save the model (or take the one saved
    below ``model_path``), answer every request and write the recommendations table."""
    model = fitted_model(spark, tables_dir, model_path)
    answers = recommender.recommend_top_k(model, read_table(spark, tables_dir, "recommendation_requests"))
    path = output or work_path(spark, "recommendations")
    answers.write.parquet(path)
    return spark.read.parquet(path)


def recommendation_coverage(spark: SparkSession, tables_dir: str, prefix_length: int = 2) -> DataFrame:
    """Answer the request table, then measure how much of the catalogue (the
    products of the clean lines) and of each category the answers reach."""
    answers = recommendation_batch(spark, tables_dir)
    catalogue = clean_lines(spark, tables_dir).select("stockcode")
    return recommender.recommendation_coverage(answers, catalogue, prefix_length)


def time_split(spark: SparkSession, tables_dir: str, cutoff: str) -> tuple[recommender.Interactions, DataFrame]:
    """Training data from the clean lines before the cutoff, and what was bought from then on."""
    clean = clean_lines(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    before = baskets.user_product_matrix(clean.where(F.col("invoicedate") < cut))
    after = clean.where(F.col("invoicedate") >= cut).select("customerid", "stockcode")
    return recommender.stored_interactions(recommender.interaction_weights(before)), after


def precision_recall_at_k(
    spark: SparkSession, tables_dir: str, k: int = 10, cutoff: str = DEFAULT_EVAL_CUTOFF
) -> DataFrame:
    """Fit on lines before the cutoff; score top k against products bought after it."""
    train, after = time_split(spark, tables_dir, cutoff)
    return recommender.precision_recall_at_k(recommender.fit_recommender(train), after, k)


def tune_recommender(
    spark: SparkSession, tables_dir: str, dims: Sequence[int] = (32, 64), iterations: Sequence[int] = (15, 20), k: int = 10,
    cutoff: str = DEFAULT_EVAL_CUTOFF, seed: int = 42, model_path: str | None = None,
) -> DataFrame:
    """Judge each vector size and training length by the purchases after the cutoff, then fit the best on all lines.

    The chosen model is saved below ``model_path``, where ``fitted_model`` finds it for serving. All fits of
    the comparison share one stored training table, and so does the stored list of later purchases.
    """
    train, after = time_split(spark, tables_dir, cutoff)
    after = stored(after.distinct(), "later-purchases")
    found = []
    for rank in sorted(set(dims)):
        for steps in sorted(set(iterations)):
            model = recommender.fit_recommender(train, rank=rank, iterations=steps, seed=seed)
            row = recommender.precision_recall_at_k(model, after, k).first()
            found.append((rank, steps, row.customers, row.precision_at_k, row.recall_at_k))
    best = min(found, key=lambda r: (-(r[3] or 0.0), -(r[4] or 0.0), r[0], r[1]))
    fitted_model(spark, tables_dir, model_path, rank=best[0], iterations=best[1], seed=seed)
    schema = "dims int, iterations int, customers long, precision_at_k double, recall_at_k double, selected boolean"
    return spark.createDataFrame([(*row, row is best) for row in found], schema)


def persist_recommender(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save a recommender, reload it in a fresh session and answer the
    request table with the reloaded model. An existing model folder is reused
    without refitting."""
    path = model_path or work_path(spark, "recommender")
    fitted_model(spark, tables_dir, path)
    fresh = spark.newSession()
    reloaded = FactorRecommender.load(fresh, finished_attempt(fresh, path, "popularity/_SUCCESS"))
    requests = read_table(fresh, tables_dir, "recommendation_requests")
    return recommender.recommend_top_k(reloaded, requests)


def similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return recommender.similar_products(recommender.item_embeddings(fitted_model(spark, tables_dir)), k)


def lookalike_audience(
    spark: SparkSession, tables_dir: str, campaign: str = "summer_crosssell", k: int = 10, exact: bool = False,
    window_days: int = 90, output: str | None = None,
) -> DataFrame:
    """The customers most like each one who converted after a contact of ``campaign``, among those it did not cover.

    Writes below ``output``: ``audience``, the distinct customers found, and ``recall``, the measured share of
    true neighbours among them. ``exact`` compares all customers.
    """
    vectors = stored(recommender.user_embeddings(fitted_model(spark, tables_dir)).withColumnsRenamed({"customerid": "id", "embedding": "vector"}), "customer-vectors")
    resolved = stored(resolved_assignments(spark, tables_dir), "assignments")
    outcomes = campaign_experiment_dataset(resolved, clean_lines(spark, tables_dir), campaign, window_days)
    seeds = outcomes.where("treatment = 1 and converted = 1").select(F.col("customerid").alias("id")).distinct()
    covered = resolved.where(F.col("campaign") == campaign).select(F.col("customerid").alias("id"))
    near = neighbours.nearest(vectors.join(seeds, "id", "left_semi"), vectors.join(covered, "id", "left_anti"), k, exact)
    found = stored(
        near.found.select(F.col("query").alias("customerid"), "rank", F.col("neighbour").alias("similar_customerid"), "similarity"), "lookalikes"
    )
    path = output or work_path(spark, "lookalike-audience")
    found.select(F.col("similar_customerid").alias("customerid")).distinct().write.parquet(f"{path}/audience")
    record = spark.createDataFrame([(campaign, near.recall, near.checked, near.cells_read)], "campaign string, recall double, checked long, cells_read double")
    record.coalesce(1).write.parquet(f"{path}/recall")
    return found


def recommend_for_top_targets(
    spark: SparkSession, tables_dir: str, k: int = 10, campaign: str = "autumn_winback", budget=0.30
) -> DataFrame:
    """Recommendations for a campaign's contact list, leaving out what each customer bought."""
    clean = clean_lines(spark, tables_dir)
    matrix = baskets.user_product_matrix(clean)
    found = campaign_targets(features.customer_features(clean), resolved_assignments(spark, tables_dir), campaign, budget)
    targets = stored(found, "targets")
    model = fitted_model(spark, tables_dir)
    requests = targets.select(F.col("customerid").alias("request_id"), "customerid", F.lit(k).alias("top_k"))
    bought = matrix.join(targets.select("customerid"), on="customerid", how="left_semi").select(
        F.col("customerid").alias("request_id"), "stockcode"
    )
    answers = recommender.recommend(model, requests, bought)
    return answers.select(F.col("request_id").alias("customerid"), "rank", "stockcode", "source")


def recommendation_outcomes(spark: SparkSession, tables_dir: str, window_days: int = 7, output: str | None = None) -> DataFrame:
    """What served recommendations led to, by slot; the outcome of every offer is written to ``output``."""
    path = output or work_path(spark, "offer-outcomes")
    responses.offer_outcomes(read_table(spark, tables_dir, "recommendation_events"), window_days).write.parquet(path)
    return responses.recommendation_outcomes(spark.read.parquet(path))


def response_training_data(spark: SparkSession, tables_dir: str, window_days: int = 7, output: str | None = None) -> DataFrame:
    """Training table of response models, written to ``output``: each offer, what was known of the customer when it
    was shown, and whether they clicked or bought. Purchases come from the feature store, landed ones included."""
    events = read_table(spark, tables_dir, "recommendation_events")
    found = stored(responses.offer_outcomes(events, window_days, as_logged=True), "offer-outcomes")
    lines = current_features(spark, tables_dir).lines()
    path = output or work_path(spark, "response-training-data")
    responses.response_training_data(found, read_table(spark, tables_dir, "recommendation_requests"), lines).write.parquet(path)
    return spark.read.parquet(path)


def request_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main product category of the customer behind each recommendation request."""
    category = baskets.primary_category(clean_lines(spark, tables_dir)).select("customerid", F.col("primary_category").alias("segment"))
    return read_table(spark, tables_dir, "recommendation_requests").select("request_id", "customerid").join(category, "customerid").drop("customerid")


def offer_learning(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Click rates by customer segment and product over the whole event log."""
    found = responses.offer_outcomes(read_table(spark, tables_dir, "recommendation_events"), window_days)
    return responses.offer_learning(found, request_segments(spark, tables_dir))


def basket_offers(spark: SparkSession, tables_dir: str, k: int = 10, min_support: int = 20, output: str | None = None) -> DataFrame:
    """Offers for each newly landed purchase, written to ``output``."""
    history = clean_lines(spark, tables_dir)
    purchases = clean_transactions(normalize_columns(ingest_landed_invoices(spark, tables_dir)))
    pairs = stored(baskets.co_purchase_pairs(history, min_support), "co-purchase-pairs")
    path = output or work_path(spark, "basket-offers")
    offers.basket_offers(pairs, history, purchases, k).write.parquet(path)
    return spark.read.parquet(path)
