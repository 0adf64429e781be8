"""Product recommendation from implicit purchase feedback.

* Id dictionaries give customers and products dense zero-based indices in
  sorted key order (computed with the distributed prefix scan, never on the
  driver).
* Each (customer, product) weight is ``log(1 + units)``; an implicit-feedback
  matrix factorisation (ALS, Hu, Koren and Volinsky 2008) learns one vector per
  customer and product.
* Requests are answered in batch: known customers get the products the model
  scores highest, others the most popular products, always after removing the
  request's excluded codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlift.functions.columns import category_of
from basketlift.operators.ranking import prefix_scan
from basketlift.session import stored

# In every iteration, each customer's vector goes to all blocks of products that the customer bought from,
# and each product's vector to all blocks of customers who bought it. Few blocks keep this in proportion to
# the customers and products; a block holds a bounded number of ratings.
PRODUCT_BLOCKS = 6
RATINGS_PER_PRODUCT_BLOCK = 50_000_000
RATINGS_PER_CUSTOMER_BLOCK = 10_000_000

ANSWER_COLUMNS = ("request_id", "rank", "stockcode", "score", "source")


def encode_ids(matrix: DataFrame) -> DataFrame:
    """(kind, key, idx): customers by ascending id, products by ascending code."""
    customers = matrix.select("customerid").where(F.col("customerid").isNotNull()).distinct()
    products = matrix.select("stockcode").where(F.col("stockcode").isNotNull()).distinct()
    c = prefix_scan(customers, [("customerid", True)]).select(
        F.lit("customer").alias("kind"), F.col("customerid").cast("string").alias("key"),
        (F.col("position") - 1).alias("idx"),
    )
    p = prefix_scan(products, [("stockcode", True)]).select(
        F.lit("product").alias("kind"), F.col("stockcode").alias("key"), (F.col("position") - 1).alias("idx"),
    )
    return c.unionByName(p)


def customer_index(dictionary: DataFrame) -> DataFrame:
    return dictionary.where(F.col("kind") == "customer").select(
        F.col("key").cast("long").alias("customerid"), F.col("idx").cast("int").alias("user")
    )


def product_index(dictionary: DataFrame) -> DataFrame:
    return dictionary.where(F.col("kind") == "product").select(
        F.col("key").alias("stockcode"), F.col("idx").cast("int").alias("item")
    )


def interaction_weights(matrix: DataFrame) -> DataFrame:
    """``weight = ln(1 + purchase_count)`` per (customer, product)."""
    return matrix.select("customerid", "stockcode", F.log1p(F.col("purchase_count").cast("double")).alias("weight"))


def product_popularity(matrix: DataFrame) -> DataFrame:
    """Popularity of a product: the sum over customers of ln(1 + units)."""
    return summed_popularity(interaction_weights(matrix))


def summed_popularity(weights: DataFrame) -> DataFrame:
    """Weights summed by product, as decimals: equal purchases give equal sums in any
    order of the rows, so that ties go by code."""
    total = F.sum(F.col("weight").cast("decimal(28,14)")).cast("double")
    return weights.groupBy("stockcode").agg(total.alias("popularity"))


def ranked_popularity(popularity: DataFrame) -> DataFrame:
    """Products with ``pop_rank``: popularity descending, ties by code ascending."""
    return prefix_scan(popularity, [("popularity", False), ("stockcode", True)], position="pop_rank")


def popularity_fallback(matrix: DataFrame, k: int = 10, exclude=()) -> DataFrame:
    """The k most popular products not excluded: (rank, stockcode, popularity)."""
    spark = matrix.sparkSession
    pop = product_popularity(matrix)
    codes = sorted({c for c in exclude if c is not None})
    if codes:
        excluded = spark.createDataFrame([(c,) for c in codes], "stockcode string")
        pop = pop.join(F.broadcast(excluded), on="stockcode", how="left_anti")
    ranked = ranked_popularity(pop)
    return ranked.where(F.col("pop_rank") <= F.lit(k)).select(
        F.col("pop_rank").cast("int").alias("rank"), "stockcode", "popularity"
    )


@dataclass
class FactorRecommender:
    """A fitted recommender: ALS factors, id dictionaries and product popularity."""

    als: ALSModel
    dictionary: DataFrame
    popularity: DataFrame

    @property
    def rank(self) -> int:
        return self.als.rank

    def save(self, path: str) -> None:
        """Write the factors, dictionaries and popularity to the new folder ``path``, popularity last:
        its success marker shows that the model is complete."""
        self.als.save(f"{path}/als")
        self.dictionary.write.parquet(f"{path}/dictionary")
        self.popularity.write.parquet(f"{path}/popularity")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorRecommender":
        """Reload a saved recommender; nothing is refitted."""
        return cls(
            ALSModel.load(f"{path}/als"),
            spark.read.parquet(f"{path}/dictionary"),
            spark.read.parquet(f"{path}/popularity"),
        )

    def factors(self) -> DataFrame:
        """(kind, key, factors) for every customer and product."""
        users = self.als.userFactors.join(
            self.dictionary.where(F.col("kind") == "customer").select("key", F.col("idx").cast("int").alias("id")),
            on="id",
        ).select(F.lit("customer").alias("kind"), "key", F.col("features").cast("array<double>").alias("factors"))
        items = self.als.itemFactors.join(
            self.dictionary.where(F.col("kind") == "product").select("key", F.col("idx").cast("int").alias("id")),
            on="id",
        ).select(F.lit("product").alias("kind"), "key", F.col("features").cast("array<double>").alias("factors"))
        return users.unionByName(items)


@dataclass
class Interactions:
    """Stored training data that several fits can share: (customerid, stockcode, weight), the
    id dictionaries, and the same weights by index."""

    weights: DataFrame
    dictionary: DataFrame
    ratings: DataFrame


def stored_interactions(weights: DataFrame) -> Interactions:
    """Write the weights and all that is derived from them once, so that no fit goes back to the invoice lines."""
    weights = stored(weights, "interactions")
    dictionary = stored(encode_ids(weights), "dictionary")
    ratings = weights.join(customer_index(dictionary), on="customerid").join(product_index(dictionary), on="stockcode")
    return Interactions(weights, dictionary, stored(ratings.select("user", "item", "weight"), "ratings"))


def factor_blocks(ratings: int, tasks: int, ratings_per_block: int) -> tuple[int, int]:
    """Number of blocks of customers and of products, where ``tasks`` run at once."""
    most = max(2 * tasks, -(-ratings // RATINGS_PER_CUSTOMER_BLOCK))
    customers = max(1, min(most, -(-ratings // ratings_per_block)))
    return customers, min(customers, max(PRODUCT_BLOCKS, -(-ratings // RATINGS_PER_PRODUCT_BLOCK)))


def fit_recommender(
    weights: DataFrame | Interactions,
    rank: int = 32,
    iterations: int = 15,
    seed: int = 42,
    reg: float = 0.1,
    alpha: float = 1.0,
    blocks: int | None = None,
    ratings_per_block: int = 50000,
) -> FactorRecommender:
    """Fit implicit-feedback ALS on (customerid, stockcode, weight), or on such weights stored before.

    Ids must fit in 32 bits. Without ``blocks``, ALS uses about ``ratings_per_block`` ratings
    per block of customers, but at most two blocks for each task that runs at once unless they would
    grow too large, and few blocks of products.
    """
    data = weights if isinstance(weights, Interactions) else stored_interactions(weights)
    product_blocks = blocks
    if blocks is None:
        blocks, product_blocks = factor_blocks(data.ratings.count(), data.ratings.sparkSession.sparkContext.defaultParallelism, ratings_per_block)
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        userCol="user",
        itemCol="item",
        ratingCol="weight",
        seed=seed,
        nonnegative=False,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=product_blocks,
        checkpointInterval=2,  # vectors sent in earlier iterations leave the disk then
    )
    return FactorRecommender(als.fit(data.ratings), data.dictionary, summed_popularity(data.weights))


def _require(model):
    if model is None:
        raise RuntimeError("no recommender has been fitted; call fit_recommender first")
    return model


def item_embeddings(model: FactorRecommender | None) -> DataFrame:
    f = _require(model).factors()
    return f.where(F.col("kind") == "product").select(F.col("key").alias("stockcode"), F.col("factors").alias("embedding"))


def user_embeddings(model: FactorRecommender | None) -> DataFrame:
    f = _require(model).factors()
    return f.where(F.col("kind") == "customer").select(
        F.col("key").cast("long").alias("customerid"), F.col("factors").alias("embedding")
    )


def request_exclusions(requests: DataFrame) -> DataFrame:
    """(request_id, stockcode): distinct exact excluded codes of each request."""
    return (
        requests.select("request_id", F.explode(F.array_distinct("exclude_stockcodes")).alias("stockcode"))
        .where(F.col("stockcode").isNotNull())
        .distinct()
    )


def _bucket(n, smallest: int = 64, growth: int = 4):
    """Fetch size shared by many requests: ``smallest`` times the smallest power
    of ``growth`` that covers n. Each request over-fetches at most ``growth``
    times, and a batch needs only a handful of top-N passes."""
    steps = F.ceil(F.log(float(growth), F.greatest(n / F.lit(float(smallest)), F.lit(1.0))))
    return (F.lit(smallest) * F.pow(F.lit(float(growth)), steps)).cast("int")


def recommend(
    model: FactorRecommender,
    requests: DataFrame,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Answer (request_id, customerid, top_k) requests, honouring exclusions.

    Each request returns min(max(top_k, 0), candidates) products, candidates
    being catalogue products not excluded. Known customers are ranked by the
    model: the model is asked for top_k plus the request's exclusion count,
    rounded up to a power of two, so one large request does not inflate the
    others. Unknown customers get popularity order. Both sides are ranked on
    executors and unioned.
    """
    model = _require(model)
    spark = requests.sparkSession
    items = product_index(model.dictionary)
    catalogue = items.select("stockcode")
    n_items = catalogue.agg(F.count(F.lit(1))).scalar()
    if exclusions is None:
        exclusions = spark.createDataFrame([], "request_id long, stockcode string")
    excl = exclusions.join(catalogue, on="stockcode", how="left_semi").select("request_id", "stockcode").distinct()
    n_excl = excl.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_excl"))
    req = (
        requests.select("request_id", "customerid", F.greatest(F.col("top_k"), F.lit(0)).alias("want"))
        .join(n_excl, on="request_id", how="left")
        .withColumn("fetch", F.least(F.col("want") + F.coalesce("n_excl", F.lit(0)), n_items))
        .where(F.col("want") > 0)
    )
    users = customer_index(model.dictionary)
    known = req.join(users, on="customerid", how="inner")
    unknown = req.join(users, on="customerid", how="left_anti")

    # Model side: one batched top-N call per distinct power-of-two fetch size.
    known = known.withColumn("fetch_size", F.least(_bucket(F.col("fetch")), n_items))
    sizes = sorted(r[0] for r in known.select("fetch_size").distinct().collect() if r[0])
    parts = []
    for size in sizes:
        subset = known.where(F.col("fetch_size") == size).select("user").distinct()
        recs = model.als.recommendForUserSubset(subset, int(size))
        parts.append(
            recs.select("user", F.lit(size).alias("fetch_size"), F.explode("recommendations").alias("r")).select(
                "user", "fetch_size", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score")
            )
        )
    schema = "request_id long, stockcode string, score double, want int"
    if parts:
        recs = parts[0]
        for p in parts[1:]:
            recs = recs.unionByName(p)
        scored = (
            known.select("request_id", "user", "fetch_size", "want")
            .join(recs, on=["user", "fetch_size"], how="inner")
            .join(items, on="item", how="inner")
            .select("request_id", "stockcode", "score", "want")
        )
    else:
        scored = spark.createDataFrame([], schema)
    model_side = scored.join(excl, on=["request_id", "stockcode"], how="left_anti").withColumn(
        "source", F.lit("model")
    )

    # Popularity side: the first `fetch` products by popularity, joined on rank.
    # Every unknown request asks for the same first ranks, so a join on rank
    # alone would send each rank of all requests to one task. Requests carry a
    # hash salt instead, and the ranks any request needs (up to the largest
    # fetch, at most the catalogue) are copied once per salt.
    salts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    deepest = unknown.agg(F.max("fetch")).scalar()
    ranked = ranked_popularity(model.popularity).where(F.col("pop_rank") <= deepest)
    ranked = ranked.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    wanted = unknown.select(
        "request_id",
        "want",
        F.pmod(F.xxhash64("request_id"), F.lit(salts)).cast("int").alias("salt"),
        F.explode(F.sequence(F.lit(1), F.col("fetch"))).alias("pop_rank"),
    )
    pop_side = (
        wanted.join(ranked, on=["pop_rank", "salt"], how="inner")
        .select("request_id", "stockcode", F.col("popularity").alias("score"), "want")
        .join(excl, on=["request_id", "stockcode"], how="left_anti")
        .withColumn("source", F.lit("popularity"))
    )
    both = model_side.unionByName(pop_side)
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("stockcode").asc())
    answered = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("want"))
    return answered.select("request_id", F.col("rank").cast("int"), "stockcode", "score", "source")


def recommend_top_k(model: FactorRecommender, requests: DataFrame) -> DataFrame:
    """Answer a request table with (request_id, customerid, exclude_stockcodes, top_k)."""
    return recommend(model, requests.select("request_id", "customerid", "top_k"), request_exclusions(requests))


def precision_recall_at_k(model: FactorRecommender, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Precision and recall at k of the model's and of popularity's top k.

    ``relevant`` holds (customerid, stockcode) bought after the training cutoff.
    Evaluated customers are those the model knows with at least one relevant
    item; bought products are not removed from the ranking.
    """
    users = customer_index(model.dictionary)
    items = product_index(model.dictionary)
    rel = relevant.select("customerid", "stockcode").distinct().join(users, on="customerid", how="inner")
    per_customer = rel.groupBy("customerid", "user").agg(F.count(F.lit(1)).alias("relevant"))
    recs = model.als.recommendForUserSubset(per_customer.select("user"), k)
    top = recs.select("user", F.explode("recommendations").alias("r")).select("user", F.col("r.item").alias("item"))
    top = top.join(items, on="item").select("user", "stockcode")
    hits = top.join(rel, on=["user", "stockcode"], how="inner").groupBy("user").agg(F.count(F.lit(1)).alias("hits"))
    popular = ranked_popularity(model.popularity).where(F.col("pop_rank") <= F.lit(k)).select("stockcode")
    pop_hits = (
        rel.join(F.broadcast(popular), on="stockcode", how="inner")
        .groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("pop_hits"))
    )
    table = (
        per_customer.join(hits, on="user", how="left")
        .join(pop_hits, on="customerid", how="left")
        .select(
            "relevant",
            F.coalesce("hits", F.lit(0)).alias("hits"),
            F.coalesce("pop_hits", F.lit(0)).alias("pop_hits"),
        )
    )
    kk = F.lit(float(k))
    return table.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("hits") / kk).alias("precision_at_k"),
        F.avg(F.col("hits") / F.col("relevant")).alias("recall_at_k"),
        F.avg(F.col("pop_hits") / kk).alias("popularity_precision_at_k"),
        F.avg(F.col("pop_hits") / F.col("relevant")).alias("popularity_recall_at_k"),
    )


_SIMILAR_SCHEMA = T.StructType(
    [
        T.StructField("stockcode", T.StringType()),
        T.StructField("similar_stockcode", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _block_top_k(k: int):
    import numpy as np
    import pandas as pd

    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == "q"]
        c = pdf[pdf["role"] == "c"]
        if q.empty or c.empty:
            return pd.DataFrame({"stockcode": [], "similar_stockcode": [], "similarity": []})
        qv = np.vstack(q["unit"].to_numpy()) if len(q) else np.zeros((0, 0))
        cv = np.vstack(c["unit"].to_numpy())
        sims = qv @ cv.T
        q_ok = q["ok"].to_numpy()
        c_ok = c["ok"].to_numpy()
        sims[~q_ok, :] = np.nan
        sims[:, ~c_ok] = np.nan
        qcodes = q["stockcode"].to_numpy()
        ccodes = c["stockcode"].to_numpy()
        c_order = np.argsort(ccodes, kind="stable")
        out_q, out_c, out_s = [], [], []
        for i in range(len(qcodes)):
            row = sims[i, c_order]
            codes = ccodes[c_order]
            keep = codes != qcodes[i]
            row, codes = row[keep], codes[keep]
            key = np.where(np.isnan(row), np.inf, -row)
            pick = np.argsort(key, kind="stable")[:k]
            out_q.extend([qcodes[i]] * len(pick))
            out_c.extend(codes[pick].tolist())
            out_s.extend([None if np.isnan(v) else float(v) for v in row[pick]])
        return pd.DataFrame({"stockcode": out_q, "similar_stockcode": out_c, "similarity": out_s})

    return top


def similar_products(embeddings: DataFrame, k: int = 10, block_rows: int = 1024) -> DataFrame:
    """For each product, the k other products with the highest cosine similarity.

    Vectors are normalised in Spark; products are cut into blocks, and each
    (query block, candidate block) pair is one pandas group that multiplies
    the two blocks and keeps each query's k best candidates. No pair of products
    is ever emitted as a row; a final per-product ranking merges the blocks.
    Similarity is null when either vector is all zeros; those rank last.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    ok = norm > 0
    unit = F.when(ok, F.transform("embedding", lambda x: x / norm)).otherwise(F.transform("embedding", lambda x: x * 0.0))
    ranked = prefix_scan(embeddings.select("stockcode", unit.alias("unit"), ok.alias("ok")), [("stockcode", True)])
    n = embeddings.agg(F.count(F.lit(1))).scalar()
    blocks_col = F.greatest(F.lit(1), F.ceil(n / F.lit(float(block_rows)))).cast("int")
    base = ranked.withColumn("block", F.pmod(F.col("position"), blocks_col).cast("int")).withColumn("nb", blocks_col)
    queries = base.select(
        F.col("block").alias("qblock"), F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("cblock"),
        F.lit("q").alias("role"), "stockcode", "unit", "ok",
    )
    candidates = base.select(
        F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("qblock"), F.col("block").alias("cblock"),
        F.lit("c").alias("role"), "stockcode", "unit", "ok",
    )
    partial = queries.unionByName(candidates).groupBy("qblock", "cblock").applyInPandas(_block_top_k(k), _SIMILAR_SCHEMA)
    order = Window.partitionBy("stockcode").orderBy(F.col("similarity").desc_nulls_last(), F.col("similar_stockcode"))
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(k))
        .select("stockcode", F.col("rank").cast("int"), "similar_stockcode", "similarity")
    )


def recommendation_coverage(answers: DataFrame, catalogue: DataFrame, prefix_length: int = 2) -> DataFrame:
    """How much of the catalogue a batch of answers reaches, per category and overall.

    ``answers`` has the answer columns, ``catalogue`` the recommendable
    ``stockcode`` values. Per category (the first ``prefix_length`` characters
    of the code), and in the row with a null category for the whole catalogue:
    catalogue_products, recommended_products (distinct products in at least one
    answer), coverage (their ratio), slots (answer rows), slot_share (of all
    slots) and popularity_slots (slots filled by the popularity fallback).
    A low coverage with a high slot share flags popularity bias. Slots are
    counted per product with a partial aggregate, then rolled up by category.
    """
    products = catalogue.select("stockcode").where(F.col("stockcode").isNotNull()).distinct()
    served = answers.groupBy("stockcode").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("source") == F.lit("popularity")).alias("popularity_slots"),
    )
    per_product = products.join(served, on="stockcode", how="left").select(
        category_of("stockcode", prefix_length).alias("category"),
        F.coalesce("slots", F.lit(0)).alias("slots"),
        F.coalesce("popularity_slots", F.lit(0)).alias("popularity_slots"),
    )
    rolled = per_product.rollup("category").agg(
        F.grouping("category").alias("_total"),
        F.count(F.lit(1)).alias("catalogue_products"),
        F.count_if(F.col("slots") > 0).alias("recommended_products"),
        F.sum("slots").alias("slots"),
        F.sum("popularity_slots").alias("popularity_slots"),
    )
    all_slots = per_product.agg(F.sum("slots")).scalar()
    return rolled.select(
        F.when(F.col("_total") == 0, F.col("category")).alias("category"),
        F.col("catalogue_products").cast("long"),
        F.col("recommended_products").cast("long"),
        (F.col("recommended_products") / F.col("catalogue_products")).alias("coverage"),
        F.col("slots").cast("long"),
        F.try_divide(F.col("slots").cast("double"), all_slots.cast("double")).alias("slot_share"),
        F.col("popularity_slots").cast("long"),
    )
