"""Recommender checks on interactions with planted taste groups: the model
learns the groups, batch answers equal a brute-force ranking of the model's own
scores, exclusions and odd requests are honoured, and a saved model reloads
to identical answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift.operators import recommender
from basketlift.operators.recommender import FactorRecommender


@pytest.fixture(scope="module")
def matrix(spark):
    # Four customer groups, each buying from its own block of ten products.
    rows = []
    for c in range(80):
        g = c % 4
        for p in range(10):
            if (c + p) % 3 != 0:
                rows.append((1000 + c, f"{g}{p:04d}", 1 + (c * p) % 5))
    rows.append((1999, "00000", 3))
    return spark.createDataFrame(rows, "customerid long, stockcode string, purchase_count long")


@pytest.fixture(scope="module")
def model(spark, matrix):
    return recommender.fit_recommender(recommender.interaction_weights(matrix), rank=8, iterations=10, seed=1, blocks=2)


def test_dictionary_is_dense_and_sorted(matrix):
    d = recommender.encode_ids(matrix).toPandas()
    for kind, n in (("customer", 81), ("product", 40)):
        part = d[d["kind"] == kind]
        assert sorted(part["idx"]) == list(range(n))
    prod = d[d["kind"] == "product"].sort_values("idx")["key"].tolist()
    assert prod == sorted(prod)


def test_embeddings_require_a_fit():
    with pytest.raises(RuntimeError):
        recommender.item_embeddings(None)


def _brute_force(model, customer, excluded, k):
    users = {r["key"]: np.array(r["factors"]) for r in model.factors().where("kind = 'customer'").collect()}
    items = {r["key"]: np.array(r["factors"]) for r in model.factors().where("kind = 'product'").collect()}
    u = users[str(customer)]
    scores = sorted(((float(np.dot(u, v)), code) for code, v in items.items() if code not in excluded),
                    key=lambda t: (-t[0], t[1]))
    return [code for _, code in scores[:k]]


def test_requests(spark, model):
    requests = spark.createDataFrame(
        [
            (1, 1000, ["00001", "00001", "zzz", ""], 5),
            (2, 1001, None, 3),
            (3, 5555, ["10001"], 4),
            (4, 1002, [f"{g}{p:04d}" for g in range(4) for p in range(10)], 10),
            (5, 1003, [], 0),
            (6, 1004, [], 500),
            (7, 1000, [], 5),
        ],
        "request_id long, customerid long, exclude_stockcodes array<string>, top_k int",
    )
    out = recommender.recommend_top_k(model, requests).toPandas()
    by = {rid: g.sort_values("rank") for rid, g in out.groupby("request_id")}
    assert list(by[1]["stockcode"]) == _brute_force(model, 1000, {"00001"}, 5)
    assert (by[1]["source"] == "model").all() and list(by[1]["rank"]) == [1, 2, 3, 4, 5]
    assert list(by[7]["stockcode"]) == _brute_force(model, 1000, set(), 5)
    assert list(by[2]["stockcode"]) == _brute_force(model, 1001, set(), 3)
    assert (by[3]["source"] == "popularity").all() and "10001" not in set(by[3]["stockcode"])
    assert 4 not in by and 5 not in by
    assert len(by[6]) == 40 and by[6]["stockcode"].is_unique


def test_popularity_fallback_exact(spark, matrix, model):
    fallback = recommender.popularity_fallback(matrix, 4, exclude=["10001", "10001", "nope"]).toPandas()
    pdf = matrix.toPandas()
    pop = pdf.assign(w=np.log1p(pdf["purchase_count"])).groupby("stockcode")["w"].sum().drop("10001")
    want = sorted(pop.items(), key=lambda t: (-t[1], t[0]))[:4]
    assert list(fallback["stockcode"]) == [c for c, _ in want]
    assert np.allclose(fallback["popularity"], [v for _, v in want])


def test_model_beats_popularity_on_planted_groups(spark, matrix, model):
    users = spark.createDataFrame([(1000 + c,) for c in range(80)], "customerid long")
    requests = users.select(F.col("customerid").alias("request_id"), "customerid", F.lit(10).alias("top_k"))
    recs = recommender.recommend(model, requests).toPandas()
    share = np.mean([int(r.stockcode[0]) == (r.request_id - 1000) % 4 for r in recs.itertuples()])
    assert share > 0.9


def test_save_and_reload_gives_identical_answers(spark, model, scratch):
    path = f"{scratch}/recommender"
    model.save(path)
    again = FactorRecommender.load(spark.newSession(), path)
    requests = spark.createDataFrame(
        [(1, 1000, ["00002"], 6), (2, 4242, [], 3)], "request_id long, customerid long, exclude_stockcodes array<string>, top_k int"
    )
    a = recommender.recommend_top_k(model, requests).orderBy("request_id", "rank").collect()
    b = recommender.recommend_top_k(again, requests).orderBy("request_id", "rank").collect()
    assert a == b


def test_similar_products_brute_force(spark, model):
    emb = recommender.item_embeddings(model)
    got = recommender.similar_products(emb, k=3, block_rows=7).toPandas()
    vecs = {r["stockcode"]: np.array(r["embedding"]) for r in emb.collect()}
    for code, v in list(vecs.items())[:8]:
        sims = []
        for other, w in vecs.items():
            if other != code:
                sims.append((float(v @ w / (np.linalg.norm(v) * np.linalg.norm(w))), other))
        want = [o for _, o in sorted(sims, key=lambda t: (-t[0], t[1]))[:3]]
        have = got[got["stockcode"] == code].sort_values("rank")
        assert list(have["similar_stockcode"]) == want
        assert not math.isnan(have["similarity"].iloc[0])


def test_similar_products_zero_vector(spark):
    emb = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 0.0]), ("c", [1.0, 1.0])], "stockcode string, embedding array<double>"
    )
    got = {(r["stockcode"], r["rank"]): (r["similar_stockcode"], r["similarity"])
           for r in recommender.similar_products(emb, k=2).collect()}
    assert got[("a", 1)][0] == "c" and got[("a", 2)] == ("b", None)
    assert got[("b", 1)] == ("a", None)


def test_many_unknown_requests_get_popularity_order(spark, matrix, model):
    pop = {}
    for r in matrix.collect():
        pop[r["stockcode"]] = pop.get(r["stockcode"], 0.0) + math.log1p(r["purchase_count"])
    order = [code for code, _ in sorted(pop.items(), key=lambda t: (-t[1], t[0]))]
    rows = []
    for rid in range(300):
        excluded = [order[rid % 7], "nope"] if rid % 3 == 0 else []
        rows.append((10_000 + rid, 90_000 + rid % 5, excluded, 1 + rid % 12))
    requests = spark.createDataFrame(rows, "request_id long, customerid long, exclude_stockcodes array<string>, top_k int")
    out = recommender.recommend_top_k(model, requests).toPandas()
    assert (out["source"] == "popularity").all()
    got = {rid: g.sort_values("rank")["stockcode"].tolist() for rid, g in out.groupby("request_id")}
    for rid, _, excluded, k in rows:
        assert got[rid] == [c for c in order if c not in excluded][:k]


def test_coverage_equals_brute_force(spark):
    # Made-up answers and catalogue: a one-character code, an empty code, a null
    # code and an answer outside the catalogue (which is not counted).
    catalogue = ["22001", "22002", "22003", "85001", "85002", "A", "", None, "22001"]
    answers = [
        (1, 1, "22001", 0.9, "model"), (1, 2, "85001", 0.5, "model"),
        (2, 1, "22001", 3.0, "popularity"), (2, 2, "A", 2.0, "popularity"),
        (3, 1, "", 0.1, "model"), (3, 2, "99999", 0.05, "model"),
    ]
    cat_df = spark.createDataFrame([(c,) for c in catalogue], "stockcode string")
    ans_df = spark.createDataFrame(answers, "request_id long, rank int, stockcode string, score double, source string")
    got = {r["category"]: tuple(r)[1:] for r in recommender.recommendation_coverage(ans_df, cat_df).collect()}

    products = {c for c in catalogue if c is not None}
    counted = [a for a in answers if a[2] in products]
    want = {}
    for key in sorted({p[:2] for p in products}) + [None]:
        members = {p for p in products if key is None or p[:2] == key}
        rows = [a for a in counted if a[2] in members]
        reached = {a[2] for a in rows}
        want[key] = (len(members), len(reached), len(reached) / len(members), len(rows),
                     len(rows) / len(counted), sum(a[4] == "popularity" for a in rows))
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key


def test_products_take_few_blocks(spark, matrix, monkeypatch):
    settings, als = {}, recommender.ALS
    monkeypatch.setattr(recommender, "ALS", lambda **given: settings.update(given) or als(**given))
    recommender.fit_recommender(recommender.interaction_weights(matrix), rank=2, iterations=1, ratings_per_block=20)
    assert (settings["numUserBlocks"], settings["numItemBlocks"]) == (8, recommender.PRODUCT_BLOCKS)


def test_shuffle_partitions_do_not_add_blocks(spark, matrix, monkeypatch):
    settings, als = {}, recommender.ALS
    monkeypatch.setattr(recommender, "ALS", lambda **given: settings.update(given) or als(**given))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        recommender.fit_recommender(recommender.interaction_weights(matrix), rank=2, iterations=1, ratings_per_block=2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert settings["numUserBlocks"] == 2 * spark.sparkContext.defaultParallelism
    assert recommender.factor_blocks(600_000_000, 12, 50_000) == (60, 12)
