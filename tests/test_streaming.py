"""Streaming jobs end with the batch result, also when stopped and restarted
from their checkpoint while more files arrive."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from basketlift.operators import campaigns, recommender
from basketlift.operators.cleaning import clean_transactions
from basketlift.operators.features import customer_features
from basketlift.sources.invoices import normalize_columns
from basketlift.sources import landed as landed_rules
from basketlift.streaming import assignments, landed, requests

import test_landing


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def t(day, hour=0):
    return datetime(2024, 6, day, hour)


def test_assignment_stream_restart(spark, scratch):
    root = f"{scratch}/assign-stream"
    schema = "assignment_id long, customerid long, campaign string, treatment int, propensity double, assigned_at timestamp_ntz"
    batches = [
        [(1, 1, "summer", 1, 0.5, t(3)), (2, 2, "summer", None, None, t(3)), (3, 3, "summer", 0, 0.5, t(3, 5))],
        [(4, 1, "summer", 1, 0.5, t(3, 1)), (5, 2, "summer", 0, None, t(4)), (6, 3, "autumn", 1, None, t(4))],
        [(7, 1, "summer", 0, 0.5, t(9)), (8, 4, "summer", None, None, t(9)), (9, 3, "summer", 1, 0.5, t(3, 5))],
    ]
    all_rows = [r for b in batches for r in b]
    spark.createDataFrame(batches[0], schema).write.parquet(f"{root}/source/b0")
    assignments.start_assignment_stream(_stream(spark, f"{root}/source/*", schema), f"{root}/sink", f"{root}/ckpt").awaitTermination()
    for i in (1, 2):
        spark.createDataFrame(batches[i], schema).write.parquet(f"{root}/source/b{i}")
    assignments.start_assignment_stream(_stream(spark, f"{root}/source/*", schema), f"{root}/sink", f"{root}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in assignments.resolved_assignments(spark, f"{root}/sink").collect())
    want = sorted(tuple(r) for r in campaigns.resolve_campaign_assignments(spark.createDataFrame(all_rows, schema)).collect())
    assert got == want
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[(1, "summer")][2] == 1 and by_key[(1, "summer")][6] is True
    assert (4, "summer") not in by_key


def test_landed_stream_restart(spark, scratch):
    root = f"{scratch}/landed-stream"
    rows = test_landing.ROWS
    times = sorted({r[2] for r in rows})
    first = [r for r in rows if r[2] == times[0]]
    spark.createDataFrame(first, landed_rules.LANDED_SCHEMA).write.parquet(f"{root}/source/t0")
    landed.start_landed_stream(_stream(spark, f"{root}/source/*", landed_rules.LANDED_SCHEMA), f"{root}/store", f"{root}/ckpt").awaitTermination()
    for i, when in enumerate(times[1:], start=1):
        part = [r for r in rows if r[2] == when]
        spark.createDataFrame(part, landed_rules.LANDED_SCHEMA).write.parquet(f"{root}/source/t{i}")
    landed.start_landed_stream(_stream(spark, f"{root}/source/*", landed_rules.LANDED_SCHEMA), f"{root}/store", f"{root}/ckpt").awaitTermination()
    want = sorted(tuple(r) for r in landed_rules.ingest_landed_invoices(spark.createDataFrame(rows, landed_rules.LANDED_SCHEMA)).collect())
    got = sorted(tuple(r) for r in landed.streamed_lines(spark, f"{root}/store").collect())
    assert got == want


def test_request_stream_matches_batch(spark, scratch):
    root = f"{scratch}/request-stream"
    matrix = spark.createDataFrame(
        [(c, f"{p:05d}", 1 + (c + p) % 4) for c in range(30) for p in range(12) if (c * p) % 5 != 1],
        "customerid long, stockcode string, purchase_count long",
    )
    model = recommender.fit_recommender(recommender.interaction_weights(matrix), rank=4, iterations=5, blocks=2)
    schema = "request_id long, customerid long, exclude_stockcodes array<string>, top_k int, requested_at timestamp_ntz"
    reqs = [(i, i % 35, [f"{i % 12:05d}"], 1 + i % 6, datetime(2025, 1, 1 + i % 3)) for i in range(40)]
    for d in range(3):
        part = [r for r in reqs if r[4].day == 1 + d]
        spark.createDataFrame(part, schema).write.parquet(f"{root}/source/d{d}")
    requests.start_request_stream(model, _stream(spark, f"{root}/source/*", schema), f"{root}/sink", f"{root}/ckpt").awaitTermination()
    got = requests.answered_requests(spark, f"{root}/sink")
    want = recommender.recommend_top_k(model, spark.createDataFrame(reqs, schema))
    key = ["request_id", "rank"]
    assert sorted(got.select(*key, "stockcode", "source").collect()) == sorted(want.select(*key, "stockcode", "source").collect())
    assert got.groupBy("request_id").count().where(F.col("count") > 6).count() == 0


BASE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID double, Country string"
)


def test_feature_stream_restart_equals_full_recompute(spark, scratch):
    root = f"{scratch}/feature-stream"
    # Made-up invoice table: invoice 900001 is resent (corrected) by the landing,
    # customer 41235 is never touched, a cancelled line and an anonymous line are cleaned away.
    base = spark.createDataFrame([
        ("900001", "22958", "MUG", 2, datetime(2025, 1, 2, 9, 5), 2.55, 41234.0, "UK"),
        ("800001", "85123A", "HOLDER", 4, datetime(2024, 12, 1, 10, 0), 2.95, 41234.0, "UK"),
        ("800002", "22752", "SET", 1, datetime(2024, 11, 5, 8, 0), 7.65, 41235.0, "FR"),
        ("C800003", "22752", "SET", -1, datetime(2024, 11, 6, 8, 0), 7.65, 41235.0, "FR"),
        ("800004", "22752", "SET", 3, datetime(2024, 11, 7, 8, 0), 7.65, None, "FR"),
    ], BASE_SCHEMA)
    rows = test_landing.ROWS
    times = sorted({r[2] for r in rows})
    spark.createDataFrame([r for r in rows if r[2] == times[0]], landed_rules.LANDED_SCHEMA).write.parquet(f"{root}/source/t0")
    source = _stream(spark, f"{root}/source/*", landed_rules.LANDED_SCHEMA)
    landed.start_feature_stream(base, source, f"{root}/store", f"{root}/state", f"{root}/ckpt").awaitTermination()
    for i, when in enumerate(times[1:], start=1):
        part = [r for r in rows if r[2] == when]
        spark.createDataFrame(part, landed_rules.LANDED_SCHEMA).write.parquet(f"{root}/source/t{i}")
    source = _stream(spark, f"{root}/source/*", landed_rules.LANDED_SCHEMA)
    landed.start_feature_stream(base, source, f"{root}/store", f"{root}/state", f"{root}/ckpt").awaitTermination()
    # A version folder left by a failed write (no success marker) is not read.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/state/manifest/v=999/attempt-0")
    os.remove(f"{root}/state/manifest/v=999/attempt-0/_SUCCESS")

    merged = landed_rules.upsert_invoice_lines(
        base, landed_rules.ingest_landed_invoices(spark.createDataFrame(rows, landed_rules.LANDED_SCHEMA))
    )
    want = sorted(tuple(r) for r in customer_features(clean_transactions(normalize_columns(merged))).collect())
    got = sorted(tuple(r) for r in landed.current_features(spark, f"{root}/state").collect())
    assert got == want
    by_id = {r[0]: r for r in got}
    assert set(by_id) == {41234, 41235}
    assert by_id[41234][3] == 8 + 12 + 4
