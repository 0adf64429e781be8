"""The feature store touches few parts and always equals a full recomputation. All lines are made up."""

import random
from datetime import datetime, timedelta

import pytest

from basketlift.operators.cleaning import clean_transactions
from basketlift.operators.features import customer_features
from basketlift.session import work_path
from basketlift.sources import feature_store, landed
from basketlift.sources.feature_store import FeatureStore
from basketlift.sources.invoices import normalize_columns
from basketlift.sources.landing_store import committed_runs, ingest_run, refresh_features, stored_lines
from basketlift.streaming.landed import start_landed_stream, streamed_lines

BASE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID double, Country string"
)
NEW_YEAR = datetime(2025, 1, 1)


def made_up_lines():
    rng = random.Random(1)
    return [
        (f"{100000 + i // 3}", f"{22000 + rng.randint(0, 30)}", "MUG", rng.randint(1, 9), NEW_YEAR - timedelta(hours=i), 2.5, float(10000 + i // 9), "UK")
        for i in range(1800)
    ]


def landed_row(file, line, day, invoice, customer, quantity="2", code="22001"):
    return (file, line, datetime(2025, 1, day), invoice, code, "MUG", quantity, f"1/{day}/2025 9:05", "2.5", customer, "UK")


@pytest.mark.parametrize("folders", [1, 16])
def test_refresh_touches_few_parts_and_equals_a_recomputation(spark, monkeypatch, folders):
    monkeypatch.setattr(feature_store, "MOST_FOLDERS", folders)  # 1: folders are joined in every refresh
    base = spark.createDataFrame(made_up_lines(), BASE_SCHEMA)
    store, path = work_path(spark, "landing"), work_path(spark, "features")
    FeatureStore(spark, path, parts=32).begin(clean_transactions(normalize_columns(base)))
    landings = [
        [landed_row("a", 2, 2, "900001", "10003.0"), landed_row("a", 3, 2, "900002", "77777.0")],
        # the second invoice turns out to be another customer's, and an old invoice is replaced by an anonymous one
        [landed_row("b", 2, 3, "900002", "10004.0"), landed_row("b", 3, 3, "100001", "")],
        [landed_row("a", 2, 4, "900001", "10003.0")],  # lands again
    ]
    seen = []
    for rows in landings:
        seen += rows
        ingest_run(spark.createDataFrame(rows, landed.LANDED_SCHEMA), store)
        features = FeatureStore(spark, path)
        parts = refresh_features(spark, store, features)
        assert len(parts) <= 3
        ingested = landed.ingest_landed_invoices(spark.createDataFrame(seen, landed.LANDED_SCHEMA))
        want = customer_features(clean_transactions(normalize_columns(landed.upsert_invoice_lines(base, ingested))))
        assert sorted(features.features().collect()) == sorted(want.collect())
        assert refresh_features(spark, store, FeatureStore(spark, path)) == set()
    assert len(committed_runs(spark, store)) == 2  # nothing new landed the third time


def test_correction_without_valid_rows_replaces_nothing(spark, scratch):
    """Batch, store, stream and audit agree."""
    rows = [landed_row("a", 2, 2, "900001", "10003.0"), landed_row("b", 2, 3, "900001", "10003.0", quantity="1O")]
    table = spark.createDataFrame(rows, landed.LANDED_SCHEMA)
    want = landed.ingest_landed_invoices(table).collect()
    assert [(r.InvoiceNo, r.file_name) for r in want] == [("900001", "a")]
    ingest_run(table, f"{scratch}/landing-invalid")
    assert stored_lines(spark, f"{scratch}/landing-invalid").collect() == want
    for i, row in enumerate(rows):
        spark.createDataFrame([row], landed.LANDED_SCHEMA).write.parquet(f"{scratch}/invalid-source/{i}")
    stream = spark.readStream.schema(landed.LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/invalid-source/*")
    start_landed_stream(stream, f"{scratch}/invalid-store", f"{scratch}/invalid-checkpoint").awaitTermination()
    assert streamed_lines(spark, f"{scratch}/invalid-store").collect() == want
    audit = {r.file_name: (r.valid_rows, r.invalid_rows, r.superseded_rows) for r in landed.landed_feed_audit(table).collect()}
    assert audit == {"a": (1, 0, 0), "b": (0, 1, 0)}


def test_lines_of_some_customers_leave_out_replaced_invoices(spark):
    path = work_path(spark, "features")
    FeatureStore(spark, path, parts=4).begin(clean_transactions(normalize_columns(spark.createDataFrame(made_up_lines(), BASE_SCHEMA))))
    replaced = spark.createDataFrame([("100001",)], "invoiceno string")
    FeatureStore(spark, path).refresh(replaced, FeatureStore(spark, path).lines().limit(0), ["made-up-run"])
    store = FeatureStore(spark, path)
    some = spark.createDataFrame([(10000,), (10007,), (5,)], "customerid long")
    found = store.lines(customers=some).select("customerid", "invoiceno").collect()
    assert sorted(found) == sorted(store.lines().where("customerid in (10000, 10007)").select("customerid", "invoiceno").collect())
    assert len(found) == 15 and "100001" not in {r.invoiceno for r in found}
