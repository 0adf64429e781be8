"""Landed-file rules on hand-made rows, and restart behaviour of the store."""

from datetime import datetime

from pyspark.sql import functions as F

from basketlift.sources import landed
from basketlift.sources.invoices import ingest_cached
from basketlift.sources.landing_store import ingest_run, stored_lines, stored_quarantine


def at(day, hour=2):
    return datetime(2025, 1, day, hour, 0)


# Made-up landed rows: file, line, landing time, then the eight text fields.
ROWS = [
    ("f/a.csv", 2, at(3), "900001", "22958", "MUG", "6", "1/2/2025 9:05", "2.55", "41234.0", "UK"),
    ("f/a.csv", 3, at(3), "900010", "85371C", 'say "hi", bye', " 12 ", " 1/2/2025 14:30 ", "1.00", "41234", "UK"),
    ("f/a.csv", 4, at(3), "900002", "", "X", "1", "1/2/2025 9:05", "1.0", "", "UK"),
    ("f/a.csv", 5, at(3), "900003", "22958", "X", "1O", "1/2/2025 9:05", "1.0", "", "UK"),
    ("f/a.csv", 6, at(3), "900004", "22958", "X", "1", "2025-01-02 09:05:00", "1.0", "", "UK"),
    ("f/a.csv", 7, at(3), "900005", "22958", "X", "1", "2/30/2025 9:05", "1.0", "", "UK"),
    ("f/a.csv", 8, at(3), "900006", "22958", "X", "1", "1/2/2025 9:05", "2,55", "", "UK"),
    ("f/a.csv", 9, at(3), "900007", "22958", "X", "1", "1/2/2025 9:05", "2.55", "41A", "UK"),
    ("f/a.csv", 10, at(3), "900008", "22958", "X", "-3", "1/2/2025 24:05", "2.55", "", "UK"),
    ("f/a.csv", 11, at(3), "900009", "22958", None, "", "1/2/2025 9:05", "2.55", "", "UK"),
    # The same file landing again a day later adds nothing.
    ("f/a.csv", 2, at(4), "900001", "22958", "MUG", "6", "1/2/2025 9:05", "2.55", "41234.0", "UK"),
    # A later correction file resends invoice 900001 with a new quantity.
    ("f/b.csv", 2, at(6), "900001", "22958", "MUG", "8", "1/2/2025 9:05", "2.55", "41234.0", "UK"),
]


def landed_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, landed.LANDED_SCHEMA)


def test_rules(spark):
    df = landed_df(spark)
    reasons = {r["line_no"]: r["reason"] for r in landed.quarantine_landed_rows(df).collect()}
    assert reasons == {4: "missing", 5: "quantity", 6: "invoice_date", 7: "invoice_date", 8: "unit_price",
                       9: "customer_id", 10: "invoice_date", 11: "quantity"}
    lines = {(r["file_name"], r["line_no"]): r for r in landed.ingest_landed_invoices(df).collect()}
    assert set(lines) == {("f/a.csv", 3), ("f/b.csv", 2)}
    kept = lines[("f/a.csv", 3)]
    assert kept["Quantity"] == 12 and kept["CustomerID"] == 41234.0
    assert kept["InvoiceDate"] == datetime(2025, 1, 2, 14, 30) and kept["Description"] == 'say "hi", bye'
    assert lines[("f/b.csv", 2)]["Quantity"] == 8
    audit = {r["file_name"]: r for r in landed.landed_feed_audit(df).collect()}
    assert (audit["f/a.csv"]["landings"], audit["f/a.csv"]["rows"], audit["f/a.csv"]["valid_rows"]) == (2, 10, 2)
    assert audit["f/a.csv"]["superseded_rows"] == 1 and audit["f/b.csv"]["superseded_rows"] == 0


def test_store_restarts_without_duplicates(spark, scratch):
    store = f"{scratch}/store-restart"
    df = landed_df(spark)
    first = df.where(F.col("landed_at") <= at(3))
    run = ingest_run(first, store, run_id="r1")
    # A run that stopped before recording its files leaves nothing visible: its lines are there, the record is not.
    spark.read.parquet(f"{store}/lines/run={run}").limit(1).write.parquet(f"{store}/lines/run=stopped")
    ingest_run(df, store, run_id="r2")
    ingest_run(df, store, run_id="r3")
    want = sorted(tuple(r) for r in landed.ingest_landed_invoices(df).collect())
    got = sorted(tuple(r) for r in stored_lines(spark, store).collect())
    assert got == want
    assert stored_quarantine(spark, store).count() == 8


def test_upsert_is_idempotent(spark):
    df = landed_df(spark)
    ingested = landed.ingest_landed_invoices(df)
    base = spark.createDataFrame(
        [("900001", "1", "old", 1, datetime(2025, 1, 1), 1.0, 1.0, "UK"),
         ("800000", "2", "keep", 2, datetime(2025, 1, 1), 1.0, 1.0, "UK")],
        "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, "
        "UnitPrice double, CustomerID double, Country string",
    )
    once = landed.upsert_invoice_lines(base, ingested)
    twice = landed.upsert_invoice_lines(once, ingested)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r["InvoiceNo"] for r in once.collect()) == ["800000", "900001", "900010"]


def test_cached_copy_is_reused_and_rebuilt(spark, scratch):
    path = f"{scratch}/typed-copy"
    df = landed_df(spark)
    built = sorted(ingest_cached(spark, df, path).collect())
    reused = sorted(ingest_cached(spark, None, path).collect())
    assert built == reused and len(built) == 2
    half = f"{scratch}/typed-half"
    df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    rebuilt = ingest_cached(spark, df, half)
    assert sorted(rebuilt.collect()) == built


def test_landing_split_across_runs(spark, scratch):
    store = f"{scratch}/store-split"
    df = landed_df(spark)
    ingest_run(df.where(F.col("line_no") <= 4), store, run_id="part1")
    ingest_run(df.where(F.col("line_no") > 2), store, run_id="part2")
    ingest_run(df, store, run_id="part3")
    want = sorted(tuple(r) for r in landed.ingest_landed_invoices(df).collect())
    assert sorted(tuple(r) for r in stored_lines(spark, store).collect()) == want
    assert stored_quarantine(spark, store).count() == 8


def test_retried_run_keeps_its_rows(spark, scratch):
    """A stream that stops between a batch's write and its commit repeats the batch."""
    store = f"{scratch}/store-retry"
    df = landed_df(spark)
    ingest_run(df, store, run_id="b0")
    want = sorted(tuple(r) for r in stored_lines(spark, store).collect())
    ingest_run(df, store, run_id="b0")
    assert want and sorted(tuple(r) for r in stored_lines(spark, store).collect()) == want
    assert stored_quarantine(spark, store).count() == 8
