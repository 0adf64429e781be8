"""A restartable store of ingested landed files.

Layout under one folder::

    lines/run=<id>/        typed valid rows of the files first seen in run <id>
    quarantine/run=<id>/   their invalid rows with the first failed check
    files/run=<id>/        the landings (file, landed_at) the run processed
    committed/<id>         an empty file, written last

A run counts only once it is committed. One listing finds all committed runs, and a call that
brings nothing new adds no run, so a run stopped half
way leaves nothing visible and its rows are simply processed again by the next
run, in folders of its own. Rows already held are skipped, so rerunning over the same or a grown
landing never adds a row twice. The invoice table is resolved at read time:
each file counts at its first landing, and the newest file per invoice number
wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.cleaning import clean_transactions
from basketlift.session import child_names, create_marker, path_exists, stored
from basketlift.sources.feature_store import FeatureStore
from basketlift.sources.invoices import normalize_columns
from basketlift.sources.landed import (
    INVOICE_FIELDS,
    first_landings,
    latest_versions,
    typed_fields,
    typed_lines,
)

_LINES_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID double, Country string, file_name string, line_no bigint, "
    "landed_at timestamp_ntz, run string"
)
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, landed_at timestamp_ntz, reason string, run string"
_FILES_SCHEMA = "file_name string, landed_at timestamp_ntz, run string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_runs(spark: SparkSession, store: str) -> list[str]:
    """Names of the complete runs, oldest name first."""
    return sorted(child_names(spark, f"{store}/committed"))


def processed_files(spark: SparkSession, store: str) -> DataFrame:
    """Files recorded by committed runs: (file_name, landed_at, run)."""
    return _committed(spark, store, "files", _FILES_SCHEMA)


def ingest_run(landed: DataFrame, store: str, run_id: str | None = None) -> str | None:
    """Ingest the rows of ``landed`` that the store does not hold yet.

    Rows of a later landing of a file already stored are repeats and skipped;
    within the input only each file's earliest landing is used. A landing may
    be spread over several runs (as micro-batches deliver it), so rows are
    de-duplicated by (file_name, landed_at, line_no) against committed runs
    whenever a landing of the input is already registered. Each attempt at
    ``run_id`` writes under a name of its own, which is returned. Once one is
    complete, later calls return it and write nothing, so a micro-batch that is
    retried after its write keeps its rows. Without new rows, nothing is written and None returned.
    """
    spark = landed.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    for name in committed_runs(spark, store):
        if name.startswith(f"{run_id}."):
            return name
    run = f"{run_id}.{uuid.uuid4().hex[:8]}"
    registry = processed_files(spark, store)
    earliest = registry.groupBy("file_name").agg(F.min("landed_at").alias("_seen_first"))
    rows = (
        landed.join(earliest, on="file_name", how="left")
        .where(F.col("_seen_first").isNull() | (F.col("landed_at") <= F.col("_seen_first")))
        .drop("_seen_first")
    )
    rows = first_landings(rows)
    landings = rows.select("file_name", "landed_at").distinct()
    overlap = landings.join(registry.select("file_name", "landed_at"), on=["file_name", "landed_at"], how="left_semi")
    if not overlap.isEmpty():
        keys = ["file_name", "landed_at", "line_no"]
        held = _committed(spark, store, "lines", _LINES_SCHEMA).select(*keys).unionByName(
            _committed(spark, store, "quarantine", _QUARANTINE_SCHEMA).select(*keys)
        )
        rows = rows.join(held, on=keys, how="left_anti")
    typed = typed_fields(rows).cache()
    try:
        if typed.isEmpty():
            return None
        typed_lines(typed).write.parquet(f"{store}/lines/run={run}")
        (
            typed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "landed_at", "reason")
            .write.parquet(f"{store}/quarantine/run={run}")
        )
        typed.select("file_name", "landed_at").distinct().write.parquet(f"{store}/files/run={run}")
        create_marker(spark, f"{store}/committed/{run}")
    finally:
        typed.unpersist()
    return run


def _committed(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """Rows of the complete runs. Runs that stopped half way are few, so those are left out by name."""
    stopped = {n.removeprefix("run=") for n in child_names(spark, f"{store}/{part}") if n.startswith("run=")} - set(committed_runs(spark, store))
    rows = _read(spark, f"{store}/{part}", schema)
    return rows.where(~F.col("run").isin(sorted(stopped))) if stopped else rows


def _first_landing_rows(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    firsts = processed_files(spark, store).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    rows = _committed(spark, store, part, schema)
    return rows.join(firsts, on=["file_name", "landed_at"], how="left_semi")


def stored_lines(spark: SparkSession, store: str, invoices: DataFrame | None = None) -> DataFrame:
    """The invoice table of the store: valid rows of each file's first landing,
    newest file per invoice number. ``invoices`` (InvoiceNo) limits it to some of them."""
    lines = _first_landing_rows(spark, store, "lines", _LINES_SCHEMA)
    if invoices is not None:
        lines = lines.join(invoices, "InvoiceNo", "left_semi")
    return latest_versions(lines).select(*INVOICE_FIELDS, "file_name", "line_no")


def refresh_features(spark: SparkSession, store: str, features: FeatureStore) -> set[int]:
    """Bring the runs that ``features`` doesn't hold yet into it. Returns the parts it read."""
    runs = [run for run in committed_runs(spark, store) if run not in features.applied]
    if not runs:
        return set()
    new = _read(spark, f"{store}/lines", _LINES_SCHEMA).where(F.col("run").isin(runs))
    incoming = stored(new.select("InvoiceNo").distinct(), "incoming-invoices")
    current = clean_transactions(normalize_columns(stored_lines(spark, store, incoming).select(*INVOICE_FIELDS)))
    return features.refresh(incoming.withColumnRenamed("InvoiceNo", "invoiceno"), current, runs)


def stored_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Invalid rows of each file's first landing with their reasons."""
    return _first_landing_rows(spark, store, "quarantine", _QUARANTINE_SCHEMA).select(
        "file_name", "line_no", "landed_at", "reason"
    )
