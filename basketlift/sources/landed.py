"""Typing, validating and de-duplicating invoice lines landed as text files.

Rules, applied to the landed rows:

* A file that lands more than once counts only at its earliest ``landed_at``.
* A row is valid when InvoiceNo and StockCode are non-empty; Quantity (trimmed)
  is an optional minus and digits; InvoiceDate (trimmed) is a real
  ``M/D/YYYY H:MM`` time; UnitPrice (trimmed) is a plain decimal with a point;
  CustomerID (trimmed) is empty or digits with an optional ``.0``.
* When an invoice number has valid rows in several files, only those of the file
  that landed last are kept for it (a later file is a correction). A correction
  without any valid row is set aside as a whole and replaces nothing.

Everything is a grouped aggregate and a join on Spark; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Landed rows: where they came from, then the eight fields as written in the file.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Reasons a landed row cannot be typed, in the order they are checked.
REASONS = ("missing", "quantity", "invoice_date", "unit_price", "customer_id")

INVOICE_FIELDS = (
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)

_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"\A\s+|\s+\z", "")


def read_landed(spark, path: str) -> DataFrame:
    """Read a landed-rows table with the declared all-text schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def first_landings(landed: DataFrame) -> DataFrame:
    """Rows of each file's earliest landing only; later landings of a file are repeats."""
    firsts = landed.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return landed.join(firsts, on=["file_name", "landed_at"], how="left_semi")


def typed_fields(landed: DataFrame) -> DataFrame:
    """Add the typed fields ``_quantity``, ``_invoice_date``, ``_unit_price``,
    ``_customer_id`` and ``reason`` (null for a valid row)."""
    q = _trimmed("Quantity")
    d = _trimmed("InvoiceDate")
    p = _trimmed("UnitPrice")
    c = _trimmed("CustomerID")
    parts = [F.regexp_extract(d, _DATE, i).try_cast("int") for i in range(1, 6)]
    month, day, year, hour, minute = parts
    date = F.when(
        d.rlike(_DATE),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )
    quantity = F.when(q.rlike(r"\A-?[0-9]+\z"), q.try_cast("bigint"))
    price = F.when(p.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), p.try_cast("double"))
    cid_ok = F.coalesce(c, F.lit("")).rlike(r"\A([0-9]+(\.0)?)?\z")
    cid = F.when(F.coalesce(c, F.lit("")) != "", c.try_cast("double"))
    missing = (
        F.col("InvoiceNo").isNull() | (F.length("InvoiceNo") == 0)
        | F.col("StockCode").isNull() | (F.length("StockCode") == 0)
    )
    reason = (
        F.when(missing, "missing")
        .when(quantity.isNull(), "quantity")
        .when(date.isNull(), "invoice_date")
        .when(price.isNull(), "unit_price")
        .when(~cid_ok, "customer_id")
    )
    return landed.select(
        "*",
        quantity.alias("_quantity"),
        date.alias("_invoice_date"),
        price.alias("_unit_price"),
        cid.alias("_customer_id"),
        reason.alias("reason"),
    )


def typed_lines(typed: DataFrame) -> DataFrame:
    """Valid rows as invoice lines (raw names and types) plus file_name, line_no, landed_at."""
    return typed.where(F.col("reason").isNull()).select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("_quantity").alias("Quantity"),
        F.col("_invoice_date").alias("InvoiceDate"),
        F.col("_unit_price").alias("UnitPrice"),
        F.col("_customer_id").alias("CustomerID"),
        "Country",
        "file_name",
        "line_no",
        "landed_at",
    )


def latest_versions(lines: DataFrame) -> DataFrame:
    """Keep, per invoice number, only the rows of the file that landed last.

    ``lines`` carries InvoiceNo, file_name and landed_at (the file's first
    landing). Ties in landing time go to the greater file name. Lines are first
    reduced to distinct (invoice, file) versions with a hash aggregate, so the
    choice of the newest version only sees a handful of rows per invoice.
    """
    versions = lines.select("InvoiceNo", "file_name", "landed_at").distinct()
    winner = versions.groupBy("InvoiceNo").agg(
        F.max(F.struct("landed_at", "file_name")).getField("file_name").alias("_kept_file")
    )
    return (
        lines.join(winner, on="InvoiceNo", how="inner")
        .where(F.col("file_name") == F.col("_kept_file"))
        .drop("_kept_file")
    )


def ingest_landed_invoices(landed: DataFrame) -> DataFrame:
    """Typed, valid, newest-version invoice lines of a landing, with file_name and line_no."""
    lines = typed_lines(typed_fields(first_landings(landed)))
    kept = latest_versions(lines)
    return kept.select(*INVOICE_FIELDS, "file_name", "line_no")


def quarantine_landed_rows(landed: DataFrame) -> DataFrame:
    """Invalid rows of first landings with the first failed check."""
    return (
        typed_fields(first_landings(landed))
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "landed_at", "reason")
    )


def landed_feed_audit(landed: DataFrame) -> DataFrame:
    """Per file: first landing, landings, rows, valid, invalid and superseded rows."""
    per_file = landed.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct("landed_at").alias("landings"),
    )
    typed = typed_fields(first_landings(landed))
    lines = typed_lines(typed)
    kept = latest_versions(lines).select("file_name", "line_no", F.lit(1).alias("_kept"))
    flagged = typed.join(kept, on=["file_name", "line_no"], how="left")
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_rows"),
        F.count_if(F.col("reason").isNull() & F.col("_kept").isNull()).alias("superseded_rows"),
    )
    return per_file.join(counts, on="file_name", how="inner").select(
        "file_name",
        "first_landed_at",
        F.col("landings").cast("long"),
        F.col("rows").cast("long"),
        F.col("valid_rows").cast("long"),
        F.col("invalid_rows").cast("long"),
        F.col("superseded_rows").cast("long"),
    )


def upsert_invoice_lines(invoices: DataFrame, ingested: DataFrame) -> DataFrame:
    """Replace every line of each incoming invoice number by its ingested lines.

    Lines of ``invoices`` whose InvoiceNo (exact text) appears in ``ingested``
    are dropped; the ingested lines are added. Applying the same ingested lines
    again gives the same table.
    """
    incoming = ingested.select("InvoiceNo").distinct()
    kept = invoices.join(incoming, on="InvoiceNo", how="left_anti")
    return kept.select(*INVOICE_FIELDS).unionByName(ingested.select(*INVOICE_FIELDS))
