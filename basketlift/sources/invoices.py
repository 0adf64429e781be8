"""Reading the invoice-line table and keeping a typed copy of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlift.functions.columns import normalize_name
from basketlift.session import finished_attempt, written_once

# The invoice table as exported by the till system, in its raw column names.
INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Columns every analysis needs, after name normalisation.
REQUIRED_COLUMNS = ("invoiceno", "stockcode", "quantity", "invoicedate", "unitprice", "customerid")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns: strip, lower-case, spaces to '_' (CustomerID -> customerid)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail early, before any row is read, when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(
            f"invoice table lacks required column(s) {missing}; found {df.columns}"
        )
    return df


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines with normalised column names, checking required columns.

    Only the Parquet footer is consulted for the check; values are unchanged,
    including null and NaN ids, and every stored row is returned.
    """
    return require_columns(normalize_columns(spark.read.parquet(path)))


def invoice_lines(df: DataFrame) -> DataFrame:
    """Project any frame holding the eight invoice fields onto the raw schema."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in INVOICE_SCHEMA.fields])


def ingest_cached(spark: SparkSession, landed: DataFrame | None, copy_path: str, build=None) -> DataFrame:
    """Typed invoice lines from a stored Parquet copy, building the copy once.

    If ``copy_path`` holds a complete copy it is read as is and ``landed`` is
    never touched. Otherwise the landed rows are ingested (``build``, default
    :func:`basketlift.sources.landed.ingest_landed_invoices`), written to a folder of
    their own there (what a stopped run left is passed over) and read back.
    """
    if landed is None and finished_attempt(spark, copy_path) is None:
        raise ValueError(f"no complete copy at {copy_path} and no landed rows to build it from")
    if build is None:
        from basketlift.sources.landed import ingest_landed_invoices as build
    copy = written_once(spark, copy_path, lambda: invoice_lines(build(landed)))
    return spark.read.schema(INVOICE_SCHEMA).parquet(copy)
