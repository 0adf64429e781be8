"""What products are called and cost, and which earlier sales their returns reverse."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import is_anonymous, is_cancellation, is_product_code
from basketlift.operators.cleaning import clean_transactions


def product_catalogue(clean: DataFrame) -> DataFrame:
    """One row per product: its most used description without surrounding spaces (ties: the
    first in binary order), the number of descriptions, the price on its latest line (ties:
    the highest) and the times of its first and last sale.

    Lines are counted per product and description first, so that a product on a tenth of
    all lines reaches the second step as a few rows.
    """
    name = F.trim("description")
    spellings = clean.groupBy("stockcode", F.when(name != "", name).alias("name")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("invoicedate", "unitprice")).alias("latest"),
        F.min("invoicedate").alias("first_sold"),
    )
    most_used_first = F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), F.col("name")))
    return spellings.groupBy("stockcode").agg(
        F.min_by("name", most_used_first).alias("name"),
        F.count("name").alias("name_variants"),
        F.max("latest")["unitprice"].alias("current_price"),
        F.min("first_sold").alias("first_sold"),
        F.max("latest")["invoicedate"].alias("last_sold"),
    )


REVERSAL_SCHEMA = (
    "customerid long, stockcode string, return_invoiceno string, returned_at timestamp_ntz, "
    "sale_invoiceno string, sold_at timestamp_ntz, units long, reversed_revenue double"
)
_REVERSAL_ARROW = pa.schema(
    [
        ("customerid", pa.int64()), ("stockcode", pa.string()), ("return_invoiceno", pa.string()),
        ("returned_at", pa.timestamp("us")), ("sale_invoiceno", pa.string()), ("sold_at", pa.timestamp("us")),
        ("units", pa.int64()), ("reversed_revenue", pa.float64()),
    ]
)


def _reversals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the entries in order. Of each customer and product, only the sales that still
    have units left are held, whatever the number of entries."""
    key, unreturned = None, []
    for batch in batches:
        out = []
        for entry in batch.to_pylist():
            if (entry["customerid"], entry["stockcode"]) != key:
                key, unreturned = (entry["customerid"], entry["stockcode"]), []
            if not entry["returned"]:
                unreturned.append(entry | {"left": entry["units"]})
                continue
            row = {"customerid": key[0], "stockcode": key[1], "return_invoiceno": entry["invoiceno"], "returned_at": entry["at"]}
            units = entry["units"]
            while units and unreturned:
                sale = unreturned[-1]
                taken = min(units, sale["left"])
                revenue = taken * sale["revenue"] / sale["units"]
                out.append(row | {"sale_invoiceno": sale["invoiceno"], "sold_at": sale["at"], "units": taken, "reversed_revenue": revenue})
                units -= taken
                sale["left"] -= taken
                if not sale["left"]:
                    unreturned.pop()
            if units:
                out.append(row | {"units": units})
        yield pa.RecordBatch.from_pylist(out, schema=_REVERSAL_ARROW)


def match_returns(lines: DataFrame) -> DataFrame:
    """The sales that each return reverses: the customer's latest earlier sales of the product
    that have units left. Units that no sale covers give a row without a sale.

    ``lines`` has normalised names. Lines of one invoice and product count as one entry. Only
    products that a customer returned are looked at: their sales are few, so the other lines
    leave before the shuffle. Entries are then walked in order of time, customer by customer.
    """
    is_return = is_cancellation() & (F.col("quantity") < 0) & ~is_anonymous() & is_product_code()
    columns = ["customerid", "stockcode", "invoiceno", "invoicedate", "quantity", "revenue"]
    returns = lines.where(is_return).withColumns({"customerid": F.col("customerid").cast("long"), "revenue": F.lit(0.0)}).select(*columns)
    sales = clean_transactions(lines).select(*columns)
    sales = sales.join(returns.select("customerid", "stockcode").distinct(), ["customerid", "stockcode"], "left_semi")
    both = sales.withColumn("returned", F.lit(False)).union(returns.withColumn("returned", F.lit(True)))
    entries = both.repartition("customerid", "stockcode").groupBy("customerid", "stockcode", "returned", "invoiceno").agg(
        F.min("invoicedate").alias("at"), F.abs(F.sum("quantity")).alias("units"), F.sum("revenue").alias("revenue")
    )
    ordered = entries.sortWithinPartitions("customerid", "stockcode", "at", "returned", "invoiceno")
    return ordered.mapInArrow(_reversals, REVERSAL_SCHEMA)
