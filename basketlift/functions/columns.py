"""Column expressions for the cleaning rules, day counts, random orders and scores.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product code is exactly five ASCII digits followed by zero or more upper-case
# ASCII letters. \A and \z anchor the whole text (Java's $ would also accept a
# trailing line break).
PRODUCT_CODE_PATTERN = r"\A[0-9]{5}[A-Z]*\z"


def normalize_name(name: str) -> str:
    """Strip surrounding white space, lower-case, and replace each space by '_'."""
    return name.strip().lower().replace(" ", "_")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_anonymous(customer_id: str | Column = "customerid") -> Column:
    """True when the customer id is null or NaN."""
    c = _col(customer_id)
    return c.isNull() | F.isnan(c)


def is_cancellation(invoice_no: str | Column = "invoiceno") -> Column:
    """True when the invoice number starts with upper-case 'C' (null is not a cancellation)."""
    return F.coalesce(_col(invoice_no).startswith("C"), F.lit(False))


def is_not_positive(quantity: str | Column = "quantity", unit_price: str | Column = "unitprice") -> Column:
    """True unless quantity > 0 and unit price > 0; a NaN or null price fails."""
    q, p = _col(quantity), _col(unit_price)
    ok = (q > 0) & (p > 0) & ~F.isnan(p)
    return ~F.coalesce(ok, F.lit(False))


def is_product_code(stock_code: str | Column = "stockcode") -> Column:
    """True when the code is five ASCII digits plus optional upper-case letters."""
    return F.coalesce(_col(stock_code).rlike(PRODUCT_CODE_PATTERN), F.lit(False))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def category_of(stock_code: str | Column = "stockcode", prefix_length: int = 2) -> Column:
    """A product's category: the first ``prefix_length`` characters of its code."""
    return F.substring(_col(stock_code), 1, prefix_length)


def hash_order_key(seed: int, purpose: str, key: str | Column) -> Column:
    """A seeded pseudo-random order key, ``md5("<seed>:<purpose>:<key>")``.

    Ordering by it (then by the key) gives a uniform random permutation that is a
    pure function of the key, so samples are reproducible under any partitioning
    and nest across sizes for one seed and purpose.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string")))


# Weights of the transparent targeting scorecard: product diversity, invoices per
# 60, reorder ratio (subtracted) and freshness over a 365-day year.
RULE_WEIGHTS = {"w_div": 0.4, "w_inv": 0.2, "w_reo": 0.15, "w_rec": 0.1}


def rule_score_expr(
    w_div: float = RULE_WEIGHTS["w_div"],
    w_inv: float = RULE_WEIGHTS["w_inv"],
    w_reo: float = RULE_WEIGHTS["w_reo"],
    w_rec: float = RULE_WEIGHTS["w_rec"],
    diversity: str = "product_diversity",
    invoices: str = "total_invoices",
    reorder: str = "reorder_ratio",
    recency: str = "recency_days",
) -> Column:
    """w_div*diversity + w_inv*invoices/60 - w_reo*reorder + w_rec*(1 - recency/365)."""
    d = F.col(diversity).cast("double")
    i = F.col(invoices).cast("double")
    r = F.col(reorder).cast("double")
    c = F.col(recency).cast("double")
    return (
        F.lit(w_div) * d
        + F.lit(w_inv) * i / F.lit(60.0)
        - F.lit(w_reo) * r
        + F.lit(w_rec) * (F.lit(1.0) - c / F.lit(365.0))
    )
