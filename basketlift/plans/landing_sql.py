"""Reference SQL (DuckDB dialect) for the landed-file jobs."""

from basketlift.plans.retail_sql import features_sql

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _t(c: str) -> str:
    return _TRIM.format(c=c)


TYPED_LANDED_SQL = f"""
WITH firsts AS (
  SELECT l.* FROM landed_invoice_files l
  JOIN (SELECT file_name, min(landed_at) AS landed_at FROM landed_invoice_files GROUP BY 1) f
    USING (file_name, landed_at)),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match({_t('Quantity')}, '-?[0-9]+') THEN try_cast({_t('Quantity')} AS BIGINT) END AS q,
    CASE WHEN regexp_full_match({_t('InvoiceDate')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
      THEN try_cast(
        regexp_extract({_t('InvoiceDate')}, '/([0-9]{{4}}) ', 1) || '-' ||
        lpad(regexp_extract({_t('InvoiceDate')}, '^([0-9]{{1,2}})/', 1), 2, '0') || '-' ||
        lpad(regexp_extract({_t('InvoiceDate')}, '^[0-9]{{1,2}}/([0-9]{{1,2}})/', 1), 2, '0') || ' ' ||
        lpad(regexp_extract({_t('InvoiceDate')}, ' ([0-9]{{1,2}}):', 1), 2, '0') || ':' ||
        regexp_extract({_t('InvoiceDate')}, ':([0-9]{{2}})$', 1) || ':00' AS TIMESTAMP) END AS d,
    CASE WHEN regexp_full_match({_t('UnitPrice')}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast({_t('UnitPrice')} AS DOUBLE) END
      AS p,
    regexp_full_match(coalesce({_t('CustomerID')}, ''), '([0-9]+(\\.0)?)?') AS c_ok,
    CASE WHEN coalesce({_t('CustomerID')}, '') <> '' THEN try_cast({_t('CustomerID')} AS DOUBLE) END AS c
  FROM firsts)
SELECT *,
  CASE WHEN InvoiceNo IS NULL OR length(InvoiceNo) = 0 OR StockCode IS NULL OR length(StockCode) = 0 THEN 'missing'
       WHEN q IS NULL THEN 'quantity'
       WHEN d IS NULL THEN 'invoice_date'
       WHEN p IS NULL THEN 'unit_price'
       WHEN NOT c_ok THEN 'customer_id' END AS reason
FROM parts
"""

INGEST_LANDED_INVOICES_SQL = f"""
WITH typed AS ({TYPED_LANDED_SQL}),
valid AS (SELECT * FROM typed WHERE reason IS NULL),
files AS (SELECT DISTINCT InvoiceNo, file_name, landed_at FROM valid),
kept AS (SELECT InvoiceNo, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo ORDER BY landed_at DESC, file_name DESC) AS rn FROM files)
  WHERE rn = 1)
SELECT v.InvoiceNo, v.StockCode, v.Description, v.q AS Quantity, v.d AS InvoiceDate, v.p AS UnitPrice,
       v.c AS CustomerID, v.Country, v.file_name, v.line_no
FROM valid v JOIN kept k USING (InvoiceNo, file_name)
"""

QUARANTINE_LANDED_ROWS_SQL = f"""
SELECT file_name, line_no, landed_at, reason FROM ({TYPED_LANDED_SQL}) WHERE reason IS NOT NULL
"""

LANDED_FEED_AUDIT_SQL = f"""
WITH typed AS ({TYPED_LANDED_SQL}),
kept AS ({INGEST_LANDED_INVOICES_SQL}),
per AS (SELECT file_name, min(landed_at) AS first_landed_at, count(DISTINCT landed_at) AS landings
        FROM landed_invoice_files GROUP BY 1)
SELECT p.file_name, p.first_landed_at, CAST(p.landings AS BIGINT) AS landings,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t.reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE t.reason IS NOT NULL) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE t.reason IS NULL AND k.line_no IS NULL) AS BIGINT) AS superseded_rows
FROM per p JOIN typed t USING (file_name)
LEFT JOIN kept k ON k.file_name = t.file_name AND k.line_no = t.line_no
GROUP BY p.file_name, p.first_landed_at, p.landings
"""

INGEST_CACHED_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM ({INGEST_LANDED_INVOICES_SQL})
"""

UPSERT_INVOICE_LINES_SQL = f"""
WITH ingested AS ({INGEST_CACHED_SQL})
SELECT * FROM invoice_lines WHERE InvoiceNo IS NULL OR InvoiceNo NOT IN (SELECT InvoiceNo FROM ingested)
UNION ALL
SELECT * FROM ingested
"""

MERGED_CLEAN_SQL = f"""
SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoicedate, UnitPrice AS unitprice, CAST(trunc(CustomerID) AS BIGINT) AS customerid,
       Country AS country, Quantity * UnitPrice AS revenue
FROM ({UPSERT_INVOICE_LINES_SQL})
WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
  AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND coalesce(Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice), false)
  AND coalesce(regexp_full_match(StockCode, '[0-9]{{5}}[A-Z]*'), false)
"""

INCREMENTAL_CUSTOMER_FEATURES_SQL = features_sql(MERGED_CLEAN_SQL, "max(invoicedate) OVER ()")
