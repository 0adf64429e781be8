"""Reference SQL (DuckDB dialect) for the invoice-table jobs, written in the
plainest form (self-joins, windows, argmax) so that it checks the Spark plans
independently. Tables are views named after the input tables."""

CLEAN_LINES_SQL = """
SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoicedate, UnitPrice AS unitprice, CAST(trunc(CustomerID) AS BIGINT) AS customerid,
       Country AS country, Quantity * UnitPrice AS revenue
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
  AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND coalesce(Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice), false)
  AND coalesce(regexp_full_match(StockCode, '[0-9]{5}[A-Z]*'), false)
"""

SCAN_TRANSACTIONS_SQL = """
SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoicedate, UnitPrice AS unitprice, CustomerID AS customerid, Country AS country
FROM invoice_lines
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_LINES_SQL

CLEAN_RULE_COUNTS_SQL = """
WITH ruled AS (
  SELECT CASE
    WHEN CustomerID IS NULL OR isnan(CustomerID) THEN 'anonymous'
    WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancellation'
    WHEN NOT coalesce(Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice), false) THEN 'not_positive'
    WHEN NOT coalesce(regexp_full_match(StockCode, '[0-9]{5}[A-Z]*'), false) THEN 'not_product'
    ELSE 'kept' END AS rule
  FROM invoice_lines),
rules(rule, step) AS (VALUES ('anonymous', 1), ('cancellation', 2), ('not_positive', 3), ('not_product', 4), ('kept', 5))
SELECT r.rule, CAST(r.step AS INTEGER) AS step, CAST(count(x.rule) AS BIGINT) AS lines
FROM rules r LEFT JOIN ruled x ON x.rule = r.rule GROUP BY r.rule, r.step
"""

DATASET_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT (SELECT count(*) FROM invoice_lines) AS raw_lines,
       (SELECT count(*) FROM invoice_lines WHERE CustomerID IS NULL OR isnan(CustomerID)) AS anonymous_lines,
       (SELECT count(*) FROM clean) AS clean_lines,
       (SELECT count(DISTINCT customerid) FROM clean) AS customers,
       (SELECT count(DISTINCT stockcode) FROM clean) AS products,
       (SELECT count(DISTINCT invoiceno) FROM clean) AS invoices
"""

USER_PRODUCT_MATRIX_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT customerid, stockcode, CAST(sum(quantity) AS BIGINT) AS purchase_count FROM clean GROUP BY 1, 2
"""

BASKET_ITEMS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT DISTINCT invoiceno, stockcode FROM clean
"""

CO_PURCHASE_PAIRS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
b AS (SELECT DISTINCT invoiceno, stockcode FROM clean WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL)
SELECT a.stockcode AS stockcode_a, c.stockcode AS stockcode_b, count(*) AS co_purchase_count
FROM b a JOIN b c ON a.invoiceno = c.invoiceno AND a.stockcode < c.stockcode
GROUP BY 1, 2 HAVING count(*) >= 20
"""


FOLLOW_UP_PURCHASES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
firsts AS (SELECT customerid, stockcode, min(invoicedate) AS at FROM clean GROUP BY 1, 2),
buyers AS (SELECT stockcode, count(*) AS n FROM firsts GROUP BY 1),
follows AS (
  SELECT a.stockcode, b.stockcode AS next_stockcode, count(*) AS customers,
         avg((epoch_us(b.at) - epoch_us(a.at)) // 86400000000) AS avg_days
  FROM firsts a JOIN firsts b ON a.customerid = b.customerid AND b.at > a.at AND b.at < a.at + INTERVAL 90 DAY
  GROUP BY 1, 2)
SELECT f.stockcode, f.next_stockcode, f.customers, coalesce(r.customers, 0) AS reverse_customers,
       f.customers / n AS follow_rate, f.avg_days
FROM follows f JOIN buyers USING (stockcode)
LEFT JOIN follows r ON r.stockcode = f.next_stockcode AND r.next_stockcode = f.stockcode
WHERE f.customers >= 5
"""


def features_sql(lines: str, snapshot: str) -> str:
    return f"""
WITH clean AS ({lines}),
snap AS (SELECT {snapshot} AS s FROM clean),
per AS (
  SELECT customerid, count(DISTINCT invoiceno) AS total_invoices, count(DISTINCT stockcode) AS total_products,
         sum(quantity) AS total_items, sum(revenue) AS total_revenue,
         min(invoicedate) AS first_ts, max(invoicedate) AS last_ts
  FROM clean GROUP BY customerid),
re AS (
  SELECT customerid, count(*) AS n FROM (
    SELECT customerid, stockcode FROM clean GROUP BY 1, 2 HAVING count(DISTINCT invoiceno) > 1) GROUP BY 1)
SELECT p.customerid,
       CAST(total_invoices AS BIGINT) AS total_invoices,
       CAST(total_products AS BIGINT) AS total_products,
       CAST(total_items AS BIGINT) AS total_items,
       total_revenue,
       total_revenue / total_invoices AS avg_order_value,
       CAST((epoch_us(last_ts) - epoch_us(first_ts)) // 86400000000 + 1 AS DOUBLE) / total_invoices
         AS avg_days_between_ord,
       CAST(total_products AS DOUBLE) / greatest(total_items, 1) AS product_diversity,
       CAST((epoch_us(s) - epoch_us(last_ts)) // 86400000000 AS BIGINT) AS recency_days,
       CAST(coalesce(re.n, 0) AS DOUBLE) / total_products AS reorder_ratio
FROM per p CROSS JOIN (SELECT DISTINCT s FROM snap) LEFT JOIN re USING (customerid)
"""


CUSTOMER_FEATURES_SQL = features_sql(CLEAN_LINES_SQL, "max(invoicedate) OVER ()")

CUSTOMER_FEATURES_AS_OF_SQL = features_sql(
    f"SELECT * FROM ({CLEAN_LINES_SQL}) WHERE invoicedate < TIMESTAMP '2024-06-03 00:00:00'",
    "TIMESTAMP '2024-06-03 00:00:00'",
)

PRIMARY_CATEGORY_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
t AS (SELECT customerid, substr(stockcode, 1, 2) AS category, sum(quantity) AS units FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY units DESC, category ASC) AS rn,
             count(*) OVER (PARTITION BY customerid) AS categories FROM t)
SELECT customerid, category AS primary_category, CAST(units AS BIGINT) AS units, CAST(categories AS BIGINT) AS categories
FROM r WHERE rn = 1
"""

CROSS_CATEGORY_LABEL_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT customerid, CAST(CASE WHEN count(DISTINCT substr(stockcode, 1, 2)) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS converted
FROM clean GROUP BY customerid
"""

ASSIGN_TREATMENT_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT DISTINCT customerid, CAST(CASE WHEN ((customerid % 2) + 2) % 2 = 0 THEN 1 ELSE 0 END AS INTEGER) AS treatment
FROM clean
"""

PRODUCT_CATEGORY_MIX_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
t AS (SELECT customerid, substr(stockcode, 1, 2) AS category, sum(quantity) AS units FROM clean GROUP BY 1, 2),
p AS (SELECT customerid, category FROM (
        SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY units DESC, category ASC) AS rn FROM t)
      WHERE rn = 1),
m AS (SELECT substr(stockcode, 1, 2) AS category, count(*) AS lines, sum(quantity) AS units, sum(revenue) AS revenue,
             count(DISTINCT stockcode) AS products, count(DISTINCT customerid) AS customers
      FROM clean GROUP BY 1)
SELECT m.category, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units, revenue,
       CAST(products AS BIGINT) AS products, CAST(customers AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM p WHERE p.category = m.category) AS BIGINT) AS primary_customers
FROM m
"""


PRODUCT_ASSOCIATION_RULES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
b AS (SELECT DISTINCT invoiceno, stockcode FROM clean WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL),
n AS (SELECT stockcode, CAST(count(*) AS DOUBLE) AS n FROM b GROUP BY 1),
total AS (SELECT CAST(count(DISTINCT invoiceno) AS DOUBLE) AS t FROM b),
p AS (SELECT a.stockcode AS stockcode_a, c.stockcode AS stockcode_b, count(*) AS co_purchase_count
      FROM b a JOIN b c ON a.invoiceno = c.invoiceno AND a.stockcode < c.stockcode
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.stockcode_a, p.stockcode_b, p.co_purchase_count,
       p.co_purchase_count / total.t AS support,
       p.co_purchase_count / na.n AS confidence_a_to_b,
       p.co_purchase_count / nb.n AS confidence_b_to_a,
       p.co_purchase_count * total.t / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.stockcode = p.stockcode_a JOIN n nb ON nb.stockcode = p.stockcode_b CROSS JOIN total
"""

PRODUCT_CATALOGUE_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
named AS (SELECT stockcode, trim(description, ' ') AS name, count(*) AS n FROM clean
          WHERE trim(description, ' ') <> '' GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY n DESC, name) AS i,
                count(*) OVER (PARTITION BY stockcode) AS variants FROM named),
prices AS (SELECT stockcode, unitprice, row_number() OVER (PARTITION BY stockcode ORDER BY invoicedate DESC, unitprice DESC) AS i
           FROM clean)
SELECT c.stockcode, any_value(b.name) AS name, coalesce(any_value(b.variants), 0) AS name_variants,
       any_value(p.unitprice) AS current_price, min(invoicedate) AS first_sold, max(invoicedate) AS last_sold
FROM clean c LEFT JOIN best b ON b.stockcode = c.stockcode AND b.i = 1
JOIN prices p ON p.stockcode = c.stockcode AND p.i = 1
GROUP BY c.stockcode
"""
