"""Reference SQL (DuckDB dialect) for the deterministic recommender inputs."""

from basketlift.plans.landing_sql import INGEST_LANDED_INVOICES_SQL, MERGED_CLEAN_SQL
from basketlift.plans.retail_sql import CLEAN_LINES_SQL, CO_PURCHASE_PAIRS_SQL, PRIMARY_CATEGORY_SQL, USER_PRODUCT_MATRIX_SQL

ENCODE_IDS_SQL = f"""
WITH m AS ({USER_PRODUCT_MATRIX_SQL})
SELECT 'customer' AS kind, CAST(customerid AS VARCHAR) AS key,
       CAST(row_number() OVER (ORDER BY customerid) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT customerid FROM m)
UNION ALL
SELECT 'product', stockcode, CAST(row_number() OVER (ORDER BY stockcode) - 1 AS BIGINT)
FROM (SELECT DISTINCT stockcode FROM m)
"""

INTERACTION_WEIGHTS_SQL = f"""
SELECT customerid, stockcode, ln(1 + purchase_count) AS weight FROM ({USER_PRODUCT_MATRIX_SQL})
"""

POPULARITY_FALLBACK_SQL = f"""
WITH p AS (SELECT stockcode, sum(ln(1 + purchase_count)) AS popularity FROM ({USER_PRODUCT_MATRIX_SQL}) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY popularity DESC, stockcode ASC) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, stockcode, popularity FROM r WHERE rank <= 10
"""

_OFFER_OUTCOMES = """
WITH entries AS (SELECT request_id, stockcode, event, position, source, revenue, event_at, min(event_id) AS event_id
                 FROM recommendation_events GROUP BY ALL),
offers AS (SELECT request_id, stockcode, event_at AS shown_at, coalesce(source, 'none') AS source, coalesce(position, 0) AS position
           FROM entries WHERE event = 'shown'
           QUALIFY row_number() OVER (PARTITION BY request_id, stockcode ORDER BY event_at, event_id) = 1),
outcomes AS (
  SELECT o.request_id, o.stockcode, o.source, o.position, count(*) FILTER (WHERE e.event = 'click') > 0 AS clicked,
         count(*) FILTER (WHERE e.event = 'purchase') > 0 AS bought,
         coalesce(sum(CASE WHEN isnan(e.revenue) THEN 0 ELSE e.revenue END) FILTER (WHERE e.event = 'purchase'), 0.0) AS revenue
  FROM offers o LEFT JOIN entries e ON e.request_id = o.request_id AND e.stockcode = o.stockcode
   AND e.event_at >= o.shown_at AND e.event_at < o.shown_at + INTERVAL 7 DAY
  GROUP BY 1, 2, 3, 4)
"""

RECOMMENDATION_OUTCOMES_SQL = f"""{_OFFER_OUTCOMES}
SELECT source, position, count(*) AS offers, count(*) FILTER (WHERE clicked) AS clicked, count(*) FILTER (WHERE bought) AS bought,
       avg(clicked::INT) AS click_rate, avg(bought::INT) AS purchase_rate, sum(revenue) AS revenue
FROM outcomes GROUP BY 1, 2
"""

RESPONSE_TRAINING_DATA_SQL = f"""{_OFFER_OUTCOMES},
logged AS (SELECT request_id, stockcode, event_at AS shown_at, source, position FROM entries WHERE event = 'shown'
           QUALIFY row_number() OVER (PARTITION BY request_id, stockcode ORDER BY event_at, event_id) = 1),
asked AS (SELECT request_id, min(customerid) AS customerid FROM recommendation_requests GROUP BY 1),
clean AS ({MERGED_CLEAN_SQL}),
seen AS (SELECT l.request_id, l.stockcode AS offered, l.shown_at, c.*
         FROM logged l JOIN asked USING (request_id) JOIN clean c ON c.customerid = asked.customerid AND c.invoicedate < l.shown_at),
again AS (SELECT request_id, offered, count(*) AS n FROM (
            SELECT request_id, offered FROM seen GROUP BY request_id, offered, stockcode HAVING count(DISTINCT invoiceno) > 1) GROUP BY 1, 2),
known AS (SELECT request_id, offered, count(DISTINCT invoiceno) AS invoices, count(DISTINCT stockcode) AS products, sum(quantity) AS items,
                 sum(revenue) AS revenue, epoch_us(min(invoicedate)) AS first_us, epoch_us(max(invoicedate)) AS last_us
          FROM seen GROUP BY 1, 2)
SELECT l.request_id, l.stockcode, a.customerid, l.shown_at, l.source, CAST(l.position AS INTEGER) AS position,
       CAST(k.invoices AS BIGINT) AS total_invoices, CAST(k.products AS BIGINT) AS total_products, CAST(k.items AS BIGINT) AS total_items,
       k.revenue AS total_revenue, k.revenue / k.invoices AS avg_order_value,
       ((last_us - first_us) // 86400000000 + 1) / k.invoices AS avg_days_between_ord, k.products / greatest(k.items, 1) AS product_diversity,
       CAST((epoch_us(l.shown_at) - last_us) // 86400000000 AS BIGINT) AS recency_days,
       CASE WHEN k.products > 0 THEN coalesce(again.n, 0) / k.products END AS reorder_ratio,
       CAST(o.clicked AS INTEGER) AS clicked, CAST(o.bought AS INTEGER) AS bought
FROM logged l JOIN outcomes o ON o.request_id = l.request_id AND o.stockcode = l.stockcode
LEFT JOIN asked a ON a.request_id = l.request_id
LEFT JOIN known k ON k.request_id = l.request_id AND k.offered = l.stockcode
LEFT JOIN again ON again.request_id = l.request_id AND again.offered = l.stockcode
"""

OFFER_LEARNING_SQL = f"""{_OFFER_OUTCOMES},
segments AS (SELECT request_id, primary_category AS segment FROM recommendation_requests JOIN ({PRIMARY_CATEGORY_SQL}) USING (customerid)),
counts AS (SELECT coalesce(segment, 'none') AS segment, stockcode, count(*) AS offers, count(*) FILTER (WHERE clicked) AS clicked
           FROM outcomes LEFT JOIN segments USING (request_id) GROUP BY 1, 2)
SELECT segment, stockcode, offers, clicked, 1 + clicked AS alpha, 1 + offers - clicked AS beta, (1 + clicked) / (2.0 + offers) AS expected_rate
FROM counts
"""

BASKET_OFFERS_SQL = f"""
WITH history AS ({CLEAN_LINES_SQL}),
pairs AS ({CO_PURCHASE_PAIRS_SQL}),
both_ways AS (SELECT stockcode_a AS code, stockcode_b AS partner, co_purchase_count AS n FROM pairs
              UNION ALL SELECT stockcode_b, stockcode_a, co_purchase_count FROM pairs),
landed AS ({INGEST_LANDED_INVOICES_SQL}),
items AS (SELECT DISTINCT invoiceno, customerid, stockcode FROM ({CLEAN_LINES_SQL.replace("FROM invoice_lines", "FROM landed")})),
strengths AS (SELECT invoiceno, customerid, partner AS stockcode, sum(n) AS strength
              FROM items JOIN both_ways ON code = stockcode GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY invoiceno, customerid ORDER BY strength DESC, stockcode) AS rank
           FROM strengths s
           WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.invoiceno = s.invoiceno AND i.customerid = s.customerid AND i.stockcode = s.stockcode)
             AND NOT EXISTS (SELECT 1 FROM history h WHERE h.customerid = s.customerid AND h.stockcode = s.stockcode))
SELECT invoiceno, customerid, CAST(rank AS INTEGER) AS rank, stockcode, CAST(strength AS BIGINT) AS strength FROM ranked WHERE rank <= 10
"""
