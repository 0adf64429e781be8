"""Reference SQL (DuckDB dialect) for the experiment and campaign jobs."""

from basketlift.plans.retail_sql import CLEAN_LINES_SQL, CUSTOMER_FEATURES_SQL

EXPERIMENT_SUMMARY_SQL = """
SELECT 'all' AS scope, count(*) AS customers, avg(treatment) AS treatment_rate, avg(converted) AS conversion_rate
FROM experiment_customers
UNION ALL
SELECT 'treated', count(*), avg(treatment), avg(converted) FROM experiment_customers WHERE treatment = 1
UNION ALL
SELECT 'control', count(*), avg(treatment), avg(converted) FROM experiment_customers WHERE treatment = 0
"""

RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerid, campaign ORDER BY assigned_at, assignment_id) AS rn
  FROM campaign_assignments WHERE treatment IS NOT NULL),
stats AS (
  SELECT customerid, campaign, count(*) AS entries, count(DISTINCT treatment) > 1 AS conflicting
  FROM campaign_assignments GROUP BY 1, 2)
SELECT r.customerid, r.campaign, CAST(r.treatment AS INTEGER) AS treatment, r.propensity, r.assigned_at,
       CAST(s.entries AS BIGINT) AS entries, s.conflicting
FROM ranked r JOIN stats s USING (customerid, campaign) WHERE rn = 1
"""

ASSIGNMENT_BALANCE_SQL = f"""
WITH resolved AS ({RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL}),
logs AS (SELECT campaign, count(*) AS log_rows FROM campaign_assignments GROUP BY 1)
SELECT l.campaign, CAST(l.log_rows AS BIGINT) AS log_rows,
       CAST(count(r.customerid) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE r.treatment = 1) AS BIGINT) AS treated,
       CAST(count(*) FILTER (WHERE r.treatment = 0) AS BIGINT) AS controls,
       CAST(count(*) FILTER (WHERE r.treatment = 1) AS DOUBLE) / nullif(count(r.customerid), 0) AS treatment_rate,
       avg(r.propensity) AS mean_propensity,
       CAST(count(*) FILTER (WHERE r.customerid IS NOT NULL AND r.propensity IS NULL) AS BIGINT) AS missing_propensity,
       CAST(count(*) FILTER (WHERE r.entries > 1) AS BIGINT) AS duplicated,
       CAST(count(*) FILTER (WHERE r.conflicting) AS BIGINT) AS conflicting
FROM logs l LEFT JOIN resolved r USING (campaign) GROUP BY l.campaign, l.log_rows
"""


def _campaign_outcomes_sql(where: str) -> str:
    return f"""
WITH clean AS ({CLEAN_LINES_SQL}),
resolved AS (SELECT * FROM ({RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL}) {where}),
j AS (
  SELECT r.customerid, r.campaign, r.treatment, r.propensity, r.assigned_at, l.invoiceno, l.invoicedate, l.revenue,
         l.stockcode,
         l.invoicedate < r.assigned_at AS pre,
         l.invoicedate >= r.assigned_at AND l.invoicedate < r.assigned_at + INTERVAL 90 DAY AS post
  FROM resolved r LEFT JOIN clean l ON l.customerid = r.customerid)
SELECT customerid, campaign, treatment, propensity,
       CAST(count(DISTINCT CASE WHEN pre THEN invoiceno END) AS BIGINT) AS pre_invoices,
       coalesce(sum(CASE WHEN pre THEN revenue END), 0.0) AS pre_revenue,
       coalesce(sum(CASE WHEN post THEN revenue END), 0.0) AS post_revenue,
       CAST(CASE WHEN count(DISTINCT CASE WHEN post THEN substr(stockcode, 1, 2) END) >= 2 THEN 1 ELSE 0 END AS INTEGER)
         AS converted
FROM j GROUP BY customerid, campaign, treatment, propensity
"""


CAMPAIGN_EXPERIMENT_DATASET_SQL = f"""
SELECT customerid, treatment, propensity, pre_invoices, pre_revenue, post_revenue, converted
FROM ({_campaign_outcomes_sql("WHERE campaign = 'summer_crosssell'")})
"""

CAMPAIGN_LIFT_SQL = f"""
WITH o AS ({_campaign_outcomes_sql("")})
SELECT campaign,
       CAST(count(*) FILTER (WHERE treatment = 1) AS BIGINT) AS treated,
       CAST(count(*) FILTER (WHERE treatment = 0) AS BIGINT) AS controls,
       avg(converted) FILTER (WHERE treatment = 1) AS treated_conversion,
       avg(converted) FILTER (WHERE treatment = 0) AS control_conversion,
       avg(converted) FILTER (WHERE treatment = 1) - avg(converted) FILTER (WHERE treatment = 0) AS conversion_lift,
       avg(post_revenue) FILTER (WHERE treatment = 1) - avg(post_revenue) FILTER (WHERE treatment = 0) AS revenue_lift,
       avg(converted * (treatment / propensity - (1 - treatment) / (1 - propensity)))
         FILTER (WHERE propensity > 0 AND propensity < 1) AS weighted_lift
FROM o GROUP BY campaign
"""

CAMPAIGN_UPLIFT_BY_SEGMENT_SQL = f"""
WITH o AS ({_campaign_outcomes_sql("")}),
clean AS ({CLEAN_LINES_SQL}),
resolved AS ({RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL}),
pre AS (
  SELECT r.customerid, r.campaign, r.assigned_at, l.invoiceno, l.stockcode, l.quantity, l.invoicedate
  FROM resolved r JOIN clean l ON l.customerid = r.customerid AND l.invoicedate < r.assigned_at),
reo AS (
  SELECT customerid, campaign, count(*) FILTER (WHERE invoices >= 2) AS reorder_products
  FROM (SELECT customerid, campaign, stockcode, count(DISTINCT invoiceno) AS invoices FROM pre GROUP BY 1, 2, 3)
  GROUP BY 1, 2),
f AS (
  SELECT customerid, campaign, count(DISTINCT invoiceno) AS total_invoices, count(DISTINCT stockcode) AS total_products,
         sum(quantity) AS total_items, max(invoicedate) AS last_ts, max(assigned_at) AS cutoff
  FROM pre GROUP BY 1, 2),
s AS (
  SELECT f.customerid, f.campaign,
         CAST(0.4 AS DOUBLE) * (CAST(total_products AS DOUBLE) / greatest(total_items, 1))
         + CAST(0.2 AS DOUBLE) * total_invoices / CAST(60.0 AS DOUBLE)
         - CAST(0.15 AS DOUBLE) * (CAST(reo.reorder_products AS DOUBLE) / total_products)
         + CAST(0.1 AS DOUBLE) * (CAST(1.0 AS DOUBLE)
             - CAST((epoch_us(cutoff) - epoch_us(last_ts)) // 86400000000 AS BIGINT) / CAST(365.0 AS DOUBLE)) AS score
  FROM f JOIN reo USING (customerid, campaign)),
ranked AS (
  SELECT o.*, s.score,
         row_number() OVER (PARTITION BY o.campaign ORDER BY s.score DESC, o.customerid ASC) AS position,
         count(*) OVER (PARTITION BY o.campaign) AS n
  FROM o JOIN s USING (customerid, campaign)),
seg AS (SELECT *, CAST(ceil(10 * position / n) AS INTEGER) AS segment FROM ranked)
SELECT campaign, segment, CAST(count(*) AS BIGINT) AS customers, min(score) AS min_score, max(score) AS max_score,
       CAST(count(*) FILTER (WHERE treatment = 1) AS BIGINT) AS treated,
       CAST(count(*) FILTER (WHERE treatment = 0) AS BIGINT) AS controls,
       avg(converted) FILTER (WHERE treatment = 1) AS treated_conversion,
       avg(converted) FILTER (WHERE treatment = 0) AS control_conversion,
       avg(converted) FILTER (WHERE treatment = 1) - avg(converted) FILTER (WHERE treatment = 0) AS uplift,
       avg(converted * (treatment / propensity - (1 - treatment) / (1 - propensity)))
         FILTER (WHERE propensity > 0 AND propensity < 1) AS weighted_uplift
FROM seg GROUP BY campaign, segment
"""

CAMPAIGN_TARGET_LIST_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
taken AS (SELECT customerid FROM ({RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL}) WHERE campaign = 'autumn_winback'),
s AS (
  SELECT customerid,
         CAST(0.4 AS DOUBLE) * product_diversity + CAST(0.2 AS DOUBLE) * total_invoices / CAST(60.0 AS DOUBLE)
         - CAST(0.15 AS DOUBLE) * reorder_ratio
         + CAST(0.1 AS DOUBLE) * (CAST(1.0 AS DOUBLE) - recency_days / CAST(365.0 AS DOUBLE)) AS score
  FROM f WHERE customerid NOT IN (SELECT customerid FROM taken)),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, customerid ASC) AS rank, count(*) OVER () AS n FROM s)
SELECT CAST(rank AS BIGINT) AS rank, customerid, score FROM r
WHERE rank <= greatest(1, floor(n * 0.30))
"""

PRODUCT_UPLIFT_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
people AS (SELECT * FROM ({RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL}) WHERE treatment IN (0, 1)),
arms AS (SELECT campaign, count(*) FILTER (WHERE treatment = 1) AS n1, count(*) FILTER (WHERE treatment = 0) AS n0
         FROM people GROUP BY 1),
buyers AS (
  SELECT p.campaign, l.stockcode, count(DISTINCT p.customerid) FILTER (WHERE treatment = 1) AS b1,
         count(DISTINCT p.customerid) FILTER (WHERE treatment = 0) AS b0
  FROM people p JOIN clean l ON l.customerid = p.customerid
   AND l.invoicedate >= p.assigned_at AND l.invoicedate < p.assigned_at + INTERVAL 90 DAY
  GROUP BY 1, 2),
rates AS (SELECT *, b1 / nullif(n1, 0) AS r1, b0 / nullif(n0, 0) AS r0 FROM buyers JOIN arms USING (campaign))
SELECT campaign, stockcode, b1 AS treated_buyers, b0 AS control_buyers, r1 AS treated_rate, r0 AS control_rate,
       r1 - r0 AS uplift, sqrt(r1 * (1 - r1) / nullif(n1, 0) + r0 * (1 - r0) / nullif(n0, 0)) AS standard_error
FROM rates
"""

_DRIFT_FEATURES = (
    "total_invoices", "total_products", "total_items", "total_revenue", "avg_order_value", "avg_days_between_ord",
    "product_diversity", "recency_days", "reorder_ratio",
)


def _feature_values_sql(table: str) -> str:
    parts = [f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM {table}" for f in _DRIFT_FEATURES]
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE value IS NOT NULL AND NOT isnan(value)"


FEATURE_DRIFT_SQL = f"""
WITH today AS ({CUSTOMER_FEATURES_SQL}),
t AS ({_feature_values_sql("experiment_customers")}),
c AS ({_feature_values_sql("today")}),
names AS (SELECT unnest({list(_DRIFT_FEATURES)}) AS feature),
both_sides AS (SELECT feature, value, 1 AS t, 0 AS c FROM t UNION ALL SELECT feature, value, 0, 1 FROM c),
steps AS (
  SELECT feature, abs(sum(t) OVER up / nullif(sum(t) OVER whole, 0) - sum(c) OVER up / nullif(sum(c) OVER whole, 0)) AS distance
  FROM both_sides WINDOW up AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY feature)),
ranges AS (SELECT feature, avg(value) AS mean, min(value) AS low, max(value) AS high FROM t GROUP BY 1),
today_stats AS (SELECT c.feature, avg(value) AS mean, avg(CASE WHEN value < low OR value > high THEN 1 WHEN low IS NOT NULL THEN 0 END) AS outside
                FROM c LEFT JOIN ranges USING (feature) GROUP BY 1)
SELECT feature, r.mean AS trained_mean, s.mean AS current_mean,
       (SELECT max(distance) FROM steps WHERE steps.feature = names.feature) AS ks_distance, s.outside AS outside_share
FROM names LEFT JOIN ranges r USING (feature) LEFT JOIN today_stats s USING (feature)
"""
