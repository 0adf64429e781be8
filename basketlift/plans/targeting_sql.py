"""Reference SQL (DuckDB dialect) for the scored-table jobs. Rankings use one
global window, the plainest statement of what the distributed scan computes."""

ATTACH_SCORES_SQL = """
SELECT e.*, u.uplift_s_learner, u.uplift_t_learner, u.uplift_x_learner
FROM experiment_customers e LEFT JOIN uplift_scores u USING (customerid)
"""

_ENSEMBLE = """
CASE WHEN uplift_s_learner IS NULL AND uplift_t_learner IS NULL AND uplift_x_learner IS NULL THEN NULL
ELSE (coalesce(uplift_s_learner, 0.0) + coalesce(uplift_t_learner, 0.0) + coalesce(uplift_x_learner, 0.0))
     / CAST((uplift_s_learner IS NOT NULL)::INT + (uplift_t_learner IS NOT NULL)::INT
            + (uplift_x_learner IS NOT NULL)::INT AS DOUBLE) END
"""

SCORED_WITH_ENSEMBLE_SQL = f"SELECT *, {_ENSEMBLE} AS uplift_ensemble FROM ({ATTACH_SCORES_SQL})"

ENSEMBLE_SCORE_SQL = f"SELECT customerid, {_ENSEMBLE} AS uplift_ensemble FROM ({ATTACH_SCORES_SQL})"

EXPORT_SCORES_SQL = SCORED_WITH_ENSEMBLE_SQL

RULE_SCORE_SQL = """
SELECT customerid,
       CAST(0.4 AS DOUBLE) * product_diversity + CAST(0.2 AS DOUBLE) * total_invoices / CAST(60.0 AS DOUBLE)
       - CAST(0.15 AS DOUBLE) * reorder_ratio
       + CAST(0.1 AS DOUBLE) * (CAST(1.0 AS DOUBLE) - recency_days / CAST(365.0 AS DOUBLE)) AS rule_score
FROM experiment_customers
"""


def _long(columns) -> str:
    parts = [
        f"SELECT customerid, treatment, converted, '{c}' AS model, CAST({c} AS DOUBLE) AS score FROM scored "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c})"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


def _qini_sql(columns, source=SCORED_WITH_ENSEMBLE_SQL) -> str:
    return f"""
WITH scored AS ({source}),
l AS ({_long(columns)}),
c AS (
  SELECT model, customerid, score,
         row_number() OVER w AS position,
         sum(CASE WHEN treatment = 1 THEN 1 ELSE 0 END) OVER w AS nt,
         sum(CASE WHEN treatment = 1 THEN converted ELSE 0 END) OVER w AS yt,
         sum(CASE WHEN treatment = 0 THEN 1 ELSE 0 END) OVER w AS nc,
         sum(CASE WHEN treatment = 0 THEN converted ELSE 0 END) OVER w AS yc,
         count(*) OVER (PARTITION BY model) AS n,
         sum(CASE WHEN treatment = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model) AS big_t
  FROM l
  WINDOW w AS (PARTITION BY model ORDER BY score DESC, customerid ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, CAST(position AS BIGINT) AS position, customerid, score, CAST(position AS DOUBLE) / n AS x,
       CASE WHEN big_t = 0 THEN 0.0 ELSE
         ((CASE WHEN nt = 0 THEN 0.0 ELSE CAST(yt AS DOUBLE) / nt END)
          - (CASE WHEN nc = 0 THEN 0.0 ELSE CAST(yc AS DOUBLE) / nc END)) * CAST(nt AS DOUBLE) / big_t END AS q,
       n
FROM c
"""


QINI_CURVE_SQL = f"SELECT position, customerid, score, x, q FROM ({_qini_sql(['uplift_x_learner'])})"


def _auuc_sql(columns, source=SCORED_WITH_ENSEMBLE_SQL) -> str:
    return f"""
SELECT model, CASE WHEN max(n) <= 1 THEN 0.0 ELSE
  (sum(q) - (sum(q) FILTER (WHERE position = 1) + sum(q) FILTER (WHERE position = n)) / 2.0) / max(n) END AS auuc
FROM ({_qini_sql(columns, source)}) GROUP BY model
"""


AUUC_SQL = _auuc_sql(["uplift_s_learner", "uplift_t_learner", "uplift_x_learner", "uplift_ensemble"])

EVALUATE_UPLIFT_SQL = f"""
SELECT CASE WHEN model = 'naive' THEN 'auuc_naive' ELSE replace(model, 'uplift_', 'auuc_') END AS metric,
       auuc AS value
FROM ({_auuc_sql(["uplift_s_learner", "uplift_t_learner", "uplift_x_learner", "naive"],
                 f"SELECT *, CAST(treatment AS DOUBLE) AS naive FROM ({ATTACH_SCORES_SQL})")})
"""

OBSERVED_LIFT_SQL = """
SELECT count(*) AS customers,
       count(*) FILTER (WHERE treatment = 1) AS treated,
       count(*) FILTER (WHERE treatment = 0) AS controls,
       avg(converted) FILTER (WHERE treatment = 1) AS treated_conversion,
       avg(converted) FILTER (WHERE treatment = 0) AS control_conversion,
       avg(converted) FILTER (WHERE treatment = 1) - avg(converted) FILTER (WHERE treatment = 0) AS lift
FROM experiment_customers
"""

UPLIFT_BY_SEGMENT_SQL = f"""
WITH scored AS ({ATTACH_SCORES_SQL}),
l AS ({_long(['uplift_x_learner'])}),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, customerid ASC) AS i, count(*) OVER () AS n FROM l)
SELECT CAST(ceil(10.0 * i / n) AS INTEGER) AS decile, count(*) AS customers, min(score) AS min_score,
       max(score) AS max_score,
       count(*) FILTER (WHERE treatment = 1) AS treated, count(*) FILTER (WHERE treatment = 0) AS controls,
       avg(converted) FILTER (WHERE treatment = 1) AS treated_conversion,
       avg(converted) FILTER (WHERE treatment = 0) AS control_conversion,
       avg(converted) FILTER (WHERE treatment = 1) - avg(converted) FILTER (WHERE treatment = 0) AS uplift
FROM r GROUP BY 1
"""

SCORE_MEDIAN_SQL = f"""
WITH scored AS ({ATTACH_SCORES_SQL}),
models(model) AS (VALUES ('uplift_s_learner'), ('uplift_t_learner'), ('uplift_x_learner')),
l AS ({_long(['uplift_s_learner', 'uplift_t_learner', 'uplift_x_learner'])})
SELECT m.model, CAST(count(l.score) AS BIGINT) AS scored, median(l.score) AS median
FROM models m LEFT JOIN l USING (model) GROUP BY m.model
"""


def _histogram_sql(columns, bins: int, by_arm: bool) -> str:
    edges = f"""
    SELECT model, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
    FROM (SELECT model, min(score) AS lo, max(score) AS hi FROM l GROUP BY model)"""
    grid = f"""
    SELECT model, b AS bin, lo + (b - 1) * ((hi - lo) / {bins}.0) AS lower,
           CASE WHEN b = {bins} THEN hi ELSE lo + b * ((hi - lo) / {bins}.0) END AS upper
    FROM ({edges}) CROSS JOIN range(1, {bins + 1}) t(b)"""
    joined = f"""
    SELECT g.model, g.bin, g.lower, g.upper, l.treatment, l.score
    FROM ({grid}) g LEFT JOIN l ON l.model = g.model AND l.score >= g.lower
      AND (l.score < g.upper OR (g.bin = {bins} AND l.score <= g.upper))"""
    if by_arm:
        return f"""
WITH scored AS ({ATTACH_SCORES_SQL}), l AS ({_long(columns)})
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       count(*) FILTER (WHERE treatment = 1) AS treated, count(*) FILTER (WHERE treatment = 0) AS controls
FROM ({joined}) GROUP BY bin, lower, upper"""
    return f"""
WITH scored AS ({ATTACH_SCORES_SQL}), l AS ({_long(columns)})
SELECT model, CAST(bin AS INTEGER) AS bin, lower, upper, count(score) AS customers
FROM ({joined}) GROUP BY model, bin, lower, upper"""


SCORE_HISTOGRAM_SQL = _histogram_sql(["uplift_x_learner", "uplift_t_learner", "uplift_s_learner"], 50, False)

SCORE_HISTOGRAM_BY_ARM_SQL = _histogram_sql(["uplift_x_learner"], 60, True)

_FEATURES = (
    "total_invoices", "total_products", "total_items", "total_revenue", "avg_order_value", "avg_days_between_ord",
    "product_diversity", "recency_days", "reorder_ratio",
)

FEATURE_IMPORTANCE_SQL = f"""
WITH scored AS ({SCORED_WITH_ENSEMBLE_SQL}),
f AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, abs(corr(CAST({c} AS DOUBLE), uplift_ensemble)) AS importance FROM scored "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND uplift_ensemble IS NOT NULL "
    f"AND NOT isnan(uplift_ensemble)" for c in _FEATURES)})
SELECT feature, importance,
       CAST(row_number() OVER (ORDER BY importance ASC NULLS LAST, feature ASC) AS INTEGER) AS rank
FROM f
"""

SELECT_TOP_FRACTION_SQL = f"""
WITH scored AS ({ATTACH_SCORES_SQL}),
l AS ({_long(['uplift_x_learner'])}),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, customerid ASC) AS rank, count(*) OVER () AS n FROM l)
SELECT CAST(rank AS BIGINT) AS rank, customerid, score, treatment, converted FROM r
WHERE rank <= greatest(1, floor(n * 0.30))
"""

TOP_TARGETS_SQL = f"""
WITH scored AS ({ATTACH_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY uplift_x_learner DESC, customerid ASC) AS rank, count(*) OVER () AS n
      FROM scored WHERE uplift_x_learner IS NOT NULL AND NOT isnan(uplift_x_learner))
SELECT CAST(rank AS BIGINT) AS rank, customerid, total_invoices, product_diversity, reorder_ratio, avg_order_value,
       uplift_x_learner AS predicted_uplift, converted
FROM r WHERE rank <= least(100, greatest(1, floor(n * 0.30)))
"""

BUDGET_SWEEP_ALL_LEARNERS_SQL = f"""
WITH scored AS ({SCORED_WITH_ENSEMBLE_SQL}),
l AS ({_long(['uplift_s_learner', 'uplift_t_learner', 'uplift_x_learner', 'uplift_ensemble'])}),
r AS (
  SELECT model, row_number() OVER w AS position,
         sum(CASE WHEN treatment = 1 THEN 1 ELSE 0 END) OVER w AS treated,
         sum(CASE WHEN treatment = 1 THEN converted ELSE 0 END) OVER w AS treated_converted
  FROM l WINDOW w AS (PARTITION BY model ORDER BY score DESC, customerid ASC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT model, count(*) AS n, avg(converted) FILTER (WHERE treatment = 0) AS control_conversion
      FROM l GROUP BY model),
b AS (SELECT CAST(i AS DECIMAL(10, 6)) / 20 AS budget FROM range(1, 21) t(i)),
g AS (SELECT m.model, b.budget, greatest(1, floor(m.n * b.budget)) AS group_size, m.n, m.control_conversion
      FROM m CROSS JOIN b)
SELECT g.model, CAST(g.budget AS DOUBLE) AS budget, CAST(g.group_size AS BIGINT) AS group_size,
       CAST(coalesce(r.treated, 0) AS BIGINT) AS model_treated,
       CAST(r.treated_converted AS DOUBLE) / nullif(r.treated, 0) AS model_conversion,
       g.control_conversion
FROM g LEFT JOIN r ON r.model = g.model AND r.position = least(g.group_size, g.n)
"""

# The closest function that never falls has, at each score, the largest over all starts up to it of
# the smallest over all ends from it of the mean between start and end.
CALIBRATED_UPLIFT_SQL = f"""
WITH rows AS (SELECT customerid, uplift_x_learner AS score, treatment, converted, avg_order_value FROM ({ATTACH_SCORES_SQL})
              WHERE uplift_x_learner IS NOT NULL AND NOT isnan(uplift_x_learner) AND treatment IN (0, 1)),
share AS (SELECT avg(treatment) AS p FROM rows),
scores AS (SELECT score, count(*) AS n, sum(treatment * converted) AS y1, sum((1 - treatment) * converted) AS y0 FROM rows GROUP BY 1),
sums AS (SELECT *, sum(n) OVER w AS n_to, sum(y1) OVER w AS y1_to, sum(y0) OVER w AS y0_to FROM scores WINDOW w AS (ORDER BY score)),
means AS (SELECT a.score AS a, b.score AS b,
                 ((b.y1_to - a.y1_to + a.y1) / nullif(p, 0) - (b.y0_to - a.y0_to + a.y0) / nullif(1 - p, 0)) / (b.n_to - a.n_to + a.n) AS mean
          FROM sums a JOIN sums b ON a.score <= b.score, share),
least_after AS (SELECT a, b, min(mean) OVER (PARTITION BY a ORDER BY b DESC) AS least FROM means),
effects AS (SELECT b AS score, max(least) AS effect FROM least_after GROUP BY 1)
SELECT customerid, score, CASE WHEN p > 0 AND p < 1 THEN effect END AS calibrated_uplift,
       CASE WHEN p > 0 AND p < 1 THEN effect * avg_order_value END AS expected_revenue
FROM rows JOIN effects USING (score), share
"""
