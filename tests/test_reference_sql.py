"""Every job whose result is fully determined must equal its reference SQL,
run by DuckDB over the same Parquet tables, on a regular load and on a small
load with nulls, repeated rows and repeated keys."""

import os

import pytest

from basketlift.plans import experiments, landing, recommend, retail, targeting
from basketlift.plans import experiments_sql, landing_sql, recommend_sql, retail_sql, targeting_sql

from compare import assert_same_rows
from tables import data_root, duck_for

CASES = [
    ("scan_transactions", retail.scan_transactions, retail_sql.SCAN_TRANSACTIONS_SQL, None),
    ("clean_transactions", retail.clean_transactions, retail_sql.CLEAN_TRANSACTIONS_SQL, None),
    ("clean_rule_counts", retail.clean_rule_counts, retail_sql.CLEAN_RULE_COUNTS_SQL, ["rule"]),
    ("dataset_profile", retail.dataset_profile, retail_sql.DATASET_PROFILE_SQL, None),
    ("user_product_matrix", retail.user_product_matrix, retail_sql.USER_PRODUCT_MATRIX_SQL, ["customerid", "stockcode"]),
    ("basket_items", retail.basket_items, retail_sql.BASKET_ITEMS_SQL, ["invoiceno", "stockcode"]),
    ("co_purchase_pairs", retail.co_purchase_pairs, retail_sql.CO_PURCHASE_PAIRS_SQL, ["stockcode_a", "stockcode_b"]),
    ("follow_up_purchases", retail.follow_up_purchases, retail_sql.FOLLOW_UP_PURCHASES_SQL, ["stockcode", "next_stockcode"]),
    ("product_association_rules", retail.product_association_rules, retail_sql.PRODUCT_ASSOCIATION_RULES_SQL,
     ["stockcode_a", "stockcode_b"]),
    ("customer_features", retail.customer_features, retail_sql.CUSTOMER_FEATURES_SQL, ["customerid"]),
    ("customer_features_as_of", retail.customer_features_as_of, retail_sql.CUSTOMER_FEATURES_AS_OF_SQL, ["customerid"]),
    ("primary_category", retail.primary_category, retail_sql.PRIMARY_CATEGORY_SQL, ["customerid"]),
    ("cross_category_label", retail.cross_category_label, retail_sql.CROSS_CATEGORY_LABEL_SQL, ["customerid"]),
    ("assign_treatment", experiments.assign_treatment, retail_sql.ASSIGN_TREATMENT_SQL, ["customerid"]),
    ("product_category_mix", retail.product_category_mix, retail_sql.PRODUCT_CATEGORY_MIX_SQL, ["category"]),
    ("experiment_summary", experiments.experiment_summary, experiments_sql.EXPERIMENT_SUMMARY_SQL, ["scope"]),
    ("resolve_campaign_assignments", experiments.resolve_campaign_assignments,
     experiments_sql.RESOLVE_CAMPAIGN_ASSIGNMENTS_SQL, ["customerid", "campaign"]),
    ("assignment_balance", experiments.assignment_balance, experiments_sql.ASSIGNMENT_BALANCE_SQL, ["campaign"]),
    ("campaign_experiment_dataset", experiments.campaign_experiment_dataset,
     experiments_sql.CAMPAIGN_EXPERIMENT_DATASET_SQL, ["customerid"]),
    ("campaign_lift", experiments.campaign_lift, experiments_sql.CAMPAIGN_LIFT_SQL, ["campaign"]),
    ("campaign_uplift_by_segment", experiments.campaign_uplift_by_segment,
     experiments_sql.CAMPAIGN_UPLIFT_BY_SEGMENT_SQL, ["campaign", "segment"]),
    ("campaign_target_list", experiments.campaign_target_list, experiments_sql.CAMPAIGN_TARGET_LIST_SQL, ["customerid"]),
    ("attach_scores", targeting.attach_scores, targeting_sql.ATTACH_SCORES_SQL, ["customerid"]),
    ("ensemble_score", targeting.ensemble_score, targeting_sql.ENSEMBLE_SCORE_SQL, ["customerid"]),
    ("rule_score", targeting.rule_score, targeting_sql.RULE_SCORE_SQL, ["customerid"]),
    ("qini_curve", targeting.qini_curve, targeting_sql.QINI_CURVE_SQL, ["position"]),
    ("auuc", targeting.auuc, targeting_sql.AUUC_SQL, ["model"]),
    ("evaluate_uplift", targeting.evaluate_uplift, targeting_sql.EVALUATE_UPLIFT_SQL, ["metric"]),
    ("observed_lift", targeting.observed_lift, targeting_sql.OBSERVED_LIFT_SQL, None),
    ("uplift_by_segment", targeting.uplift_by_segment, targeting_sql.UPLIFT_BY_SEGMENT_SQL, ["decile"]),
    ("score_median", targeting.score_median, targeting_sql.SCORE_MEDIAN_SQL, ["model"]),
    ("score_histogram", targeting.score_histogram, targeting_sql.SCORE_HISTOGRAM_SQL, ["model", "bin"]),
    ("score_histogram_by_arm", targeting.score_histogram_by_arm, targeting_sql.SCORE_HISTOGRAM_BY_ARM_SQL, ["bin"]),
    ("feature_importance", targeting.feature_importance, targeting_sql.FEATURE_IMPORTANCE_SQL, ["feature"]),
    ("select_top_fraction", targeting.select_top_fraction, targeting_sql.SELECT_TOP_FRACTION_SQL, ["customerid"]),
    ("top_targets", targeting.top_targets, targeting_sql.TOP_TARGETS_SQL, ["customerid"]),
    ("budget_sweep_all_learners", targeting.budget_sweep_all_learners,
     targeting_sql.BUDGET_SWEEP_ALL_LEARNERS_SQL, ["model", "budget"]),
    ("export_scores", targeting.export_scores, targeting_sql.EXPORT_SCORES_SQL, ["customerid"]),
    ("ingest_landed_invoices", landing.ingest_landed_invoices, landing_sql.INGEST_LANDED_INVOICES_SQL,
     ["file_name", "line_no"]),
    ("quarantine_landed_rows", landing.quarantine_landed_rows, landing_sql.QUARANTINE_LANDED_ROWS_SQL,
     ["file_name", "line_no"]),
    ("landed_feed_audit", landing.landed_feed_audit, landing_sql.LANDED_FEED_AUDIT_SQL, ["file_name"]),
    ("ingest_cached", landing.ingest_cached, landing_sql.INGEST_CACHED_SQL, None),
    ("upsert_invoice_lines", landing.upsert_invoice_lines, landing_sql.UPSERT_INVOICE_LINES_SQL, None),
    ("incremental_customer_features", landing.incremental_customer_features,
     landing_sql.INCREMENTAL_CUSTOMER_FEATURES_SQL, ["customerid"]),
    ("encode_ids", recommend.encode_ids, recommend_sql.ENCODE_IDS_SQL, ["kind", "key"]),
    ("interaction_weights", recommend.interaction_weights, recommend_sql.INTERACTION_WEIGHTS_SQL,
     ["customerid", "stockcode"]),
    ("popularity_fallback", recommend.popularity_fallback, recommend_sql.POPULARITY_FALLBACK_SQL, ["rank"]),
    ("product_catalogue", retail.product_catalogue, retail_sql.PRODUCT_CATALOGUE_SQL, ["stockcode"]),
    ("product_uplift", experiments.product_uplift, experiments_sql.PRODUCT_UPLIFT_SQL, ["campaign", "stockcode"]),
    ("feature_drift", experiments.feature_drift, experiments_sql.FEATURE_DRIFT_SQL, ["feature"]),
    ("calibrated_uplift", targeting.calibrated_uplift, targeting_sql.CALIBRATED_UPLIFT_SQL, ["customerid"]),
    ("recommendation_outcomes", recommend.recommendation_outcomes, recommend_sql.RECOMMENDATION_OUTCOMES_SQL,
     ["source", "position"]),
    ("response_training_data", recommend.response_training_data, recommend_sql.RESPONSE_TRAINING_DATA_SQL, ["request_id", "stockcode"]),
    ("offer_learning", recommend.offer_learning, recommend_sql.OFFER_LEARNING_SQL, ["segment", "stockcode"]),
    ("basket_offers", recommend.basket_offers, recommend_sql.BASKET_OFFERS_SQL, ["invoiceno", "customerid", "rank"]),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    path = os.path.join(data_root(), folder)
    got = job(spark, path).toPandas()
    want = duck_for(path).execute(sql).df()
    assert_same_rows(got, want, sort_by=keys)


RANKED = {
    "qini_curve", "auuc", "evaluate_uplift", "uplift_by_segment", "score_median", "select_top_fraction",
    "top_targets", "budget_sweep_all_learners", "encode_ids", "popularity_fallback", "campaign_target_list",
}


@pytest.mark.parametrize("name,job,sql,keys", [c for c in CASES if c[0] in RANKED], ids=sorted(RANKED, key=[c[0] for c in CASES].index))
def test_ranked_jobs_do_not_depend_on_bucketing(spark, name, job, sql, keys):
    path = os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "21")
    try:
        got = job(spark, path).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = duck_for(path).execute(sql).df()
    assert_same_rows(got, want, sort_by=keys)
