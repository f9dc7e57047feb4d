"""Standard runs on the sf0.001 tables against their DuckDB reference SQL."""

import math
import os
from collections import Counter

import duckdb
import pytest

from lapse.plans import runs
from lapse.plans.oracle_sql import BY_QUERY

RUNS = {
    "rfm_snapshot": runs.rfm_snapshot,
    "backfill_general_features": runs.backfill_general_features,
    "backfill_points_features": runs.backfill_points_features,
    "backfill_product_features": runs.backfill_product_features,
    "backfill_transaction_features": runs.backfill_transaction_features,
    "general_features_full_history": runs.general_features_full_history,
    "transaction_features_full_history": runs.transaction_features_full_history,
    "backfill_feature_store": runs.backfill_feature_store,
    "feature_store_quality_checks": runs.feature_store_quality_checks,
    "ingest_transactions": runs.ingest_transactions,
    "incremental_transaction_load": runs.incremental_transaction_load,
    "quarantine_invalid_transactions": runs.quarantine_invalid_transactions,
    "upsert_customers": runs.upsert_customers,
    "transactions_with_email_flag": runs.transactions_with_email_flag,
    "transactions_with_products": runs.transactions_with_products,
    "orphan_product_lines": runs.orphan_product_lines,
    "daily_customer_activity": runs.daily_customer_activity,
    "active_day_gaps": runs.active_day_gaps_run,
    "fill_gap_indicator": runs.fill_gap_indicator_run,
    "daily_active_customers": runs.daily_active_customers,
    "cohort_retention_matrix": runs.cohort_retention_matrix,
    "activity_episodes": runs.activity_episodes,
    "points_balance_as_of": runs.points_balance_as_of,
    "category_points_daily": runs.category_points_daily,
    "churn_rate_by_snapshot": runs.churn_rate_by_snapshot,
    "training_cohort": runs.training_cohort_run,
    "build_training_table": runs.build_training_table,
    "out_of_time_split": runs.out_of_time_split,
    "churn_rate_by_activity": runs.churn_rate_by_activity,
    "churn_rate_by_email_flag": runs.churn_rate_by_email_flag,
    "classification_metrics": runs.classification_metrics,
    "confusion_matrix": runs.confusion_matrix,
    "precision_recall_curve": runs.precision_recall_curve,
    "best_f1_threshold": runs.best_f1_threshold,
    "roc_auc": runs.roc_auc,
    "ks_curve": runs.ks_curve,
    "ks_statistic": runs.ks_statistic,
    "gain_curve": runs.gain_curve,
    "lift_curve": runs.lift_curve,
    "apply_threshold": runs.apply_threshold,
    "threshold_report": runs.threshold_report,
    "latest_score_per_customer": runs.latest_score_per_customer,
    "campaign_target_lists": runs.campaign_target_lists,
    "backtest_scores_vs_outcome": runs.backtest_scores_vs_outcome,
    "churn_labels": runs.churn_labels_run,
    "rewrite_snapshot_dates": runs.rewrite_snapshot_dates,
    "read_feature_snapshots": runs.read_feature_snapshots,
    "read_score_history": runs.read_score_history,
    "latest_snapshot_spine": runs.latest_snapshot_spine_run,
    "late_rows_affected_dates": runs.late_rows_affected_dates,
    "features_before_redemption": runs.features_before_redemption,
    "newest_first": runs.newest_first_run,
    "customer_value_at_risk": runs.customer_value_at_risk,
    "retention_by_first_product": runs.retention_by_first_product,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    d = os.path.join(data_root, "sf0.001")
    for t in ("point_transactions", "customers", "product_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(RUNS))
def test_run_matches_reference_sql(spark, duck, data_root, name):
    df = RUNS[name](spark, os.path.join(data_root, "sf0.001"))
    rel = duck.sql(BY_QUERY[name])
    assert df.columns == rel.columns
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    exp = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    assert got == exp
