"""Compare every query that can be expressed in SQL against its reference SQL, run in DuckDB."""

import pytest

from staypower.queries import (
    cleaning,
    cleaning_sql,
    decisions,
    decisions_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    marts,
    marts_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    cleaning.parse_invoice_export: cleaning_sql.PARSED_LINES,
    cleaning.clean_invoice_files: cleaning_sql.EXPORT_SALES,
    cleaning.profile_invoice_columns: cleaning_sql.COLUMN_PROFILE,
    cleaning.cleaning_reconciliation: cleaning_sql.CLEANING_RECONCILIATION,
    cleaning.clean_returns: cleaning_sql.RETURNED_LINES,
    cleaning.customer_return_rates: cleaning_sql.RETURN_RATES,
    cleaning.return_rates_at_cutoff: cleaning_sql.RETURN_RATES_AT_CUTOFF,
    cleaning.sales_csv_round_trip: cleaning_sql.SALES_AFTER_CSV,
    features.build_customer_features: features_sql.CUSTOMER_FEATURES,
    features.leak_free_customer_features: features_sql.LEAK_FREE_FEATURES,
    features.period_split_counts: features_sql.PERIOD_COUNTS,
    features.churn_label_totals: features_sql.LABEL_SUMMARY,
    features.customers_by_home_country: features_sql.PRIMARY_COUNTRY_RANKS,
    features.country_one_hot: features_sql.COUNTRY_FLAGS,
    features.monthly_snapshot_features: features_sql.SNAPSHOT_FEATURES,
    features.merge_new_sales_into_totals: features_sql.MERGED_TOTALS,
    marts.source_quality_checks: marts_sql.SOURCE_CHECK_RESULTS,
    marts.load_warehouse_tables: marts_sql.LOAD_REPORT,
    marts.stage_transactions: marts_sql.STAGED_TRANSACTIONS,
    marts.build_customer_segments: marts_sql.CUSTOMER_SEGMENTS,
    marts.build_revenue_at_risk: marts_sql.REVENUE_AT_RISK,
    marts.run_mart_checks: marts_sql.MART_CHECK_RESULTS,
    marts.raw_files_to_marts: marts_sql.EXPORT_SEGMENT_SUMMARY,
    exploration.build_exploration_report: exploration_sql.EXPLORATION_REPORT,
    exploration.monthly_revenue: exploration_sql.MONTHLY_REVENUE,
    exploration.monthly_net_revenue: exploration_sql.MONTHLY_NET_REVENUE,
    exploration.return_rate_spend_points: exploration_sql.RETURN_SPEND_POINTS,
    exploration.return_rate_spend_grid: exploration_sql.RETURN_SPEND_GRID,
    exploration.rule_segments: exploration_sql.RULE_SEGMENTS,
    exploration.churn_by_rule_segment: exploration_sql.CHURN_BY_RULE_SEGMENT,
    exploration.segment_migration: exploration_sql.SEGMENT_TRANSITIONS,
    exploration.score_segment_backtest: exploration_sql.SEGMENT_BACKTEST,
    exploration.sales_with_cohort: exploration_sql.SALES_WITH_COHORT,
    exploration.cohort_retention: exploration_sql.COHORT_RETENTION,
    exploration.cohort_retention_matrix: exploration_sql.COHORT_RETENTION_MATRIX,
    exploration.cohort_revenue: exploration_sql.COHORT_REVENUE,
    preparation.fit_feature_scaler: preparation_sql.FEATURE_SCALES,
    preparation.standardize_features: preparation_sql.STANDARDIZED_FEATURES,
    preparation.balanced_class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.training_class_balance: preparation_sql.CLASS_BALANCE,
    preparation.complete_what_if_scenarios: preparation_sql.COMPLETED_SCENARIOS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_auc_by_model: evaluation_sql.ROC_AUC,
    evaluation.pr_auc_by_model: evaluation_sql.PRECISION_RECALL_AUC,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.probability_calibration: evaluation_sql.CALIBRATION_BINS,
    evaluation.threshold_profit_sweep: evaluation_sql.PROFIT_SWEEP,
    evaluation.best_profit_thresholds: evaluation_sql.BEST_THRESHOLDS,
    evaluation.best_threshold_per_plan: evaluation_sql.BEST_THRESHOLD_PER_PLAN,
    decisions.refresh_retention_dashboard: decisions_sql.DASHBOARD_OVERVIEW,
    decisions.customer_risk_actions: decisions_sql.RISK_ACTIONS,
    decisions.segment_risk_summary: decisions_sql.SEGMENT_RISK,
    decisions.churn_probability_histogram: decisions_sql.PROBABILITY_HISTOGRAM,
    decisions.priority_action_list: decisions_sql.ACTION_LIST,
    decisions.top_high_risk_targets: decisions_sql.HIGH_RISK_TARGETS,
    decisions.campaign_roi_by_plan: decisions_sql.ROI_BY_PLAN,
    decisions.campaign_profit_curve: decisions_sql.PROFIT_CURVE,
    decisions.flat_versus_model_risk: decisions_sql.FLAT_AND_MODEL_RISK,
    streams.stream_clean_invoice_files: streams_sql.FILE_RECONCILIATION,
    streams.stream_customer_totals: streams_sql.FEED_CUSTOMER_TOTALS,
    streams.stream_return_rates: streams_sql.FEED_RETURN_RATES,
    streams.stream_monthly_revenue: streams_sql.FEED_MONTHLY_REVENUE,
    streams.stream_delivery_log: streams_sql.DELIVERY_LOG,
    streams.stream_distinct_sales: streams_sql.DISTINCT_FEED_SALES,
    streams.stream_high_risk_purchases: streams_sql.HIGH_RISK_PURCHASES,
}


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


def test_live_table_matches_sql_ignoring_inserted_at(spark, data_dir):
    live_df = streams.stream_live_transactions(spark, data_dir)
    assert live_df.where("inserted_at IS NULL").isEmpty()
    assert_same_rows(
        live_df.drop("inserted_at"),
        run_sql(streams_sql.LIVE_ROWS_WITHOUT_INSERT_TIME, data_dir),
    )
