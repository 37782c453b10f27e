"""Every job with a SQL statement of its result matches DuckDB on the sf0.01 tables."""

import pytest

from helpers import assert_same
from loanscope.model import features
from loanscope.operators import (
    deliveries,
    history,
    labels,
    loan_months,
    losses,
    merge,
    past_states,
    portfolio,
    quality,
    rates,
    survival,
)
from loanscope.plans import deliveries as delivery_jobs
from loanscope.plans import jobs, modeling, reports

CASES = {
    "history_rows_per_loan": (reports, history.HISTORY_ROWS_PER_LOAN_SQL),
    "loan_history_summary": (reports, history.LOAN_HISTORY_SUMMARY_SQL),
    "latest_loan_status": (reports, history.LATEST_LOAN_STATUS_SQL),
    "monthly_portfolio_summary": (reports, history.MONTHLY_PORTFOLIO_SUMMARY_SQL),
    "delinquency_roll_rates": (reports, history.DELINQUENCY_ROLL_RATES_SQL),
    "delinquency_roll_rates_by_vintage": (reports, history.DELINQUENCY_ROLL_RATES_BY_VINTAGE_SQL),
    "delinquency_spells": (reports, loan_months.DELINQUENCY_SPELLS_SQL),
    "missing_history_months": (reports, loan_months.MISSING_HISTORY_MONTHS_SQL),
    "early_warning_panel": (jobs, loan_months.EARLY_WARNING_PANEL_SQL),
    "delinquency_to_foreclosure_lag": (reports, history.DELINQUENCY_TO_FORECLOSURE_LAG_SQL),
    "duplicate_history_keys": (reports, history.DUPLICATE_HISTORY_KEYS_SQL),
    "top_history_ids": (reports, history.TOP_HISTORY_IDS_SQL),
    "modified_loans": (reports, history.MODIFIED_LOANS_SQL),
    "servicer_transfers": (reports, history.SERVICER_TRANSFERS_SQL),
    "loan_age_mismatches": (reports, history.LOAN_AGE_MISMATCHES_SQL),
    "foreclosure_rate_by_vintage": (reports, rates.FORECLOSURE_RATE_BY_VINTAGE_SQL),
    "foreclosure_rate_by_state": (reports, rates.FORECLOSURE_RATE_BY_STATE_SQL),
    "foreclosure_rate_by_seller": (reports, rates.FORECLOSURE_RATE_BY_SELLER_SQL),
    "foreclosure_rate_by_credit_band": (reports, rates.FORECLOSURE_RATE_BY_CREDIT_BAND_SQL),
    "foreclosure_rate_by_ltv_band": (reports, rates.FORECLOSURE_RATE_BY_LTV_BAND_SQL),
    "foreclosure_rate_by_segment": (reports, rates.FORECLOSURE_RATE_BY_SEGMENT_SQL),
    "prepayment_rate_by_vintage": (reports, rates.PREPAYMENT_RATE_BY_VINTAGE_SQL),
    "months_to_foreclosure": (reports, rates.MONTHS_TO_FORECLOSURE_SQL),
    "cumulative_default_curve": (reports, rates.CUMULATIVE_DEFAULT_CURVE_SQL),
    "state_monthly_delinquency": (reports, rates.STATE_MONTHLY_DELINQUENCY_SQL),
    "balance_runoff_by_vintage": (reports, rates.BALANCE_RUNOFF_BY_VINTAGE_SQL),
    "loss_severity_per_loan": (reports, losses.LOSS_SEVERITY_PER_LOAN_SQL),
    "loss_severity_by_vintage": (reports, losses.LOSS_SEVERITY_BY_VINTAGE_SQL),
    "loss_severity_by_state": (reports, losses.LOSS_SEVERITY_BY_STATE_SQL),
    "early_payment_defaults_by_vintage": (reports, rates.EARLY_PAYMENT_DEFAULTS_BY_VINTAGE_SQL),
    "duplicate_acquisition_ids": (reports, quality.DUPLICATE_ACQUISITION_IDS_SQL),
    "orphan_history_ids": (reports, quality.ORPHAN_HISTORY_IDS_SQL),
    "loans_without_history": (reports, quality.LOANS_WITHOUT_HISTORY_SQL),
    "column_null_profile": (reports, quality.COLUMN_NULL_PROFILE_SQL),
    "malformed_date_values": (reports, quality.MALFORMED_DATE_VALUES_SQL),
    "seller_name_normalization": (reports, quality.SELLER_NAME_NORMALIZATION_SQL),
    "preview_loans": (reports, quality.PREVIEW_LOANS_SQL),
    "train_test_membership": (reports, quality.TRAIN_TEST_MEMBERSHIP_SQL),
    "annotate_training_table": (jobs, labels.ANNOTATE_TRAINING_TABLE_SQL),
    "annotate_with_event_fanout": (modeling, labels.ANNOTATE_WITH_EVENT_FANOUT_SQL),
    "loan_foreclosure_labels": (modeling, labels.LOAN_FORECLOSURE_LABELS_SQL),
    "extract_foreclosure_events": (jobs, labels.EXTRACT_FORECLOSURE_EVENTS_SQL),
    "acquisition_date_parts": (modeling, labels.ACQUISITION_DATE_PARTS_SQL),
    "model_feature_casts": (modeling, features.MODEL_FEATURE_CASTS_SQL),
    "category_vocabulary": (modeling, features.CATEGORY_VOCABULARY_SQL),
    "detect_categorical_features": (modeling, features.DETECT_CATEGORICAL_FEATURES_SQL),
    "feature_standardization_stats": (modeling, features.FEATURE_STANDARDIZATION_STATS_SQL),
    "one_hot_feature_vectors": (modeling, features.ONE_HOT_FEATURE_VECTORS_SQL),
    "reject_malformed_lines": (jobs, deliveries.REJECT_MALFORMED_LINES_SQL),
    "parse_performance_lines": (jobs, deliveries.PARSE_PERFORMANCE_LINES_SQL),
    "assemble_raw_deliveries": (jobs, deliveries.ASSEMBLE_RAW_DELIVERIES_SQL),
    "delivery_file_report": (delivery_jobs, deliveries.DELIVERY_FILE_REPORT_SQL),
    "competing_risk_curves": (reports, survival.COMPETING_RISK_CURVES_SQL),
    "loan_status_as_of_delivery": (reports, past_states.LOAN_STATUS_AS_OF_DELIVERY_SQL),
    "loan_record_versions": (jobs, past_states.LOAN_RECORD_VERSIONS_SQL),
    "incremental_portfolio_summary": (jobs, portfolio.INCREMENTAL_PORTFOLIO_SUMMARY_SQL),
    "upsert_acquisition": (jobs, merge.UPSERT_ACQUISITION_SQL),
    "merge_performance_history": (jobs, merge.MERGE_PERFORMANCE_HISTORY_SQL),
    "newly_foreclosed_loans": (delivery_jobs, merge.NEWLY_FORECLOSED_LOANS_SQL),
    "acquisition_restatement_diff": (delivery_jobs, merge.ACQUISITION_RESTATEMENT_DIFF_SQL),
    "refresh_training_table": (jobs, merge.REFRESH_TRAINING_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, sf001, name):
    module, sql = CASES[name]
    df = getattr(module, f"run_{name}")(spark, sf001)
    assert_same(df, duck, sql)
