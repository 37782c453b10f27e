"""Portfolio, history, rate, loss and data-quality reports over the
consolidated tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import (
    approx,
    forecast,
    history,
    linkage,
    loan_months,
    losses,
    past_states,
    profiles,
    quality,
    rates,
    survival,
)
from loanscope.sources.tables import load_tables


def run_history_rows_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_rows_per_loan(load_tables(spark, data_dir).performance)


def run_loan_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.loan_history_summary(load_tables(spark, data_dir).performance)


def run_latest_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_loan_status(load_tables(spark, data_dir).performance)


def run_monthly_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_portfolio_summary(load_tables(spark, data_dir).performance)


def run_delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.delinquency_roll_rates(load_tables(spark, data_dir).performance)


def run_delinquency_to_foreclosure_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.delinquency_to_foreclosure_lag(load_tables(spark, data_dir).performance)


def run_duplicate_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.duplicate_history_keys(load_tables(spark, data_dir).performance)


def run_top_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.top_history_ids(load_tables(spark, data_dir).performance)


def run_modified_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.modified_loans(load_tables(spark, data_dir).performance)


def run_servicer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.servicer_transfers(load_tables(spark, data_dir).performance)


def run_loan_age_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return history.loan_age_mismatches(t.acquisition, t.performance)


def run_foreclosure_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.foreclosure_rate_by_vintage(t.acquisition, t.performance)


def run_foreclosure_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.foreclosure_rate_by_state(t.acquisition, t.performance)


def run_foreclosure_rate_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.foreclosure_rate_by_seller(t.acquisition, t.performance)


def run_foreclosure_rate_by_credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.foreclosure_rate_by_credit_band(t.acquisition, t.performance)


def run_foreclosure_rate_by_ltv_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.foreclosure_rate_by_ltv_band(t.acquisition, t.performance)


def run_foreclosure_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.foreclosure_rate_by_segment(t.acquisition, t.performance)


def run_prepayment_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.prepayment_rate_by_vintage(t.acquisition, t.performance)


def run_months_to_foreclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.months_to_foreclosure(t.acquisition, t.performance)


def run_cumulative_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.cumulative_default_curve(t.acquisition, t.performance)


def run_state_monthly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.state_monthly_delinquency(t.acquisition, t.performance)


def run_balance_runoff_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.balance_runoff_by_vintage(t.acquisition, t.performance)


def run_loss_severity_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.loss_severity_per_loan(load_tables(spark, data_dir).performance)


def run_loss_severity_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return losses.loss_severity_by_vintage(t.acquisition, t.performance)


def run_duplicate_acquisition_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_acquisition_ids(load_tables(spark, data_dir).acquisition)


def run_orphan_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.orphan_history_ids(t.acquisition, t.performance)


def run_loans_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.loans_without_history(t.acquisition, t.performance)


def run_column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.column_null_profile({"acquisition": t.acquisition, "performance": t.performance})


def run_malformed_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.malformed_date_values({"acquisition": t.acquisition, "performance": t.performance})


def run_seller_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.seller_name_normalization(load_tables(spark, data_dir).acquisition)


def run_preview_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_loans(load_tables(spark, data_dir).acquisition)


def run_train_test_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.train_test_membership(load_tables(spark, data_dir).acquisition)


def run_approx_distinct_loans_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_loans_by_month(load_tables(spark, data_dir).performance)


def run_approx_credit_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_credit_score_quantiles(load_tables(spark, data_dir).acquisition)


def run_approx_balance_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_balance_quantiles_by_state(load_tables(spark, data_dir).acquisition)


def run_loss_severity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return losses.loss_severity_by_state(t.acquisition, t.performance)


def run_early_payment_defaults_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rates.early_payment_defaults_by_vintage(t.acquisition, t.performance)


def run_delinquency_roll_rates_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return history.delinquency_roll_rates_by_vintage(t.acquisition, t.performance)


def run_delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_months.delinquency_spells(load_tables(spark, data_dir).performance)


def run_missing_history_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return loan_months.missing_history_months(t.performance, t.delivery_lines)


def run_competing_risk_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return survival.competing_risk_curves(t.acquisition, t.performance)


def run_loan_status_as_of_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return past_states.loan_status_as_of_delivery(t.performance, t.delivery_lines)


def run_delinquency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.delinquency_forecast(load_tables(spark, data_dir).performance)


def run_frequent_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.frequent_risk_profiles(t.acquisition, t.performance)


def run_loan_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return linkage.link_records(t.servicer_tape, t.acquisition)
