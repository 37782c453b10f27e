"""Reports that compare delivered raw files with the consolidated tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import deliveries, merge
from loanscope.sources.tables import load_tables


def run_delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_file_report(load_tables(spark, data_dir).delivery_lines)


def run_newly_foreclosed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return merge.newly_foreclosed_loans(t.acquisition, t.performance, t.delivery_lines)


def run_acquisition_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return merge.acquisition_restatement_diff(t.acquisition, t.delivery_lines)
