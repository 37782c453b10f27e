"""Physical plans: pushdown, pruning, no Python in the hot path, pre-aggregated joins."""

from loanscope.operators import history, labels, loan_months
from loanscope.sources.tables import load_tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_extract_prunes_and_pushes_filter(spark, sf001):
    perf = load_tables(spark, sf001).performance
    plan = plan_of(labels.foreclosure_events(perf))
    assert "PushedFilters: [IsNotNull(foreclosure_date)]" in plan
    assert "ReadSchema: struct<id:bigint,foreclosure_date:string>" in plan


def test_training_table_runs_without_python(spark, sf001):
    t = load_tables(spark, sf001)
    plan = plan_of(labels.annotate_training_table(t.acquisition, t.performance))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_rows_aggregate_map_side(spark, sf001):
    plan = plan_of(history.history_rows_per_loan(load_tables(spark, sf001).performance))
    assert "HashAggregate" in plan
    assert "ReadSchema: struct<id:bigint,reporting_period:string>" in plan


def test_roll_rates_scan_history_once(spark, sf001):
    plan = plan_of(history.delinquency_roll_rates(load_tables(spark, sf001).performance))
    assert plan.count("FileScan") == 1


def test_missing_months_move_only_loans_and_months(spark, sf001):
    t = load_tables(spark, sf001)
    plan = plan_of(loan_months.missing_history_months(t.performance, t.delivery_lines))
    assert "ReadSchema: struct<id:bigint,reporting_period:string>" in plan
    assert "servicer_name" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
