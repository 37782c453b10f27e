"""Tables of one row per loan grow with the loans, so joins shuffle them and never send them whole to every task."""

import pytest

from loanscope.operators import history, labels, merge, past_states, portfolio, profiles, quality, rates
from loanscope.sources.tables import load_tables

JOINS = {
    "profiles": lambda t: profiles.loan_profiles(t.acquisition, t.performance),
    "merge": lambda t: merge.merge_performance_history(t.performance, t.delivery_lines),
    "summary": lambda t: portfolio.updated_figures(portfolio.monthly_figures(t.performance), t.performance, t.performance),
    "training": lambda t: labels.annotate_training_table(t.acquisition, t.performance),
    "age": lambda t: history.loan_age_mismatches(t.acquisition, t.performance),
    "runoff": lambda t: rates.balance_runoff_by_vintage(t.acquisition, t.performance),
    "orphans": lambda t: quality.orphan_history_ids(t.acquisition, t.performance),
    "known": lambda t: past_states.loan_status_as_of_delivery(t.performance, t.delivery_lines),
    "states": lambda t: rates.state_monthly_delinquency(t.acquisition, t.performance),
}


@pytest.mark.parametrize("name", JOINS)
def test_loans_are_not_broadcast(spark, sf001, name):
    plan = JOINS[name](load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "BroadcastHashJoin" not in plan


def test_exact_repeats_are_told_from_other_rows(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("a", "", 0.0), ("a", None, None), ("a", None, None)]
    found = spark.createDataFrame(rows, "x string, y string, z double")
    assert found.select(history.row_digest(found)).distinct().count() == found.distinct().count() == 4
