"""Jobs without an exact SQL statement, checked against brute-force versions."""

import math

from loanscope.plans import jobs, modeling, reports


def test_distinct_loans_estimate_within_five_percent(spark, duck, sf001):
    from loanscope.operators.sql_text import month_start

    est = {r.month: r.loans_estimate for r in reports.run_approx_distinct_loans_by_month(spark, sf001).collect()}
    exact = dict(
        duck.execute(
            f"SELECT {month_start('reporting_period')} AS m, count(DISTINCT id) FROM performance "
            "WHERE m IS NOT NULL GROUP BY m"
        ).fetchall()
    )
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n, (m, est[m], n)


def _rank_ok(values, q, estimate):
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    target = math.ceil(q * n)
    lo = values.index(estimate) + 1
    hi = n - values[::-1].index(estimate)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_credit_score_quantiles_within_rank_error(spark, duck, sf001):
    from loanscope.operators.sql_text import vintage_year

    out = reports.run_approx_credit_score_quantiles(spark, sf001).collect()
    rows = duck.execute(
        f"SELECT {vintage_year()} AS v, borrower_credit_score FROM acquisition "
        "WHERE borrower_credit_score IS NOT NULL"
    ).fetchall()
    by_vintage = {}
    for v, s in rows:
        by_vintage.setdefault(v, []).append(s)
    assert {r.vintage for r in out} == set(by_vintage)
    for r in out:
        vals = by_vintage[r.vintage]
        assert r.scores == len(vals)
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, est), (r.vintage, q, est)


def test_balance_quantiles_within_rank_error(spark, duck, sf001):
    out = reports.run_approx_balance_quantiles_by_state(spark, sf001).collect()
    rows = duck.execute(
        "SELECT upper(trim(property_state)), balance FROM acquisition WHERE balance IS NOT NULL"
    ).fetchall()
    by_state = {}
    for s, b in rows:
        by_state.setdefault(s, []).append(b)
    assert {r.property_state for r in out} == set(by_state)
    for r in out:
        vals = by_state[r.property_state]
        assert r.loans_rows == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.99, r.p99)


def test_new_deliveries_scored_by_the_saved_model(spark, sf001):
    from loanscope.operators import deliveries
    from loanscope.sources.tables import load_tables

    scored = jobs.run_score_new_deliveries(spark, sf001)
    lines = deliveries.assemble_raw_deliveries(load_tables(spark, sf001).delivery_lines)
    assert scored.count() == lines.count()
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert scored.where("(probability > 0.5) <> (prediction = 1.0)").count() == 0
    # The same rows scored by a freshly fitted in-memory model agree closely.
    frame, model = modeling.fitted(spark, modeling.training_table(spark, sf001))
    fresh = {(r.source_file, r.line_no): r.probability
             for r in jobs.score_loans(model, lines, ["source_file", "line_no", "id"]).collect()}
    saved = {(r.source_file, r.line_no): r.probability for r in scored.collect()}
    assert fresh.keys() == saved.keys()
    assert max(abs(fresh[k] - saved[k]) for k in fresh) < 1e-6


def test_date_parts_comparison_uses_the_same_split(spark, sf001):
    from loanscope.model.features import with_split

    row = modeling.run_date_parts_auc_comparison(spark, sf001).first()
    n_test = with_split(modeling.training_table(spark, sf001)).where("NOT is_train").count()
    assert row.n_test == n_test
    assert 0.5 < row.auc_base <= 1 and 0.5 < row.auc_with_dates <= 1


def test_coefficients_name_every_position(spark, sf001):
    coefs = modeling.run_fit_foreclosure_model(spark, sf001).collect()
    positions = sorted(r.position for r in coefs)
    assert positions == list(range(-1, len(coefs) - 1))
    assert any(r.term.startswith("channel=") for r in coefs)
    assert all(math.isfinite(r.coefficient) for r in coefs)
