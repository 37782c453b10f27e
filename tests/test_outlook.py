"""Forecasts, risk profiles, sketches and model reports against plain calculations."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.functions.columns import month_start
from loanscope.operators import forecast, profiles
from loanscope.plans import jobs, modeling, reports
from loanscope.sources.tables import load_tables


def test_forecast_multiplies_the_observed_moves(spark):
    # Made-up history: (loan, month of 2016, status, foreclosure date, code).
    rows = [(1, 1, "0", None, None), (1, 2, "1", None, None), (1, 3, "0", None, None), (2, 1, "0", " ", None)]
    rows += [(2, 2, "0", None, ""), (2, 3, "1", None, None), (3, 2, "1", None, None), (3, 3, "2", "03/2016", "09")]
    rows += [(4, 1, "0", None, None), (4, 2, "0", None, "01"), (5, 3, "X", None, None), (6, 3, "7", None, None)]
    history = spark.createDataFrame(
        [(i, f"{m:02d}/2016", s, f, c) for i, m, s, f, c in rows],
        "id bigint, reporting_period string, delinquency_status string, foreclosure_date string, zero_balance_code string",
    )
    found = defaultdict(dict)
    for r in forecast.delinquency_forecast(history).collect():
        found[r.months_ahead][r.state] = r.share
    rates = np.eye(9)
    rates[0] = [1 / 4, 2 / 4, 0, 0, 0, 0, 0, 0, 1 / 4]  # 0-1, 0-0, 0-1 and 0-closed
    rates[1] = [1 / 2, 0, 0, 0, 0, 0, 0, 1 / 2, 0]
    shares = np.array([1, 1, 0, 0, 0, 0, 1, 0, 0]) / 3
    for ahead in range(13):
        assert [found[ahead][s] for s in forecast.STATES] == pytest.approx(shares.tolist())
        shares = shares @ rates
    assert forecast.delinquency_forecast(history.limit(0)).count() == 0


def test_profiles_equal_a_count_of_all_attribute_sets(spark, sf001):
    t = load_tables(spark, sf001)
    counts, foreclosed = Counter(), Counter()
    for row in profiles.loan_profiles(t.acquisition, t.performance).collect():
        for size in range(1, len(row["items"]) + 1):
            for part in combinations(row["items"], size):
                counts["|".join(part)] += row.loans
                foreclosed["|".join(part)] += row.foreclosed
    total = profiles.loan_profiles(t.acquisition, t.performance).agg(F.sum("foreclosed")).first()[0]
    expected = {p: (p.count("|") + 1, n, counts[p], n / counts[p]) for p, n in foreclosed.items() if 10 * n >= total}
    assert {r[0]: tuple(r[1:]) for r in reports.run_frequent_risk_profiles(spark, sf001).collect()} == expected


def test_quarters_from_sketches_are_close_to_exact_counts(spark, sf001):
    history = load_tables(spark, sf001).performance.select("id", month_start("reporting_period").alias("m")).where("m is not null")
    exact = history.groupBy(F.trunc("m", "quarter").alias("q")).agg(F.count_distinct("id").alias("n"), F.count_distinct("m").alias("months"))
    found = {r.quarter: r for r in jobs.run_stored_distinct_loan_sketches(spark, sf001).collect()}
    assert len(found) == exact.count()
    for row in exact.collect():
        assert found[row.q].months == row.months
        assert abs(found[row.q].loans_estimate - row.n) <= 0.05 * row.n


def test_calibrated_probabilities_never_fall_and_keep_the_mean(spark, sf001):
    rows = sorted(modeling.run_calibrated_probabilities(spark, sf001).collect(), key=lambda r: r.probability)
    assert all(a.calibrated_probability <= b.calibrated_probability + 1e-12 for a, b in zip(rows, rows[1:]))
    known = [r for r in rows if r.part == "calibration"]
    assert np.mean([r.calibrated_probability for r in known]) == pytest.approx(np.mean([r.foreclosure_status for r in known]))

    def error(part, column):
        """Expected against observed foreclosures, by tenths of the loans."""
        chosen = [r for r in rows if r.part == part]
        tenths = np.array_split(np.arange(len(chosen)), 10)
        return sum(abs(sum(chosen[i][column] - chosen[i].foreclosure_status for i in t)) for t in tenths)

    assert error("test", "calibrated_probability") < error("test", "probability") * 1.2


def test_contributions_add_up_to_the_score(spark, sf001):
    loans, same = defaultdict(list), set()
    for r in jobs.run_explain_delivery_scores(spark, sf001).collect():
        loans[r.source_file, r.line_no].append(r)
    for rows in loans.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 19))
        assert sorted(rows, key=lambda r: (-r.contribution, r.feature)) == rows
        p = rows[0].probability
        if 1e-9 < p < 1 - 1e-9:
            same.add(round(math.log(p / (1 - p)) - sum(r.contribution for r in rows), 4))
    assert max(same) - min(same) < 1e-3


def test_stored_summary_is_the_same_after_a_rerun(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    runs = [jobs.portfolio_summary_job(t.performance, t.delivery_lines, f"{scratch}/summary").collect() for _ in range(2)]
    assert sorted(runs[0]) == sorted(runs[1])


def test_expected_losses_and_early_warnings_are_stored_with_their_totals(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    paths = jobs.expected_loss_job(spark, t.acquisition, t.performance, f"{scratch}/losses")
    rows = spark.read.parquet(paths["loans"]).collect()
    assert len({r.id for r in rows}) == len(rows) > 0
    assert spark.read.parquet(paths["total"]).first().expected_loss == pytest.approx(sum(r.expected_loss or 0 for r in rows))
    paths = jobs.early_warning_job(t.acquisition, t.performance, f"{scratch}/warnings")
    assert spark.read.parquet(paths["metrics"]).first().test_auc > 0.55
    assert {r.part for r in spark.read.parquet(paths["scores"]).select("part").distinct().collect()} == {"test", "current"}
