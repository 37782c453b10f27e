"""Drift, backtest and tuning on loans made up for the test."""

import math
import random

from loanscope.model import validation
from loanscope.schemas import ACQUISITION_FIELDS, CATEGORICAL_FEATURES, DATE_PART_COLUMNS, FEATURE_ORDER, LABEL

SCHEMA = ", ".join(f"{n} {k}" for n, k in ACQUISITION_FIELDS + [(c, "int") for c in [*DATE_PART_COLUMNS, LABEL]])


def loans(spark, n, seed, years=(2010,)):
    """Loans whose foreclosure mostly follows from the credit score."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        row = {name: "0" if kind == "string" else 0 for name, kind in ACQUISITION_FIELDS}
        row |= dict.fromkeys(DATE_PART_COLUMNS, 0)
        score = rng.randrange(500 + 10 * seed, 800)
        row |= {
            "id": i,
            "channel": rng.choice("RBC"),
            "seller": rng.choice(["Ä", " a", "a"]),
            "interest_rate": rng.randrange(20, 40) / 8,
            "ltv": rng.choice([60, 80, 80, 80, 97]),
            "borrower_credit_score": score,
            "origination_year": years[i % len(years)],
            LABEL: int(score + rng.gauss(0, 30) < 600),
        }
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, SCHEMA)


def stability_index(old, new, numeric):
    """The index from its definition, value by value."""
    if numeric:
        ranked = sorted(map(float, old))
        edges = {ranked[math.ceil(k * len(old) / 10) - 1] for k in range(1, 10)}
        old, new = ([sum(e < float(v) for e in edges) for v in side] for side in (old, new))
    total = 0
    for group in {*old, *new}:
        p, q = (max(side.count(group) / len(side), 0.0001) for side in (old, new))
        total += (q - p) * math.log(q / p)
    return total


def test_drift_matches_definition(spark):
    old, new = loans(spark, 137, 1), loans(spark, 41, 5)
    found = {r.feature: r for r in validation.input_drift(old, new).collect()}
    assert sorted(found) == sorted(FEATURE_ORDER)
    before, after = old.toPandas(), new.toPandas()
    for name, row in found.items():
        expected = stability_index(before[name].tolist(), after[name].tolist(), name not in CATEGORICAL_FEATURES)
        assert (row.old_rows, row.new_rows) == (137, 41)
        assert abs(row.psi - expected) < 1e-9, name


def test_drift_without_rows_on_a_side(spark):
    old = loans(spark, 5, 1)
    for one, other, sizes in [(old, old.limit(0), (5, 0)), (old.limit(0), old, (0, 5)), (old.limit(0), old.limit(0), (0, 0))]:
        rows = validation.input_drift(one, other).collect()
        assert len(rows) == len(FEATURE_ORDER)
        assert {(r.old_rows, r.new_rows, r.psi) for r in rows} == {(*sizes, None)}


def test_backtest_learns_from_earlier_years_only(spark):
    table = loans(spark, 300, 1, years=(0, 2010, 2011))
    again = table.where("id = 1").replace(2010, 2011, ["origination_year"])
    one_class = table.where(f"origination_year = 2010 and {LABEL} = 0").replace(2010, 2012, ["origination_year"])
    found = validation.out_of_time(table.union(again).union(one_class)).collect()
    assert [r.test_year for r in found] == [2011, 2012]
    assert (found[0].n_train, found[0].n_test) == (99, 101)
    assert found[0].auc_score > 0.85
    # Loans tested in 2012 are no training rows of that year.
    assert found[1].test_positives == 0 and found[1].auc_score is None
    assert found[1].n_train == 201 - found[1].n_test - again.where(f"{LABEL} = 0").count()


def test_backtest_of_one_year_is_empty(spark):
    assert validation.out_of_time(loans(spark, 10, 1)).count() == 0
    assert validation.out_of_time(loans(spark, 10, 1).limit(0)).count() == 0


def test_tuning_chooses_the_best_candidate(spark):
    found = validation.tune(loans(spark, 400, 1), (0.0, 0.1)).collect()
    chosen = [r for r in found if r.chosen]
    assert [r.reg_param for r in found] == [0.0, 0.1] and len(chosen) == 1
    assert chosen[0].cv_auc == max(r.cv_auc for r in found) > 0.85
    assert chosen[0].test_auc > 0.85
    assert all(r.test_auc is None for r in found if not r.chosen)


def test_tuning_without_foreclosures(spark):
    found = validation.tune(loans(spark, 30, 1).replace(1, 0, [LABEL])).collect()
    assert [(r.cv_auc, r.chosen, r.test_auc) for r in found] == [(None, False, None)] * 4
