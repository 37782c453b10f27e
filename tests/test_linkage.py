"""Tape entries and their loans, made up for the test."""

import random
from collections import Counter

import pytest

from loanscope.operators.linkage import FIELDS, link_records
from loanscope.schemas import ACQUISITION_COLUMNS

SCHEMA = {"interest_rate": "double", "balance": "bigint", "loan_term": "int", "ltv": "int", "borrower_credit_score": "int"}


def made_up_loan(rng):
    return {
        "seller": rng.choice(["A Bank", "B Bank", "C Bank", "OTHER"]),
        "interest_rate": rng.randint(20, 60) / 8,
        "balance": rng.randint(50, 500) * 1000,
        "loan_term": rng.choice([360, 360, 180]),
        "origination_date": f"{rng.randint(1, 12):02d}/{rng.randint(2004, 2016)}",
        "ltv": rng.randint(40, 97),
        "borrower_credit_score": rng.randint(600, 820),
        "property_type": rng.choice(["SF", "PU", "CO"]),
        "property_state": rng.choice(["CA", "TX", "NY", "FL"]),
        "zip": f"{rng.randint(1, 999):03d}",
    }


@pytest.fixture(scope="module")
def linked(spark, sf001):
    rng = random.Random(8)
    loans = {i: made_up_loan(rng) for i in range(1, 801)}
    tape = {}
    for entry in range(1, 501):
        row = dict(loans[entry] if entry <= 400 else made_up_loan(rng))
        other = made_up_loan(rng)
        for field in rng.sample(FIELDS, rng.choice([0, 0, 1, 1, 2])):
            row[field] = rng.choice([other[field], None])
        tape[entry] = row | {"seller": row["seller"] and f" {row['seller'].lower()} "}
    ddl = ", ".join(f"{f} {SCHEMA.get(f, 'string')}" for f in FIELDS)
    entries = spark.createDataFrame([(i, *row.values()) for i, row in tape.items()], f"tape_id bigint, {ddl}")
    acquired = spark.createDataFrame([(i, *row.values(), "Acquisition_2016Q1_000.txt") for i, row in loans.items()], f"id bigint, {ddl}, source_file string")
    columns = dict(spark.read.parquet(f"{sf001}/acquisition.parquet").dtypes)
    missing = [f"cast(null as {columns[c]}) as {c}" for c in ACQUISITION_COLUMNS if c not in acquired.columns]
    return loans, tape, link_records(entries, acquired.selectExpr("*", *missing)).collect()


def agreeing(entry, loan):
    def plain(value):
        return value.strip().upper() if isinstance(value, str) else value

    return sum(entry[f] is not None and plain(entry[f]) == plain(loan[f]) for f in FIELDS)


def test_entries_find_their_loans(linked):
    loans, tape, rows = linked
    assert sorted(r.tape_id for r in rows) == sorted(tape)
    right = Counter("right" if r.id == (r.tape_id if r.tape_id <= 400 else None) else "wrong" for r in rows)
    assert right["right"] >= 490
    assert all((r.id is None) == (r.match_probability is None) for r in rows)
    assert all(0.5 <= r.match_probability <= 1 for r in rows if r.id is not None)


def test_clear_cases_are_never_missed(linked):
    loans, tape, rows = linked
    for row in rows:
        agreed = {i: agreeing(tape[row.tape_id], loan) for i, loan in loans.items()}
        (best, most), (_, second) = Counter(agreed).most_common(2)
        if most >= 9 and second <= 6:
            assert row.id == best
        assert row.id is None or agreed[row.id] >= 5
