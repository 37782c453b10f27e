"""Projection of delinquency states from the observed month-to-month moves."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import is_foreclosure, whole_number
from loanscope.operators.history import with_month

BUCKETS = ["0", "1", "2", "3", "4", "5", "6+"]
STATES = [*BUCKETS, "foreclosed", "closed"]
MONTHS_AHEAD = 12


def loan_states(performance: DataFrame) -> DataFrame:
    """id, month and state: a delinquency bucket, 'foreclosed' or 'closed'; loan-months without one are left out."""
    status = F.col("status")
    return (
        with_month(performance)
        .where("id is not null and month is not null")
        .groupBy("id", "month")
        .agg(
            F.max(whole_number("delinquency_status")).alias("status"),
            F.bool_or(is_foreclosure("foreclosure_date")).alias("foreclosed"),
            F.bool_or(is_foreclosure("zero_balance_code")).alias("closed"),
        )
        .select(
            "id",
            "month",
            F.when(F.col("foreclosed"), "foreclosed")
            .when(F.col("closed"), "closed")
            .when(status >= 6, "6+")
            .otherwise(status.cast("string"))
            .alias("state"),
        )
        .where("state is not null")
    )


def moves(states: DataFrame) -> DataFrame:
    """loans by state, the state a month later (null if unknown) and whether the month is the latest; few rows."""
    by_loan = Window.partitionBy("id").orderBy("month")
    follows = F.lead("month").over(by_loan) == F.add_months("month", 1)
    found = states.select("month", "state", F.when(follows, F.lead("state").over(by_loan)).alias("next"))
    return found.groupBy("month", "state", "next").agg(F.count("*").alias("loans"))


def project(start: np.ndarray, counts: np.ndarray, months: int = MONTHS_AHEAD) -> list[np.ndarray]:
    """Shares of the states now and after each month; ended loans, and states never left, keep theirs."""
    rates = np.eye(len(STATES))
    for a in range(len(BUCKETS)):
        if counts[a].sum():
            rates[a] = counts[a] / counts[a].sum()
    shares = [start / start.sum()]
    for _ in range(months):
        shares.append(shares[-1] @ rates)
    return shares


def delinquency_forecast(performance: DataFrame) -> DataFrame:
    """How the loans running in the latest month will spread over the states in the next twelve.

    The history is folded to counts per month and move on the cluster; the
    nine-by-nine matrix is then multiplied here.
    """
    spark = performance.sparkSession
    start, counts = np.zeros(len(STATES)), np.zeros((len(STATES), len(STATES)))
    latest = with_month(performance).agg(F.max("month")).first()[0]
    for row in moves(loan_states(performance)).collect():
        place = STATES.index(row.state)
        if row.next is not None:
            counts[place, STATES.index(row.next)] += row.loans
        if row.month == latest and row.state in BUCKETS:
            start[place] += row.loans
    rows = []
    if start.any():
        shares = enumerate(project(start, counts))
        rows = [(ahead, state, float(s)) for ahead, found in shares for state, s in zip(STATES, found)]
    return spark.createDataFrame(rows, "months_ahead int, state string, share double")
