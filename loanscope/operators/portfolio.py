"""Stored monthly figures that are kept up to date or combined without reading the history again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import month_start
from loanscope.operators import sql_text as q
from loanscope.operators.history import distinct_loan_months
from loanscope.operators.merge import MERGE_PERFORMANCE_HISTORY_SQL

FIGURES = ["loans", "history_rows", "total_balance", "loans_60_plus", "loans_foreclosing"]
SKETCH_BITS = 14  # a sketch has 2**14 registers, a standard error under 1 %


def monthly_figures(history: DataFrame) -> DataFrame:
    """The portfolio's figures per month, with an exact decimal balance.

    Every figure is a sum over loan-months, so figures of separate sets of
    loan-months can be added and taken away.
    """
    per_loan = distinct_loan_months(history).groupBy("month", "id").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("balance").cast("decimal(30,6)")).alias("balance"),
        F.max("d60").alias("late"),
        F.max("fc").alias("foreclosing"),
    )
    named = F.col("id").isNotNull()
    return per_loan.groupBy("month").agg(
        F.count("id").alias("loans"),
        F.sum("rows").alias("history_rows"),
        F.sum("balance").cast("decimal(38,6)").alias("total_balance"),
        F.count_if(named & (F.col("late") == 1)).alias("loans_60_plus"),
        F.count_if(named & (F.col("foreclosing") == 1)).alias("loans_foreclosing"),
    )


def updated_figures(stored: DataFrame, performance: DataFrame, winners: DataFrame) -> DataFrame:
    """`stored` figures of `performance` after its loan-months in `winners` are replaced.

    `winners` holds the delivered rows that count.  Of the history only the
    loan-months they restate are folded again, to take back what they added.
    """
    changed = winners.select("id", month_start("reporting_period").alias("month")).dropna().distinct()
    month = month_start("reporting_period")
    restated = performance.withColumn("month", month).join(changed.hint("merge"), ["id", "month"], "left_semi").drop("month")
    taken = monthly_figures(restated).select("month", *[(-F.col(c)).alias(c) for c in FIGURES])
    parts = stored.unionByName(monthly_figures(winners)).unionByName(taken)
    # A month without any balance has none, as opposed to one of 0.
    sums = [F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in FIGURES]
    return parts.groupBy("month").agg(*sums).where("history_rows > 0")


def as_summary(figures: DataFrame) -> DataFrame:
    return figures.withColumn("total_balance", F.col("total_balance").cast("double"))


INCREMENTAL_PORTFOLIO_SUMMARY_SQL = f"""
WITH d AS (
  SELECT DISTINCT *, {q.month_start('reporting_period')} AS month FROM ({MERGE_PERFORMANCE_HISTORY_SQL}) m
)
SELECT month, count(DISTINCT id) AS loans, count(*) AS history_rows, {q.exact_sum('balance')} AS total_balance,
       count(DISTINCT CASE WHEN {q.whole_number('delinquency_status')} >= 2 THEN id END) AS loans_60_plus,
       count(DISTINCT CASE WHEN {q.is_foreclosure()} THEN id END) AS loans_foreclosing
FROM d WHERE month IS NOT NULL GROUP BY month
"""


def monthly_loan_sketches(performance: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of the distinct loans of each month; its size does not grow with them."""
    return (
        performance.select("id", month_start("reporting_period").alias("month"))
        .where("month is not null")
        .groupBy("month")
        .agg(F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("sketch"))
    )


def quarterly_distinct_loans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct loans per calendar quarter, from the months' sketches alone."""
    return (
        sketches.groupBy(F.trunc("month", "quarter").alias("quarter"))
        .agg(F.count("*").cast("int").alias("months"), F.hll_union_agg("sketch").alias("sketch"))
        .select("quarter", "months", F.hll_sketch_estimate("sketch").alias("loans_estimate"))
    )
