"""Reports that follow each loan from month to month.

History is folded to one row per loan and month before any window runs, so a
loan's window holds at most one row per calendar month, however many rows the
mis-keyed id carries.  Rows without an id or a readable month are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import is_foreclosure, months_between_starts, whole_number
from loanscope.operators import sql_text as q
from loanscope.operators.history import with_month
from loanscope.operators.merge import (
    MERGE_PERFORMANCE_HISTORY_SQL,
    consolidated_winners,
    consolidated_winners_sql,
    delivered_history,
)

SERIOUS = 2  # months past due from which a loan counts as seriously delinquent


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def _loan_months(performance: DataFrame) -> DataFrame:
    """id, month, status (null if unknown), balance and foreclosed, one row per loan-month."""
    return (
        with_month(performance)
        .where(F.col("id").isNotNull() & F.col("month").isNotNull())
        .groupBy("id", "month")
        .agg(
            F.max(whole_number("delinquency_status")).alias("status"),
            F.min("balance").alias("balance"),
            F.bool_or(is_foreclosure("foreclosure_date")).alias("foreclosed"),
        )
    )


def delinquency_spells(performance: DataFrame) -> DataFrame:
    """Unbroken runs of delinquent months per loan, and how each ended.

    A run ends in foreclosure if one is reported in any of its months, is
    cured if the loan is current in the month after, and is open otherwise.
    """
    by_loan = Window.partitionBy("id").orderBy("month")
    known = _loan_months(performance).where(F.col("status").isNotNull())
    follows = F.lead("month").over(by_loan) == F.add_months("month", 1)
    late = known.withColumn("cured", follows & (F.lead("status").over(by_loan) == 0)).where(F.col("status") >= 1)
    # Within a run, the month's number and the row's number grow together.
    run = _month_number(F.col("month")) - F.row_number().over(by_loan)
    return (
        late.withColumn("run", run)
        .groupBy("id", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.max("status").alias("worst_status"),
            F.when(F.bool_or("foreclosed"), "foreclosed")
            .when(F.max_by("cured", "month"), "cured")
            .otherwise("open")
            .alias("outcome"),
        )
        .drop("run")
    )


_MONTHS_SQL = f"""
m AS (
  SELECT id, month, max(st) AS status, min(balance) AS balance, bool_or(fc) AS fc FROM (
    SELECT id, {q.month_start('reporting_period')} AS month, balance,
           {q.whole_number('delinquency_status')} AS st, {q.is_foreclosure()} AS fc FROM performance) x
  WHERE id IS NOT NULL AND month IS NOT NULL GROUP BY id, month
)"""

DELINQUENCY_SPELLS_SQL = f"""
WITH {_MONTHS_SQL}, d AS (
  SELECT * FROM m WHERE status >= 1
), starts AS (
  SELECT id, month FROM d WHERE NOT EXISTS (
    SELECT 1 FROM d p WHERE p.id = d.id AND p.month = d.month - INTERVAL 1 MONTH)
), stops AS (
  SELECT id, month FROM d WHERE NOT EXISTS (
    SELECT 1 FROM d n WHERE n.id = d.id AND n.month = d.month + INTERVAL 1 MONTH)
), spells AS (
  SELECT a.id, a.month AS first_month, min(z.month) AS last_month
  FROM starts a JOIN stops z ON a.id = z.id AND z.month >= a.month GROUP BY ALL
)
SELECT s.id, first_month, last_month, {q.months_between('last_month', 'first_month')} + 1 AS months,
       max(d.status) AS worst_status,
       CASE WHEN bool_or(d.fc) THEN 'foreclosed' WHEN max(n.status) = 0 THEN 'cured' ELSE 'open' END AS outcome
FROM spells s JOIN d ON d.id = s.id AND d.month BETWEEN first_month AND last_month
LEFT JOIN m n ON n.id = s.id AND n.month = last_month + INTERVAL 1 MONTH
GROUP BY s.id, first_month, last_month
"""


def missing_history_months(performance: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Runs of months that lie inside a loan's merged history but have no row.

    A merge replaces rows but removes no loan-month, so those of both sources
    together are the merged history's.
    """
    both = performance.select("id", "reporting_period").unionByName(
        delivered_history(delivery_lines).select("id", "reporting_period")
    )
    reported = with_month(both).where(F.col("id").isNotNull() & F.col("month").isNotNull())
    reported = reported.select("id", "month").distinct()
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    return (
        reported.withColumn("next", following)
        .withColumn("months", months_between_starts(F.col("next"), F.col("month")) - 1)
        .where("months > 0")
        .select(
            "id",
            F.add_months("month", 1).alias("first_missing"),
            F.add_months("next", -1).alias("last_missing"),
            "months",
        )
    )


MISSING_HISTORY_MONTHS_SQL = f"""
WITH h AS (
  SELECT DISTINCT id, {q.month_start('reporting_period')} AS month FROM ({MERGE_PERFORMANCE_HISTORY_SQL}) x
), g AS (
  SELECT id, month, lead(month) OVER (PARTITION BY id ORDER BY month) AS next
  FROM h WHERE id IS NOT NULL AND month IS NOT NULL
)
SELECT id, CAST(month + INTERVAL 1 MONTH AS DATE) AS first_missing,
       CAST(next - INTERVAL 1 MONTH AS DATE) AS last_missing, {q.months_between('next', 'month')} - 1 AS months
FROM g WHERE {q.months_between('next', 'month')} > 1
"""


def early_warning_panel(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Each healthy loan-month, and whether serious trouble follows within a year.

    Serious trouble is a delinquency of `SERIOUS` months or more, or a
    foreclosure.  The outcome is null where none was seen but the history
    ends before the year does.
    """
    by_loan = Window.partitionBy("id").orderBy("number")
    bad = F.coalesce(F.col("status") >= SERIOUS, F.lit(False)) | F.col("foreclosed")
    months = (
        _loan_months(performance)
        .withColumn("number", _month_number(F.col("month")))
        .withColumn("bad", bad.cast("int"))
        .withColumn("worst_status_12m", F.max("status").over(by_loan.rangeBetween(-11, 0)))
        .withColumn("bad_next", F.max("bad").over(by_loan.rangeBetween(1, 12)))
        .where("bad = 0")
    )
    latest = with_month(performance).agg(F.max("month")).scalar()
    observed = F.add_months("month", 12) <= latest
    loans = consolidated_winners(acquisition).select("id", "borrower_credit_score", "ltv", "dti")
    return months.join(loans.hint("merge"), "id", "left").select(
        "id",
        "month",
        F.col("status").alias("delinquency_status"),
        "balance",
        "worst_status_12m",
        "borrower_credit_score",
        "ltv",
        "dti",
        F.when(F.col("bad_next") == 1, 1).when(observed, 0).alias("bad_within_12m"),
    )


EARLY_WARNING_PANEL_SQL = f"""
WITH {_MONTHS_SQL}, b AS (
  SELECT *, CAST(coalesce(status >= {SERIOUS}, false) OR fc AS INT) AS bad FROM m
), w AS (
  SELECT *, max(status) OVER (PARTITION BY id ORDER BY month
              RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW) AS worst,
            max(bad) OVER (PARTITION BY id ORDER BY month
              RANGE BETWEEN INTERVAL 1 MONTH FOLLOWING AND INTERVAL 12 MONTH FOLLOWING) AS bad_next
  FROM b
), l AS (
  {consolidated_winners_sql()}
)
SELECT w.id, w.month, w.status AS delinquency_status, w.balance, w.worst AS worst_status_12m,
       l.borrower_credit_score, l.ltv, l.dti,
       CASE WHEN bad_next = 1 THEN 1
            WHEN w.month + INTERVAL 12 MONTH <= (SELECT max({q.month_start('reporting_period')}) FROM performance)
            THEN 0 END AS bad_within_12m
FROM w LEFT JOIN l ON l.id = w.id WHERE bad = 0
"""
