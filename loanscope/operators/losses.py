"""Liquidation losses of disposed loans.

A disposition row is a distinct history row whose zero-balance code marks a
short sale, foreclosure sale or note sale.  Costs and proceeds are money
text read as exact decimals, so totals do not drift with summation order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import exact_sum, read_money, trimmed_upper
from loanscope.operators import sql_text as q
from loanscope.operators.history import latest_loan_status, with_month
from loanscope.operators.labels import foreclosed_ids
from loanscope.operators.merge import consolidated_winners
from loanscope.operators.rates import loan_vintages
from loanscope.schemas import COST_COLUMNS, DISPOSITION_CODES, PROCEEDS_COLUMNS


def _money_sum(cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [read_money(c) for c in cols])


def disposition_rows(performance: DataFrame) -> DataFrame:
    """Distinct disposition rows with their balance, costs and proceeds."""
    rows = performance.where(F.trim(F.col("zero_balance_code")).isin(DISPOSITION_CODES)).dropDuplicates()
    return rows.select(
        "id",
        F.coalesce(F.col("balance"), F.lit(0.0)).alias("balance"),
        _money_sum(COST_COLUMNS).alias("costs"),
        _money_sum(PROCEEDS_COLUMNS).alias("proceeds"),
    )


def _severity(balance: Column, costs: Column, proceeds: Column) -> Column:
    return F.when(
        balance != 0,
        (balance + costs.cast("double") - proceeds.cast("double")) / balance,
    )


def loss_severity_per_loan(performance: DataFrame) -> DataFrame:
    """Per disposed loan: rows, defaulted balance, costs, proceeds and loss severity."""
    per_loan = disposition_rows(performance).groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("disposition_rows"),
        exact_sum("balance").alias("default_balance"),
        F.sum("costs").cast("decimal(20,2)").alias("costs"),
        F.sum("proceeds").cast("decimal(20,2)").alias("proceeds"),
    )
    return per_loan.withColumn(
        "severity", _severity(F.col("default_balance"), F.col("costs"), F.col("proceeds"))
    )


def _disposition_sql() -> str:
    costs = " + ".join(q.money(c) for c in COST_COLUMNS)
    proceeds = " + ".join(q.money(c) for c in PROCEEDS_COLUMNS)
    codes = ", ".join(f"'{c}'" for c in DISPOSITION_CODES)
    return f"""
SELECT id, coalesce(balance, 0.0) AS balance, {costs} AS costs, {proceeds} AS proceeds
FROM (SELECT DISTINCT * FROM performance WHERE trim(zero_balance_code) IN ({codes})) d
"""


LOSS_SEVERITY_PER_LOAN_SQL = f"""
WITH d AS ({_disposition_sql()}),
l AS (SELECT id, count(*)::BIGINT AS disposition_rows, {q.exact_sum('balance')} AS default_balance,
             CAST(sum(costs) AS DECIMAL(20,2)) AS costs, CAST(sum(proceeds) AS DECIMAL(20,2)) AS proceeds
      FROM d GROUP BY id)
SELECT *, CASE WHEN default_balance <> 0 THEN
  (default_balance + CAST(costs AS DOUBLE) - CAST(proceeds AS DOUBLE)) / default_balance END AS severity
FROM l
"""


def loss_severity_by_vintage(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Liquidation losses of acquired loans summed by origination year.

    Disposition rows are folded to one row per loan before the join with
    the loans' vintages, so a loan with very many rows never meets the join
    as raw rows.
    """
    per_loan = disposition_rows(performance).groupBy("id").agg(
        F.sum(F.col("balance").cast("decimal(30,6)")).alias("balance"),
        F.sum("costs").alias("costs"),
        F.sum("proceeds").alias("proceeds"),
    )
    rows = per_loan.join(loan_vintages(acquisition).hint("merge"), "id")
    per_vintage = rows.groupBy("vintage").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum("balance").cast("double").alias("default_balance"),
        F.sum("costs").cast("decimal(22,2)").alias("costs"),
        F.sum("proceeds").cast("decimal(22,2)").alias("proceeds"),
    )
    return per_vintage.withColumn(
        "severity", _severity(F.col("default_balance"), F.col("costs"), F.col("proceeds"))
    )


LOSS_SEVERITY_BY_VINTAGE_SQL = f"""
WITH d AS ({_disposition_sql()}),
v AS (SELECT id, max({q.vintage_year()}) AS vintage FROM acquisition GROUP BY id),
l AS (SELECT v.vintage, count(DISTINCT d.id)::BIGINT AS loans, {q.exact_sum('d.balance')} AS default_balance,
             CAST(sum(d.costs) AS DECIMAL(22,2)) AS costs, CAST(sum(d.proceeds) AS DECIMAL(22,2)) AS proceeds
      FROM d JOIN v ON d.id = v.id GROUP BY v.vintage)
SELECT *, CASE WHEN default_balance <> 0 THEN
  (default_balance + CAST(costs AS DOUBLE) - CAST(proceeds AS DOUBLE)) / default_balance END AS severity
FROM l
"""


def loss_severity_by_state(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Liquidation losses by property state (trimmed, upper case).

    A loan counts in every state its acquisition rows name; loans without a
    state are left out.  Disposition rows are folded per loan first.
    """

    per_loan = disposition_rows(performance).groupBy("id").agg(
        F.sum(F.col("balance").cast("decimal(30,6)")).alias("balance"),
        F.sum("costs").alias("costs"),
        F.sum("proceeds").alias("proceeds"),
    )
    states = (
        acquisition.select("id", trimmed_upper("property_state").alias("property_state"))
        .where(F.col("property_state").isNotNull())
        .distinct()
    )
    per_state = per_loan.join(states.hint("merge"), "id").groupBy("property_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum("balance").cast("double").alias("default_balance"),
        F.sum("costs").cast("decimal(22,2)").alias("costs"),
        F.sum("proceeds").cast("decimal(22,2)").alias("proceeds"),
    )
    return per_state.withColumn(
        "severity", _severity(F.col("default_balance"), F.col("costs"), F.col("proceeds"))
    )


LOSS_SEVERITY_BY_STATE_SQL = f"""
WITH d AS ({_disposition_sql()}),
s AS (SELECT DISTINCT id, upper(trim(property_state)) AS property_state FROM acquisition
      WHERE property_state IS NOT NULL),
p AS (SELECT id, sum(CAST(balance AS DECIMAL(30,6))) AS balance, sum(costs) AS costs,
             sum(proceeds) AS proceeds FROM d GROUP BY id),
l AS (SELECT s.property_state, count(*)::BIGINT AS loans, CAST(sum(p.balance) AS DOUBLE) AS default_balance,
             CAST(sum(p.costs) AS DECIMAL(22,2)) AS costs, CAST(sum(p.proceeds) AS DECIMAL(22,2)) AS proceeds
      FROM p JOIN s ON p.id = s.id GROUP BY s.property_state)
SELECT *, CASE WHEN default_balance <> 0 THEN
  (default_balance + CAST(costs AS DOUBLE) - CAST(proceeds AS DOUBLE)) / default_balance END AS severity
FROM l
"""


def running_loans(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """The current record of each loan reported in the latest month, not ended or foreclosed, and its `unpaid` balance."""
    latest = with_month(performance).agg(F.max("month")).scalar()
    status = latest_loan_status(performance).where((F.col("last_month") == latest) & F.col("zero_balance_code").isNull())
    return (
        consolidated_winners(acquisition)
        .join(status.select("id", F.col("current_balance").alias("unpaid")).hint("merge"), "id")
        .join(foreclosed_ids(performance).hint("merge"), "id", "left_anti")
    )


def expected_losses(scored: DataFrame, performance: DataFrame) -> DataFrame:
    """Unpaid balance times foreclosure probability times the severity of all losses so far.

    `scored` holds id, unpaid and probability.
    """
    sums = [F.sum(c).cast("double") for c in ("default_balance", "costs", "proceeds")]
    severity = _severity(*sums).alias("severity")
    found = loss_severity_per_loan(performance).agg(severity).scalar()
    return scored.select("id", F.col("unpaid").alias("balance"), "probability", found.alias("severity")).withColumn(
        "expected_loss", F.col("balance") * F.col("probability") * F.col("severity")
    )
