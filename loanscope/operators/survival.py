"""How loans end over their age: foreclosed, prepaid or still running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import month_start, months_between_starts
from loanscope.operators import sql_text as q
from loanscope.operators.history import with_month
from loanscope.operators.rates import loan_vintages
from loanscope.schemas import PREPAID_CODE


def loan_endings(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """vintage, age, foreclosed and prepaid of each loan when it ended or was last seen.

    The earlier of the first foreclosure month and the first month with a
    prepayment code ends a loan, a tie being a foreclosure.  Loans without a
    vintage, a first payment month or a history are left out.
    """
    history = (
        with_month(performance)
        .groupBy("id")
        .agg(
            F.min(month_start("foreclosure_date")).alias("foreclosure"),
            F.min(F.when(F.trim("zero_balance_code") == PREPAID_CODE, F.col("month"))).alias("prepayment"),
            F.max("month").alias("last_month"),
        )
        .where(F.col("last_month").isNotNull())
    )
    started = acquisition.groupBy("id").agg(F.min(month_start("first_payment_date")).alias("start"))
    loans = loan_vintages(acquisition).join(started.hint("merge"), "id").where("vintage is not null and start is not null")
    end = F.coalesce(F.least("foreclosure", "prepayment"), "last_month")
    foreclosed = F.coalesce(F.col("foreclosure") <= F.coalesce("prepayment", "foreclosure"), F.lit(False))
    return loans.join(history.hint("merge"), "id").select(
        "vintage",
        F.greatest(months_between_starts(end, F.col("start")), F.lit(0)).alias("age"),
        foreclosed.cast("int").alias("foreclosed"),
        (F.col("prepayment").isNotNull() & ~foreclosed).cast("int").alias("prepaid"),
    )


def competing_risk_curves(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Cumulative incidence of foreclosure and prepayment by vintage and loan age.

    The Aalen-Johansen estimate: loans still running leave the loans at risk
    at the age they were last seen, instead of counting as survivors.  Loans
    are counted per vintage and age first, so the windows see one row per age.
    """
    ended = (
        loan_endings(acquisition, performance)
        .groupBy("vintage", "age")
        .agg(F.count("*").alias("left"), F.sum("foreclosed").alias("foreclosed"), F.sum("prepaid").alias("prepaid"))
    )
    ages = ended.groupBy("vintage").agg(F.max("age").alias("top"))
    ages = ages.select("vintage", F.explode(F.sequence(F.lit(0), "top")).alias("age"))
    by_age = Window.partitionBy("vintage").orderBy("age")
    upto, before = (by_age.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    survived = 1 - (F.col("foreclosed") + F.col("prepaid")) / F.col("at_risk")
    return (
        ages.join(ended, ["vintage", "age"], "left")
        .na.fill(0)
        .withColumn("at_risk", F.sum("left").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("running", F.coalesce(F.product(survived).over(before), F.lit(1.0)))
        .select(
            "vintage",
            "age",
            "at_risk",
            "foreclosed",
            "prepaid",
            *[
                F.sum(F.col("running") * F.col(cause) / F.col("at_risk")).over(upto).alias(name)
                for cause, name in (("foreclosed", "foreclosure_incidence"), ("prepaid", "prepayment_incidence"))
            ],
        )
    )


COMPETING_RISK_CURVES_SQL = f"""
WITH h AS (
  SELECT id, min({q.month_start('foreclosure_date')}) AS f,
         min(CASE WHEN trim(zero_balance_code) = '{PREPAID_CODE}' THEN {q.month_start('reporting_period')} END) AS p,
         max({q.month_start('reporting_period')}) AS last FROM performance GROUP BY id
), a AS (
  SELECT id, max({q.vintage_year()}) AS vintage, min({q.month_start('first_payment_date')}) AS start
  FROM acquisition GROUP BY id
), e AS (
  SELECT vintage, CASE WHEN f IS NOT NULL AND (p IS NULL OR f <= p) THEN 'f' WHEN p IS NOT NULL THEN 'p' END AS how,
         greatest(0, {q.months_between('coalesce(least(f, p), last)', 'start')}) AS age
  FROM a JOIN h USING (id) WHERE vintage IS NOT NULL AND start IS NOT NULL AND last IS NOT NULL
), g AS (
  SELECT v.vintage, CAST(t.age AS INT) AS age FROM (SELECT vintage, max(age) AS top FROM e GROUP BY 1) v,
         LATERAL (SELECT unnest(range(0, v.top + 1)) AS age) t
), r AS (
  SELECT g.vintage, g.age, count(*) AS at_risk, count(*) FILTER (WHERE how = 'f' AND e.age = g.age) AS foreclosed,
         count(*) FILTER (WHERE how = 'p' AND e.age = g.age) AS prepaid
  FROM g JOIN e ON e.vintage = g.vintage AND e.age >= g.age GROUP BY 1, 2
), s AS (
  SELECT *, coalesce(product(1 - (foreclosed + prepaid) / at_risk) OVER (PARTITION BY vintage ORDER BY age
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS running FROM r
)
SELECT vintage, age, at_risk, foreclosed, prepaid,
       sum(running * foreclosed / at_risk) OVER w AS foreclosure_incidence,
       sum(running * prepaid / at_risk) OVER w AS prepayment_incidence
FROM s WINDOW w AS (PARTITION BY vintage ORDER BY age)
"""
