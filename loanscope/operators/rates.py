"""Foreclosure, prepayment and default rates of acquired loans by group.

A rate counts distinct loans: acquisition rows are reduced to distinct
(group, id) pairs map-side, and the foreclosure flag comes from a one-row-
per-loan set, so no join multiplies rows and no loan counts twice in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import (
    is_foreclosure,
    month_start,
    months_between_starts,
    normalize_name,
    trimmed_upper,
    vintage_year,
    whole_number,
)
from loanscope.operators import sql_text as q
from loanscope.operators.history import row_digest
from loanscope.operators.labels import foreclosed_ids
from loanscope.schemas import PREPAID_CODE


def rate_by_group(
    acquisition: DataFrame, flagged_ids: DataFrame, group: Column, name: str, flag_name: str
) -> DataFrame:
    """Distinct loans per group value and how many of them are in `flagged_ids`."""
    pairs = acquisition.select(group.alias(name), "id").distinct()
    flagged = flagged_ids.withColumn("_f", F.lit(1))
    return (
        pairs.join(flagged.hint("merge"), "id", "left")
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.count("_f").cast("bigint").alias(flag_name),
        )
        .withColumn("rate", F.col(flag_name) / F.col("loans"))
    )


def _rate_sql(group_sql: str, name: str) -> str:
    return f"""
WITH f AS (SELECT DISTINCT id FROM performance WHERE {q.is_foreclosure()}),
g AS (SELECT DISTINCT {group_sql} AS {name}, id FROM acquisition)
SELECT {name}, count(*)::BIGINT AS loans, count(f.id)::BIGINT AS foreclosed_loans,
       count(f.id) / count(*) AS rate
FROM g LEFT JOIN f ON g.id = f.id GROUP BY {name}
"""


def credit_band(score: Column) -> Column:
    """Credit score bands used in loan-level reporting."""
    return (
        F.when(score.isNull(), None)
        .when(score < 620, "<620")
        .when(score < 660, "620-659")
        .when(score < 700, "660-699")
        .when(score < 740, "700-739")
        .when(score < 780, "740-779")
        .otherwise("780+")
    )


def ltv_band(ltv: Column) -> Column:
    """Loan-to-value bands used in loan-level reporting."""
    return (
        F.when(ltv.isNull(), None)
        .when(ltv <= 60, "<=60")
        .when(ltv <= 70, "61-70")
        .when(ltv <= 80, "71-80")
        .when(ltv <= 90, "81-90")
        .when(ltv <= 95, "91-95")
        .otherwise(">95")
    )


def foreclosure_rate_by_vintage(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    return rate_by_group(
        acquisition,
        foreclosed_ids(performance),
        vintage_year("origination_date"),
        "vintage",
        "foreclosed_loans",
    )


FORECLOSURE_RATE_BY_VINTAGE_SQL = _rate_sql(q.vintage_year(), "vintage")


def foreclosure_rate_by_state(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    return rate_by_group(
        acquisition,
        foreclosed_ids(performance),
        trimmed_upper("property_state"),
        "property_state",
        "foreclosed_loans",
    )


FORECLOSURE_RATE_BY_STATE_SQL = _rate_sql("upper(trim(property_state))", "property_state")


def foreclosure_rate_by_seller(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    return rate_by_group(
        acquisition,
        foreclosed_ids(performance),
        normalize_name("seller"),
        "seller",
        "foreclosed_loans",
    )


FORECLOSURE_RATE_BY_SELLER_SQL = _rate_sql(
    "upper(regexp_replace(trim(seller), ' +', ' ', 'g'))", "seller"
)


def foreclosure_rate_by_credit_band(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    return rate_by_group(
        acquisition,
        foreclosed_ids(performance),
        credit_band(F.col("borrower_credit_score")),
        "credit_band",
        "foreclosed_loans",
    )


FORECLOSURE_RATE_BY_CREDIT_BAND_SQL = _rate_sql(
    """CASE WHEN borrower_credit_score IS NULL THEN NULL
       WHEN borrower_credit_score < 620 THEN '<620'
       WHEN borrower_credit_score < 660 THEN '620-659'
       WHEN borrower_credit_score < 700 THEN '660-699'
       WHEN borrower_credit_score < 740 THEN '700-739'
       WHEN borrower_credit_score < 780 THEN '740-779' ELSE '780+' END""",
    "credit_band",
)


def foreclosure_rate_by_ltv_band(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    return rate_by_group(
        acquisition,
        foreclosed_ids(performance),
        ltv_band(F.col("ltv")),
        "ltv_band",
        "foreclosed_loans",
    )


FORECLOSURE_RATE_BY_LTV_BAND_SQL = _rate_sql(
    """CASE WHEN ltv IS NULL THEN NULL WHEN ltv <= 60 THEN '<=60' WHEN ltv <= 70 THEN '61-70'
       WHEN ltv <= 80 THEN '71-80' WHEN ltv <= 90 THEN '81-90' WHEN ltv <= 95 THEN '91-95'
       ELSE '>95' END""",
    "ltv_band",
)

_SEGMENTS = ["channel", "loan_purpose", "occupancy_status"]


def foreclosure_rate_by_segment(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Rates by channel, purpose and occupancy, alone, together and in total.

    One pass with grouping sets; `grouping_id` tells a null value from a
    column left out of the grouping.
    """
    base = acquisition.select(*[trimmed_upper(c).alias(c) for c in _SEGMENTS], "id").distinct()
    flagged = foreclosed_ids(performance).withColumn("_f", F.lit(1))
    rows = base.join(flagged.hint("merge"), "id", "left")
    sets = [["channel"], ["loan_purpose"], ["occupancy_status"], _SEGMENTS, []]
    agg = rows.groupingSets(sets, *_SEGMENTS).agg(
        F.count_distinct("id").cast("bigint").alias("loans"),
        F.count_distinct(F.when(F.col("_f") == 1, F.col("id"))).cast("bigint").alias(
            "foreclosed_loans"
        ),
        F.grouping_id(*_SEGMENTS).alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "all_three")
        .when(F.col("_gid") == 3, "channel")
        .when(F.col("_gid") == 5, "loan_purpose")
        .when(F.col("_gid") == 6, "occupancy_status")
        .otherwise("total")
    )
    return agg.select(
        level.alias("grouping_level"),
        *_SEGMENTS,
        "loans",
        "foreclosed_loans",
        (F.col("foreclosed_loans") / F.col("loans")).alias("rate"),
    )


FORECLOSURE_RATE_BY_SEGMENT_SQL = f"""
WITH f AS (SELECT DISTINCT id FROM performance WHERE {q.is_foreclosure()}),
b AS (SELECT DISTINCT upper(trim(channel)) AS channel, upper(trim(loan_purpose)) AS loan_purpose,
        upper(trim(occupancy_status)) AS occupancy_status, id FROM acquisition),
r AS (SELECT b.*, f.id IS NOT NULL AS fc FROM b LEFT JOIN f ON b.id = f.id)
SELECT CASE grouping(channel, loan_purpose, occupancy_status)
         WHEN 0 THEN 'all_three' WHEN 3 THEN 'channel' WHEN 5 THEN 'loan_purpose'
         WHEN 6 THEN 'occupancy_status' ELSE 'total' END AS grouping_level,
       channel, loan_purpose, occupancy_status,
       count(DISTINCT id)::BIGINT AS loans,
       count(DISTINCT CASE WHEN fc THEN id END)::BIGINT AS foreclosed_loans,
       count(DISTINCT CASE WHEN fc THEN id END) / count(DISTINCT id) AS rate
FROM r GROUP BY GROUPING SETS ((channel), (loan_purpose), (occupancy_status),
                               (channel, loan_purpose, occupancy_status), ())
"""


def loan_vintages(acquisition: DataFrame) -> DataFrame:
    """(id, vintage): the largest readable origination year of each loan, or null."""
    return acquisition.groupBy("id").agg(F.max(vintage_year("origination_date")).alias("vintage"))


_VINTAGES_SQL = f"SELECT id, max({q.vintage_year()}) AS vintage FROM acquisition GROUP BY id"


def prepayment_rate_by_vintage(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Share of loans paid off early ('01' zero-balance code) per origination year."""
    prepaid = (
        performance.where(F.trim(F.col("zero_balance_code")) == PREPAID_CODE)
        .select("id")
        .distinct()
        .withColumn("_p", F.lit(1))
    )
    return (
        loan_vintages(acquisition)
        .join(prepaid.hint("merge"), "id", "left")
        .groupBy("vintage")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.count("_p").cast("bigint").alias("prepaid_loans"),
        )
        .withColumn("rate", F.col("prepaid_loans") / F.col("loans"))
    )


PREPAYMENT_RATE_BY_VINTAGE_SQL = f"""
WITH v AS ({_VINTAGES_SQL}),
p AS (SELECT DISTINCT id FROM performance WHERE trim(zero_balance_code) = '01')
SELECT vintage, count(*)::BIGINT AS loans, count(p.id)::BIGINT AS prepaid_loans,
       count(p.id) / count(*) AS rate
FROM v LEFT JOIN p ON v.id = p.id GROUP BY vintage
"""


def months_to_foreclosure(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Months from a loan's first payment to its first foreclosure date."""
    fc = (
        performance.where(is_foreclosure("foreclosure_date"))
        .groupBy("id")
        .agg(F.min(month_start("foreclosure_date")).alias("foreclosure_month"))
        .where(F.col("foreclosure_month").isNotNull())
    )
    fp = (
        acquisition.groupBy("id")
        .agg(F.min(month_start("first_payment_date")).alias("first_payment_month"))
        .where(F.col("first_payment_month").isNotNull())
    )
    return fp.join(fc.hint("merge"), "id").select(
        "id",
        "first_payment_month",
        "foreclosure_month",
        months_between_starts(F.col("foreclosure_month"), F.col("first_payment_month")).alias(
            "months"
        ),
    )


_MONTHS_TO_FORECLOSURE_SQL = f"""
WITH fc AS (
  SELECT id, min({q.month_start('foreclosure_date')}) AS foreclosure_month
  FROM performance WHERE {q.is_foreclosure()} GROUP BY id
), fp AS (
  SELECT id, min({q.month_start('first_payment_date')}) AS first_payment_month
  FROM acquisition GROUP BY id
)
SELECT fp.id, first_payment_month, foreclosure_month,
       {q.months_between('foreclosure_month', 'first_payment_month')} AS months
FROM fp JOIN fc ON fp.id = fc.id
WHERE first_payment_month IS NOT NULL AND foreclosure_month IS NOT NULL
"""
MONTHS_TO_FORECLOSURE_SQL = _MONTHS_TO_FORECLOSURE_SQL


def cumulative_default_curve(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Share of each vintage foreclosed by each month of age since first payment.

    Foreclosures are counted per (vintage, months) first; ages are then
    generated per vintage (bounded by the loan term) and the running total is
    a window over one vintage's few hundred ages.
    """
    vint = loan_vintages(acquisition).where(F.col("vintage").isNotNull())
    loans = vint.groupBy("vintage").agg(F.count(F.lit(1)).cast("bigint").alias("loans"))
    fc = (
        months_to_foreclosure(acquisition, performance)
        .join(vint.hint("merge"), "id")
        .select("vintage", F.greatest(F.col("months"), F.lit(0)).alias("months"))
        .groupBy("vintage", "months")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ages = (
        fc.groupBy("vintage")
        .agg(F.max("months").alias("top"))
        .select("vintage", F.explode(F.sequence(F.lit(0), F.col("top"))).alias("age"))
    )
    curve = ages.join(fc.withColumnRenamed("months", "age"), ["vintage", "age"], "left")
    w = Window.partitionBy("vintage").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.select(
        "vintage",
        F.col("age").cast("int").alias("age"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("bigint").alias("foreclosed_by_age"),
    )
    return curve.join(loans, "vintage").select(
        "vintage",
        "age",
        "loans",
        "foreclosed_by_age",
        (F.col("foreclosed_by_age") / F.col("loans")).alias("share"),
    )


CUMULATIVE_DEFAULT_CURVE_SQL = f"""
WITH v AS ({_VINTAGES_SQL}),
l AS (SELECT vintage, count(*)::BIGINT AS loans FROM v WHERE vintage IS NOT NULL GROUP BY vintage),
m AS (SELECT v.vintage, greatest(t.months, 0) AS months
      FROM ({_MONTHS_TO_FORECLOSURE_SQL}) t JOIN v ON t.id = v.id WHERE v.vintage IS NOT NULL),
a AS (SELECT vintage, CAST(unnest(range(0, max(months) + 1)) AS INT) AS age FROM m GROUP BY vintage)
SELECT a.vintage, a.age, l.loans,
       (SELECT count(*) FROM m WHERE m.vintage = a.vintage AND m.months <= a.age)::BIGINT AS foreclosed_by_age,
       (SELECT count(*) FROM m WHERE m.vintage = a.vintage AND m.months <= a.age) / l.loans AS share
FROM a JOIN l ON a.vintage = l.vintage
"""


def state_monthly_delinquency(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Share of active loans 60+ days delinquent by property state and month."""
    states = (
        acquisition.select("id", trimmed_upper("property_state").alias("property_state"))
        .where(F.col("property_state").isNotNull())
        .distinct()
    )
    per_loan = (
        performance.withColumn("month", month_start("reporting_period"))
        .where(F.col("month").isNotNull())
        .groupBy("id", "month")
        .agg(
            F.max(
                F.coalesce(whole_number("delinquency_status") >= 2, F.lit(False)).cast("int")
            ).alias("d60")
        )
    )
    return (
        per_loan.join(states.hint("merge"), "id")
        .groupBy("property_state", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.sum("d60").cast("bigint").alias("loans_60_plus"),
        )
        .withColumn("share", F.col("loans_60_plus") / F.col("loans"))
    )


STATE_MONTHLY_DELINQUENCY_SQL = f"""
WITH s AS (SELECT DISTINCT id, upper(trim(property_state)) AS property_state FROM acquisition
           WHERE property_state IS NOT NULL),
p AS (SELECT id, {q.month_start('reporting_period')} AS month,
             max(CASE WHEN {q.whole_number('delinquency_status')} >= 2 THEN 1 ELSE 0 END) AS d60
      FROM performance GROUP BY 1, 2)
SELECT property_state, month, count(*)::BIGINT AS loans, sum(d60)::BIGINT AS loans_60_plus,
       sum(d60) / count(*) AS share
FROM p JOIN s ON p.id = s.id WHERE month IS NOT NULL GROUP BY property_state, month
"""


def balance_runoff_by_vintage(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Outstanding loans and unpaid balance per origination year and month."""
    vint = loan_vintages(acquisition).where(F.col("vintage").isNotNull())
    per_loan = (
        performance.select("id", month_start("reporting_period").alias("month"), "balance", row_digest(performance).alias("row"))
        .where(F.col("month").isNotNull())
        .dropDuplicates()
        .groupBy("id", "month")
        .agg(F.sum(F.col("balance").cast("decimal(30,6)")).alias("bal"))
    )
    return (
        per_loan.join(vint.hint("merge"), "id")
        .groupBy("vintage", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.sum("bal").cast("double").alias("total_balance"),
        )
    )


BALANCE_RUNOFF_BY_VINTAGE_SQL = f"""
WITH v AS ({_VINTAGES_SQL}),
d AS (SELECT DISTINCT *, {q.month_start('reporting_period')} AS month FROM performance)
SELECT v.vintage, d.month, count(DISTINCT d.id)::BIGINT AS loans, {q.exact_sum('d.balance')} AS total_balance
FROM d JOIN v ON d.id = v.id
WHERE v.vintage IS NOT NULL AND d.month IS NOT NULL GROUP BY v.vintage, d.month
"""


def early_payment_defaults_by_vintage(
    acquisition: DataFrame, performance: DataFrame, months: int = 12
) -> DataFrame:
    """Share of each vintage 60+ days delinquent within its first `months` months.

    A loan is an early payment default when a history row with loan_age from
    0 to `months` has a whole-number delinquency status of 2 or more.  Loans
    without a readable vintage are left out.
    """
    epd = (
        performance.where(
            F.col("loan_age").between(0, months) & (whole_number("delinquency_status") >= 2)
        )
        .select("id")
        .distinct()
        .withColumn("_e", F.lit(1))
    )
    return (
        loan_vintages(acquisition)
        .where(F.col("vintage").isNotNull())
        .join(epd.hint("merge"), "id", "left")
        .groupBy("vintage")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.count("_e").cast("bigint").alias("early_defaults"),
        )
        .withColumn("rate", F.col("early_defaults") / F.col("loans"))
    )


EARLY_PAYMENT_DEFAULTS_BY_VINTAGE_SQL = f"""
WITH v AS ({_VINTAGES_SQL}),
e AS (SELECT DISTINCT id FROM performance
      WHERE loan_age BETWEEN 0 AND 12 AND {q.whole_number('delinquency_status')} >= 2)
SELECT vintage, count(*)::BIGINT AS loans, count(e.id)::BIGINT AS early_defaults,
       count(e.id) / count(*) AS rate
FROM v LEFT JOIN e ON v.id = e.id WHERE vintage IS NOT NULL GROUP BY vintage
"""
