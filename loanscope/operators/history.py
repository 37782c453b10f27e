"""Per-loan and per-month views of the monthly payment history.

Every aggregate is written so that Spark can combine it map-side: a loan's
rows are first folded per (loan, month) or per loan in the partial
aggregate, so the single mis-keyed id that carries a large share of all rows
reaches the shuffle as a handful of pre-aggregated rows, not as raw history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import (
    is_foreclosure,
    month_start,
    months_between_starts,
    vintage_year,
    whole_number,
)
from loanscope.operators import sql_text as q


def with_month(performance: DataFrame) -> DataFrame:
    """Adds `month`: first day of the reporting month, null when unreadable."""
    return performance.withColumn("month", month_start("reporting_period"))


def row_digest(rows: DataFrame) -> Column:
    """A SHA-256 of all columns: equal for exact repeats of a row and for nothing else.

    A distinct over it and the few columns that a report needs finds the same
    rows as one over all columns, and holds a fraction of the bytes.
    """
    # Adding 0.0 makes a negative zero equal to zero, as grouping does.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def history_rows_per_loan(performance: DataFrame) -> DataFrame:
    """Rows and distinct reporting months per loan id."""
    per_month = (
        with_month(performance)
        .groupBy("id", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_month.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("history_rows"),
        F.count("month").cast("bigint").alias("distinct_months"),
    )


HISTORY_ROWS_PER_LOAN_SQL = f"""
SELECT id, count(*)::BIGINT AS history_rows,
       count(DISTINCT {q.month_start('reporting_period')})::BIGINT AS distinct_months
FROM performance GROUP BY id
"""


def loan_history_summary(performance: DataFrame) -> DataFrame:
    """Span of months, worst delinquency and foreclosure / payoff flags per loan."""
    return (
        with_month(performance)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("history_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.max(whole_number("delinquency_status")).alias("max_delinquency"),
            F.bool_or(is_foreclosure("foreclosure_date")).alias("ever_foreclosed"),
            F.bool_or(F.col("zero_balance_code").isNotNull()).alias("ever_zero_balance"),
        )
    )


LOAN_HISTORY_SUMMARY_SQL = f"""
SELECT id, count(*)::BIGINT AS history_rows,
       min({q.month_start('reporting_period')}) AS first_month,
       max({q.month_start('reporting_period')}) AS last_month,
       max({q.whole_number('delinquency_status')}) AS max_delinquency,
       bool_or({q.is_foreclosure()}) AS ever_foreclosed,
       bool_or(zero_balance_code IS NOT NULL) AS ever_zero_balance
FROM performance GROUP BY id
"""


def latest_loan_status(performance: DataFrame) -> DataFrame:
    """Each loan's status in its latest readable reporting month.

    Folds rows to one per (loan, month) first, then keeps the latest month
    per loan with a max over a struct led by the month: two aggregations,
    no window and no sort of a whole loan's history.
    """
    per_month = (
        with_month(performance)
        .where(F.col("month").isNotNull())
        .groupBy("id", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_in_last_month"),
            F.max(whole_number("delinquency_status")).alias("delinquency_status"),
            F.min("balance").alias("current_balance"),
            F.min("zero_balance_code").alias("zero_balance_code"),
        )
    )
    latest = per_month.groupBy("id").agg(
        F.max(
            F.struct(
                "month",
                "rows_in_last_month",
                "delinquency_status",
                "current_balance",
                "zero_balance_code",
            )
        ).alias("s")
    )
    return latest.select(
        "id",
        F.col("s.month").alias("last_month"),
        "s.rows_in_last_month",
        "s.delinquency_status",
        "s.current_balance",
        "s.zero_balance_code",
    )


LATEST_LOAN_STATUS_SQL = f"""
WITH m AS (
  SELECT *, {q.month_start('reporting_period')} AS month FROM performance
), last AS (
  SELECT id, max(month) AS last_month FROM m WHERE month IS NOT NULL GROUP BY id
)
SELECT m.id, last.last_month, count(*)::BIGINT AS rows_in_last_month,
       max({q.whole_number('delinquency_status')}) AS delinquency_status,
       min(balance) AS current_balance, min(zero_balance_code) AS zero_balance_code
FROM m JOIN last ON m.id = last.id AND m.month = last.last_month
GROUP BY m.id, last.last_month
"""


def distinct_loan_months(performance: DataFrame) -> DataFrame:
    """Month, id, balance, `d60` and `fc` of every distinct history row with a readable month."""
    return (
        with_month(performance)
        .where(F.col("month").isNotNull())
        .select(
            "month",
            "id",
            "balance",
            (whole_number("delinquency_status") >= 2).cast("int").alias("d60"),
            is_foreclosure("foreclosure_date").cast("int").alias("fc"),
            row_digest(performance).alias("row"),
        )
        .dropDuplicates()
        .drop("row")
    )


def monthly_portfolio_summary(performance: DataFrame) -> DataFrame:
    """Per month: active loans, distinct rows, unpaid balance, 60+ and foreclosing loans.

    Exact repeats are dropped first (a map-side combined distinct), then
    rows fold per (loan, month) and per month, avoiding distinct aggregates.
    """
    per_loan = distinct_loan_months(performance).groupBy("month", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("balance").cast("decimal(30,6)")).alias("bal"),
        F.max("d60").alias("d60"),
        F.max("fc").alias("fc"),
    )
    return per_loan.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum("n").cast("bigint").alias("history_rows"),
        F.sum("bal").cast("double").alias("total_balance"),
        F.sum(F.coalesce("d60", F.lit(0))).cast("bigint").alias("loans_60_plus"),
        F.sum("fc").cast("bigint").alias("loans_foreclosing"),
    )


MONTHLY_PORTFOLIO_SUMMARY_SQL = f"""
WITH d AS (
  SELECT DISTINCT *, {q.month_start('reporting_period')} AS month FROM performance
)
SELECT month, count(DISTINCT id)::BIGINT AS loans, count(*)::BIGINT AS history_rows,
       {q.exact_sum('balance')} AS total_balance,
       count(DISTINCT CASE WHEN {q.whole_number('delinquency_status')} >= 2 THEN id END)::BIGINT AS loans_60_plus,
       count(DISTINCT CASE WHEN {q.is_foreclosure()} THEN id END)::BIGINT AS loans_foreclosing
FROM d WHERE month IS NOT NULL GROUP BY month
"""


def loan_month_status(performance: DataFrame) -> DataFrame:
    """(id, month, status): the worst whole-number delinquency per loan-month."""
    return (
        with_month(performance)
        .where(F.col("month").isNotNull())
        .groupBy("id", "month")
        .agg(F.max(whole_number("delinquency_status")).alias("status"))
        .where(F.col("status").isNotNull())
    )


def _bucket(c):
    return F.when(c >= 6, F.lit("6+")).otherwise(c.cast("string"))


def _transitions(performance: DataFrame) -> DataFrame:
    """(id, from_bucket, to_bucket) for every two consecutive months of a loan.

    History is read and folded once; the window then sees one row per month
    of a loan, which is few even for an id with a large share of all rows.
    """
    by_loan = Window.partitionBy("id").orderBy("month")
    return (
        loan_month_status(performance)
        .where(F.col("id").isNotNull())
        .select(
            "id",
            _bucket(F.col("status")).alias("from_bucket"),
            _bucket(F.lead("status").over(by_loan)).alias("to_bucket"),
            (F.lead("month").over(by_loan) == F.add_months("month", 1)).alias("consecutive"),
        )
        .where("consecutive")
        .drop("consecutive")
    )


def delinquency_roll_rates(performance: DataFrame) -> DataFrame:
    """Month-to-month transitions between delinquency buckets and their shares."""
    counts = (
        _transitions(performance)
        .groupBy("from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    )
    # At most 7 x 7 rows: the per-bucket total is a window over a tiny table.
    total = F.sum("transitions").over(Window.partitionBy("from_bucket"))
    return counts.withColumn("share", F.col("transitions") / total)


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH s AS (
  SELECT id, month, max(st) AS status FROM (
    SELECT id, {q.month_start('reporting_period')} AS month,
           {q.whole_number('delinquency_status')} AS st FROM performance) x
  WHERE month IS NOT NULL GROUP BY id, month HAVING max(st) IS NOT NULL
), b AS (
  SELECT id, month, CASE WHEN status >= 6 THEN '6+' ELSE CAST(status AS VARCHAR) END AS bucket FROM s
), t AS (
  SELECT a.bucket AS from_bucket, c.bucket AS to_bucket, count(*)::BIGINT AS transitions
  FROM b a JOIN b c ON a.id = c.id AND c.month = a.month + INTERVAL 1 MONTH
  GROUP BY 1, 2
)
SELECT from_bucket, to_bucket, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_bucket) AS share
FROM t
"""


def delinquency_roll_rates_by_vintage(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """The roll-rate matrix per origination year, to compare cohorts.

    A loan's vintage is its largest readable origination year; loans without
    one are left out.  Transitions are found as in `delinquency_roll_rates`
    and joined to the one-row-per-loan vintage table before counting.
    """
    vint = (
        acquisition.groupBy("id")
        .agg(F.max(vintage_year("origination_date")).alias("vintage"))
        .where(F.col("vintage").isNotNull())
    )
    counts = (
        _transitions(performance)
        .groupBy("id", "from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(vint.hint("merge"), "id")
        .groupBy("vintage", "from_bucket", "to_bucket")
        .agg(F.sum("n").cast("bigint").alias("transitions"))
    )
    total = F.sum("transitions").over(Window.partitionBy("vintage", "from_bucket"))
    return counts.withColumn("share", F.col("transitions") / total)


DELINQUENCY_ROLL_RATES_BY_VINTAGE_SQL = f"""
WITH s AS (
  SELECT id, month, max(st) AS status FROM (
    SELECT id, {q.month_start('reporting_period')} AS month,
           {q.whole_number('delinquency_status')} AS st FROM performance) x
  WHERE month IS NOT NULL GROUP BY id, month HAVING max(st) IS NOT NULL
), b AS (
  SELECT id, month, CASE WHEN status >= 6 THEN '6+' ELSE CAST(status AS VARCHAR) END AS bucket FROM s
), v AS (
  SELECT id, max({q.vintage_year()}) AS vintage FROM acquisition GROUP BY id
), t AS (
  SELECT v.vintage, a.bucket AS from_bucket, c.bucket AS to_bucket, count(*)::BIGINT AS transitions
  FROM b a JOIN b c ON a.id = c.id AND c.month = a.month + INTERVAL 1 MONTH
  JOIN v ON a.id = v.id WHERE v.vintage IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT vintage, from_bucket, to_bucket, transitions,
       transitions / sum(transitions) OVER (PARTITION BY vintage, from_bucket) AS share
FROM t
"""


def delinquency_to_foreclosure_lag(performance: DataFrame) -> DataFrame:
    """Months from a loan's first 60+ day delinquency to its foreclosure date."""
    m = with_month(performance)
    per_loan = m.groupBy("id").agg(
        F.min(F.when(whole_number("delinquency_status") >= 2, F.col("month"))).alias(
            "first_60_month"
        ),
        F.min(
            F.when(is_foreclosure("foreclosure_date"), month_start("foreclosure_date"))
        ).alias("foreclosure_month"),
    )
    return per_loan.where(
        F.col("first_60_month").isNotNull() & F.col("foreclosure_month").isNotNull()
    ).withColumn(
        "lag_months", months_between_starts(F.col("foreclosure_month"), F.col("first_60_month"))
    )


DELINQUENCY_TO_FORECLOSURE_LAG_SQL = f"""
WITH p AS (
  SELECT id,
    min(CASE WHEN {q.whole_number('delinquency_status')} >= 2 THEN {q.month_start('reporting_period')} END) AS first_60_month,
    min(CASE WHEN {q.is_foreclosure()} THEN {q.month_start('foreclosure_date')} END) AS foreclosure_month
  FROM performance GROUP BY id
)
SELECT id, first_60_month, foreclosure_month,
       {q.months_between('foreclosure_month', 'first_60_month')} AS lag_months
FROM p WHERE first_60_month IS NOT NULL AND foreclosure_month IS NOT NULL
"""


def duplicate_history_keys(performance: DataFrame) -> DataFrame:
    """Loan-months reported more than once: exact repeats or conflicting versions."""
    versions = (
        with_month(performance)
        .where(F.col("month").isNotNull())
        .groupBy("id", "month", row_digest(performance).alias("row"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("id", "month")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("rows") > 1)
        .withColumn("kind", F.when(F.col("versions") == 1, "exact").otherwise("conflicting"))
    )


DUPLICATE_HISTORY_KEYS_SQL = f"""
WITH v AS (
  SELECT *, {q.month_start('reporting_period')} AS month, count(*) AS n
  FROM performance GROUP BY ALL
)
SELECT id, month, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind
FROM v WHERE month IS NOT NULL GROUP BY id, month HAVING sum(n) > 1
"""


def top_history_ids(performance: DataFrame, n: int = 10) -> DataFrame:
    """The `n` ids with the most history rows, ties by smaller id.

    The limit is the report itself: Spark keeps a running top-n per task
    and merges only those.
    """
    top = (
        performance.groupBy("id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("history_rows"))
        .orderBy(F.col("history_rows").desc(), F.col("id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("history_rows").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "history_rows")


TOP_HISTORY_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY history_rows DESC, id) AS INT) AS rank, id, history_rows
FROM (SELECT id, count(*)::BIGINT AS history_rows FROM performance GROUP BY id) t
ORDER BY history_rows DESC, id LIMIT 10
"""


def modified_loans(performance: DataFrame) -> DataFrame:
    """Loans with a modification flag, and the first month it was reported."""
    return (
        with_month(performance)
        .where(F.upper(F.trim(F.col("modification_flag"))) == "Y")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("modified_rows"),
            F.min("month").alias("first_modified_month"),
        )
    )


MODIFIED_LOANS_SQL = f"""
SELECT id, count(*)::BIGINT AS modified_rows,
       min({q.month_start('reporting_period')}) AS first_modified_month
FROM performance WHERE upper(trim(modification_flag)) = 'Y' GROUP BY id
"""


def servicer_transfers(performance: DataFrame) -> DataFrame:
    """Loans serviced under two or more distinct (normalised) servicer names."""
    name = F.upper(F.trim(F.col("servicer_name")))
    pairs = (
        performance.select("id", name.alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )
    # After the distinct, a loan's group holds one row per servicer name, a
    # small bounded set, so collecting it is safe.
    return (
        pairs.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("servicer_count"),
            F.array_sort(F.collect_list("name")).alias("servicers"),
        )
        .where(F.col("servicer_count") >= 2)
    )


SERVICER_TRANSFERS_SQL = """
WITH p AS (
  SELECT DISTINCT id, upper(trim(servicer_name)) AS name FROM performance
  WHERE servicer_name IS NOT NULL AND trim(servicer_name) <> ''
)
SELECT id, count(*)::BIGINT AS servicer_count, list_sort(list(name)) AS servicers
FROM p GROUP BY id HAVING count(*) >= 2
"""


def loan_age_mismatches(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """History rows whose loan_age disagrees with months since origination.

    A row is fine when some origination month of its loan gives the reported
    age, i.e. when (row month - loan_age) equals an origination month; that
    turns the check into an equi-join on (id, month index) against the
    distinct origination months, with history pre-counted per
    (id, month, age).
    """
    orig = (
        acquisition.select("id", month_start("origination_date").alias("om"))
        .where(F.col("om").isNotNull())
        .select("id", (F.year("om") * 12 + F.month("om") - 1).alias("k"))
        .distinct()
    )
    orig_ids = orig.select("id").distinct()
    rows = (
        with_month(performance)
        .where(F.col("month").isNotNull() & F.col("loan_age").isNotNull())
        .groupBy("id", "month", "loan_age")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("k", F.year("month") * 12 + F.month("month") - 1 - F.col("loan_age"))
        .join(orig_ids.hint("merge"), "id", "left_semi")
    )
    matched = rows.join(orig.withColumn("_ok", F.lit(1)).hint("merge"), ["id", "k"], "left")
    return (
        matched.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("checked_rows"),
            F.sum(F.when(F.col("_ok").isNull(), F.col("n")).otherwise(0))
            .cast("bigint")
            .alias("mismatched_rows"),
        )
        .where(F.col("mismatched_rows") > 0)
    )


LOAN_AGE_MISMATCHES_SQL = f"""
WITH o AS (
  SELECT DISTINCT id, {q.month_start('origination_date')} AS om FROM acquisition
  WHERE {q.month_start('origination_date')} IS NOT NULL
), r AS (
  SELECT id, {q.month_start('reporting_period')} AS month, loan_age FROM performance
  WHERE {q.month_start('reporting_period')} IS NOT NULL AND loan_age IS NOT NULL
    AND id IN (SELECT id FROM o)
), c AS (
  SELECT r.*, EXISTS (SELECT 1 FROM o WHERE o.id = r.id
      AND {q.months_between('r.month', 'o.om')} = r.loan_age) AS ok FROM r
)
SELECT id, count(*)::BIGINT AS checked_rows,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS mismatched_rows
FROM c GROUP BY id HAVING count(*) FILTER (WHERE NOT ok) > 0
"""
