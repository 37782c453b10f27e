"""What was known at an earlier time: record versions and status before an arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import month_start, whole_number
from loanscope.operators import sql_text as q
from loanscope.operators.deliveries import bound_fields_sql, checked_lines_sql
from loanscope.operators.merge import delivered_acquisition, delivered_history, quarter_key, winner
from loanscope.schemas import ACQUISITION_COLUMNS, ACQUISITION_FIELDS, PERFORMANCE_FIELDS
from loanscope.session import materialize


def loan_record_versions(acquisition: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Each loan's distinct records in order, with the quarters in which they were valid.

    Of several records in one quarter the one stays that a merge would keep.
    A record equal to the one before it continues that version.  The window
    sees one row per loan and quarter.
    """
    new = delivered_acquisition(delivery_lines).where(F.col("id").isNotNull())
    columns = [*ACQUISITION_COLUMNS, "source_file"]
    records = acquisition.select(*columns).unionByName(new, allowMissingColumns=True)
    records = records.withColumn("quarter", quarter_key(F.col("source_file"))).where("quarter is not null")
    order = [F.col(c) for c in ("delivered_at", "line_no", *columns)]
    in_quarter = winner(records, ["id", "quarter"], order, [*ACQUISITION_COLUMNS, "quarter"])

    by_loan = Window.partitionBy("id").orderBy("quarter")
    record = F.struct(*ACQUISITION_COLUMNS)
    month = (F.col("quarter") % 10 * 3 - 2).cast("int")
    return (
        in_quarter.withColumn("same", record.eqNullSafe(F.lag(record).over(by_loan)))
        .where(~F.col("same"))
        .withColumn("valid_from", F.make_date((F.col("quarter") / 10).cast("int"), month, F.lit(1)))
        .withColumn("valid_to", F.lead("valid_from").over(by_loan))
        .select(*ACQUISITION_COLUMNS, "valid_from", "valid_to")
    )


_QUARTER_SQL = "make_date(CAST(substr(source_file, 13, 4) AS INT), CAST(substr(source_file, 18, 1) AS INT) * 3 - 2, 1)"
_RECORD_SQL = ", ".join(ACQUISITION_COLUMNS)

LOAN_RECORD_VERSIONS_SQL = f"""
WITH {checked_lines_sql()},
r AS (
  SELECT {bound_fields_sql(ACQUISITION_FIELDS)}, source_file, line_no, delivered_at
  FROM c WHERE reason IS NULL AND kind = 'acquisition'
  UNION ALL SELECT {_RECORD_SQL}, source_file, NULL, NULL FROM acquisition
), w AS (
  SELECT *, {_QUARTER_SQL} AS quarter FROM r
  WHERE id IS NOT NULL AND regexp_matches(source_file, '^Acquisition_[0-9]{{4}}Q[1-4]')
  QUALIFY row_number() OVER (PARTITION BY id, quarter ORDER BY
    {', '.join(f'{c} DESC NULLS LAST' for c in ('delivered_at', 'line_no', *ACQUISITION_COLUMNS, 'source_file'))}) = 1
), v AS (
  SELECT * FROM (SELECT *, row({_RECORD_SQL}) AS rec, lag(row({_RECORD_SQL})) OVER (PARTITION BY id ORDER BY quarter) AS old,
                        row_number() OVER (PARTITION BY id ORDER BY quarter) AS n FROM w)
  WHERE n = 1 OR rec IS DISTINCT FROM old
)
SELECT {_RECORD_SQL}, quarter AS valid_from, lead(quarter) OVER (PARTITION BY id ORDER BY quarter) AS valid_to FROM v
"""


def loan_status_as_of_delivery(performance: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """For each delivered history line, its loan's last month and status known before it arrived.

    History is folded to one row per loan and arrival, which holds the latest
    month that arrived and its status.  One ordered pass over a loan's
    arrivals then carries the best of the earlier ones forward; consolidated
    history, without an arrival time, comes before all.
    """
    lines = materialize(
        delivered_history(delivery_lines).select(
            "source_file", "line_no", "id", "delivered_at", "reporting_period", "delinquency_status"
        )
    )
    both = lines.select("id", "delivered_at", "reporting_period", "delinquency_status").unionByName(
        performance.select("id", "reporting_period", "delinquency_status"), allowMissingColumns=True
    )
    months = (
        both.where(F.col("id").isNotNull())
        .groupBy("id", "delivered_at", month_start("reporting_period").alias("month"))
        .agg(F.max(whole_number("delinquency_status")).alias("status"))
    )
    latest = F.when(F.col("month").isNotNull(), F.struct("month", "delivered_at", "status"))
    arrivals = months.groupBy("id", "delivered_at").agg(F.max(latest).alias("latest"))
    earlier = Window.partitionBy("id").orderBy(F.col("delivered_at").asc_nulls_first())
    known = arrivals.select("id", "delivered_at", F.max("latest").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("known"))
    return lines.join(known.where("delivered_at is not null").hint("merge"), ["id", "delivered_at"], "left").select(
        "source_file",
        "line_no",
        "id",
        "delivered_at",
        F.col("known.month").alias("known_month"),
        F.col("known.status").alias("known_status"),
    )


LOAN_STATUS_AS_OF_DELIVERY_SQL = f"""
WITH {checked_lines_sql()},
d AS (SELECT {bound_fields_sql(PERFORMANCE_FIELDS)}, source_file, line_no, delivered_at
      FROM c WHERE reason IS NULL AND kind = 'performance'),
known AS (
  SELECT id, month, arrived, max(status) AS status FROM (
    SELECT id, {q.month_start('reporting_period')} AS month, delivered_at AS arrived, {q.whole_number('delinquency_status')} AS status FROM d
    UNION ALL
    SELECT id, {q.month_start('reporting_period')}, TIMESTAMP '0001-01-01', {q.whole_number('delinquency_status')} FROM performance) x
  WHERE id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), a AS (SELECT DISTINCT id, delivered_at FROM d WHERE id IS NOT NULL
), b AS (
  SELECT a.id, a.delivered_at, k.month, k.status FROM a JOIN known k ON k.id = a.id AND k.arrived < a.delivered_at
  QUALIFY row_number() OVER (PARTITION BY a.id, a.delivered_at ORDER BY k.month DESC, k.arrived DESC) = 1
)
SELECT d.source_file, d.line_no, d.id, d.delivered_at, b.month AS known_month, b.status AS known_status
FROM d LEFT JOIN b ON b.id = d.id AND b.delivered_at = d.delivered_at
"""
