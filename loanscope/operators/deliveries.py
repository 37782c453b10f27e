"""Checking, quarantining and parsing delivered raw files, and the
per-delivery arrival report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.schemas import ACQUISITION_FIELDS, PERFORMANCE_FIELDS
from loanscope.sources.deliveries import (
    bad_lines,
    check_lines,
    file_kind,
    latest_deliveries,
    parse_acquisition_lines,
    parse_history_lines,
)


def reject_malformed_lines(delivery_lines: DataFrame) -> DataFrame:
    """Every line of the latest delivery of each file that does not fit its layout."""
    return bad_lines(check_lines(latest_deliveries(delivery_lines)))


def parse_performance_lines(delivery_lines: DataFrame) -> DataFrame:
    """Good history lines of the latest delivery of each file as typed rows."""
    return parse_history_lines(check_lines(latest_deliveries(delivery_lines)))


def assemble_raw_deliveries(delivery_lines: DataFrame) -> DataFrame:
    """Good acquisition lines of the latest delivery of each file as typed loan records."""
    parsed = parse_acquisition_lines(check_lines(latest_deliveries(delivery_lines)))
    return parsed.drop("delivered_at")


def delivered_foreclosure_events(delivery_lines: DataFrame) -> DataFrame:
    """(id, foreclosure_date) of good history lines whose date is neither NA nor empty."""
    return (
        parse_performance_lines(delivery_lines)
        .where(F.col("foreclosure_date").isNotNull())
        .select("id", "foreclosure_date")
    )


def delivery_file_report(delivery_lines: DataFrame) -> DataFrame:
    """Per delivery: kind, line counts, distinct loans among good lines, re-delivery flag.

    Lines are read and checked once: counted per delivery and loan, then
    summed per delivery.  The window runs over one row per delivery.
    """
    good = F.col("reason").isNull()
    loan = F.when(good, F.get(F.col("fields"), F.lit(0)).try_cast("bigint"))
    per_loan = (
        check_lines(delivery_lines)
        .groupBy("source_file", "delivered_at", loan.alias("loan"))
        .agg(F.count("*").alias("lines"), F.count_if(good).alias("good_lines"))
    )
    first = F.min("delivered_at").over(Window.partitionBy("source_file"))
    return (
        per_loan.groupBy("source_file", "delivered_at")
        .agg(F.sum("lines").alias("lines"), F.sum("good_lines").alias("good_lines"), F.count("loan").alias("loans"))
        .select(
            "source_file",
            "delivered_at",
            file_kind("source_file").alias("kind"),
            "lines",
            "good_lines",
            (F.col("lines") - F.col("good_lines")).alias("bad_lines"),
            "loans",
            (F.col("delivered_at") > first).alias("redelivered"),
        )
    )


def _bad_number_sql(v: str, kind: str) -> str:
    if kind == "double":
        ok = f"regexp_full_match({v}, '([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    else:
        target = "BIGINT" if kind == "bigint" else "INTEGER"
        ok = f"(regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {target}) IS NOT NULL)"
    return f"({v} NOT IN ('NA', '') AND NOT coalesce({ok}, false))"


def _any_bad_sql(layout: list[tuple[str, str]]) -> str:
    terms = [
        _bad_number_sql(f"f[{i + 1}]", kind)
        for i, (_, kind) in enumerate(layout)
        if kind in ("bigint", "int", "double")
    ]
    return "(" + " OR ".join(terms) + ")"


def checked_lines_sql(deliveries: str = "latest") -> str:
    """DuckDB CTEs `l` (lines) and `c` (lines with kind, fields and reason).

    `deliveries` picks the lines: of the 'latest' or 'first' delivery of each
    file, or 'all'.
    """
    pick = {"latest": "max", "first": "min"}.get(deliveries)
    source = (
        "SELECT d.* FROM delivery_lines d JOIN (SELECT source_file, "
        f"{pick}(delivered_at) AS delivered_at "
        "FROM delivery_lines GROUP BY source_file) m USING (source_file, delivered_at)"
        if pick
        else "SELECT * FROM delivery_lines"
    )
    return f"""
l AS ({source}),
k AS (SELECT *, string_split(regexp_replace(line, '\\r$', ''), '|') AS f,
        CASE WHEN starts_with(source_file, 'Acquisition_') THEN 'acquisition'
             WHEN starts_with(source_file, 'Performance_') THEN 'performance' END AS kind FROM l),
c AS (SELECT *, CASE
        WHEN trim(regexp_replace(line, '\\r$', '')) = '' THEN 'blank'
        WHEN kind IS NULL THEN 'unknown_layout'
        WHEN kind = 'acquisition' AND len(f) <> {len(ACQUISITION_FIELDS)} THEN 'field_count'
        WHEN kind = 'performance' AND len(f) <> {len(PERFORMANCE_FIELDS)} THEN 'field_count'
        WHEN kind = 'acquisition' AND {_any_bad_sql(ACQUISITION_FIELDS)} THEN 'bad_number'
        WHEN kind = 'performance' AND {_any_bad_sql(PERFORMANCE_FIELDS)} THEN 'bad_number'
      END AS reason FROM k)"""


def bound_fields_sql(layout: list[tuple[str, str]]) -> str:
    types = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}
    cols = []
    for i, (name, kind) in enumerate(layout):
        v = f"f[{i + 1}]"
        value = v if kind == "string" else f"TRY_CAST({v} AS {types[kind]})"
        cols.append(f"CASE WHEN {v} IN ('NA', '') THEN NULL ELSE {value} END AS {name}")
    return ", ".join(cols)


REJECT_MALFORMED_LINES_SQL = f"""
WITH {checked_lines_sql()}
SELECT source_file, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

PARSE_PERFORMANCE_LINES_SQL = f"""
WITH {checked_lines_sql()}
SELECT {bound_fields_sql(PERFORMANCE_FIELDS)}, source_file, line_no, delivered_at
FROM c WHERE reason IS NULL AND kind = 'performance'
"""

ASSEMBLE_RAW_DELIVERIES_SQL = f"""
WITH {checked_lines_sql()}
SELECT {bound_fields_sql(ACQUISITION_FIELDS)}, source_file, line_no
FROM c WHERE reason IS NULL AND kind = 'acquisition'
"""

DELIVERY_FILE_REPORT_SQL = f"""
WITH {checked_lines_sql('all')},
g AS (SELECT source_file, delivered_at, kind, reason IS NULL AS good,
             CASE WHEN reason IS NULL THEN TRY_CAST(f[1] AS BIGINT) END AS lid FROM c)
SELECT source_file, delivered_at, any_value(kind) AS kind, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE good)::BIGINT AS good_lines,
       count(*) FILTER (WHERE NOT good)::BIGINT AS bad_lines,
       count(DISTINCT lid)::BIGINT AS loans,
       delivered_at > (SELECT min(delivered_at) FROM delivery_lines x
                       WHERE x.source_file = g.source_file) AS redelivered
FROM g GROUP BY source_file, delivered_at
"""
