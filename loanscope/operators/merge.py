"""Merging new deliveries into the consolidated loans and history.

Winners are chosen with a max over a struct whose leading fields are the
precedence keys.  The max is combined map-side, so a key with many
candidates (the hot history id) never gathers its rows in one task, and the
choice is deterministic because every column takes part in the final tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import is_foreclosure, month_start
from loanscope.operators.deliveries import bound_fields_sql, checked_lines_sql
from loanscope.operators.labels import annotate_training_table_sql
from loanscope.operators.sql_text import month_start as ms
from loanscope.schemas import (
    ACQUISITION_COLUMNS,
    ACQUISITION_FIELDS,
    PERFORMANCE_COLUMNS,
    PERFORMANCE_FIELDS,
)
from loanscope.session import materialize
from loanscope.sources.deliveries import (
    check_lines,
    latest_deliveries,
    parse_acquisition_lines,
    parse_history_lines,
)

_QUARTER = r"^Acquisition_([0-9]{4})Q([1-4])"


def quarter_key(source_file: Column) -> Column:
    """Year * 10 + quarter named by an 'Acquisition_YYYYQn' file, else null."""
    year = F.regexp_extract(source_file, _QUARTER, 1)
    q = F.regexp_extract(source_file, _QUARTER, 2)
    return F.when(year != "", year.cast("int") * 10 + q.cast("int"))


def delivered_acquisition(delivery_lines: DataFrame) -> DataFrame:
    """Good acquisition lines of the latest delivery of each file, typed."""
    return parse_acquisition_lines(check_lines(latest_deliveries(delivery_lines)))


def delivered_history(delivery_lines: DataFrame) -> DataFrame:
    """Good history lines of the latest delivery of each file, typed."""
    return parse_history_lines(check_lines(latest_deliveries(delivery_lines)))


def winner(df: DataFrame, key: list[str], order: list[Column], keep: list[str]) -> DataFrame:
    """One row per key: the row with the largest `order` tuple."""
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *[F.col(c) for c in keep])
    best = df.groupBy(*key).agg(F.max(packed).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in keep])


def consolidated_winners(acquisition: DataFrame) -> DataFrame:
    """One consolidated record per id: latest quarter file, then the last row in column order."""
    cols = ACQUISITION_COLUMNS + ["source_file"]
    return winner(
        acquisition,
        ["id"],
        [quarter_key(F.col("source_file"))] + [F.col(c) for c in cols],
        cols,
    )


def delivered_winners(delivered: DataFrame) -> DataFrame:
    """One delivered record per id: latest arrival, then the larger line number."""
    cols = ACQUISITION_COLUMNS + ["source_file"]
    return winner(
        delivered,
        ["id"],
        [F.col("delivered_at"), F.col("line_no")] + [F.col(c) for c in cols],
        cols,
    )


def upsert_acquisition(acquisition: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """One current record per loan: a delivered line beats any consolidated row.

    Both sides compete in one aggregation.  Delivered lines have an arrival
    time, which any value beats null on; consolidated rows have a quarter.
    """
    cols = ACQUISITION_COLUMNS + ["source_file"]
    new = delivered_acquisition(delivery_lines).where(F.col("id").isNotNull())
    both = acquisition.select(*cols).unionByName(new, allowMissingColumns=True)
    quarter = F.when(F.col("delivered_at").isNull(), quarter_key(F.col("source_file")))
    return winner(both, ["id"], [F.col("delivered_at"), F.col("line_no"), quarter] + [F.col(c) for c in cols], cols)


def history_winners(delivered: DataFrame) -> DataFrame:
    """The delivered history rows that count, with their month: the last arrival of each loan-month.

    A row without a month or an id restates nothing and stays.
    """
    own_group = F.when(
        F.col("month").isNull() | F.col("id").isNull(), F.struct("source_file", "line_no", "delivered_at")
    ).alias("_own")
    return winner(
        delivered.withColumn("_own", own_group),
        ["id", "month", "_own"],
        [F.col("delivered_at"), F.col("line_no")],
        PERFORMANCE_COLUMNS + ["source_file", "month"],
    )


def merge_performance_history(performance: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Consolidated history with delivered loan-months replacing restated ones.

    Delivered lines are checked and typed once, into a stored table that both
    steps read.  They are reduced in one aggregation: rows with a readable
    month compete per (id, month) and the latest arrival wins; a row without
    one, or without an id, forms its own group (its file and line) and stays.  The
    winners' loan-months then remove the consolidated rows they restate
    through an anti-join hash-partitioned on (id, month), so even the hot id
    spreads over its months.  Exact repeats of consolidated rows count once.
    """
    cols = PERFORMANCE_COLUMNS + ["source_file"]
    delivered = materialize(delivered_history(delivery_lines).withColumn("month", month_start("reporting_period")))
    winners = history_winners(delivered)
    # The restated loan-months, straight from the delivered rows: a narrow
    # distinct instead of a second pass of the wide winner aggregate.
    replaced = delivered.where(F.col("month").isNotNull()).select("id", "month").distinct()
    # One shuffle by loan-month serves the distinct and the join.
    by_month = performance.select(*cols, month_start("reporting_period").alias("month")).repartition("id", "month")
    consolidated = by_month.dropDuplicates()
    kept = consolidated.join(replaced.hint("merge"), ["id", "month"], "left_anti")
    return kept.select(*cols).unionByName(winners.select(*cols))


def newly_foreclosed_loans(
    acquisition: DataFrame, performance: DataFrame, delivery_lines: DataFrame
) -> DataFrame:
    """Loans whose first observed foreclosure arrives in the new deliveries."""
    delivered = delivered_history(delivery_lines).where(
        is_foreclosure("foreclosure_date") & F.col("id").isNotNull()
    )
    first = delivered.groupBy("id").agg(
        F.min(F.struct("delivered_at", "source_file", "line_no", "foreclosure_date")).alias("f")
    )
    known = performance.where(is_foreclosure("foreclosure_date")).select("id").distinct()
    acquired = acquisition.select("id").distinct().withColumn("_in", F.lit(True))
    return (
        first.join(known.hint("merge"), "id", "left_anti")
        .join(acquired.hint("merge"), "id", "left")
        .select(
            "id",
            F.col("f.delivered_at").alias("first_delivered_at"),
            F.col("f.foreclosure_date").alias("foreclosure_date"),
            F.coalesce(F.col("_in"), F.lit(False)).alias("in_acquisition"),
        )
    )


def _plain_text(c: Column, kind: str) -> Column:
    """A value as text; numbers as the shortest plain decimal ('6', '6.625')."""
    if kind == "double":
        text = c.cast("decimal(38,12)").cast("string")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "[.]$", "")
    return c.cast("string")


def acquisition_restatement_diff(acquisition: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Fields that changed between a loan's consolidated and delivered records."""
    old = consolidated_winners(acquisition)
    new = delivered_winners(delivered_acquisition(delivery_lines).where(F.col("id").isNotNull()))
    fields = [(n, k) for n, k in ACQUISITION_FIELDS if n != "id"]
    pairs = old.alias("o").join(new.alias("n").hint("merge"), "id")
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                _plain_text(F.col(f"o.{n}"), k).alias("old_value"),
                _plain_text(F.col(f"n.{n}"), k).alias("new_value"),
                (~F.col(f"o.{n}").eqNullSafe(F.col(f"n.{n}"))).alias("changed"),
            )
            for n, k in fields
        ]
    )
    return (
        pairs.select("id", F.inline(entries))
        .where(F.col("changed"))
        .select("id", "column_name", "old_value", "new_value")
    )


def _quarter_key_sql(x: str = "source_file") -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^Acquisition_[0-9]{{4}}Q[1-4]') THEN "
        f"CAST(substr({x}, 13, 4) AS INT) * 10 + CAST(substr({x}, 18, 1) AS INT) END)"
    )


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_ACQ_COLS = ACQUISITION_COLUMNS + ["source_file"]
_PERF_COLS = PERFORMANCE_COLUMNS + ["source_file"]


def consolidated_winners_sql() -> str:
    return f"""SELECT {', '.join(_ACQ_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
         {_quarter_key_sql()} DESC NULLS LAST, {_desc(_ACQ_COLS)}) AS rn FROM acquisition) WHERE rn = 1"""


def _winners_sql() -> str:
    """DuckDB CTEs `dw` (delivered winners) and `cw` (consolidated winners)."""

    return f"""{checked_lines_sql()},
d AS (SELECT {bound_fields_sql(ACQUISITION_FIELDS)}, source_file, line_no, delivered_at
      FROM c WHERE reason IS NULL AND kind = 'acquisition'),
dw AS (SELECT {', '.join(_ACQ_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
         {_desc(['delivered_at', 'line_no'] + _ACQ_COLS)}) AS rn FROM d WHERE id IS NOT NULL) WHERE rn = 1),
cw AS ({consolidated_winners_sql()})"""


UPSERT_ACQUISITION_SQL = f"""
WITH {_winners_sql()}
SELECT * FROM dw UNION ALL SELECT * FROM cw WHERE id NOT IN (SELECT id FROM dw)
"""


def _plain_text_sql(x: str, kind: str) -> str:
    if kind == "double":
        return f"rtrim(rtrim(CAST(CAST({x} AS DECIMAL(38,12)) AS VARCHAR), '0'), '.')"
    return f"CAST({x} AS VARCHAR)"


ACQUISITION_RESTATEMENT_DIFF_SQL = f"""
WITH {_winners_sql()}
""" + "\nUNION ALL\n".join(
    f"SELECT o.id, '{n}' AS column_name, {_plain_text_sql('o.' + n, k)} AS old_value, "
    f"{_plain_text_sql('w.' + n, k)} AS new_value FROM cw o JOIN dw w ON o.id = w.id "
    f"WHERE o.{n} IS DISTINCT FROM w.{n}"
    for n, k in ACQUISITION_FIELDS
    if n != "id"
)


def _delivered_history_sql() -> str:


    return f"""{checked_lines_sql()},
d AS (SELECT {bound_fields_sql(PERFORMANCE_FIELDS)}, source_file, line_no, delivered_at,
             {ms('f[2]')} AS month
      FROM c WHERE reason IS NULL AND kind = 'performance')"""


def _merge_history_sql() -> str:

    return f"""
WITH {_delivered_history_sql()},
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, month ORDER BY
        {_desc(['delivered_at', 'line_no'] + _PERF_COLS + ['month'])}) AS rn
      FROM d WHERE month IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, {ms('reporting_period')} AS month FROM (SELECT DISTINCT {', '.join(_PERF_COLS)} FROM performance) x)
SELECT {', '.join(_PERF_COLS)} FROM p
WHERE month IS NULL OR NOT EXISTS (SELECT 1 FROM w WHERE w.id = p.id AND w.month = p.month)
UNION ALL SELECT {', '.join(_PERF_COLS)} FROM w
UNION ALL SELECT {', '.join(_PERF_COLS)} FROM d WHERE month IS NULL
"""


MERGE_PERFORMANCE_HISTORY_SQL = _merge_history_sql()

NEWLY_FORECLOSED_LOANS_SQL = f"""
WITH {_delivered_history_sql()},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivered_at, source_file, line_no,
                                   foreclosure_date) AS rn
      FROM d WHERE id IS NOT NULL AND foreclosure_date IS NOT NULL AND trim(foreclosure_date) <> '')
SELECT id, delivered_at AS first_delivered_at, foreclosure_date,
       id IN (SELECT id FROM acquisition) AS in_acquisition
FROM r WHERE rn = 1 AND id NOT IN (
  SELECT id FROM performance WHERE foreclosure_date IS NOT NULL AND trim(foreclosure_date) <> '')
"""


def _refresh_sql() -> str:

    return f"""
WITH merged_loans AS ({UPSERT_ACQUISITION_SQL}),
merged_history AS ({MERGE_PERFORMANCE_HISTORY_SQL})
SELECT * FROM ({annotate_training_table_sql('merged_loans', 'merged_history')}) t
"""


REFRESH_TRAINING_TABLE_SQL = _refresh_sql()
