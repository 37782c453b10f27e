"""Foreclosure events, per-loan labels and the labelled training table.

The label answers one question: was a foreclosure ever observed in the
loan's history?  Events are reduced to one row per loan before they meet the
acquisition records, so a loan with several events stays one row and the
join side is one row per key; the hot, mis-keyed history id is folded by the
map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from loanscope.functions.columns import date_part, foreclosure_flag, is_foreclosure
from loanscope.operators import sql_text
from loanscope.schemas import ACQUISITION_COLUMNS, ACQUISITION_FIELDS, DATE_PART_COLUMNS, LABEL


def foreclosure_events(performance: DataFrame) -> DataFrame:
    """History narrowed to (id, foreclosure_date) where a date is present.

    Keeps every non-null value, empty and blank strings included, and every
    repeat.  Catalyst pushes the null test into the Parquet scan and reads only
    the two columns.
    """
    return performance.select("id", "foreclosure_date").where(
        F.col("foreclosure_date").isNotNull()
    )


def loan_labels(performance: DataFrame) -> DataFrame:
    """One row per history id: events (non-blank foreclosure dates) and the 0/1 label."""
    return (
        performance.groupBy("id")
        .agg(F.sum(foreclosure_flag("foreclosure_date")).cast("bigint").alias("events"))
        .select("id", F.when(F.col("events") > 0, 1).otherwise(0).alias(LABEL), "events")
    )


def foreclosed_ids(performance: DataFrame) -> DataFrame:
    """Distinct ids with at least one non-blank foreclosure date."""
    return performance.where(is_foreclosure("foreclosure_date")).select("id").distinct()


def add_date_parts(acquisition: DataFrame) -> DataFrame:
    """Month and year numbers of the first payment and origination dates."""
    return acquisition.withColumns(
        {
            "first_payment_month": date_part("first_payment_date", 0),
            "first_payment_year": date_part("first_payment_date", 1),
            "origination_month": date_part("origination_date", 0),
            "origination_year": date_part("origination_date", 1),
        }
    )


def fill_missing(df: DataFrame, number=0, text: str = "0", skip: tuple[str, ...] = ()) -> DataFrame:
    """Replace nulls: `number` in numeric columns, `text` in string columns.

    Uses coalesce per column rather than `na.fill`, which would also turn
    NaN into the fill value.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in skip:
            cols.append(c)
        elif isinstance(field.dataType, NumericType):
            cols.append(F.coalesce(c, F.lit(number).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(F.coalesce(c, F.lit(text)).alias(field.name))
        else:
            cols.append(c)
    return df.select(cols)


def annotate_training_table(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Every acquisition row with date parts and its loan's foreclosure label, zero-filled.

    The label side is the distinct set of foreclosed ids, so the left join
    cannot multiply rows; a loan without history gets 0.
    """
    labelled = foreclosed_ids(performance).withColumn("_fc", F.lit(1))
    joined = (
        add_date_parts(acquisition.select(*ACQUISITION_COLUMNS))
        .join(labelled.hint("merge"), "id", "left")
        .withColumn(LABEL, F.coalesce(F.col("_fc"), F.lit(0)))
        .select(*ACQUISITION_COLUMNS, *DATE_PART_COLUMNS, LABEL)
    )
    return fill_missing(joined)


def annotate_with_event_fanout(
    acquisition: DataFrame, performance: DataFrame, chunk_rows: int = 100_000
) -> DataFrame:
    """Labelling by event: one output row per (acquisition row, event), or
    one row when the loan has no event.

    Rather than joining against every raw event, which would send all events
    of a hot id to one task, events are counted per id and status first
    (map-side combined), joined one row per id, and the repeats are
    regenerated.  Counts above `chunk_rows` are cut into chunks that are
    spread over the cluster before they are expanded, so a hot key never
    expands inside a single task.
    """
    counts = (
        foreclosure_events(performance)
        .groupBy("id")
        .agg(
            F.sum(foreclosure_flag("foreclosure_date")).cast("bigint").alias("_n1"),
            F.sum(1 - foreclosure_flag("foreclosure_date")).cast("bigint").alias("_n0"),
        )
    )
    base = add_date_parts(acquisition.select(*ACQUISITION_COLUMNS)).join(counts.hint("merge"), "id", "left")
    n1 = F.coalesce(F.col("_n1"), F.lit(0))
    n0 = F.coalesce(F.col("_n0"), F.lit(0))
    # Chunks of (status, repeat): a loan without events is one row with status 0.
    chunk = F.lit(chunk_rows).cast("bigint")

    def chunks(n: Column, status: int) -> Column:
        k = F.ceil(n / chunk).cast("int")
        return F.transform(
            F.sequence(F.lit(0), F.greatest(k - 1, F.lit(-1)).cast("int")),
            lambda i: F.struct(
                F.lit(status).alias("s"),
                F.least(chunk, n - i.cast("bigint") * chunk).alias("r"),
            ),
        )

    none = F.array(F.struct(F.lit(0).alias("s"), F.lit(1).cast("bigint").alias("r")))
    plan = F.when(n1 + n0 == 0, none).otherwise(
        F.concat(
            F.when(n1 > 0, chunks(n1, 1)).otherwise(F.array().cast("array<struct<s:int,r:bigint>>")),
            F.when(n0 > 0, chunks(n0, 0)).otherwise(F.array().cast("array<struct<s:int,r:bigint>>")),
        )
    )
    planned = base.withColumn("_plan", plan)
    small = planned.where(n1 + n0 <= chunk)
    large = planned.where(n1 + n0 > chunk)
    small_rows = small.select("*", F.posexplode("_plan").alias("_i", "_p"))
    # Hot loans: hash-spread their chunks over the cluster before expanding them.
    large_rows = large.select("*", F.posexplode("_plan").alias("_i", "_p")).repartition("id", "_i")
    expanded = small_rows.unionByName(large_rows).select(
        "*", F.explode(F.array_repeat(F.col("_p.s"), F.col("_p.r").cast("int"))).alias(LABEL)
    )
    return fill_missing(expanded.select(*ACQUISITION_COLUMNS, *DATE_PART_COLUMNS, LABEL))


def _date_parts_sql() -> str:

    return (
        f"{sql_text.date_part('first_payment_date', 0)} AS first_payment_month, "
        f"{sql_text.date_part('first_payment_date', 1)} AS first_payment_year, "
        f"{sql_text.date_part('origination_date', 0)} AS origination_month, "
        f"{sql_text.date_part('origination_date', 1)} AS origination_year"
    )


def _zero_fill_sql(status: str) -> str:

    cols = []
    for name, kind in ACQUISITION_FIELDS:
        fill = "'0'" if kind == "string" else "0"
        cols.append(f"coalesce(a.{name}, {fill}) AS {name}")
    cols += [f"coalesce(a.{c}, 0) AS {c}" for c in DATE_PART_COLUMNS]
    cols.append(f"{status} AS {LABEL}")
    return ", ".join(cols)


def annotate_training_table_sql(acquisition: str = "acquisition", performance: str = "performance") -> str:
    """DuckDB statement of the training table over the named relations."""

    return f"""
WITH a AS (SELECT *, {_date_parts_sql()} FROM {acquisition}),
f AS (SELECT DISTINCT id FROM {performance} WHERE {sql_text.is_foreclosure()})
SELECT {_zero_fill_sql('CASE WHEN f.id IS NULL THEN 0 ELSE 1 END')}
FROM a LEFT JOIN f ON a.id = f.id
"""


ANNOTATE_TRAINING_TABLE_SQL = annotate_training_table_sql()


def _fanout_sql() -> str:

    return f"""
WITH a AS (SELECT *, {_date_parts_sql()} FROM acquisition),
e AS (SELECT id, foreclosure_date FROM performance WHERE foreclosure_date IS NOT NULL)
SELECT {_zero_fill_sql(f"CASE WHEN e.id IS NOT NULL AND {sql_text.is_foreclosure('e.foreclosure_date')} THEN 1 ELSE 0 END")}
FROM a LEFT JOIN e ON a.id = e.id
"""


ANNOTATE_WITH_EVENT_FANOUT_SQL = _fanout_sql()

LOAN_FORECLOSURE_LABELS_SQL = """
SELECT id, CASE WHEN sum(f) > 0 THEN 1 ELSE 0 END AS foreclosure_status, sum(f)::BIGINT AS events
FROM (SELECT id, CASE WHEN foreclosure_date IS NOT NULL AND trim(foreclosure_date) <> ''
                      THEN 1 ELSE 0 END AS f FROM performance) t
GROUP BY id
"""

EXTRACT_FORECLOSURE_EVENTS_SQL = """
SELECT id, foreclosure_date FROM performance WHERE foreclosure_date IS NOT NULL
"""

ACQUISITION_DATE_PARTS_SQL = f"SELECT id, {_date_parts_sql()} FROM acquisition"
