"""Data-quality reports over the consolidated tables: repeats, orphans,
missing values, malformed dates and seller spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from loanscope.functions.columns import normalize_name
from loanscope.functions.split import train_flag
from loanscope.operators import sql_text as q
from loanscope.schemas import ACQUISITION_COLUMNS, ACQUISITION_FIELDS, PERFORMANCE_FIELDS


def duplicate_acquisition_ids(acquisition: DataFrame) -> DataFrame:
    """Ids with several acquisition rows: exact repeats or restated versions."""
    versions = acquisition.groupBy(*acquisition.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("rows") > 1)
        .withColumn("kind", F.when(F.col("versions") == 1, "exact").otherwise("restated"))
    )


DUPLICATE_ACQUISITION_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM acquisition GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'restated' END AS kind
FROM v GROUP BY id HAVING sum(n) > 1
"""


def orphan_history_ids(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """History ids with no acquisition record, with their row counts."""
    counts = performance.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("history_rows"))
    return counts.join(acquisition.select("id").distinct().hint("merge"), "id", "left_anti")


ORPHAN_HISTORY_IDS_SQL = """
SELECT id, count(*)::BIGINT AS history_rows FROM performance
WHERE id NOT IN (SELECT id FROM acquisition) GROUP BY id
"""


def loans_without_history(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """Acquired loans with no history row at all."""
    counts = acquisition.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("acquisition_rows"))
    # Distinct history ids: the map side folds a hot id before the shuffle.
    return counts.join(performance.select("id").distinct().hint("merge"), "id", "left_anti")


LOANS_WITHOUT_HISTORY_SQL = """
SELECT id, count(*)::BIGINT AS acquisition_rows FROM acquisition
WHERE id NOT IN (SELECT id FROM performance) GROUP BY id
"""


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls, blank texts and NaNs of every column, one scan per table.

    Each table is reduced to a single row of counts in one aggregation and
    then unpivoted, so the cost is one pass regardless of column count.
    """
    out = None
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"{f.name}__blanks"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__blanks"))
            if isinstance(f.dataType, (DoubleType, FloatType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"{f.name}__nan"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__nan"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"{f.name}__nulls").cast("bigint").alias("nulls"),
                    F.col(f"{f.name}__blanks").cast("bigint").alias("blanks"),
                    F.col(f"{f.name}__nan").cast("bigint").alias("nan"),
                )
                for f in df.schema.fields
            ]
        )
        long = wide.select(
            F.lit(table_name).alias("table_name"),
            F.col("__rows").cast("bigint").alias("rows"),
            F.inline(entries),
        ).select("table_name", "column_name", "rows", "nulls", "blanks", "nan")
        out = long if out is None else out.unionByName(long)
    return out


def column_null_profile_sql(table_columns: dict[str, list[tuple[str, str]]]) -> str:
    """DuckDB statement of the same profile for the given (name, type) layouts."""
    parts = []
    for table, cols in table_columns.items():
        for name, typ in cols:
            blanks = (
                f"count(*) FILTER (WHERE {name} IS NOT NULL AND trim({name}) = '')"
                if typ == "string"
                else "0"
            )
            nan = f"count(*) FILTER (WHERE isnan({name}))" if typ == "double" else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*)::BIGINT AS rows,"
                f" count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, ({blanks})::BIGINT AS blanks,"
                f" ({nan})::BIGINT AS nan FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# The date-like columns the jobs read as MM/YYYY, per table.
DATE_COLUMNS = {
    "acquisition": ["origination_date", "first_payment_date"],
    "performance": [
        "reporting_period",
        "zero_balance_date",
        "last_paid_installment_date",
        "foreclosure_date",
        "disposition_date",
    ],
}
WELL_FORMED_DATE = r"^(0[1-9]|1[0-2])/[0-9]{4}\z"


def malformed_date_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct date texts that are not MM/YYYY, with their counts."""
    out = None
    for table_name, cols in DATE_COLUMNS.items():
        df = tables[table_name]
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
        )
        long = (
            df.select(F.inline(entries))
            .where(F.col("value").isNotNull() & ~F.col("value").rlike(WELL_FORMED_DATE))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows")
        )
        out = long if out is None else out.unionByName(long)
    return out


MALFORMED_DATE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '(0[1-9]|1[0-2])/[0-9]{{4}}') "
    f"GROUP BY {c}"
    for t, cols in DATE_COLUMNS.items()
    for c in cols
)


def seller_name_normalization(acquisition: DataFrame) -> DataFrame:
    """Every raw seller spelling, its normalised name and its row count."""
    return (
        acquisition.where(F.col("seller").isNotNull())
        .groupBy(F.col("seller").alias("seller_raw"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select("seller_raw", normalize_name("seller_raw").alias("seller_normalized"), "rows")
    )


SELLER_NAME_NORMALIZATION_SQL = """
SELECT seller AS seller_raw, upper(regexp_replace(trim(seller), ' +', ' ', 'g')) AS seller_normalized,
       count(*)::BIGINT AS rows
FROM acquisition WHERE seller IS NOT NULL GROUP BY seller
"""


def preview_loans(acquisition: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` loan records by id, source file, then every other column.

    The limit is the feature: a repeatable preview.  Spark evaluates it as a
    distributed top-n, never a full sort.
    """
    others = [c for c in acquisition.columns if c not in ("id", "source_file")]
    order = [F.col("id").asc_nulls_first(), F.col("source_file").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in others]
    return acquisition.orderBy(*order).limit(n)


def preview_loans_sql(columns: list[str]) -> str:
    others = [c for c in columns if c not in ("id", "source_file")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["id", "source_file", *others])
    return f"SELECT * FROM acquisition ORDER BY {order} LIMIT 10"


def train_test_membership(acquisition: DataFrame) -> DataFrame:
    """Each distinct loan id and whether it is on the training side."""
    return acquisition.select("id").distinct().withColumn("is_train", train_flag("id"))


TRAIN_TEST_MEMBERSHIP_SQL = f"SELECT DISTINCT id, {q.train_flag()} AS is_train FROM acquisition"


def _null_profile_sql() -> str:

    return column_null_profile_sql(
        {
            "acquisition": ACQUISITION_FIELDS + [("source_file", "string")],
            "performance": PERFORMANCE_FIELDS + [("source_file", "string")],
        }
    )


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def _preview_sql() -> str:

    return preview_loans_sql(ACQUISITION_COLUMNS + ["source_file"])


PREVIEW_LOANS_SQL = _preview_sql()
