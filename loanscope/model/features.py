"""Model inputs: numeric copies, the category vocabulary and one-hot vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from loanscope.functions.columns import read_double
from loanscope.functions.split import train_flag
from loanscope.operators.labels import annotate_training_table_sql
from loanscope.operators.sql_text import decimal_int
from loanscope.operators.sql_text import train_flag as train_flag_sql
from loanscope.schemas import CATEGORICAL_FEATURES, FEATURE_CASTS, FEATURE_ORDER, LABEL, NUMERIC_FEATURES


def _as_number(df: DataFrame, name: str, kind: str):
    """Column `name` read as a decimal number, as double or truncated int."""
    c = F.col(name)
    if not isinstance(df.schema[name].dataType, NumericType):
        c = read_double(c)
    return c.try_cast(kind) if kind != "double" else c.cast("double")


def model_feature_casts(acquisition: DataFrame) -> DataFrame:
    """Numeric copies of the eleven numeric inputs; nothing is filled.

    insurance_percentage gets both the double the model uses and the
    truncated integer, for models that were fitted on it.
    """
    cols = [F.col("id")]
    for source, (target, kind) in FEATURE_CASTS.items():
        cols.append(_as_number(acquisition, source, kind).alias(target))
    cols.append(_as_number(acquisition, "insurance_percentage", "int").alias("insurance_percentage_int"))
    return acquisition.select(*cols)


def numeric_inputs(df: DataFrame) -> DataFrame:
    """Adds the numeric model inputs, unreadable values as 0."""
    return df.withColumns(
        {
            target: F.coalesce(_as_number(df, source, kind), F.lit(0).cast(kind))
            for source, (target, kind) in FEATURE_CASTS.items()
        }
    )


NUMERIC_INPUT_COLUMNS = [FEATURE_CASTS[c][0] for c in NUMERIC_FEATURES]


def with_split(df: DataFrame) -> DataFrame:
    """Adds `is_train` from the salted id hash."""
    return df.withColumn("is_train", train_flag("id"))


def model_columns(training_table: DataFrame) -> DataFrame:
    """The 18 model inputs and the label, in feature order."""

    return training_table.select(*FEATURE_ORDER, LABEL)


def _long_categories(df: DataFrame) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES]
    )
    return df.select(F.inline(entries))


def category_vocabulary(training_rows: DataFrame) -> DataFrame:
    """Levels of each categorical input, most frequent first, ties by value.

    This is the index StringIndexer assigns; frequencies are counted with a
    map-side combined aggregate and the ranking window only sees one row per
    (column, level).
    """

    counts = (
        _long_categories(training_rows)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("frequency"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def numeric_profile(training_rows: DataFrame) -> DataFrame:
    """(feature, value) pairs of the eleven numeric inputs, null as 0."""
    withnums = numeric_inputs(training_rows)
    entries = F.array(
        *[
            F.struct(F.lit(src).alias("feature"), F.col(FEATURE_CASTS[src][0]).cast("double").alias("value"))
            for src in NUMERIC_FEATURES
        ]
    )
    return withnums.select(F.inline(entries))


def detect_categorical_features(training_rows: DataFrame, max_levels: int = 20) -> DataFrame:
    """Distinct values per numeric input; few enough values marks it categorical."""
    return (
        numeric_profile(training_rows)
        .distinct()
        .groupBy("feature")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
        .withColumn("is_categorical", F.col("distinct_values") <= max_levels)
    )


def feature_standardization_stats(training_rows: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and range of each numeric input."""
    return (
        numeric_profile(training_rows)
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.mean("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def _casts_sql(fill_zero: bool) -> list[str]:

    out = []
    for source, (target, kind) in FEATURE_CASTS.items():
        if kind == "double":
            expr = f"TRY_CAST(trim(CAST({source} AS VARCHAR)) AS DOUBLE)"
        else:
            expr = decimal_int(f"trim(CAST({source} AS VARCHAR))")
        out.append((f"coalesce({expr}, 0)" if fill_zero else expr) + f" AS {target}")
    return out


MODEL_FEATURE_CASTS_SQL = (
    "SELECT id, "
    + ", ".join(_casts_sql(False))
    + ", TRY_CAST(trunc(TRY_CAST(trim(insurance_percentage) AS DOUBLE)) AS INT) AS insurance_percentage_int"
    + " FROM acquisition"
)


def _training_rows_sql() -> str:

    return f"SELECT * FROM ({annotate_training_table_sql()}) t WHERE {train_flag_sql()}"


CATEGORY_VOCABULARY_SQL = f"""
WITH t AS ({_training_rows_sql()}),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS frequency FROM t GROUP BY {c}"
    for c in CATEGORICAL_FEATURES
) + """)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INT) AS level_index
FROM c
"""


def _numeric_long_sql() -> str:
    return f"""
WITH t AS (SELECT {', '.join(_casts_sql(True))} FROM ({_training_rows_sql()}) r),
v AS (""" + "\nUNION ALL\n".join(
        f"SELECT '{src}' AS feature, CAST({FEATURE_CASTS[src][0]} AS DOUBLE) AS value FROM t"
        for src in NUMERIC_FEATURES
    ) + ")"


DETECT_CATEGORICAL_FEATURES_SQL = f"""{_numeric_long_sql()}
SELECT feature, count(DISTINCT value)::BIGINT AS distinct_values, count(DISTINCT value) <= 20 AS is_categorical
FROM v GROUP BY feature
"""

FEATURE_STANDARDIZATION_STATS_SQL = f"""{_numeric_long_sql()}
SELECT feature, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM v GROUP BY feature
"""


def _one_hot_vectors_sql() -> str:

    vocab = f"({CATEGORY_VOCABULARY_SQL})"
    parts = []
    for c in FEATURE_ORDER:
        if c in CATEGORICAL_FEATURES:
            levels = (
                f"(SELECT list(value ORDER BY level_index) FROM {vocab} v WHERE column_name = '{c}')"
            )
            parts.append(f"list_transform({levels}, lambda x: CASE WHEN x = t.{c} THEN 1.0 ELSE 0.0 END)")
        else:
            parts.append(f"[CAST(n.{FEATURE_CASTS[c][0]} AS DOUBLE)]")
    features = parts[0]
    for p in parts[1:]:
        features = f"list_concat({features}, {p})"
    return f"""
WITH t AS (SELECT row_number() OVER () AS _r, * FROM ({annotate_training_table_sql()}) a),
n AS (SELECT _r, {', '.join(_casts_sql(True))} FROM t)
SELECT t.id, {train_flag_sql('t.id')} AS is_train, {features} AS features
FROM t JOIN n ON t._r = n._r
"""


ONE_HOT_FEATURE_VECTORS_SQL = _one_hot_vectors_sql()
