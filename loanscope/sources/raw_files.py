"""Scans of raw and intermediate files.

Raw deliveries are pipe-delimited, headerless, with `NA` for null.  Fields
bind by position, so the layout is a parameter.  Every path argument may be
a glob or a list: one scan reads all matching files as a UNION ALL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanscope.schemas import ACQUISITION_SCHEMA, PERFORMANCE_SCHEMA


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    sep: str = "|",
    null_value: str = "NA",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Headerless delimited files bound by position to `schema`.

    PERMISSIVE (the default) pads short rows with nulls and truncates long
    ones; use `reject_malformed_lines` on the raw
    lines for a strict check, since column pruning hides malformed rows from
    the CSV reader.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", null_value)
        .option("mode", mode)
        .csv(_paths(paths))
    )


def scan_acquisition(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Raw acquisition files into the 23 typed acquisition columns."""
    return scan_delimited(spark, paths, ACQUISITION_SCHEMA, **options)


def scan_performance(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Raw monthly history files into the 26 typed history columns."""
    return scan_delimited(spark, paths, PERFORMANCE_SCHEMA, **options)


def scan_header_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    null_value: str = "NA",
) -> DataFrame:
    """Comma-separated files with a header.  Without a schema every column is text.

    `null_value` marks nulls; with an empty one, empty text reads as null too.
    """
    reader = spark.read.option("header", "true").option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(_paths(paths))


def scan_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parquet files by path or glob."""
    return spark.read.parquet(*_paths(paths))
