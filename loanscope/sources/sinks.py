"""Writers.  Targets and write modes are arguments; an existing target fails
unless the caller asks for overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame


def compact(df: DataFrame, files: int | None) -> DataFrame:
    """Optionally reshuffle into `files` output files.

    Off by default: a single output file funnels the whole upstream stage
    through one task.  `repartition` (not `coalesce`) keeps upstream work
    parallel when compaction is requested.
    """
    return df.repartition(files) if files else df


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    files: int | None = None,
) -> str:
    writer = compact(df, files).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header: bool = True,
    sep: str = ",",
    null_value: str = "NA",
    files: int | None = None,
) -> str:
    """Text with a header; nulls are written as `null_value`, so empty text stays apart."""
    (
        compact(df, files)
        .write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("nullValue", null_value)
        # Keep text exactly: the CSV writer trims blanks unless told not to.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_delimited(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    sep: str = "|",
    null_value: str = "NA",
    files: int | None = None,
    rows_per_file: int = 0,
    compression: str = "none",
) -> str:
    """Headerless delimited text in the raw delivery format (`NA` for null).

    `rows_per_file` starts a new file after so many rows, without a shuffle.
    A compressed file is read by one task, so give both for large tables.
    """
    (
        compact(df, files)
        .write.mode(mode)
        .option("header", False)
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", compression)
        .csv(path)
    )
    return path
