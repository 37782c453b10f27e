"""The consolidated loan tables stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`; Parquet gives pruning and pushdown for free."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class LoanTables:
    """Lazily opened consolidated tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def acquisition(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "acquisition")

    @property
    def performance(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "performance")

    @property
    def delivery_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "delivery_lines")

    @property
    def servicer_tape(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "servicer_tape")


def load_tables(spark: SparkSession, data_dir: str) -> LoanTables:
    return LoanTables(spark, data_dir)
