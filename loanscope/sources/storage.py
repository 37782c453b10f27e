"""Small helpers for job outputs on shared storage: completion checks and
versioned tables that switch to a new version only once it is complete."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def file_versions(spark: SparkSession, files: list[str]) -> list[str]:
    """Name, size and time of the last change of each file."""
    found = []
    for name in files:
        fs, p = _fs_path(spark, name)
        status = fs.getFileStatus(p)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return found


def is_complete(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> bool:
    """True when a Spark write to `path` committed (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{marker}")


def publish(df: DataFrame, base: str, files: int | None = None) -> str:
    """Write `df` as a new version under `base`, then record it as current.

    The data goes to `base/version=<n>`; only after that write commits is
    the version appended to `base/_versions`.  Readers take the newest
    recorded version, so they never see a half-written table.
    """
    spark = df.sparkSession
    version = int(time.time() * 1000)
    target = f"{base.rstrip('/')}/version={version}"
    (df.repartition(files) if files else df).write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(
        f"{base.rstrip('/')}/_versions"
    )
    return target


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The newest completely written version of a published table."""
    try:
        versions = spark.read.parquet(f"{base.rstrip('/')}/_versions")
    except AnalysisException as err:
        raise FileNotFoundError(f"no published version under {base}") from err
    latest = versions.agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{base.rstrip('/')}/version={latest}")
