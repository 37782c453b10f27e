"""Whitening of embeddings: uncorrelated components of unit variance.

Every component c of a vector becomes the whole number floor(1024 * c) +
100000.  Their sums, then the covariance of the centred numbers, are added up
task by task; only one number per pair of dimensions reaches the driver.  There
contour integration finds the directions of largest variance, on which each
centred vector is projected and divided by the standard deviation.

Unusable vectors are dropped as `vectors.whole_vectors` says.  Repeated rows
count as often as they occur, and repeated or null ids are rows of their own.
Directions without variance are no components, so few or equal vectors give
fewer components than asked for, or no rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.feast import largest_eigenpairs
from loanscope.llm.storage import stored
from loanscope.llm.vectors import array_totals, as_matrix, whole_vectors

COMPONENTS = 8
OFFSET = 100_000
LARGEST_LONG = 2.0**63 * (1 - 1e-9)


def sums(x: DataFrame) -> np.ndarray:
    """The number of vectors, then the sum of each dimension, exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + np.concatenate([[batch.num_rows], as_matrix(batch.column(0)).sum(axis=0)])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["values"])

    return array_totals(x.mapInArrow(add, "values array<long>"))


def covariance(rows: DataFrame, means: np.ndarray) -> np.ndarray:
    """The covariance, with the number of rows as divisor, of a column of equally long arrays."""
    size = len(means)
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, products = 0, np.zeros((size, size))
        for batch in batches:
            centred = as_matrix(batch.column(0)) - means
            count, products = count + len(centred), products + centred.T @ centred
        if count:
            values = np.concatenate([[count], products[upper]])
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64()))], ["values"])

    count, *products = array_totals(rows.mapInArrow(add, "values array<double>"))
    found = np.zeros((size, size))
    found[upper] = found.T[upper] = np.array(products) / count
    return found


def project(x: DataFrame, count: int, totals: np.ndarray, directions: np.ndarray) -> DataFrame:
    """vec_id, deviation and whitened, the components of each vector.

    `deviation` is the exact sum of squares of count * x - totals, or null if a
    long can't hold it.
    """
    means = totals / count

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.column(1))
            apart = count * matrix - totals
            fits = (apart.astype(float) ** 2).sum(axis=1) < LARGEST_LONG
            columns = [
                batch.column(0),
                pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits),
                pa.array(list((matrix - means) @ directions), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return x.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        whiten, "vec_id long, deviation long, whitened array<double>"
    )


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Components are numbered from 1 by falling variance; `explained` is their
    share of all variance.  `identity_error` says how far the covariance of the
    whitened vectors, as measured, is from the identity.
    """
    x = whole_vectors(vectors, "vec_id")
    x = x.withColumn("x", F.transform("x", lambda v: v + OFFSET))
    found = sums(x.select("x"))
    values, explained, error, count = np.empty(0), [], 0.0, 0
    if len(found):
        count, totals = int(found[0]), found[1:]
        spread = covariance(x.select("x"), totals / count)
        values, directions = largest_eigenpairs(spread, components)
        explained = (values / np.trace(spread)).tolist() if len(values) else []
    if not len(values):
        rows = x.sparkSession.createDataFrame([], "vec_id long, deviation long, whitened array<double>")
    else:
        rows = stored(project(x, count, totals, directions / np.sqrt(values)), "whitened")
        measured = covariance(rows.select("whitened"), np.zeros(len(values)))
        error = float(np.abs(measured - np.eye(len(values))).max())
    share = F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        share.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
