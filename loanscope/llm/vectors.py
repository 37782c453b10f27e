"""Embedding vectors as whole numbers, which operators can add up exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from loanscope.llm.storage import stored

SCALE = 1024
LARGEST = 2.0**30  # components beyond it count as damaged, like infinite ones


def whole_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """`columns` and x, floor(1024 * component), of the usable rows of `vectors`, stored.

    Rows are dropped if their embedding is null or empty or holds a null, a
    non-finite or an absurdly large component, or if it has another length
    than most embeddings (of equally frequent lengths the longest counts).
    """
    rows = vectors.select(*columns, "embedding")
    schema = StructType([*rows.schema.fields[:-1], StructField("x", ArrayType(LongType()))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
            values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            usable = lengths > 0
            usable[row[~(np.abs(values) <= LARGEST)]] = False
            whole = np.floor(SCALE * values[usable[row]]).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths[usable])]).astype(np.int32)
            kept = batch.filter(pa.array(usable)).columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(offsets, whole)], schema.names)

    found = stored(rows.mapInArrow(convert, schema), "whole-vectors")
    lengths = found.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("rows"))
    usual = lengths.agg(F.max(F.struct("rows", "length"))["length"]).first()[0]
    return found.where(F.size("x") == F.lit(usual))


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix, one row each."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def array_totals(arrays: DataFrame) -> np.ndarray:
    """The sums, position by position, of the array column `values`, one row of which each task made."""
    sums = arrays.select(F.posexplode("values").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"))
    found = sums.toArrow()
    return found["sum"].to_numpy()[np.argsort(found["place"].to_numpy())]
