"""Reproducible train/test assignment by a salted hash of the loan id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanscope.schemas import SPLIT_SALT, TRAIN_PERCENT


def hash_bucket(id_col: Column | str = "id", salt: str = SPLIT_SALT, buckets: int = 100) -> Column:
    """The first 8 hex digits of md5('<salt>:<id>') as an unsigned int, modulo `buckets`."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def train_flag(
    id_col: Column | str = "id", salt: str = SPLIT_SALT, train_percent: int = TRAIN_PERCENT
) -> Column:
    """True for training rows.

    Depends only on the id, so the split is the same on any partitioning and
    every row of a loan falls on one side; unlike randomSplit it needs no
    sort and no seed.
    """
    return hash_bucket(id_col, salt) < train_percent
