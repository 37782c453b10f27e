"""Turns raw documents into packed training sequences, one stage at a time.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return documents with their columns as they were.  Each result is written
as Parquet and read again by the next stage.

Null and empty texts are documents like any other: the quality stage scores
them, of several one stays, and one that gets through is packed as its end id.
A doc_id stands for one document, so rows that share an id go together when
any of them is removed; rows without an id are never removed as copies.  Empty
tables pass through, and other columns are neither read nor changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm import decontamination, exact_dedup, jaccard_join, packing, quality
from loanscope.llm.storage import stored, without


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return without(docs, exact_dedup.deduplicate(docs).where(~F.col("kept")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each component of near copies."""
    return without(docs, jaccard_join.jaccard_components(docs).where("doc_id != component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", one_of_each_text),
    ("near_duplicates", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
