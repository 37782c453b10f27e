"""Exact deduplication through a minimal perfect hash of known texts.

Texts are equal when they agree after white space is deleted; their SHA-256
digest stands for them.  The history of distinct digests is kept as an index
whose buckets hold a few digests each, together with a seed under which the
bucket's hash function sends its k digests to k different slots.  A slot
holds the full digest and the row that won it.  A lookup computes bucket and
slot, then compares all 32 bytes, so a digest that is not in the index is
recognised as new.  New digests are grouped among themselves.

A table is deduplicated as if half of its documents were history: the others
are looked up, those whose text the history has join its groups, and the rest
form groups of their own.  An index of the groups of several documents then
tells every document which copy stays.

Null texts count as empty.  A doc_id stands for one document: rows that repeat
it with the same text stay or go together.  Rows without an id lose to any copy
that has one; copies of which none has an id all stay.  Columns other than
doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import stored

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
KEYS_PER_BUCKET = 4
PRIME = (1 << 31) - 1

DIGESTS = "doc_id long, length long, digest binary"
INDEX = "bucket long, seed long, slots array<struct<digest:binary, keep_id:long, group_size:long>>"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, length in code points and the digest of the text without white space."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary()).to_pylist()
            found = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["doc_id", "length", "digest"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("length"), text.alias("text"))
    return rows.mapInArrow(digests, DIGESTS)


def group_winners(digests: DataFrame) -> DataFrame:
    """Per digest the row with the longest text, then the smallest doc_id, and the group's size."""
    return merged_groups(digests.select("digest", F.col("doc_id").alias("keep_id"), "length", F.lit(1).alias("group_size")))


def merged_groups(groups: DataFrame) -> DataFrame:
    """Groups of the same digest as one: digest, keep_id, length and group_size."""
    best = F.max(F.struct(F.col("keep_id").isNotNull().alias("named"), "length", (-F.col("keep_id")).alias("minus_id")))
    return (
        groups.groupBy("digest")
        .agg(best.alias("best"), F.sum("group_size").alias("group_size"))
        .select("digest", (-F.col("best.minus_id")).alias("keep_id"), "best.length", "group_size")
    )


def _digest_part(digest: Column, first: int) -> Column:
    """Seven hexadecimal digits of the digest as a number, counted from `first`."""
    return F.conv(F.substring(F.hex(digest), first, 7), 16, 10).cast("long")


def _slot_numbers(digests: list[bytes], seeds: np.ndarray) -> np.ndarray:
    """The slot of each digest (column) under each seed (row)."""
    a = np.array([int(d.hex()[14:21], 16) for d in digests])
    b = np.array([int(d.hex()[21:28], 16) for d in digests])
    return (a + seeds[:, None] * b) % PRIME % len(digests)


def _seed(digests: list[bytes]) -> int:
    """The first seed under which all digests of a bucket get slots of their own."""
    first, step = 1, 64
    while True:
        slots = np.sort(_slot_numbers(digests, np.arange(first, first + step)), axis=1)
        fits = np.flatnonzero((slots == np.arange(len(digests))).all(axis=1))
        if len(fits):
            return first + int(fits[0])
        first, step = first + step, min(step * 2, 1 << 16)


def build_index(winners: DataFrame, distinct: int) -> DataFrame:
    """The minimal perfect hash over the digests of `winners`, one row per bucket.

    `distinct` is their number; it only sets how many buckets there are.  The
    slots of all buckets together are as many as the digests.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, slots = [], []
            for keys in batch.column("slots").to_pylist():
                digests = [k["digest"] for k in keys]
                seed = _seed(digests)
                order = np.argsort(_slot_numbers(digests, np.array([seed]))[0])
                seeds.append(seed)
                slots.append([keys[i] for i in order])
            columns = [batch.column("bucket"), pa.array(seeds, pa.int64()), pa.array(slots, batch.schema.field("slots").type)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "seed", "slots"])

    buckets = bucket_count(distinct)
    return (
        winners.groupBy(_bucket(buckets).alias("bucket"))
        .agg(F.collect_list(F.struct("digest", "keep_id", "group_size")).alias("slots"))
        .mapInArrow(arrange, INDEX)
    )


def bucket_count(distinct: int) -> int:
    return max(1, distinct // KEYS_PER_BUCKET)


def _bucket(buckets: int) -> Column:
    wide = F.conv(F.substring(F.hex("digest"), 1, 14), 16, 10).cast("long")
    return wide % buckets


def look_up(digests: DataFrame, index: DataFrame, distinct: int) -> DataFrame:
    """Adds `found`, the slot of a digest that the index holds, else null."""
    rows = digests.withColumn("bucket", _bucket(bucket_count(distinct)))
    number = (_digest_part(F.col("digest"), 15) + F.col("seed") * _digest_part(F.col("digest"), 22)) % PRIME
    slot = F.get("slots", (number % F.size("slots")).cast("int"))
    return (
        rows.join(index, "bucket", "left")
        .withColumn("slot", slot)
        .select(*digests.columns, F.when(F.col("slot.digest") == F.col("digest"), F.col("slot")).alias("found"))
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = stored(text_digests(docs), "text-digests")
    earlier = F.xxhash64("doc_id") % 2 == 0
    history = stored(group_winners(digests.where(earlier)), "known-digests")
    distinct = history.count()
    later = stored(look_up(digests.where(~earlier), build_index(history, distinct), distinct), "looked-up-digests")
    repeats, fresh = (group_winners(later.where(c)) for c in ("found is not null", "found is null"))
    groups = merged_groups(history.unionByName(repeats)).unionByName(fresh)

    repeated = stored(groups.where("group_size > 1"), "repeated-digests")
    distinct = repeated.count()
    found = look_up(digests, build_index(repeated, distinct), distinct)
    keep_id = F.coalesce("found.keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("found.group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_texts(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The documents of a new batch to add to a corpus, as text_digests rows.

    `history` holds the corpus's distinct digests as group_winners returns
    them.  Documents whose digest is there are repeats; of the others, the
    best of each group stays.
    """
    distinct = history.count()
    digests = stored(text_digests(batch), "batch-digests")
    fresh = look_up(digests, build_index(history, distinct), distinct).where("found is null").drop("found")
    winners = group_winners(fresh).select(F.col("keep_id").alias("doc_id"))
    return digests.join(winners, "doc_id", "left_semi")


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return deduplicate(spark.read.parquet(f"{data_dir}/documents.parquet"))
