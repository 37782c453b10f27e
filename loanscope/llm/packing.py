"""Best-fit-decreasing packing of documents into sequences of fixed length.

Only the number of pieces of each length matters for where they go, and there
are no more lengths than a sequence has tokens.  So one small plan packs the
whole corpus: lengths are placed from the longest down, each into the open
sequences with the tightest room for it, which a segment tree over remaining
capacities finds in logarithmic time.  Sequences with equal room are handled
as runs of consecutive numbers.  Every piece then finds its place from its
length and its rank among pieces of that length.

Documents end with an end id.  Those longer than a sequence are cut into full
sequences; the rest of the tokens goes first, as a piece of its own.  Null
texts count as empty and leave the end id.  Rows that repeat a doc_id are
packed like others.  Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.llm.storage import stored
from loanscope.llm.tokens import text_encoder
from loanscope.llm.words import in_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
RANK_BITS = 44

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("task", pa.int64()),
        ("rank", pa.int64()),
    ]
)


class CapacityTree:
    """A segment tree that finds the least capacity in use at or above a bound."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._used = [False] * (2 * self._leaves)

    def mark(self, capacity: int, used: bool) -> None:
        node = capacity + self._leaves
        self._used[node] = used
        while node > 1:
            node //= 2
            self._used[node] = self._used[2 * node] or self._used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self._leaves
        if self._used[node]:
            return least
        # Climb to the first subtree on the right that is in use, then go down its left edge.
        while node > 1 and (node % 2 or not self._used[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self._leaves:
            node = 2 * node if self._used[2 * node] else 2 * node + 1
        return node - self._leaves


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    A row (length, rank, per_sequence, sequence, offset) says: from this rank
    on, pieces of this length fill consecutive sequences from `sequence`, so
    many in each, beginning at `offset`.
    """
    tree, plan, opened = CapacityTree(capacity), [], 0
    runs = defaultdict(list)  # by remaining capacity: (first sequence, sequences)

    def put(room: int, first: int, number: int) -> None:
        if number and room:
            runs[room].append((first, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            else:
                first, number = runs[room].pop()
                tree.mark(room, bool(runs[room]))
            each = min(room // length, left)
            filled = min(number, left // each)
            plan.append((length, rank, each, first, capacity - room))
            put(room - each * length, first, filled)
            put(room, first + filled, number - filled)
            rank, left = rank + filled * each, left - filled * each
    return np.array(plan, np.int64).reshape(-1, 5)


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    full, rest = divmod(tokens, capacity)
    return [rest] * bool(rest) + [capacity] * full


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, each with its rank among those of its length and task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        end, seen = end_id.to_bytes(4, "little"), [0] * (capacity + 1)
        with text_encoder(tokenizer) as encoder:
            for batch in in_slices(batches):
                rows = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    ids = memoryview(ids + end)
                    start = 0
                    for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                        seen[length] += 1
                        start += length
                columns = zip(*rows) if rows else [[] for _ in PIECES]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = stored(token_pieces(docs, tokenizer, capacity), "token-pieces")
    tasks = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["pieces"] for r in tasks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = packing_plan(counts, capacity)
    keys = (plan[:, 0] << RANK_BITS) + plan[:, 1]
    order = np.argsort(keys)
    plan, keys = plan[order], keys[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(keys, (length << RANK_BITS) + rank, "right") - 1]
            sequence, place = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + place * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return (
        pieces.join(before, ["length", "task"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank"))
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
