"""Compression of embeddings to a few bytes by product quantisation.

Every component c becomes the whole number floor(1024 * c), and a vector is cut
into four equal parts.  Each part position has a codebook of 256 entries, and
the code of a vector names the nearest entry of each of its parts.  Codebooks
begin with the parts of the vectors with the smallest ids; each round moves an
entry to the mean of the parts it is nearest to.

Nearest entries are found in a GNAT (geometric near-neighbour access tree) over
each codebook.  A node has split points; every other entry belongs to the
nearest one, and the node keeps the range of distances from each split point to
each one's entries.  A query's distances to the split points then rule out whole
subtrees that cannot hold anything as near as the best entry so far.  Ranges are
compared with room for rounding, and winners by exact squared distances, ties
going to the lower index, so the result is that of comparing all entries.

Unusable vectors are dropped as `vectors.whole_vectors` says.  A length that
four does not divide is filled up with zeros.  Fewer than 256 vectors make
smaller codebooks.  Repeated ids are rows of their own; null ids come last when
codebooks begin.  Columns other than vec_id, embedding and label are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import stored
from loanscope.llm.vectors import array_totals, as_matrix, whole_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SPLITS = 12
ROOM = 1e-9  # relative; floating-point square roots are far more exact


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to points."""
    return (rows**2).sum(axis=1)[:, None] - 2 * (rows @ points.T) + (points**2).sum(axis=1)


class Gnat:
    """A search tree over codebook entries; `numbers` are their indexes, ascending."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray):
        chosen, apart = [0], squared_distances(entries, entries[:1])[:, 0]
        # Each further split point is the entry farthest from those before it.
        while len(chosen) < min(SPLITS, len(entries)):
            apart[chosen] = -1
            chosen.append(int(np.argmax(apart)))
            apart = np.minimum(apart, squared_distances(entries, entries[chosen[-1:]])[:, 0])
        chosen = np.sort(chosen)
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        distances = np.sqrt(squared_distances(entries[rest], self.points))
        owner = np.argmin(distances, axis=1) if len(rest) else rest
        self.children = []
        for split in np.unique(owner):
            mine = owner == split
            nearest, farthest = distances[mine].min(axis=0) * (1 - ROOM), distances[mine].max(axis=0) * (1 + ROOM)
            self.children.append((split, nearest, farthest, Gnat(entries[rest[mine]], numbers[rest[mine]])))

    def search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Lower `best`, the squared distances of `queries`, and the winners' numbers, for `rows`."""
        squared = squared_distances(queries[rows], self.points)
        place = np.argmin(squared, axis=1)
        least, winner = squared[np.arange(len(rows)), place], self.numbers[place]
        better = (least < best[rows]) | (least == best[rows]) & (winner < number[rows])
        best[rows[better]], number[rows[better]] = least[better], winner[better]
        distances = np.sqrt(squared)
        # The child of the nearest split point comes first, which narrows the search of the others.
        for nearest_first in (True, False):
            for split, nearest, farthest, child in self.children:
                mine = np.flatnonzero((place == split) == nearest_first)
                radius = np.sqrt(best[rows[mine]])[:, None] * (1 + ROOM)
                away = distances[mine]
                possible = (away * (1 - ROOM) - radius <= farthest) & (away * (1 + ROOM) + radius >= nearest)
                mine = mine[possible.all(axis=1)]
                if len(mine):
                    child.search(queries, rows[mine], best, number)


def nearest_entries(parts: np.ndarray, trees: list[Gnat]) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry, by vector and part position."""
    numbers = np.full(parts.shape[:2], ENTRIES)
    errors = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    for position, tree in enumerate(trees):
        best, number = errors[:, position].copy(), numbers[:, position].copy()
        tree.search(parts[:, position], np.arange(len(parts)), best, number)
        errors[:, position], numbers[:, position] = best, number
    return numbers, errors


def in_parts(lists: pa.ListArray) -> np.ndarray:
    """Vectors cut into parts: one matrix of part positions and components per vector."""
    matrix = as_matrix(lists)
    missing = -matrix.shape[1] % PARTS
    return np.pad(matrix, [(0, 0), (0, missing)]).reshape(len(matrix), PARTS, -1)


def trees_of(codebooks: np.ndarray) -> list[Gnat]:
    return [Gnat(entries, np.arange(len(entries))) for entries in codebooks]


def moved(x: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean, rounded down, of the parts nearest to it."""
    positions, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, total = trees_of(codebooks), np.zeros((positions, entries, size + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = in_parts(batch.column(0))
                numbers, _ = nearest_entries(parts, trees)
                counted = np.pad(parts, [(0, 0), (0, 0), (0, 1)], constant_values=1)
                np.add.at(total, (np.arange(positions), numbers), counted)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.int64()))], ["values"])

    total = array_totals(x.select("x").mapInArrow(add, "values array<long>")).reshape(positions, entries, size + 1)
    counts = total[:, :, -1:]
    return np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks)


def fit_codebooks(x: DataFrame) -> np.ndarray:
    """Codebooks by part position, entry and component; as small as 4 x 256 entries."""
    first = x.orderBy(F.col("vec_id").asc_nulls_last(), "x").select("x").limit(ENTRIES).toArrow()
    codebooks = in_parts(first["x"].combine_chunks()).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        codebooks = moved(x, codebooks)
    return codebooks


def compress(vectors: DataFrame) -> DataFrame:
    """Per vector: vec_id, code, error, label_error and codebooks_sha256.

    `code` holds two hexadecimal digits per part, `error` the squared distance
    to what the code stands for, `label_error` its sum over the vectors of the
    same label, and `codebooks_sha256` the digest of all entries' components.
    """
    x = whole_vectors(vectors, "vec_id", "label")
    label = x.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    digest = ""
    if x.isEmpty():
        codes = x.sparkSession.createDataFrame([], schema)
    else:
        codebooks = fit_codebooks(x)
        digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = trees_of(codebooks)
            for batch in batches:
                if batch.num_rows:
                    numbers, errors = nearest_entries(in_parts(batch.column(2)), trees)
                    code = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
                    columns = [*batch.columns[:2], pa.array(code), pa.array(errors.sum(axis=1))]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

        codes = stored(x.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(encode, schema), "vector-codes")
    totals = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, codes["label"].eqNullSafe(totals["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
