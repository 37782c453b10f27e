"""Finds documents that contain benchmark passages, whole or in reordered parts.

Texts are compared as words, lower-cased and without ASCII punctuation.
Documents that share a run of `SEED_WORDS` words with a benchmark item are
joined to it.  Greedy string tiling then covers the item: the longest run of
words that both have and no tile covers yet is marked in both, again and
again, until none of `SEED_WORDS` words is left.  Rolling Karp-Rabin hashes
find each run.  An item is leaked when tiles cover a large enough share of it,
in whatever order the document has them, or when one tile is long.

The benchmark is taken in blocks of bounded size, each compared with all
documents in one pass.  Items shorter than a seed must occur whole.  Null or
empty texts match nothing.  Repeated items and documents are each reported.
Columns other than the ids and texts are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.words import PUNCTUATION, WHITE_SPACE, byte_values, prefix_hashes, run_hashes, word_hashes

SEED_WORDS = 5
COVERAGE = 0.5
LONG_TILE = 50  # words copied in one run that count whatever the item's length
BLOCK_WORDS = 2_000_000
FILTER_BITS = 24
SLICE_ROWS = 100

FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words; only a few texts are lower-cased at a time."""
    values = byte_values(WHITE_SPACE + PUNCTUATION)
    for first in range(0, len(texts), SLICE_ROWS):
        yield from word_hashes(pc.utf8_lower(texts.slice(first, SLICE_ROWS)), values)


def tile(item: np.ndarray, document: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in document, words) of each tile."""
    tiles = []
    sides = [(prefix_hashes(words), np.zeros(len(words) + 1, np.int64)) for words in (item, document)]

    def longest_shared(words: int) -> tuple[int, int] | None:
        """The first places of a shared run of so many uncovered words."""
        free = []
        for sums, covered in sides:
            hashes = run_hashes(sums, words)
            places = np.flatnonzero(covered[words:] == covered[: len(covered) - words])
            free.append((places, hashes[places]))
        (places, hashes), (others, found) = free
        shared = np.flatnonzero(np.isin(hashes, found))
        if not len(shared):
            return None
        first = shared[0]
        return int(places[first]), int(others[np.argmax(found == hashes[first])])

    longest = min(len(item), len(document))
    while longest >= least:
        # A shared run contains shorter ones, so halving finds the longest.
        low, high, best = least, longest, None
        while low <= high:
            middle = (low + high) // 2
            place = longest_shared(middle)
            if place:
                best, low = (*place, middle), middle + 1
            else:
                high = middle - 1
        if not best:
            break
        tiles.append(best)
        longest = best[2]
        for (_, covered), place in zip(sides, best):
            covered[place + 1 :] += np.minimum(np.arange(1, len(covered) - place), longest)
    return tiles


class BenchmarkBlock:
    """Benchmark items with an index of their seeds."""

    def __init__(self, item_ids: list[int | None], words: list[np.ndarray]):
        self.items = [(i, w) for i, w in zip(item_ids, words) if len(w)]
        self.sizes = sorted({min(SEED_WORDS, len(w)) for _, w in self.items})
        self._index = {}
        for size in self.sizes:
            owners = [n for n, (_, w) in enumerate(self.items) if min(SEED_WORDS, len(w)) == size]
            seeds = [run_hashes(prefix_hashes(self.items[n][1]), size) for n in owners]
            hashes, owner = np.concatenate(seeds), np.repeat(owners, list(map(len, seeds)))
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            known = np.zeros(1 << FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self._index[size] = hashes, owner, np.packbits(known, bitorder="little")

    def candidates(self, document: np.ndarray) -> set[int]:
        """The items that share a seed with the document."""
        found = set()
        sums = prefix_hashes(document)
        for size, (hashes, owner, known) in self._index.items():
            seeds = run_hashes(sums, size)
            bit = seeds >> np.uint64(64 - FILTER_BITS)
            seeds = np.unique(seeds[(known[bit >> np.uint64(3)] >> (bit & np.uint64(7))) & np.uint64(1) != 0])
            first, last = np.searchsorted(hashes, seeds, "left"), np.searchsorted(hashes, seeds, "right")
            for a, b in zip(first[last > first], last[last > first]):
                found.update(owner[a:b].tolist())
        return found

    def leaks(self, document: np.ndarray, coverage: float) -> Iterator[tuple[int | None, float, int]]:
        """(item_id, share of its words covered, tiles) of the items in a document."""
        for number in sorted(self.candidates(document)):
            item_id, words = self.items[number]
            tiles = tile(words, document, min(SEED_WORDS, len(words)))
            covered = sum(length for _, _, length in tiles) / len(words)
            if covered >= coverage or max((n for _, _, n in tiles), default=0) >= LONG_TILE:
                yield item_id, covered, len(tiles)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about `BLOCK_WORDS` words, read one at a time."""
    ids, words, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row[0])
        words += text_words(pa.array([row[1]], pa.string()))
        size += len(words[-1])
        if size >= BLOCK_WORDS:
            yield BenchmarkBlock(ids, words)
            ids, words, size = [], [], 0
    yield BenchmarkBlock(ids, words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """doc_id, item_id, coverage and tiles of every benchmark item found in a document."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    found = None
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [
                    {"doc_id": doc_id, "item_id": item_id, "coverage": covered, "tiles": tiles}
                    for doc_id, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1)))
                    for item_id, covered, tiles in shared.value.leaks(words, coverage)
                ]
                yield pa.RecordBatch.from_pylist(leaks, FOUND)

        part = rows.mapInArrow(search, "doc_id long, item_id long, coverage double, tiles int")
        found = part if found is None else found.unionByName(part)
    return found


def has_no_leak(text: Column, block: Broadcast, coverage: float) -> Column:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([next(block.value.leaks(w, coverage), None) is None for w in text_words(texts)], pa.bool_())

    return clean(text)


def clean_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents, unchanged, that contain no benchmark item."""
    for block in benchmark_blocks(benchmark):
        docs = docs.where(has_no_leak(F.col("text"), docs.sparkSession.sparkContext.broadcast(block), coverage))
    return docs


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    read = spark.read.parquet
    return find_leaks(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
