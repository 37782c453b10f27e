"""Near-duplicate documents by SimHash fingerprints within a few bits.

A text's words are lower-cased (A-Z) and taken three at a time; each shingle,
repeats included, is hashed by XXH64 with seed 42.  A fingerprint bit is 1 if it
is set in over half of the hashes.  Documents link when their fingerprints
differ in at most `MOST_BITS` bits, and components follow the links.

Equal fingerprints count once.  Two fingerprints that differ in 3 bits agree on
one of four 16-bit blocks, so those that share a block meet in a cell.  Within
the cells a binary trie is joined with itself: pairs of nodes are followed down
together, the bits in which they differ add up, and a pair is given up once
they exceed the budget, or once both nodes belong to one component already.
Links come out as one row per fingerprint and component, not as pairs.

Cells of more than `CELL_ROWS` fingerprints are first searched in parts.  What
a cell's largest component so far leaves over is then compared with all its
parts, so no task holds a whole large cell and no link between components is
lost.

Null texts count as empty.  Texts without words have the fingerprint zero and
link like any other; fewer words than a shingle are one shingle.  Repeated ids
are rows of their own.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.components import connected_components
from loanscope.llm.storage import stored

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
MOST_BITS = 3
CELL_ROWS = 50_000
CHUNK_BYTES = 1 << 18
FEW_PAIRS = 16  # node pairs with so few pairs of fingerprints are compared directly
FRONTIER = 1 << 19

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a limited number of bytes at a time."""
    first = 0
    while first < len(data):
        space = _WHITE_SPACE.search(data, first + CHUNK_BYTES)
        last = space.start() if space else len(data)
        yield data[first:last].split()
        first = last


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles."""
    ones, total, waiting = np.zeros(BITS, np.int64), 0, []

    def count(shingles: Iterator[bytes]) -> None:
        nonlocal ones, total
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)

    for words in word_lists((text or "").encode().lower()):
        waiting += words
        count(map(b" ".join, zip(*(waiting[i:] for i in range(SHINGLE_WORDS)))))
        waiting = waiting[-(SHINGLE_WORDS - 1) :]
    if waiting and not total:
        count(iter([b" ".join(waiting)]))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint, as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(hashed, "doc_id long, fingerprint long")


class TrieJoin:
    """Components of fingerprints, each cell's own, by a self-join of their binary trie.

    `prints` is sorted within each cell, so a trie node is a range of places.
    `starts` are the places where cells begin.
    """

    def __init__(self, prints: np.ndarray, starts: np.ndarray, most_bits: int):
        self.prints, self._most = prints, most_bits
        # ones[b][i]: how many of the first i prints have bit b.
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self._ones = np.zeros((BITS, len(prints) + 1), np.int32)
        np.cumsum(bits.T, axis=1, out=self._ones[:, 1:])
        near = np.zeros(len(prints), bool)
        near[1:] = np.bitwise_count(prints[1:] ^ prints[:-1]) <= most_bits
        near[starts] = False
        # Neighbours in order that link make the first components, named by their first place.
        self.component = np.maximum.accumulate(np.where(near, 0, np.arange(len(prints))))
        self._note_changes()
        ends = np.append(starts[1:], len(prints))
        cells = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
        waiting = [(BITS - 1, cells)]
        while waiting:
            bit, pairs = waiting.pop()
            pairs = self._unsettled(pairs)
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                waiting += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
                continue
            few = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= FEW_PAIRS
            self._compare(pairs[:, few])
            if not few.all():
                waiting.append((bit - 1, self._children(pairs[:, ~few], bit)))

    def _note_changes(self) -> None:
        """changes[i]: how often the component changes before place i, to see whether a range has one only."""
        self._changes = np.concatenate([[0], np.cumsum(self.component[1:] != self.component[:-1])])

    def _unsettled(self, pairs: np.ndarray) -> np.ndarray:
        """The node pairs that don't lie in one component."""
        a, a_end, b, b_end, _ = pairs
        one = (self._changes[a] == self._changes[a_end - 1]) & (self._changes[b] == self._changes[b_end - 1])
        return pairs[:, ~(one & (self.component[a] == self.component[b]))]

    def _children(self, pairs: np.ndarray, bit: int) -> np.ndarray:
        """The pairs of child nodes within the budget; a node paired with itself gives three."""
        a, a_end, b, b_end, apart = pairs
        ones = self._ones[bit]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        found = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, apart]),
                np.stack([a_mid, a_end, b_mid, b_end, apart]),
                np.stack([a, a_mid, b_mid, b_end, apart + 1]),
                np.stack([a_mid, a_end, b, b_mid, apart + 1])[:, other],
            ],
            axis=1,
        )
        return found[:, (found[0] < found[1]) & (found[2] < found[3]) & (found[4] <= self._most)]

    def _compare(self, pairs: np.ndarray) -> None:
        """Compare the fingerprints below small nodes and merge the components that link."""
        a, a_end, b, b_end, _ = pairs
        width = b_end - b
        sizes = (a_end - a) * width
        pair = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        i, j = a[pair] + place // width[pair], b[pair] + place % width[pair]
        linked = np.bitwise_count(self.prints[i] ^ self.prints[j]) <= self._most
        one, other = self.component[i[linked]], self.component[j[linked]]
        apart = one != other
        if apart.any():
            self._merge(one[apart], other[apart])

    def _merge(self, ones: np.ndarray, others: np.ndarray) -> None:
        names = np.arange(len(self.prints))
        while True:
            low = np.minimum(names[ones], names[others])
            before = names.copy()
            np.minimum.at(names, names[ones], low)
            np.minimum.at(names, names[others], low)
            names = names[names]
            if (names == before).all():
                break
        self.component = names[self.component]
        self._note_changes()


def links_in_cells(rows: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) from each fingerprint to its component's name within a cell; `rows` holds cell and fingerprint."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(upto: int) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, cells[1:upto] != cells[: upto - 1]]) if upto else cells[:0]
            trie = TrieJoin(prints[:upto].view(np.uint64), starts, most_bits)
            ends = np.stack([prints[:upto], prints[trie.component]])
            return pa.RecordBatch.from_arrays(list(map(pa.array, ends[:, ends[0] != ends[1]])), ["a", "b"])

        for batch in batches:
            cells, prints = np.r_[cells, batch.column(0).to_numpy()], np.r_[prints, batch.column(1).to_numpy()]
            if len(cells) >= CELL_ROWS:
                # The last cell may go on in the next batch.
                done = int(np.argmax(cells == cells[-1]))
                if done:
                    yield links(done)
                    cells, prints = cells[done:], prints[done:]
        yield links(len(cells))

    # Negative longs have the highest bit set, so they come last.
    order = ["cell", F.col("fingerprint") < 0, "fingerprint"]
    dealt = rows.select("cell", "fingerprint").repartition("cell").sortWithinPartitions(*order)
    return dealt.mapInArrow(search, "a long, b long")


def block_of(most_bits: int) -> Column:
    """One struct of number and bits for each of the blocks, of which near fingerprints share one at least."""
    blocks = most_bits + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("number"),
                F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
            )
            for i, (low, high) in enumerate(zip(edges, edges[1:]))
        ]
    )


def near_links(prints: DataFrame, most_bits: int, cell_rows: int) -> DataFrame:
    """Links that connect all fingerprints of `prints` within `most_bits` of each other."""
    rows = prints.select("fingerprint", F.explode(block_of(most_bits)).alias("block"))
    large = rows.groupBy("block").agg(F.count("*").alias("rows")).where(F.col("rows") > cell_rows)
    large = stored(large.select("block", F.ceil(F.col("rows") / cell_rows).alias("parts")), "large-cells")
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    parted = rows.join(large, "block", "left").withColumn("part", part)
    links = stored(links_in_cells(parted.withColumn("cell", F.xxhash64("block", "part")), most_bits), "near-links")
    if large.isEmpty():
        return links

    known = connected_components(links).withColumnRenamed("node", "fingerprint")
    crowded = stored(
        rows.join(large, "block")
        .withColumn("part", part)
        .join(known, "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint")),
        "large-cell-rows",
    )
    members = crowded.groupBy("block", "component").agg(F.count("*").alias("members"))
    main = members.groupBy("block").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"), F.sum("members").alias("rows"),
        F.max("members").alias("most"),
    )
    others = main.select("block", "main", F.ceil((F.col("rows") - F.col("most")) / cell_rows).alias("groups"))
    crowded = crowded.join(others.where("groups > 0"), "block")
    group = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("groups"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    every_group = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    queries = crowded.where("component != main").select("fingerprint", "block", every_part.alias("part"), group.alias("group"))
    targets = crowded.select("fingerprint", "block", "part", every_group.alias("group"))
    meeting = queries.unionByName(targets).withColumn("cell", F.xxhash64("block", "part", "group"))
    return links.unionByName(stored(links_in_cells(meeting, most_bits), "near-links"))


def simhash_components(docs: DataFrame, most_bits: int = MOST_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per document: doc_id, fingerprint and component_id, the smallest doc_id it is connected to."""
    found = stored(fingerprints(docs), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    of_print = connected_components(near_links(distinct, most_bits, cell_rows)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(of_print, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = known.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents whose fingerprints differ in at most three bits."""
    return simhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
