"""Exact join of documents whose word shingles overlap, with their components.

Two documents link when the Jaccard similarity of their shingle sets reaches
a percentage.  The sets are never compared all with all:

1. Equal sets count once, under a key that is a hash of the set.
2. A set that links to another shares most of its shingles with other sets.
   Counting which shingles only one set has, first for a quarter of the hash
   range, then for all of it, removes nearly every set without a partner.
3. The rest are partitioned into groups of similar sets.  Each group's most
   typical member is compared with the others, which joins most copies.
4. A token-group matrix says which shingles occur in which group.  Sets still
   apart are queries: a group is considered if it holds one of the query's
   rarest shingles, and opened only if the group's union of shingles overlaps
   the query enough for a link with its smallest member.  Only queries of the
   smaller component search, since a link need be found once.

Every link between different components is found, so components are exact.
Groups hold a bounded number of sets, however many copies a text has.

Null and blank texts have no shingles and link with nothing; a text of fewer
words than a shingle is one shingle.  Repeated ids are rows of their own that
share a component if their texts link.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.components import connected_components
from loanscope.llm.storage import stored
from loanscope.llm.words import byte_values, in_slices, mixed, shingles, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_SETS = 128
FIRST_SHARE = 4  # the first count takes one shingle in so many
FILTER_WORDS = 1 << 21  # of 64 bits; the filter never takes more than 16 MB


def set_key(tokens: np.ndarray) -> int:
    """A hash of a shingle set, whatever the order of its members."""
    return int(mixed(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def document_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for hashes in word_hashes(batch.column(1), byte_values()):
        yield shingles(hashes, words)


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and the set's key, null where there are no shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [(len(t), set_key(t) if len(t) else None) for t in document_sets(batch, words)]
            sizes, keys = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "key"]
            )

    return docs.mapInArrow(count, "doc_id long, n_shingles long, key long")


def shingle_rows(docs: DataFrame, words: int, one_in: int) -> DataFrame:
    """A row (token, key) for each shingle of each document whose hash is divisible by `one_in`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            tokens, keys = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for found in document_sets(batch, words):
                chosen = found[found % np.uint64(one_in) == 0]
                if len(chosen):
                    tokens.append(chosen)
                    keys.append(np.full(len(chosen), set_key(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(keys))], ["token", "key"]
            )

    return docs.mapInArrow(rows, "token long, key long")


def unlike_others(rows: DataFrame) -> DataFrame:
    """key and unshared, how many of its tokens no other set has; sets without any are absent."""
    owners = rows.groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    return owners.where("key = other").groupBy("key").agg(F.count("*").alias("unshared"))


def possible(sizes: DataFrame, unshared: DataFrame, percent: int) -> DataFrame:
    """The sets that may still have a partner, given how many tokens are theirs alone."""
    most = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    return (
        sizes.drop("unshared")
        .join(unshared, "key", "left")
        .withColumn("unshared", F.coalesce("unshared", F.lit(0)))
        .where(F.col("unshared") <= most)
    )


def _bit(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(64 * FILTER_WORDS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which the bit of every doc_id of `ids` is set."""
    bits = ids.select(_bit(F.col("doc_id")).alias("bit"))
    words = bits.groupBy(F.expr("cast(bit div 64 as int)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")
    )
    found, table = words.toPandas(), np.zeros(FILTER_WORDS, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def chosen_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """key and sorted tokens of the sets in `chosen`, read from the one document each names.

    A bit table keeps most other texts from being hashed again; the join
    removes those that slip through it.  Equal keys mean equal sets, so it
    compares nothing else, and the sets move only once.
    """
    table = docs.sparkSession.sparkContext.broadcast(id_filter(chosen))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            bit = batch.column(2).to_numpy()
            named = table.value[bit // 64] >> (bit % 64).astype(np.uint64) & np.uint64(1)
            batch = batch.filter(pa.array(named.astype(bool)))
            sets = [np.sort(t.view(np.int64)) for t in document_sets(batch, words)]
            keys = [set_key(t.view(np.uint64)) if len(t) else None for t in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["key", "tokens"]
            )

    found = docs.withColumn("bit", _bit(F.col("doc_id"))).mapInArrow(read, "key long, tokens array<long>")
    return chosen.drop("doc_id").join(found, "key").dropDuplicates(["key"])


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def linked_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) among pairs of sets given with their tokens."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others = (batch.column(n) for n in ("a_tokens", "b_tokens"))
            linked = [similar(x.values.to_numpy(), y.values.to_numpy(), percent) for x, y in zip(ones, others)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "a_tokens", "b_tokens").mapInArrow(verify, "a long, b long")


def with_rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Adds what the search needs to know of each set's tokens, and drops sets that cannot link.

    `shared` counts the tokens that other sets have too, `group` is the
    smallest of them, which similar sets mostly agree on, and `rare` holds so
    many of the rarest that a linked set must have one of them.
    """
    rows = sets.select("key", F.explode("tokens").alias("token"))
    owners = rows.groupBy("token").agg(F.count("*").alias("owners")).where("owners > 1")
    found = (
        rows.join(owners, "token")
        .groupBy("key")
        .agg(F.count("*").alias("shared"), F.min("token").alias("group"), F.collect_list(F.struct("owners", "token")).alias("rare"))
    )
    # Tokens of no other set come first among the rarest, and find nothing.
    needed = F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1 - (F.col("n_shingles") - F.col("shared"))
    rare = F.slice(F.array_sort("rare"), F.lit(1), F.greatest(needed, F.lit(0)).cast("int"))["token"]
    return sets.drop("unshared").join(found, "key").withColumn("rare", rare).where(F.size("rare") > 0)


def typical_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links of each group's most typical member, the one with the fewest tokens of its own."""
    own = (F.col("n_shingles") - F.col("shared")).alias("own")
    typical = sets.groupBy("group").agg(F.min(F.struct(own, "key")).alias("typical"), F.count("*").alias("members"))
    pairs = sets.join(typical.where("members > 1"), "group").where("key != typical.key")
    hubs = sets.select(F.col("key").alias("b"), F.col("tokens").alias("b_tokens"))
    pairs = pairs.select(F.col("key").alias("a"), F.col("tokens").alias("a_tokens"), F.col("typical.key").alias("b"))
    return linked_pairs(pairs.join(hubs, "b"), percent)


def in_parts(rows: DataFrame, by: list[str], part: str) -> DataFrame:
    """Numbers parts of about `GROUP_SETS` rows within each value of `by`."""
    parts = rows.groupBy(*by).agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    return rows.join(parts, by).withColumn(part, F.pmod(F.xxhash64("key"), F.col("parts"))).drop("parts")


def search_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components, one at least for any two that have any.

    `sets` holds key, n_shingles, shared, group, rare, tokens and component.
    """
    sizes = sets.groupBy("component").agg(F.count("*").alias("component_size"))
    sets = in_parts(
        sets.join(sizes, "component")
        .withColumn("band", F.floor(F.log("n_shingles") / F.log(F.lit(1.1))))
        .withColumn("rank", F.struct("component_size", "component")),
        ["group", "band"],
        "part",
    ).withColumn("cell", F.xxhash64("group", "band", "part"))
    sets = stored(sets.select("key", "n_shingles", "shared", "rare", "tokens", "component", "rank", "cell"), "grouped-sets")

    rare = sets.select("key", "n_shingles", "shared", "rank", "cell", F.explode("rare").alias("token"))
    matrix = rare.groupBy("token", "cell").agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"), F.max("rank").alias("highest")
    )
    # A link needs percent/(100+percent) of both sizes in common, and only shared tokens can be.
    reach = F.floor(F.col("shared") * (100 + percent) / percent) - F.col("n_shingles")
    opened = (
        rare.drop("cell")
        .join(matrix, "token")
        .where(
            (F.col("rank") < F.col("highest"))
            & (F.col("smallest") <= reach)
            & (100 * F.col("largest") >= percent * F.col("n_shingles"))
        )
        .select("key", "cell")
        .distinct()
    )
    member = F.struct("key", "component", "rank", "tokens")
    members = sets.groupBy("cell").agg(F.collect_list(member).alias("members"))
    queries = in_parts(opened, ["cell"], "part").join(sets.drop("cell"), "key")
    queries = queries.groupBy("cell", "part").agg(F.collect_list(member).alias("queries"))
    return queries.join(members, "cell").select("queries", "members").mapInArrow(
        lambda batches: open_groups(batches, percent), "a long, b long"
    )


def open_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for queries, members in zip(batch.column("queries"), batch.column("members")):
            links += links_to_group(queries.values, members.values, percent)
        ones, others = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ones, pa.int64()), pa.array(others, pa.int64())], ["a", "b"])


def links_to_group(queries: pa.StructArray, members: pa.StructArray, percent: int) -> list[tuple[int, int]]:
    """The components of queries linked to those of a group's members."""
    lists = members.field("tokens")
    tokens, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    sizes, components = np.diff(offsets), members.field("component").to_numpy()
    union, links = np.unique(tokens), set()
    for component, query in zip(queries.field("component").to_pylist(), queries.field("tokens")):
        query = query.values.to_numpy()
        overlap = len(np.intersect1d(query, union, assume_unique=True))
        if (100 + percent) * overlap < percent * (len(query) + sizes.min()):
            continue
        places = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
        shared = np.add.reduceat((query[places] == tokens).astype(np.int64), offsets[:-1])
        linked = 100 * shared >= percent * (len(query) + sizes - shared)
        links.update((component, other) for other in components[linked].tolist() if other != component)
    return list(links)


def jaccard_components(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is connected to."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    counts = stored(shingle_counts(docs, words), "shingle-counts")
    sizes = counts.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    sizes = stored(sizes, "distinct-sets")
    likely = stored(possible(sizes, unlike_others(shingle_rows(docs, words, FIRST_SHARE)), percent), "likely-sets")
    sets = stored(chosen_sets(docs, likely, words), "likely-set-tokens")
    own = unlike_others(sets.select(F.explode("tokens").alias("token"), "key"))
    sets = stored(possible(sets, own, percent), "possible-sets")
    sets = stored(with_rare_tokens(sets, percent), "near-sets")

    near = connected_components(typical_links(sets, percent)).withColumnRenamed("node", "key")
    near = stored(sets.select("key").join(near, "key", "left").withColumn("component", F.coalesce("component", "key")), "near")
    merged = connected_components(search_groups(sets.join(near, "key"), percent))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    of_set = near.join(merged, "component", "left").select("key", F.coalesce("merged", "component").alias("component"))

    known = sizes.join(of_set, "key", "left").select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    smallest = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = known.join(smallest, "component").select("key", "component_id")
    return counts.join(of_set, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
