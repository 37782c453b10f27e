import pickle
import random

import numpy as np
import pyarrow as pa

from loanscope.llm.decontamination import BenchmarkBlock, clean_documents, find_leaks, text_words, tile


def tiles_by_definition(item, document, least):
    """Every pair of places compared for the longest run, again and again."""
    free, other, tiles = [True] * len(item), [True] * len(document), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n] and free[i + n] and other[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return tiles
        tiles.append((i, j, n))
        free[i : i + n] = other[j : j + n] = [False] * n


def test_tiles_follow_the_definition():
    rng = random.Random(3)
    for _ in range(500):
        item, document = ([rng.randint(1, 3) for _ in range(rng.randint(0, n))] for n in (14, 25))
        least = rng.randint(1, 4)
        assert tile(np.array(item, np.uint64), np.array(document, np.uint64), least) == tiles_by_definition(item, document, least)


def test_reordered_passages_are_leaks(spark, make_docs):
    passage = [f"word{i}" for i in range(40)]
    reordered = " ".join(passage[20:] + ["and", "then"] + passage[:20]).upper()
    texts = [None, "", "nothing of it", f"before, {reordered}! after", " ".join(passage[:15]), "too short", "x " * 3000]
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "Too short.")], "item_id long, text string")
    docs = make_docs(texts)
    assert {(r.doc_id, r.item_id, r.tiles) for r in find_leaks(docs, benchmark).collect()} == {(3, 7, 2), (5, 9, 1)}
    clean = clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 4, 6}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_long_copied_run_is_a_leak_whatever_the_items_length(spark, make_docs):
    item = [f"word{i}" for i in range(600)]
    docs = make_docs([" ".join(item[100:150]), " ".join(item[100:149])])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, benchmark).collect()] == [0]


def test_workers_hold_few_texts_and_a_small_index():
    texts = pa.array(["Some Words " * 1000] * 2000)
    before = pa.total_allocated_bytes()
    words = text_words(texts)
    first = next(words)
    assert pa.total_allocated_bytes() - before < texts.nbytes / 10
    assert len(first) == 2000 and sum(1 for _ in words) == 1999
    assert len(pickle.dumps(BenchmarkBlock([1], [first]))) < 4_000_000
