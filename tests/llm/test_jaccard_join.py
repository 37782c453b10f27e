import random

import pytest

from loanscope.llm import jaccard_join
from loanscope.llm.components import connected_components
from loanscope.llm.jaccard_join import jaccard_components


def components_by_pairs(texts, words, percent):
    """Every pair compared."""
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_components_equal_all_pairs(make_docs, words, percent):
    rng = random.Random(words)
    texts = [None, "", " ", "one", "One", "a b c", "a b c d"]
    for _ in range(8):
        base = [f"w{rng.randint(0, 300)}" for _ in range(rng.choice([5, 12, 40, 150]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99)}"
            texts.append(" ".join(copy[rng.randint(0, 3) :]))
    found = jaccard_components(make_docs(texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_pairs(texts, words, percent)


def test_repeated_and_missing_ids_keep_their_own_texts(spark):
    def text(name, last):
        return " ".join([f"{name}{i}" for i in range(40)] + [last])

    rows = [(None, text("n", "x")), (500, text("n", "y"))]
    for i in range(8):
        rows += [(i, text(f"a{i}_", "x")), (i, text(f"b{i}_", "x"))]
        rows += [(100 + i, text(f"a{i}_", "y")), (200 + i, text(f"b{i}_", "y"))]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {
        (None, 500),
        (500, 500),
        *((i + first, i) for i in range(8) for first in (0, 100, 200)),
    }


def test_no_documents(make_docs):
    assert jaccard_components(make_docs([])).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {
        **dict.fromkeys(range(41), 0),
        100: 100,
        101: 100,
    }


def test_chosen_sets_are_shuffled_once(spark, make_docs):
    docs = make_docs(["one two three", "one two three", "four five six", None]).select("doc_id", "text")
    chosen = jaccard_join.shingle_counts(docs, 2).where("key is not null and doc_id != 1")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sets = jaccard_join.chosen_sets(docs, chosen, 2)
        assert sets._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted(len(r.tokens) for r in sets.collect()) == [2, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
