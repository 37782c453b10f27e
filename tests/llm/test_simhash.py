import random

import numpy as np
import pytest
import xxhash

from loanscope.llm.simhash import TrieJoin, near_links, simhash_components, word_lists
from loanscope.llm.components import connected_components


def simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_pairs(prints, most_bits):
    """Every pair compared; the smallest place of each component."""
    label = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j, other in enumerate(prints[:i]):
            if (one ^ other).bit_count() <= most_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def clustered_prints(rng, clusters, copies, flips):
    prints = set()
    for _ in range(clusters):
        centre = rng.getrandbits(64)
        for _ in range(copies):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))))
    return list(prints)


def test_components_equal_all_pairs(make_docs):
    rng = random.Random(4)
    texts = [None, "", " \n", "ONE", "one", "Ünï ÜNÏ", "a b", "a  B", "a b c d", "x y z w"]
    for _ in range(12):
        base = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([5, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99)}"
            texts.append("\t".join(copy))
    prints = [simhash(t) for t in texts]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(make_docs(texts)).collect()}
    labels = components_by_pairs(prints, 3)
    assert len(set(labels)) < len(labels) - 10
    assert found == {i: (f"{p:016x}", label) for i, (p, label) in enumerate(zip(prints, labels))}


@pytest.mark.parametrize("flips", [2, 4, 7])
def test_trie_join_finds_all_components(flips):
    prints = np.sort(np.array(clustered_prints(random.Random(flips), 12, 60, flips), np.uint64))
    trie = TrieJoin(prints, np.zeros(1, int), 3)
    assert trie.component.tolist() == components_by_pairs(prints.tolist(), 3)


def test_large_cells_are_searched_in_parts(spark):
    prints = clustered_prints(random.Random(9), 6, 50, 5)
    labels = components_by_pairs(prints, 3)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = connected_components(near_links(rows, 3, cell_rows=10)).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    expected = {}
    for p, label in zip(signed, labels):
        expected.setdefault(label, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_long_texts_are_read_in_pieces(make_docs):
    text = "one two  three\n" * 60_000 + "x" * 400_000
    assert [w for words in word_lists(text.encode()) for w in words] == text.encode().split()
    assert len(list(word_lists(text.encode()))) > 2
    assert simhash_components(make_docs([text])).first().fingerprint == f"{simhash(text):016x}"


def test_repeated_and_missing_ids_and_no_documents(spark, make_docs):
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "d e f g"), (None, "h i j k")], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in simhash_components(rows).collect()]
    assert sorted(map(str, found)) == ["(7, 7)", "(7, 7)", "(None, 7)", "(None, None)"]
    assert simhash_components(make_docs([])).count() == 0
