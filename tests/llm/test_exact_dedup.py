import hashlib
import re
from collections import defaultdict

import numpy as np

from loanscope.llm import exact_dedup

TEXTS = ["a b", "ab ", None, "", " \n", "c", "a\tb  ", "d", "C", "long " * 5000, "é"] + ["copy"] * 40 + [f"text {i}" for i in range(60)]


def test_copies_keep_the_longest_then_first(make_docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {
        i: (min(rows)[1], len(rows), min(rows)[1] == i, hashlib.sha256(text.encode()).hexdigest())
        for text, rows in groups.items()
        for _, i in rows
    }
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.deduplicate(make_docs(TEXTS)).collect()} == expected
    assert exact_dedup.deduplicate(make_docs([])).count() == 0


def test_index_is_minimal_and_perfect(make_docs):
    winners = exact_dedup.group_winners(exact_dedup.text_digests(make_docs(TEXTS)))
    distinct = winners.count()
    buckets = exact_dedup.build_index(winners, distinct).collect()
    assert sum(len(b.slots) for b in buckets) == distinct
    for bucket in buckets:
        digests = [bytes(s.digest) for s in bucket.slots]
        assert exact_dedup._slot_numbers(digests, np.array([bucket.seed]))[0].tolist() == list(range(len(digests)))


def test_new_batches_lose_what_history_has(make_docs):
    history = exact_dedup.group_winners(exact_dedup.text_digests(make_docs(TEXTS)))
    fresh = exact_dedup.new_texts(make_docs(["copy", "new", "n e w", "c", "other"], 1000), history)
    assert {r.doc_id for r in fresh.collect()} == {1002, 1004}


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a  b"), (7, "ab"), (7, "ab"), (9, "a b"), (None, "c"), (None, "c "), (3, "d"), (3, "d")]
    found = exact_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found.collect()) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 9, 4, False),
        (3, 3, 2, True), (3, 3, 2, True),
        (7, 9, 4, False), (7, 9, 4, False),
        (9, 9, 4, True),
    ]
