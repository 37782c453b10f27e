import hashlib
import math

import numpy as np
import pytest

from loanscope.llm.vector_codes import Gnat, compress

SCHEMA = "vec_id long, embedding array<float>, label int, error string, x int"


def codes_by_hand(rows):
    """The same codes with every entry compared."""
    rows = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.array([[math.floor(1024 * float(np.float32(c))) for c in r[1]] for r in rows])
    x = np.pad(x, [(0, 0), (0, -x.shape[1] % 4)]).reshape(len(x), 4, -1)
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:256]
    books = [x[first, p] for p in range(4)]

    def assign():
        apart = [((x[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)]
        return np.stack([a.argmin(axis=1) for a in apart], axis=1), sum(a.min(axis=1) for a in apart)

    for _ in range(4):
        codes, _ = assign()
        for p in range(4):
            for e in set(codes[:, p].tolist()):
                mine = x[codes[:, p] == e, p]
                books[p][e] = mine.sum(axis=0) // len(mine)
    codes, errors = assign()
    of_label = {}
    for row, error in zip(rows, errors.tolist()):
        of_label[row[2]] = of_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e.tolist()).encode()).hexdigest()
    return sorted(
        (r[0], "".join(f"{c:02x}" for c in code), error, of_label[r[2]], digest)
        for r, code, error in zip(rows, codes.tolist(), errors.tolist())
    )


@pytest.mark.parametrize(("count", "size"), [(900, 16), (400, 10), (30, 8)])
def test_codes_equal_those_of_a_full_comparison(spark, count, size):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3, (12, size))
    vectors = (centres[rng.integers(0, 12, count)] + rng.normal(0, 0.05, (count, size))).tolist()
    vectors[5:9] = [vectors[4]] * 4
    rows = [(i * 7 % count, v, [None, 1, 2][i % 3], "e", 1) for i, v in enumerate(vectors)]
    odd = [None, [None] * size, [math.nan] * size, [math.inf, *[0.0] * (size - 1)], []]
    rows += [(-1 - i, v, 1, "e", 1) for i, v in enumerate(odd)]
    found = sorted(tuple(r) for r in compress(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == codes_by_hand(rows)


def test_tree_search_keeps_ties_and_leaves_entries_out():
    rng = np.random.default_rng(2)
    entries = rng.integers(-3, 4, (256, 3)) + 40 * rng.integers(0, 4, (256, 1))
    queries = rng.integers(-5, 130, (500, 3))
    best, number = np.full(500, np.iinfo(np.int64).max), np.full(500, 256)
    Gnat(entries, np.arange(256)).search(queries, np.arange(500), best, number)
    apart = ((queries[:, None] - entries) ** 2).sum(axis=2)
    assert (best == apart.min(axis=1)).all() and (number == apart.argmin(axis=1)).all()


def test_no_vectors_and_other_lengths(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.5] * 4, None, "", 0), (2, [0.25] * 4, None, "", 0), (3, [0.5] * 3, None, "", 0)]
    assert [(r.vec_id, r.code, r.error) for r in compress(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()] == [
        (1, "00000000", 0),
        (2, "01010101", 0),
    ]
