import random
import re
import time

import pytest

from loanscope.llm import pii


def spans_by_pattern(text):
    """The plain identifiers, straight from their patterns."""

    def digits(found):
        return re.sub("[^0-9]", "", found)

    def luhn(number):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0

    valid = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(valid) for m in re.finditer(p, text) if ok(m[0]))


@pytest.mark.parametrize("characters", ["ab@.c-_", "0123.", "01234567 -.", "+0123456789 ()-.a@x"])
def test_plain_identifiers_match_their_patterns(characters):
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(characters, k=rng.randint(0, 34)))
        assert pii.plain_spans(text) == spans_by_pattern(text)


# Addresses and numbers made up for the test.
@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to john dot doe at example dot com now", "email", "john dot doe at example dot com"),
        ("john [at] example (dot) com", "email", "john [at] example (dot) com"),
        ("ask jоhn@ехample.com", "email", "jоhn@ехample.com"),
        ("call +one two three four five six seven eight nine", "phone", "+one two three four five six seven eight nine"),
        ("+４４ ２０ 7946 0958 x", "phone", "+４４ ２０ 7946 0958"),
        ("192 dot 168 dot 0 dot 1", "ip", "192 dot 168 dot 0 dot 1"),
        ("mail alice at\nexample.com", "email", "alice at\nexample.com"),
        ("call +one,two,three,four,five,six,seven,eight,nine", "phone", "+one,two,three,four,five,six,seven,eight,nine"),
        ("+one\ntwo\nthree\nfour\nfive\nsix\nseven\neight\nnine", "phone", "+one\ntwo\nthree\nfour\nfive\nsix\nseven\neight\nnine"),
    ],
)
def test_disguised_identifiers_are_found_at_their_source(text, kind, found):
    spans = pii.disguised_spans(text, pii.plain_spans(text))
    assert (kind, found) in [(pii.KINDS[k], text[a:b]) for a, k, b in spans]


def test_the_pre_test_skips_no_text_that_normalising_rewrites():
    rng = random.Random(1)
    # Fragments of disguised identifiers, put together at random for the test.
    pieces = ["at", "AT", "dot", "Dot", "one", "Two", "sıx", "ſix", "a", "b.c", "7", "é", *" \n\t\u2028\xa0,-+.[](){}<>"]
    rewritten = 0
    for _ in range(50_000):
        text = "".join(rng.choices(pieces, k=rng.randint(2, 9)))
        if pii.Normalised(text).text != text:
            rewritten += 1
            assert pii._may_be_disguised(text), text
    assert rewritten > 1000
    assert all(pii._may_be_disguised(chr(c)) for c in pii._FORMS)


def test_prose_has_none():
    assert not pii.disguised_spans("He was at home at one, two or three dots. A dot com boom at sea.", [])


def test_odd_rows(make_docs):
    rows = pii.find_personal_data(make_docs([None, "", "a@b.c and a@b.c", "9" * 100_000])).orderBy("doc_id").collect()
    assert [r.n_email for r in rows] == [0, 0, 2, 0]
    assert rows[2].spans == "email:0:5,email:10:15"
    assert pii.find_personal_data(make_docs([])).count() == 0


def test_time_grows_with_the_length_of_a_text():
    blanks = "’" + " " * 1_000_000 + "[at]"
    addresses = "’ " + "me@example.com, one two " * 100_000
    begun = time.process_time()
    assert pii.disguised_spans(blanks, pii.plain_spans(blanks)) == []
    assert pii.disguised_spans(addresses, pii.plain_spans(addresses)) == []
    assert time.process_time() - begun < 20
