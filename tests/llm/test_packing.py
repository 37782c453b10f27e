import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanscope.llm.packing import pack, packing_plan


def best_fit_decreasing(lengths, capacity):
    """The number of sequences when each piece is placed on its own."""
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        place = bisect.bisect_left(rooms, length)
        opened += place == len(rooms)
        room = capacity if place == len(rooms) else rooms.pop(place)
        if room > length:
            bisect.insort(rooms, room - length)
    return opened


def assert_gapless(places, capacity):
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity


@pytest.mark.parametrize("capacity", [5, 10, 64, 1024])
def test_plan_uses_as_few_sequences_as_piece_by_piece(capacity):
    rng = random.Random(capacity)
    for _ in range(300):
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        plan, places = packing_plan(Counter(lengths), capacity).tolist(), defaultdict(list)
        for length, count in Counter(lengths).items():
            for rank in range(count):
                _, first, each, sequence, offset = [r for r in plan if r[0] == length and r[1] <= rank][-1]
                further, place = divmod(rank - first, each)
                places[sequence + further].append((offset + place * length, length))
        assert_gapless(places, capacity)
        assert len(places) == best_fit_decreasing(lengths, capacity)


def test_every_id_is_placed_once(make_docs, tokenizer):
    texts = [None, "", "a b c", "word " * 500, "some more words", "x"] * 5
    whole, places, found = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for row in pack(make_docs(texts), tokenizer, 64).orderBy("doc_id", "piece").collect():
        places[row.sequence_id].append((row.offset, row.length))
        found[row.doc_id].append(row)
    assert_gapless(places, 64)
    assert sorted(found) == list(range(len(texts)))
    for doc_id, pieces in found.items():
        ids = np.array([*whole.encode(texts[doc_id] or "").ids, 2], "<u4")
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert sum(p.length for p in pieces) == len(ids)
        assert all(p.length == 64 for p in pieces[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in pieces)


def test_no_documents(make_docs, tokenizer):
    assert pack(make_docs([]), tokenizer).count() == 0
