"""Token ids of whole texts from a public byte-level tokenizer file.

The byte-level pattern never lets a token cross a space that follows a
non-space character, so texts are cut at those spaces and the pieces encoded.
Each distinct piece of a batch is encoded once, and the ids of words are
remembered, which gives the same ids as encoding each text in one go, several
times faster.
"""

from __future__ import annotations

import gc
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from threading import Timer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 300_000  # words
LONGEST_REMEMBERED = 60  # characters
BATCH_CHARS = 4_000_000
IDLE_SECONDS = 2.0  # after so long without a task, a worker gives back what its encoders remember

_BREAK = re.compile(r"(?<=\S) ")
# A space after another white-space character; texts with one are not cut at every space.
_RUN = "[\t-\r\x1c- \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000] "

# The byte-level alphabet: printable bytes stand for themselves, the others are numbered from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _cut(texts: list[str]) -> pa.ListArray:
    """Each text cut at the spaces that follow a non-space character."""
    column = pa.array(texts, pa.large_string())
    pieces, runs = pc.split_pattern(column, " "), pc.match_substring_regex(column, _RUN)
    if not pc.any(runs).as_py():
        return pieces
    others = [_BREAK.split(text) if run else [] for text, run in zip(texts, runs.to_pylist())]
    return pc.if_else(runs, pa.array(others, pieces.type), pieces)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text inside a document.
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.id_bytes = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._known: dict[str, bytes] = {}  # the ids of a space and the word
        self._begin: dict[str, bytes] = {}  # the ids of words that begin a line
        self._short: dict[str, bytes] = {}  # the ids of short texts, mostly punctuation

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in order; null counts as empty."""
        pa.default_memory_pool().release_unused()  # Arrow keeps what cutting earlier texts took
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text or "")
            chars += len(text or "")
            if chars >= BATCH_CHARS:
                yield from self._encode_batch(waiting)
                waiting, chars = [], 0
        yield from self._encode_batch(waiting)

    def _encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        cut = _cut(texts)
        pieces, first = cut.flatten(), cut.offsets.to_numpy()[:-1]
        heads = pieces.take(pa.array(first)).to_pylist()  # no space stands before the first piece
        others = np.ones(len(pieces), bool)
        others[first] = False
        coded = pieces.filter(pa.array(others)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([self._known.get(piece) or self._piece_ids(piece) for piece in distinct], pa.large_binary())
        if len(self._known) + len(self._begin) > REMEMBERED:
            # Words that this batch has as well are the common ones.  This comes before the first
            # text is given out, as a caller may not come back after the last one.
            self._known = {word: self._known[word] for word in self._known.keys() & distinct}
            self._begin.clear()
        found = ids.take(coded.indices)
        sizes = np.append(0, pc.binary_length(found).to_numpy())
        ends = np.cumsum(sizes)[np.append(first, len(pieces)) - np.arange(len(texts) + 1)].tolist()
        data = memoryview(found.buffers()[2] or b"")
        for head, start, end in zip(heads, ends, ends[1:]):
            yield self._ids(head) + data[start:end]

    def _piece_ids(self, piece: str) -> bytes:
        """The ids of a space and the piece."""
        first, *others = piece.split("\n")
        if others and not any(not line or line[0].isspace() or line[-1].isspace() for line in (first, *others)):
            # A line break between other characters is always a token of its own.
            lines = [self._line_ids(first, self._known, " "), *[self._line_ids(line, self._begin, "") for line in others]]
            return self._ids("\n").join(lines)
        return self._line_ids(piece, self._known, " ")

    def _line_ids(self, line: str, known: dict[str, bytes], before: str) -> bytes:
        """The ids of `before` and a line without spaces inside; `known` has those of words after `before`."""
        word = line.rstrip(string.punctuation)
        if not word.isalpha():
            return self._ids(before + line)
        ids = known.get(word)
        if ids is None:
            # ASCII letters are their own symbols.
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(_SYMBOLS)
            ids = array("I", [t.id for t in self._model.tokenize(before.translate(_SYMBOLS) + symbols)]).tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                known[word] = ids
        if len(word) == len(line):
            return ids
        # Letters and the punctuation after them are never in one token.
        return ids + self._ids(line[len(word) :])

    def _ids(self, text: str) -> bytes:
        ids = self._short.get(text)
        if ids is None:
            found = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = b"".join([i.to_bytes(4, "little") for i in found])
            if len(text) <= 8 and len(self._short) < 100_000:
                self._short[text] = ids
        return ids


@lru_cache(maxsize=2)
def _kept_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _give_back() -> None:
    """Drop the kept encoders and return the memory that this frees to the system."""
    _kept_encoder.cache_clear()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


_release = Timer(IDLE_SECONDS, _give_back)


@contextmanager
def text_encoder(path: str) -> Iterator[TextEncoder]:
    """One encoder per Python worker and file, kept for the tasks that follow at once.

    Workers outlive a job, and what an encoder remembers grows to some 200 MB
    that later jobs in the same worker would have to do without.
    """
    global _release
    _release.cancel()
    try:
        yield _kept_encoder(path)
    finally:
        _release.cancel()
        _release = Timer(IDLE_SECONDS, _give_back)
        _release.daemon = True
        _release.start()
