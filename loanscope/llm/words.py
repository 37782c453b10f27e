"""Hashes of words and word shingles, computed for many texts at once.

A text is handled as its UTF-8 bytes.  A byte table says which bytes separate
words and folds the others; a word's hash is a polynomial in its folded bytes
modulo 2**64, read off running sums, so no word is ever cut out as a string.
Texts are hashed a limited number of bytes at a time, long ones in steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds the hashes of few texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def byte_values(separators: bytes = WHITE_SPACE) -> np.ndarray:
    """A random value for each byte, 0 for separators; A-Z count as a-z."""
    values = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse, as far as a text has needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE)], dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def word_hashes(texts: pa.Array, values: np.ndarray) -> Iterator[np.ndarray]:
    """For each text in order, the hashes of its words; null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if len(part) > CHUNK_BYTES:
            yield mixed(_long_text_sums(part, values))
        else:
            starts, _, sums = _word_sums(part, bounds, values)
            yield from np.split(mixed(sums), np.searchsorted(starts, bounds[1:-1]))
        first = last


def _long_text_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The words' polynomials of one text, taken in steps; a word may run over several."""
    found, running = [np.empty(0, np.uint64)], 0  # bytes so far of a word that the last step ended in
    for first in range(0, len(data), CHUNK_BYTES):
        part = data[first : first + CHUNK_BYTES]
        starts, ends, sums = _word_sums(part, np.array([0, len(part)]), values)
        if running and values[part[0]]:
            known = next(s for s in reversed(found) if len(s))
            known[-1:] += sums[:1] * np.uint64(pow(int(_BASE), running, 1 << 64))
            running = running + len(part) if ends[0] == len(part) - 1 else 0
            sums = sums[1:]
        else:
            running = 0
        if len(sums) and ends[-1] == len(part) - 1:
            running = len(part) - int(starts[-1])
        found.append(sums)
    return np.concatenate(found)


def _word_sums(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte and polynomial of each word; `bounds` are the ends of texts, which end words too."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    value = values[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # A word ends before the next separator or text, whichever comes first.
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    stops[edges] = inside[edges]
    ends = np.flatnonzero(stops)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * up[:-1], dtype=np.uint64)])
    return starts, ends, (sums[ends + 1] - sums[starts]) * down[starts]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of `size` consecutive words, sorted.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    if not len(words):
        return words
    return np.unique(windows(words, min(size, len(words))))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` consecutive words, by its first word."""
    return run_hashes(prefix_hashes(words), size)


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Running sums from which `run_hashes` reads runs of any length."""
    up, _ = _POWERS.upto(len(words) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])


def run_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of `size` consecutive words."""
    count = max(0, len(sums) - size)
    _, down = _POWERS.upto(max(1, count))
    return mixed((sums[size : size + count] - sums[:count]) * down[:count] + np.uint64(size))
