"""Personal data in text: plain identifiers, and disguised ones at their source positions.

Plain e-mail addresses, IPv4 addresses, payment cards and phone numbers are
found in the text as it stands.  Disguised ones are found in a normalised
copy: look-alike characters become ASCII, runs of spelled digits become
digits, and 'at' and 'dot' written out become '@' and '.'.  Every rewritten
piece remembers where it came from, so what is found there is reported by its
place in the original text.  Only matches that no plain one of the same kind
overlaps are added.

Positions count code points; ends are exclusive.  Null texts count as empty
and hold nothing.  Rows are judged one by one, so repeated ids stay apart.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOK_ALIKES = "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαονρ"
LOOKED_LIKE = "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXaovp"
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
DASHES = "‐‑‒–—―−"
INVISIBLE = "­​‌‍⁠﻿"


def _ascii_forms() -> dict[int, str]:
    """Each character that stands for one ASCII character: compatibility forms, digits, look-alikes."""
    forms = {}
    for code in [*range(0x80, 0x3000), *range(0xFE00, 0x10000), *range(0x1D400, 0x1D800)]:
        character = chr(code)
        digit = unicodedata.decimal(character, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", character)
        if len(plain) == 1 and plain.isascii():
            forms[code] = plain
    forms.update(str.maketrans(LOOK_ALIKES, LOOKED_LIKE))
    forms.update(dict.fromkeys(map(ord, DASHES), "-"))
    return {code: plain if isinstance(plain, str) else chr(plain) for code, plain in forms.items()}


_FORMS = _ascii_forms()
# All that is rewritten, and more; the dotted and dotless i match 'i' when case is ignored.
_UNUSUAL_CHARACTER = re.compile("[\xa0\xaa\xad\xb2\xb3\xb9\xba\u0130\u0131\u017f\u0250-\U0010ffff]")

_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_REWRITTEN = re.compile(
    rf"""
    (?P<nothing>[{INVISIBLE}]+)
    | (?:(?<!\s)\s+)?[\[({{<]\s*(?P<bracketed>at|dot)\s*[\])}}>]\s*
    | (?<=[a-z0-9])\s+(?P<at>at)\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({{<]\s*dot\b|\.[a-z0-9-]))
    | (?<=[a-z0-9])\s+(?P<dot>dot)\s+(?=[a-z0-9])
    | \b(?P<digits>{_DIGIT_WORD}(?:[\s,-]*{_DIGIT_WORD})*)\b
    """,
    re.IGNORECASE | re.VERBOSE,
)
# Every match that is rewritten holds one of these, in lower case.
_SIGNS = (
    re.compile(r"[\[({<]\s*(?:at|dot)\s*[\])}>]"),
    re.compile(r"\s(?:dot\s|at\s+[a-z0-9-]+(?:\s+dot\s|\s*[\[({<]\s*dot|\.[a-z0-9-]))"),
    re.compile(rf"{_DIGIT_WORD}[\s,-]*{_DIGIT_WORD}"),
)


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _DOTTED.finditer(text):
        parts = found[0].split(".")
        start = found.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _GROUPED.finditer(text):
        if found.end() - found.start() >= 12:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                yield found.span()


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers that stand in the text undisguised."""
    return sorted((a, k, b) for k, kind in enumerate(KINDS) for a, b in _FINDERS[kind](text))


class Normalised:
    """A rewritten text that knows where each of its characters came from."""

    def __init__(self, text: str):
        # Characters are replaced one for one first, so positions still agree.
        folded = text.translate(_FORMS) if not text.isascii() else text
        pieces, self._starts, self._sources, position, done = [], [], [], 0, 0
        for found in _REWRITTEN.finditer(folded):
            new = self._replacement(found)
            if new is None:
                continue
            for piece, source in ((folded[done : found.start()], (done, None)), (new, found.span())):
                pieces.append(piece)
                self._starts.append(position)
                self._sources.append(source)
                position += len(piece)
            done = found.end()
        pieces.append(folded[done:])
        self._starts.append(position)
        self._sources.append((done, None))
        self.text = "".join(pieces)

    @staticmethod
    def _replacement(found: re.Match) -> str | None:
        kind = found.lastgroup
        if kind == "nothing":
            return ""
        if kind == "digits":
            words = re.findall(_DIGIT_WORD, found[0].lower())
            # A single number word is prose.
            return "".join(str(DIGIT_WORDS.index(w)) for w in words) if len(words) > 1 else None
        return "@" if found[kind].lower() == "at" else "."

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of the normalised characters from start to end."""
        first, last = (self._source_of(i) for i in (start, end - 1))
        return first[0], last[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        i = bisect_right(self._starts, position) - 1
        begin, end = self._sources[i]
        if end is not None:
            return begin, end
        begin += position - self._starts[i]
        return begin, begin + 1


def _may_be_disguised(text: str) -> bool:
    """Whether the text has signs of anything that normalising would rewrite; never misses any."""
    lower = text.lower()
    return any(sign.search(lower) for sign in _SIGNS) or (
        not text.isascii() and _UNUSUAL_CHARACTER.search(text) is not None
    )


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers that only normalising shows."""
    if not _may_be_disguised(text):
        return []
    normalised = Normalised(text)
    # Spans of one kind don't overlap, so the last one that begins before `end` decides.
    starts, ends = ([[s[side] for s in plain if s[1] == kind] for kind in range(len(KINDS))] for side in (0, 2))
    added = []
    for start, kind, end in plain_spans(normalised.text):
        start, end = normalised.source(start, end)
        before = bisect_left(starts[kind], end)
        if not before or ends[kind][before - 1] <= start:
            added.append((start, kind, end))
    return added


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


OUTPUT = pa.schema(
    [("doc_id", pa.int64())]
    + [(f"n_{kind}", pa.int64()) for kind in KINDS]
    + [("base_sha256", pa.string()), ("spans", pa.string()), ("n_disguised", pa.int64())]
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the plain identifiers' counts and digest, and all spans.

    n_email, n_ip, n_card and n_phone count plain identifiers, n_disguised the
    added ones.  `spans` lists kind:start:end of all by start, joined with
    commas; base_sha256 is the digest of the same list of plain ones.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                plain = plain_spans(text or "")
                added = disguised_spans(text or "", plain)
                counts = [sum(k == kind for _, k, _ in plain) for kind in range(len(KINDS))]
                digest = hashlib.sha256(_listed(plain).encode()).hexdigest()
                rows.append((doc_id, *counts, digest, _listed(sorted(plain + added)), len(added)))
            columns = zip(*rows) if rows else [[] for _ in OUTPUT]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, OUTPUT)], schema=OUTPUT)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        find,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
        "n_disguised long",
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
