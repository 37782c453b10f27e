"""Raw delivered files, held one row per text line, checked and parsed.

A delivery is one arrival of a named file (`source_file`, `delivered_at`);
a file may arrive more than once.  Lines are validated against the file's
positional layout in a single projection, then bound by position to typed
columns.  Everything is column expressions over the lines, so a file's lines
are checked in parallel and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.schemas import ACQUISITION_FIELDS, PERFORMANCE_FIELDS

ACQUISITION_PREFIX = "Acquisition_"
PERFORMANCE_PREFIX = "Performance_"

LAYOUTS = {
    "acquisition": ACQUISITION_FIELDS,
    "performance": PERFORMANCE_FIELDS,
}


def at_most(limit: int) -> str:
    """Regular expression for the decimal digits of an integer 0..limit (no sign).

    Leading zeros are allowed.  Built digit by digit: any shorter number, or
    the same number of digits with a smaller digit at the first position
    where it differs from `limit`.
    """
    digits = str(limit)
    n = len(digits)
    options = [f"[0-9]{{1,{n - 1}}}"] if n > 1 else []
    for i, d in enumerate(digits):
        if d != "0":
            rest = n - i - 1
            tail = f"[0-9]{{{rest}}}" if rest else ""
            options.append(f"{digits[:i]}[0-{int(d) - 1}]{tail}")
    options.append(digits)
    return "0*(?:" + "|".join(options) + ")"


def integer_text(bits: int) -> str:
    """A plain decimal integer that fits in a signed `bits`-bit integer."""
    top = 2 ** (bits - 1)
    return f"(?:{at_most(top - 1)}|-{at_most(top)})"


# Field patterns by type: a null token (NA or empty) or a plain number.
_FIELD_TEXT = {
    "string": "[^|]*",
    "bigint": f"(?:NA|{integer_text(64)})?",
    "int": f"(?:NA|{integer_text(32)})?",
    "double": "(?:NA|[0-9]+[.]?[0-9]*|[.][0-9]+)?",
}


def layout_pattern(layout: list[tuple[str, str]]) -> str:
    """One expression matching a whole line whose fields all fit `layout`."""
    return "^" + "[|]".join(_FIELD_TEXT[kind] for _, kind in layout) + "$"


def file_kind(source_file: Column | str = "source_file") -> Column:
    """'acquisition' or 'performance' by the file-name prefix, else null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return (
        F.when(c.startswith(ACQUISITION_PREFIX), "acquisition")
        .when(c.startswith(PERFORMANCE_PREFIX), "performance")
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file.

    The per-file latest arrival time is a table of one row per file; the
    semi-join against it keeps the lines without moving them to one place.
    """
    latest = lines.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, ["source_file", "delivered_at"], "left_semi")


def _fields(line: Column) -> Column:
    """The line without one trailing carriage return, split on '|'."""
    return F.split(_text(line), "[|]", -1)


def _text(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def _is_null_token(v: Column) -> Column:
    return v.isNull() | (v == "NA") | (v == "")


def check_lines(lines: DataFrame) -> DataFrame:
    """Adds `kind`, `fields` and `reason` (null for a good line).

    The reason is the first that applies: 'blank', 'field_count',
    'bad_number'; lines of a file with an unknown name get 'unknown_layout'.
    A header line fails as a wrong count or a non-numeric id.  Each layout
    is checked by one regular expression over the whole line, so a line
    costs one match rather than a test per field.
    """
    text = _text(F.col("line"))
    kind = file_kind("source_file")
    count = F.size(F.split(text, "[|]", -1))
    reason = (
        F.when(F.trim(text) == "", "blank")
        .when(kind.isNull(), "unknown_layout")
        .when((kind == "acquisition") & (count != len(ACQUISITION_FIELDS)), "field_count")
        .when((kind == "performance") & (count != len(PERFORMANCE_FIELDS)), "field_count")
        .when((kind == "acquisition") & ~text.rlike(layout_pattern(ACQUISITION_FIELDS)), "bad_number")
        .when((kind == "performance") & ~text.rlike(layout_pattern(PERFORMANCE_FIELDS)), "bad_number")
    )
    return lines.withColumns({"kind": kind, "reason": reason}).withColumn("fields", _fields(F.col("line")))


def bad_lines(checked: DataFrame, *more: str) -> DataFrame:
    """The quarantine: every bad line with its reason and the columns named in `more`."""
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason", *more
    )


def bind_layout(checked: DataFrame, layout: list[tuple[str, str]]) -> list[Column]:
    """Typed columns bound by position; 'NA' and empty fields become null."""
    cols = []
    for i, (name, kind) in enumerate(layout):
        v = F.get(F.col("fields"), F.lit(i))
        v = F.when(~_is_null_token(v), v)
        cols.append((v if kind == "string" else v.try_cast(kind)).alias(name))
    return cols


def _bind(good: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Good lines as typed rows plus file, line number and arrival.

    The typed row is emitted through `inline`, a generator: the optimizer
    cannot copy the field parsing into later filters or aggregates, so each
    line is split and typed exactly once however many columns are used.
    """
    row = F.struct(*bind_layout(good, layout), "source_file", "line_no", "delivered_at")
    return good.select(F.inline(F.array(row)))


def parse_acquisition_lines(checked: DataFrame) -> DataFrame:
    """Good acquisition lines as the 23 typed fields plus file, line number and arrival."""
    good = checked.where(F.col("reason").isNull() & (F.col("kind") == "acquisition"))
    return _bind(good, ACQUISITION_FIELDS)


def parse_history_lines(checked: DataFrame) -> DataFrame:
    """Good history lines as the 26 typed fields plus file, line number and arrival."""
    good = checked.where(F.col("reason").isNull() & (F.col("kind") == "performance"))
    return _bind(good, PERFORMANCE_FIELDS)
