"""Scalar column expressions: dates, numbers, flags and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(x: Column) -> Column:
    """True for a non-empty text of ASCII digits only."""
    return (F.length(x) > 0) & (F.translate(x, "0123456789", "") == "")


def read_double(c: Column | str) -> Column:
    """Text read as a double: an optional sign, digits and at most one point.

    Anything else gives null, also what Java reads as a number, such as
    '3f', '12d', '0x1p3' or 'NaN'.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"), text.try_cast("double"))


def read_decimal_int(c: Column | str) -> Column:
    """Read as a decimal number, then truncate toward zero to int.

    '007' gives 7 and '12.7' gives 12; unreadable text or an out-of-range
    value gives null.  A direct string-to-int cast would reject '12.7'.
    """
    return read_double(c).try_cast("int")


def date_part(c: Column | str, index: int) -> Column:
    """Item `index` (0-based) of a date split on '/', read as a truncated int.

    '03/2012' gives 3 for index 0 and 2012 for index 1; a missing item or
    non-number gives null.
    """
    return read_decimal_int(F.get(F.split(_col(c), "/"), F.lit(index)))


def vintage_year(c: Column | str) -> Column:
    """Origination year: the second '/'-separated item read as int, or null."""
    item = F.trim(F.get(F.split(_col(c), "/"), F.lit(1)))
    return F.when(_digits(item), item.try_cast("int"))


def period_month(c: Column | str) -> tuple[Column, Column]:
    """(month, year) of a period whose first '/' item is the month and last the year.

    Both 'MM/YYYY' and 'MM/01/YYYY' read; a value without at least two items,
    with non-digit items, a month outside 1..12 or a year outside 1..9999
    gives nulls.  Built from plain string functions, so the expression stays
    cheap even where the optimizer copies it into filters.
    """
    col = _col(c)
    first = F.trim(F.substring_index(col, "/", 1))
    last = F.trim(F.substring_index(col, "/", -1))
    ok = (F.instr(col, "/") > 0) & _digits(first) & _digits(last)
    month = F.when(ok, first.try_cast("int"))
    year = F.when(ok, last.try_cast("int"))
    valid = month.between(1, 12) & year.between(1, 9999)
    return F.when(valid, month), F.when(valid, year)


def month_start(c: Column | str) -> Column:
    """First day of the month a period names, as a date; null when unreadable."""
    col = _col(c)
    first = F.trim(F.substring_index(col, "/", 1))
    last = F.trim(F.substring_index(col, "/", -1))
    ok = (F.instr(col, "/") > 0) & _digits(first) & _digits(last)
    month = first.try_cast("int")
    year = last.try_cast("int")
    valid = ok & month.between(1, 12) & year.between(1, 9999)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one first-of-month date to another (may be negative)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    ).cast("int")


def is_foreclosure(c: Column | str = "foreclosure_date") -> Column:
    """True when a foreclosure date is present: not null and not blank."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col) != "")


def foreclosure_flag(c: Column | str = "foreclosure_date") -> Column:
    """1 when a foreclosure date is present, else 0 (null and blanks give 0)."""
    return F.when(is_foreclosure(c), 1).otherwise(0)


def whole_number(c: Column | str) -> Column:
    """A trimmed text that is a whole number, as int; anything else gives null.

    Used for delinquency status, where 'X' means unknown.
    """
    t = F.trim(_col(c))
    return F.when(_digits(t), t.try_cast("int"))


def trimmed_upper(c: Column | str) -> Column:
    """Trim surrounding blanks and upper-case."""
    return F.upper(F.trim(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Upper case, surrounding blanks removed, inner runs of blanks made one space."""
    return F.upper(F.regexp_replace(F.trim(_col(c)), " +", " "))


def read_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money text read as an exact decimal; null or unreadable gives 0."""
    return F.coalesce(
        F.trim(_col(c)).try_cast(f"decimal({precision},{scale})"),
        F.lit(0).cast(f"decimal({precision},{scale})"),
    )


def exact_sum(c: Column | str) -> Column:
    """Sum of a double money column, exact and independent of summation order.

    Values are summed as decimals and the total converted back to double, so
    the result does not depend on how rows are spread over partitions.
    """
    return F.sum(_col(c).cast("decimal(30,6)")).cast("double")
