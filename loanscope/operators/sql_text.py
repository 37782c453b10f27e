"""Expression templates for the DuckDB statements that check the operators.

Each operator module keeps, beside its Spark code, a SQL text stating the
same result over tables registered under their own names.  These helpers
spell the shared column rules once, in DuckDB's dialect.
"""

from __future__ import annotations


def month_start(x: str) -> str:
    """First day of the month named by a 'MM/YYYY' or 'MM/01/YYYY' period."""
    first = f"trim(string_split({x}, '/')[1])"
    last = f"trim(string_split({x}, '/')[-1])"
    return (
        f"(CASE WHEN len(string_split({x}, '/')) >= 2"
        f" AND regexp_full_match({first}, '[0-9]+')"
        f" AND regexp_full_match({last}, '[0-9]+')"
        f" AND TRY_CAST({first} AS BIGINT) BETWEEN 1 AND 12"
        f" AND TRY_CAST({last} AS BIGINT) BETWEEN 1 AND 9999"
        f" THEN make_date(TRY_CAST({last} AS INT), TRY_CAST({first} AS INT), 1) END)"
    )


def whole_number(x: str) -> str:
    """Trimmed text that is a whole number, as int; else null."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]+') THEN TRY_CAST(trim({x}) AS INT) END)"


def is_foreclosure(x: str = "foreclosure_date") -> str:
    return f"({x} IS NOT NULL AND trim({x}) <> '')"


def date_part(x: str, index: int) -> str:
    """Item `index` (0-based) of a date split on '/', as a truncated int."""
    return f"TRY_CAST(trunc(TRY_CAST(string_split({x}, '/')[{index + 1}] AS DOUBLE)) AS INT)"


def vintage_year(x: str = "origination_date") -> str:
    item = f"trim(string_split({x}, '/')[2])"
    return f"(CASE WHEN regexp_full_match({item}, '[0-9]+') THEN TRY_CAST({item} AS INT) END)"


def decimal_int(x: str) -> str:
    """Read as a decimal number, truncated toward zero to int."""
    return f"TRY_CAST(trunc(TRY_CAST(CAST({x} AS VARCHAR) AS DOUBLE)) AS INT)"


def train_flag(id_col: str = "id") -> str:
    return f"(CAST(concat('0x', substr(md5(concat('42:', CAST({id_col} AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 70)"


def money(x: str) -> str:
    return f"coalesce(TRY_CAST(trim({x}) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))"


def months_between(later: str, earlier: str) -> str:
    return (
        f"CAST((year({later}) - year({earlier})) * 12 + month({later}) - month({earlier}) AS INT)"
    )


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(30,6))) AS DOUBLE)"
