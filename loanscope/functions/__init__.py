"""Column expressions shared by the loan jobs.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from loanscope.functions.columns import (
    date_part,
    foreclosure_flag,
    is_foreclosure,
    month_start,
    normalize_name,
    period_month,
    read_decimal_int,
    read_double,
    read_money,
    trimmed_upper,
    vintage_year,
    whole_number,
)
from loanscope.functions.split import train_flag

__all__ = [
    "date_part",
    "foreclosure_flag",
    "is_foreclosure",
    "month_start",
    "normalize_name",
    "period_month",
    "read_decimal_int",
    "read_double",
    "read_money",
    "train_flag",
    "trimmed_upper",
    "vintage_year",
    "whole_number",
]
