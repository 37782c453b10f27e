"""Readers and writers: consolidated tables, raw delivery files and sinks."""

from loanscope.sources.raw_files import (
    scan_acquisition,
    scan_header_csv,
    scan_parquet,
    scan_performance,
)
from loanscope.sources.sinks import compact, write_csv, write_parquet
from loanscope.sources.tables import LoanTables, load_tables

__all__ = [
    "LoanTables",
    "compact",
    "load_tables",
    "scan_acquisition",
    "scan_header_csv",
    "scan_parquet",
    "scan_performance",
    "write_csv",
    "write_parquet",
]
