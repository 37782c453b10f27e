"""Continuous processing of arriving delivery files with Structured Streaming."""

from loanscope.streaming.processor import (
    DeliveryProcessor,
    read_alerts,
    read_delinquency_counts,
    read_late_lines,
    read_latest_status,
    read_quarantine,
    read_silent_loans,
    read_stream_history,
)

__all__ = [
    "DeliveryProcessor",
    "read_alerts",
    "read_delinquency_counts",
    "read_late_lines",
    "read_latest_status",
    "read_quarantine",
    "read_silent_loans",
    "read_stream_history",
]
