"""Column expressions shared by the analyses."""

from tracewright.functions.columns import (
    as_number,
    count_where,
    event_hour,
    in_window,
    pct,
    seconds,
    share_of_total,
    sum_or_zero,
)

__all__ = [
    "as_number",
    "count_where",
    "event_hour",
    "in_window",
    "pct",
    "seconds",
    "share_of_total",
    "sum_or_zero",
]
