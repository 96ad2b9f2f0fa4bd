"""Column expressions shared by the operators."""

from ledgerflow.functions.amounts import (
    above,
    exact_amount,
    exact_mean,
    is_missing,
    other_amount,
    outside,
    present_amount,
    taxed_amount,
    total,
    total_amount,
)
from ledgerflow.functions.rounding import decimal_text, round_exact
from ledgerflow.functions.timefmt import clock_text, event_day, iso_text, parse_event_time, utc_day

__all__ = [
    "above",
    "clock_text",
    "decimal_text",
    "event_day",
    "exact_amount",
    "exact_mean",
    "is_missing",
    "iso_text",
    "other_amount",
    "outside",
    "parse_event_time",
    "present_amount",
    "round_exact",
    "taxed_amount",
    "total",
    "total_amount",
    "utc_day",
]
