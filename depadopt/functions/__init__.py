"""Scalar column expressions shared by the operators."""

from depadopt.functions.columns import (
    UNKNOWN_VERSION,
    fill_unknown_version,
    format_run_date,
    month_end,
    month_start,
    safe_share,
    stamp_run_date,
    versioned_id,
)

__all__ = [
    "UNKNOWN_VERSION",
    "fill_unknown_version",
    "format_run_date",
    "month_end",
    "month_start",
    "safe_share",
    "stamp_run_date",
    "versioned_id",
]
