"""Column expressions shared by the operators."""

from fraudlane.functions.expressions import (
    ISO_TS_PATTERN,
    UUID_PATTERN,
    ceil_div,
    decide_expr,
    floor_div,
    is_number,
    label_series,
    parse_iso_timestamp,
    utc_date,
)

__all__ = [
    "ISO_TS_PATTERN",
    "UUID_PATTERN",
    "ceil_div",
    "decide_expr",
    "floor_div",
    "is_number",
    "label_series",
    "parse_iso_timestamp",
    "utc_date",
]
