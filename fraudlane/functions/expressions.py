"""Reusable column expressions. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlane.config import ACCEPT, REJECT, REJECT_AT, REVIEW, REVIEW_AT

# Canonical lower-case UUID, 8-4-4-4-12 hex digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# ISO-8601 date-time: naive, with Z, or with a +hh:mm / -hh:mm offset.
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp; naive values are UTC, offsets are converted.

    Anything that is not an ISO-8601 date-time gives null. Requires a UTC session.
    """
    return F.when(text.rlike(ISO_TS_PATTERN), text.try_cast("timestamp"))


def is_number(c: Column) -> Column:
    """True for a non-null, non-NaN numeric value."""
    return c.isNotNull() & ~F.isnan(c)


def decide_expr(score: Column, review_at: float = REVIEW_AT, reject_at: float = REJECT_AT) -> Column:
    """Score to decision; null or NaN scores give null."""
    return (
        F.when(~is_number(score), F.lit(None).cast("string"))
        .when(score >= F.lit(reject_at), F.lit(REJECT))
        .when(score >= F.lit(review_at), F.lit(REVIEW))
        .otherwise(F.lit(ACCEPT))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp (the session is pinned to UTC)."""
    return F.to_date(ts)


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor of ``a / b`` for a long ``a`` and a positive ``b``."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    """Exact integer ceiling of ``a / b`` for a long ``a`` and a positive ``b``."""
    return -floor_div(-a, b)


def label_series(labels: Column) -> Column:
    """A label map as its series key: ``k=v`` pairs sorted by key, comma-joined."""
    entries = F.array_sort(F.map_entries(labels))
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ",",
    )
