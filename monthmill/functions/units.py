"""Exact conversions of money to cents and of time to microseconds."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit

MICROSECOND = timedelta(microseconds=1)


def to_cents(amount_col: str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (col(amount_col) * 100).cast("bigint")


def total_cents(amount_col: str) -> Column:
    """Sum an amount column in cents, treating nulls as 0."""
    return coalesce(F.sum(to_cents(amount_col)), lit(0))


def from_cents(cents_col: str) -> Column:
    """Whole cents as a ``decimal(14,2)`` amount, or null if they do not fit."""
    return (col(cents_col).cast("decimal(19,0)") * lit(Decimal("0.01"))).try_cast(
        "decimal(14,2)"
    )


def timestamp_ntz_to_micros(time_col: str) -> Column:
    """Return microseconds from 0001-01-01 to a ``timestamp_ntz``, unaffected by daylight saving."""
    return expr(
        f"(`{time_col}` - TIMESTAMP_NTZ '0001-01-01') div INTERVAL '0.000001' SECOND"
    )


def time_bucket(micros: Column, width: timedelta) -> Column:
    """Return the fixed-width time bucket index of a :func:`timestamp_ntz_to_micros` value."""
    return call_function("div", micros, lit(width // MICROSECOND))
