"""Column expressions for working with months.

A *month key* is the ``yyyyMM`` string that tables are partitioned by. A *month index* counts months
since year 0, so month differences can be computed by subtraction. For dates and ``timestamp_ntz``
values, all expressions are independent of the session time zone.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    expr,
    last_day,
    lit,
    lpad,
    make_date,
    when,
    year,
)

from monthmill.functions.calendar import VALID_MONTH_PATTERN, add_months, as_month
from monthmill.functions.text import matches

MONTH = "anomes"


def month_key(time_col: Column | str) -> Column:
    """Return the month key of a date or timestamp."""
    return _pad_to_six_digits(year(time_col) * 100 + F.month(time_col))


def month_index(time_col: Column | str) -> Column:
    """Return the month index of a date or timestamp."""
    return year(time_col) * 12 + F.month(time_col) - 1


def is_valid_month(key_col: Column | str) -> Column:
    """Check whether a string is a valid ``yyyyMM`` month."""
    return matches(key_col, VALID_MONTH_PATTERN)


def key_to_index(key_col: str) -> Column:
    """Convert a month key to a month index. The key must satisfy :func:`is_valid_month`."""
    numeric_key = col(key_col).try_cast("int")
    return (numeric_key / 100).cast("int") * 12 + numeric_key % 100 - 1


def index_to_key(index: Column) -> Column:
    """Convert a month index to a month key."""
    return _pad_to_six_digits((index / 12).cast("int") * 100 + index % 12 + 1)


def last_date(index: Column) -> Column:
    """Return the last day of the month with the given index."""
    return last_day(make_date((index / 12).cast("int"), index % 12 + 1, lit(1)))


def day_bit(time_col: str) -> Column:
    """Encode the day of month as a bitmask; ``bit_or`` and ``bit_count`` count distinct days."""
    return call_function("shiftleft", lit(1), dayofmonth(time_col) - 1)


def in_months(time_col: str, months: Iterable[int | str]) -> Column:
    """Check whether a date or timestamp column falls in one of ``months``.

    Consecutive months merge into one range filter on the raw column to allow predicate pushdown.
    """
    month_set = set(map(as_month, months))
    range_starts = sorted(
        month for month in month_set if add_months(month, -1) not in month_set
    )
    range_ends = sorted(
        month for month in month_set if add_months(month, 1) not in month_set
    )
    predicates = (
        (col(time_col) >= _month_start_literal(start))
        & is_on_or_before_month(time_col, end)
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    return reduce(operator.or_, predicates, lit(False))


def is_on_or_before_month(time_col: str, month: int | str) -> Column:
    """Check whether a date or timestamp column falls in or before ``month``."""
    return col(time_col) < _month_start_literal(add_months(month, 1))


def _month_start_literal(month: str) -> Column:
    """Return the month's first day as a SQL literal, since Python dates end at year 9999."""
    return expr(f"DATE '{month[:-2]}-{month[-2:]}-01'")


def _pad_to_six_digits(number: Column) -> Column:
    text = number.cast("string")
    return when(number < 100_000, lpad(text, 6, "0")).otherwise(text)
