"""Month arithmetic on Python values. Months are six-character ``yyyyMM`` strings."""

from __future__ import annotations

import re
from datetime import date

VALID_MONTH_PATTERN = "(?!0000)[0-9]{4}(0[1-9]|1[0-2])"


def as_month(value: int | str) -> str:
    """Normalise ``202501`` or ``"202501"`` to a string, rejecting invalid months."""
    if not re.fullmatch(VALID_MONTH_PATTERN, str(value)):
        raise ValueError(f"{value!r} is not a month written as yyyyMM")
    return str(value)


def first_day(month: int | str) -> date:
    """Return the first day of a month."""
    return date(*divmod(int(as_month(month)), 100), 1)


def add_months(month: int | str, n_months: int) -> str:
    """Return ``month`` shifted by ``n_months`` calendar months, which may be negative."""
    year, month_offset = divmod(_month_to_index(month) + n_months, 12)
    return f"{year:04d}{month_offset + 1:02d}"


def month_bounds(month: int | str) -> tuple[date, date]:
    """Return a month's half-open date range: its first day and the first day of the next month."""
    return first_day(month), first_day(add_months(month, 1))


def month_range(start: int | str, end: int | str) -> list[str]:
    """Return all months from ``start`` to ``end``, inclusive."""
    return [
        add_months(start, offset)
        for offset in range(_month_to_index(end) - _month_to_index(start) + 1)
    ]


def months_ending(end: int | str, n_months: int) -> list[str]:
    """Return the trailing ``n_months`` months up to and including ``end``, oldest first."""
    if n_months < 1:
        raise ValueError(f"A window needs at least one month, not {n_months}")
    return month_range(add_months(end, 1 - n_months), end)


def _month_to_index(month: int | str) -> int:
    start = first_day(month)
    return start.year * 12 + start.month - 1
