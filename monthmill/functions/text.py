"""Strict string parsing: values that do not exactly match the expected format become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, rlike, substring, when


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def parse_strict_date(text: Column | str, date_format: str) -> Column:
    """Parse a valid date that exactly matches ``date_format`` (e.g. ``dd/MM/yyyy``), else null."""
    year, month, day = (
        substring(text, date_format.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    pattern = re.sub("[yMd]", "[0-9]", re.escape(date_format))
    return when(
        matches(text, pattern) & (year != "0000"),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_strict_bigint(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint, else null."""
    return when(matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint"))
