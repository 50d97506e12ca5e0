"""Tests for month arithmetic, strict parsing and unit conversions."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from monthmill.functions import calendar, months, text, units


def evaluate(spark, values, data_type, expression):
    """Cast string values to ``data_type`` as column ``x`` and evaluate ``expression`` on each."""
    df = spark.range(1).select(explode(lit(values)).alias("x"))
    typed_df = df.select(col("x").cast(data_type))
    return [value for (value,) in typed_df.select(expression).collect()]


@pytest.mark.parametrize(
    "month", [0, 202400, 202413, "2024-01", "202401\n", "000001", None, True]
)
def test_invalid_months_are_rejected(month):
    with pytest.raises(ValueError):
        calendar.as_month(month)


def test_month_ranges_cross_year_boundaries():
    assert calendar.months_ending(202501, 3) == ["202411", "202412", "202501"]
    assert calendar.month_bounds("202412") == (date(2024, 12, 1), date(2025, 1, 1))
    assert calendar.month_range(202502, 202501) == []


@given(st.dates(date(200, 1, 1), date(9800, 1, 1)), st.integers(-1000, 1000))
def test_add_months_is_reversible(day, count):
    month = f"{day.year:04d}{day.month:02d}"
    assert calendar.add_months(calendar.add_months(month, count), -count) == month


def test_month_keys_and_indexes_are_consistent(spark):
    timestamps = ["2024-12-31 23:59:59.999999", "2025-01-01", "0987-06-05", None]
    keys = ["202412", "202501", "098706", None]
    key_from_index = months.index_to_key(months.month_index("x"))
    assert evaluate(spark, timestamps, "timestamp_ntz", months.month_key("x")) == keys
    assert evaluate(spark, timestamps, "timestamp_ntz", key_from_index) == keys
    assert (
        evaluate(spark, keys, "string", months.index_to_key(months.key_to_index("x")))
        == keys
    )


def test_in_months_is_half_open_and_respects_gaps(spark):
    timestamps = [
        "2024-10-31 23:59:59.999999",
        "2024-11-01",
        "2024-12-31",
        "2025-01-01",
        "2025-02-01",
    ]
    predicate = months.in_months("x", [202502, 202411, 202412])
    assert evaluate(spark, timestamps, "timestamp_ntz", predicate) == [
        False,
        True,
        True,
        False,
        True,
    ]


def test_parse_strict_date_requires_exact_format(spark):
    invalid = [
        "29/02/2023",
        "1/02/2024",
        "01-02-2024",
        "01/02/2024\n",
        " 01/02/2024",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        ["29/02/2024", *invalid],
        "string",
        text.parse_strict_date("x", "dd/MM/yyyy"),
    )
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_from_cents_returns_null_on_overflow(spark):
    amounts = evaluate(
        spark, ["-1", "9" * 14, "1" + "0" * 14], "bigint", units.from_cents("x")
    )
    assert amounts == [Decimal("-0.01"), Decimal("999999999999.99"), None]


def test_timestamp_ntz_to_micros_ignores_session_dst_gap(spark):
    timestamps = [
        "2024-03-09 23:30:00",
        "2024-03-10 00:30:00",
        "2024-03-10 01:30:00.000001",
    ]
    first, second, third = evaluate(
        spark, timestamps, "timestamp_ntz", units.timestamp_ntz_to_micros("x")
    )
    assert (second - first, third - second) == (3_600_000_000, 3_600_000_001)
