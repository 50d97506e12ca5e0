"""Check that a build's sources have data for every required month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from monthmill.functions.months import MONTH, in_months, month_key
from monthmill.operators.rows import create_literal_df, union_by_name
from monthmill.plans.report import FAIL, OK

# A source DataFrame and the name of its month column.
type MonthlySource = tuple[DataFrame, str]

_PROBE_ROWS = 1000


def compute_input_coverage(
    spark: SparkSession, sources: Mapping[str, MonthlySource], months: Sequence[str]
) -> DataFrame:
    """Return the row count per source and required month, and whether the month can be built."""
    required_df = create_literal_df(
        spark,
        (
            {"source_table": name, MONTH: month, "n_rows": 0}
            for name in sources
            for month in months
        ),
        f"source_table string, {MONTH} string, n_rows bigint",
    )
    counts = union_by_name(
        [required_df, _count_rows_per_month(sources, months)]
    ).groupBy("source_table", MONTH)
    any_missing = bool_or("missing").over(Window.partitionBy(MONTH))
    return (
        counts.agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("missing", col("n_rows") == 0)
        .withColumn("period_state", when(any_missing, FAIL).otherwise(OK))
    )


def find_missing_inputs(
    sources: Mapping[str, MonthlySource], months: Sequence[str]
) -> list[str]:
    """Return the required source months with no rows, as ids like ``payments/anomes=202502``."""
    return [
        f"{name}/{MONTH}={month}"
        for name, (df, column) in sources.items()
        for month in find_missing_months(df, column, months)
    ]


def find_missing_months(df: DataFrame, column: str, months: Sequence[str]) -> list[str]:
    """Return the ``months`` for which a source has no rows, without running a full count.

    Each probe takes a limited number of rows from the months not yet seen. For a partitioned
    source, partition pruning rules out absent months without opening any files.
    """
    missing = set(months)
    while missing and (
        probe_rows := _scan_month_column(df, column, sorted(missing)).take(_PROBE_ROWS)
    ):
        missing.difference_update(month for (month,) in probe_rows)
    return sorted(missing)


def find_months_with_data(
    sources: Mapping[str, MonthlySource], months: Sequence[str]
) -> set[str]:
    """Return the ``months`` for which any source has rows, scanning each source once."""
    return {row[MONTH] for row in _count_rows_per_month(sources, months).collect()}


def _count_rows_per_month(
    sources: Mapping[str, MonthlySource], months: Sequence[str]
) -> DataFrame:
    """Count rows per source and non-empty month, scanning only each source's month column."""
    combined_df = union_by_name(
        _scan_month_column(df, column, months).withColumn("source_table", lit(name))
        for name, (df, column) in sources.items()
    )
    return combined_df.groupBy("source_table", MONTH).agg(count("*").alias("n_rows"))


def _scan_month_column(df: DataFrame, column: str, months: Sequence[str]) -> DataFrame:
    """Select month keys, filtering in the column's native type to allow file and partition pruning."""
    match df.select(column).schema[0].dataType:
        case DateType() | TimestampType() | TimestampNTZType():
            predicate = in_months(column, months)
            month_expr = month_key(column)
        case IntegralType():
            predicate = col(column).isin(*map(int, months))
            month_expr = col(column).cast("string")
        case _:
            predicate = col(column).isin(*months)
            month_expr = col(column)
    return df.filter(predicate).select(month_expr.alias(MONTH))
