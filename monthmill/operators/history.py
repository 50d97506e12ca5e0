"""Monthly windows and point-in-time aggregates per entity.

Facts are aggregated to one row per entity and month before applying window functions, so each
window partition holds a few rows per year of history regardless of the number of facts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from monthmill.functions.calendar import first_day, months_ending
from monthmill.functions.months import (
    MONTH,
    in_months,
    index_to_key,
    is_valid_month,
    key_to_index,
    month_index,
    month_key,
)
from monthmill.operators.rows import union_by_name

MONTH_INDEX = "month_index"


def trailing_months(
    df: DataFrame, time_col: str, last_month: int | str, n_months: int
) -> DataFrame:
    """Filter to rows whose ``time_col`` falls in the ``n_months`` months through ``last_month``.

    Adds ``anomes`` and ``months_back``, which is 0 in the last month.
    """
    months_back = month_index(lit(first_day(last_month))) - month_index(time_col)
    recent_df = df.filter(in_months(time_col, months_ending(last_month, n_months)))
    return recent_df.withColumns(
        {MONTH: month_key(time_col), "months_back": months_back}
    )


def with_month_index(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``anomes`` is a valid month and add its index as ``MONTH_INDEX``."""
    return df.filter(is_valid_month(MONTH)).withColumn(MONTH_INDEX, key_to_index(MONTH))


def calendar_window(entity: str, start: int, end: int) -> WindowSpec:
    """Return a per-entity range window from ``start`` to ``end`` months after the current row.

    Offsets are in calendar months, so missing months contribute nothing and do not widen the frame.
    """
    return Window.partitionBy(entity).orderBy(MONTH_INDEX).rangeBetween(start, end)


def aggregate_as_of_month_end(
    spine: DataFrame,
    facts: Iterable[DataFrame],
    entity: str,
    aggs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate all facts up to month end for each distinct entity and month in ``spine``.

    The spine and facts must contain ``entity`` and ``MONTH_INDEX``. ``aggs`` maps each fact column
    to ``F.min``, ``F.max`` or ``F.sum``; an aggregate is null until its first fact. Unlike a range
    join on "fact before month end", this never produces fact-month pairs.
    """
    spine_keys = spine.select(entity, MONTH_INDEX, lit(True).alias("_wanted"))
    monthly_df = (
        union_by_name([spine_keys, *facts])
        .dropna(subset=[entity, MONTH_INDEX])
        .groupBy(entity, MONTH_INDEX)
        .agg(
            bool_or("_wanted").alias("_wanted"),
            *(f(c).alias(c) for c, f in aggs.items()),
        )
    )
    cumulative_window = calendar_window(entity, Window.unboundedPreceding, 0)
    return (
        monthly_df.withColumns(
            {
                name: agg_fn(name).over(cumulative_window)
                for name, agg_fn in aggs.items()
            }
        )
        .filter("_wanted")
        .select(entity, MONTH_INDEX, *aggs, index_to_key(col(MONTH_INDEX)).alias(MONTH))
    )


def consecutive_months_id(entity: str) -> Column:
    """Return an ID for each run of consecutive months within an entity (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(entity).orderBy(MONTH_INDEX))
    return col(MONTH_INDEX) - row_number
