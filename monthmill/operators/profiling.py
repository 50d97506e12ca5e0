"""Column profiling and distribution drift between two subsets of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    log,
    when,
)


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact ``n_rows``, ``n_null``, ``n_distinct`` and ``top_count`` per group and column.

    A single scan computes value counts for all columns without casting; the profile aggregates them.
    """
    grouping_flags = [grouping(name) == 0 for name in columns]
    value_counts = df.groupingSets(
        [(group_col, name) for name in columns], group_col, *columns
    ).agg(
        coalesce(*map(when, grouping_flags, columns)).alias("column_name"),
        count("*").alias("n"),
    )
    # Columns outside a grouping set are null, so any non-null value belongs to the profiled column.
    has_value = array_contains(
        array(*(col(name).isNotNull() for name in columns)), True
    )
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(has_value, 0).otherwise(col("n"))).alias("n_null"),
        count_if(has_value).alias("n_distinct"),
        F.max(when(has_value, col("n")).otherwise(0)).alias("top_count"),
    )


def compute_psi(
    df: DataFrame, is_later: Column, bins: Mapping[str, Column], smoothing: float = 0.5
) -> DataFrame:
    """Compute each binned feature's population stability index between earlier and later rows.

    Returns ``feature``, ``n_bins`` and ``psi``. Nulls get their own bin, and ``smoothing`` is added
    to every bin count in both periods. For smoothed counts ``a`` and ``b`` with totals ``A`` and
    ``B``, PSI is the sum of ``(b/B - a/A) * ln(b/a)``. The differences in proportions sum to zero,
    so the totals cancel out of the logarithm and need not be joined back to the bins.
    """
    binned_df = df.select(
        is_later.alias("_later"),
        *(expr.cast("string").alias(name) for name, expr in bins.items()),
    )
    bin_counts = (
        binned_df.unpivot("_later", list(bins), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            (count_if(~col("_later")) + smoothing).alias("a"),
            (count_if("_later") + smoothing).alias("b"),
        )
    )
    a, b = col("a"), col("b")
    log_ratio = log(b / a)
    psi = F.sum(b * log_ratio) / F.sum(b) - F.sum(a * log_ratio) / F.sum(a)
    return bin_counts.groupBy("feature").agg(
        count("*").alias("n_bins"), greatest(psi, lit(0.0)).alias("psi")
    )
