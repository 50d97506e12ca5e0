"""Discriminatory power metrics for grades and features: AUC, KS and information value.

Rows are first aggregated to counts per value, so no metric pairs or sorts individual cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    concat,
    count_if,
    expr,
    floor,
    inline,
    lit,
    log,
    struct,
    try_divide,
)

from monthmill.operators.rows import roll_up_subtotals, union_by_name
from monthmill.session import materialize

_COUNTS = ["n_good", "n_bad"]

# Additive smoothing keeps the weight of evidence finite for bins with no good or no bad cases.
_SMOOTHING = 0.5

# Values are ranked within log-scale bands, each spanning about 0.1% of their magnitude.
_BANDS_PER_LOG_UNIT = 1000


def compute_auc_ks(
    df: DataFrame, group_cols: Sequence[str], grade: str, is_bad: str
) -> DataFrame:
    """Compute ``n_cases``, ``n_bad``, ``auc`` and ``ks`` per group for a low-cardinality grade.

    Higher grades indicate higher risk, and ties count as 0.5. Both metrics are null for groups
    with no good or no bad cases.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(grade)
    good_share, bad_share = (
        try_divide(name, F.sum(name).over(group_window)) for name in _COUNTS
    )
    distributions = (
        _count_good_bad(df, [*group_cols, grade], is_bad)
        .withColumns({"good": good_share, "bad": bad_share})
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(cumulative_window)
                for name in ("good", "bad")
            }
        )
    )
    return distributions.groupBy(*group_cols).agg(
        F.sum(col("n_good") + col("n_bad")).alias("n_cases"),
        F.sum("n_bad").alias("n_bad"),
        F.sum(col("bad") * (col("good_so_far") - col("good") / 2)).alias("auc"),
        F.max(F.abs(col("bad_so_far") - col("good_so_far"))).alias("ks"),
    )


def information_value(
    df: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    is_bad: str,
    n_bins: int = 10,
) -> DataFrame:
    """Compute counts and ``woe`` per ``feature`` and ``bin``, and ``information_value`` per feature.

    Categorical bins are labelled ``=<value>``. Numeric bins are exact, zero-based quantiles from the
    fraction of cases with a smaller value, so ties always share a bin. Nulls go in the ``null`` bin.
    """

    def build_feature_struct(name: str) -> Column:
        bin_label = (
            concat(lit("="), name) if name in categories else lit(None).cast("string")
        )
        number = col(name) if name in numbers else lit(None).cast("int")
        return struct(
            lit(name).alias("feature"), bin_label.alias("bin"), number.alias("number")
        )

    unpivoted_df = df.select(
        inline(array(*map(build_feature_struct, [*categories, *numbers]))), is_bad
    )
    value_counts = materialize(
        _count_good_bad(unpivoted_df, ["feature", "bin", "number"], is_bad)
    )
    numeric_bins = _assign_quantile_bins(
        value_counts.filter("number IS NOT NULL"), n_bins
    )
    categorical_bins = value_counts.filter("number IS NULL").fillna({"bin": "null"})
    bins = roll_up_subtotals(
        union_by_name([numeric_bins, categorical_bins]), ["feature", "bin"], _COUNTS
    )

    feature_window = Window.partitionBy("feature")
    good_share, bad_share = (
        (col(name) + _SMOOTHING) / F.sum(col(name) + _SMOOTHING).over(feature_window)
        for name in _COUNTS
    )
    woe_df = bins.withColumns(
        {"woe": log(good_share / bad_share), "gap": good_share - bad_share}
    )
    iv = F.sum(col("gap") * col("woe")).over(feature_window)
    return woe_df.withColumn("information_value", iv).drop("gap")


def _count_good_bad(df: DataFrame, key_cols: Sequence[str], is_bad: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        count_if(~col(is_bad)).alias("n_good"), count_if(is_bad).alias("n_bad")
    )


def _assign_quantile_bins(value_counts: DataFrame, n_bins: int) -> DataFrame:
    """Assign bins from running totals within and across bands, so no task sorts a whole feature."""
    band = floor(asinh("number") * _BANDS_PER_LOG_UNIT)
    banded_df = value_counts.withColumns(
        {"band": band, "n": col("n_good") + col("n_bad")}
    )
    feature_window = Window.partitionBy("feature")
    band_totals = banded_df.groupBy("feature", "band").agg(
        (F.sum(F.sum("n")).over(feature_window.orderBy("band")) - F.sum("n")).alias(
            "n_before"
        ),
        F.sum(F.sum("n")).over(feature_window).alias("n_all"),
    )
    band_window = Window.partitionBy("feature", "band").orderBy("number")
    return (
        banded_df.join(band_totals, ["feature", "band"])
        .withColumn(
            "n_smaller", col("n_before") + F.sum("n").over(band_window) - col("n")
        )
        .withColumn("bin", expr(f"string({n_bins} * n_smaller div n_all)"))
    )
