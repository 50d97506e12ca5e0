"""Data quality checks for key uniqueness, referential integrity and key coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from monthmill.operators.rows import union_by_name


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and ``n_versions`` (distinct ``identity`` values)."""
    versions = df.groupBy(*key_cols, *identity).count()
    return (
        versions.groupBy(*key_cols)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def find_sources_with_duplicate_keys(
    sources: Mapping[str, DataFrame], key_cols: Sequence[str]
) -> list[str]:
    """Return the names of sources that would cause fan-out in a join on ``key_cols``.

    All sources are checked in one job. Keys containing a null never match, so they are ignored.
    """
    if not sources:
        return []
    keys = union_by_name(
        df.select(lit(name).alias("_source"), *key_cols).dropna()
        for name, df in sources.items()
    )
    duplicates = keys.groupBy("_source", *key_cols).count().filter(col("count") > 1)
    return sorted(name for (name,) in duplicates.select("_source").distinct().collect())


def count_orphan_references(
    references: Mapping[str, DataFrame], target_df: DataFrame
) -> DataFrame:
    """Count the foreign keys in each of ``references`` that are missing from ``target_df``.

    All inputs must have a single column. Returns ``link``, ``n_rows``, ``n_null``, ``n_orphans``
    and ``n_orphan_keys``, even for empty references. The inputs are unioned and aggregated by value
    instead of joined, so duplicate target keys do not inflate the counts.
    """
    dfs = [*references.values(), target_df]
    values = union_by_name(
        df.toDF("value").withColumn("side", lit(i)) for i, df in enumerate(dfs)
    )
    value_counts = values.groupBy("value").agg(
        *(count_if(col("side") == i).alias(f"n_{i}") for i in range(len(dfs)))
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & (col(f"n_{len(references)}") == 0)
    reference_stats = [
        struct(
            lit(name).alias("link"),
            zeroifnull(F.sum(f"n_{i}")).alias("n_rows"),
            zeroifnull(F.sum(when(is_null, col(f"n_{i}")))).alias("n_null"),
            zeroifnull(F.sum(when(is_orphan, col(f"n_{i}")))).alias("n_orphans"),
            count_if(is_orphan & (col(f"n_{i}") > 0)).alias("n_orphan_keys"),
        )
        for i, name in enumerate(references)
    ]
    return value_counts.agg(array(*reference_stats).alias("links")).select(
        inline("links")
    )


def compute_key_coverage(
    population: DataFrame,
    features: Mapping[str, DataFrame],
    entity: str,
    groups: DataFrame,
) -> DataFrame:
    """Compute each feature table's coverage of the population's entities, per row of ``groups``.

    The population and feature tables need ``entity`` and the ``groups`` columns; duplicates are fine.
    Returns ``feature_table``, ``n_population``, ``n_matched``, ``n_unused`` and ``coverage``.
    """
    dfs = [population, *features.values()]
    group_cols = groups.columns
    keys = union_by_name(
        df.select(entity, *group_cols, lit(i).alias("side")).filter(
            col(entity).isNotNull()
        )
        for i, df in enumerate(dfs)
    )
    membership = keys.groupBy(entity, *group_cols).agg(
        *(bool_or(col("side") == i).alias(f"in_{i}") for i in range(len(dfs)))
    )
    in_population = col("in_0")
    feature_stats = [
        struct(
            lit(name).alias("feature_table"),
            count_if(in_population).alias("n_population"),
            count_if(in_population & col(f"in_{i}")).alias("n_matched"),
            count_if(~in_population & col(f"in_{i}")).alias("n_unused"),
        )
        for i, name in enumerate(features, start=1)
    ]
    return (
        union_by_name([membership, groups])
        .groupBy(*group_cols)
        .agg(array(*feature_stats).alias("features"))
        .select(*group_cols, inline("features"))
        .withColumn("coverage", try_divide("n_matched", "n_population"))
    )
