"""Helpers for unions, deduplication by key and subtotal rollups."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, max_by, struct
from pyspark.sql.types import DataType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def parallel_union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, keeping separate tasks for each input.

    Spark runs union branches in the same tasks if they all have the same partitioning, so twelve
    single-partition months would run as one task. An empty first branch prevents this.
    """
    branches = list(dfs)
    empty_df = create_empty_df(
        branches[0].sparkSession, {f.name: f.dataType for f in branches[0].schema}
    )
    return reduce(lambda acc, df: acc.unionByName(df), branches, empty_df)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row (nulls included) with the greatest ``order_by``.

    Partial aggregation means each task shuffles one candidate per key, regardless of the number of
    duplicates. All columns of ``df`` are shuffled, so select the required ones first.
    """
    values = struct(*(name for name in df.columns if name not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(
        max_by(values, struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def roll_up_subtotals(
    df: DataFrame,
    key_cols: Sequence[str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate subtotals to a coarser grain, preserving column names."""
    return df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in max_cols),
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a period list, without a Python worker."""
    parsed = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(
    spark: SparkSession, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    """Create an empty DataFrame with the given column types."""
    null_cols = (
        lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
    )
    return spark.range(0).select(*null_cols)
