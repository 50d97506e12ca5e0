"""Row-level diffs between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
EQUAL = "equal"


def compare_tables(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with ``old`` and ``new`` structs and ``change_type``.

    Both tables must have the same columns and unique keys. A struct is null if the key is missing
    from that side. Values are compared with null-safe equality.
    """
    values = struct(*(name for name in old_df.columns if name not in key_cols))
    joined_df = old_df.select(*key_cols, values.alias("old")).join(
        new_df.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    return joined_df.withColumn(
        "change_type",
        when(col("old").isNull(), ADDED)
        .when(col("new").isNull(), REMOVED)
        .when(col("old").eqNullSafe(col("new")), EQUAL)
        .otherwise(CHANGED),
    )
