"""Merge batches into tables idempotently: replaying a batch changes no rows and rewrites no files.

Only the partitions present in a batch are read, so a key must always map to the same partition.
Key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    nullif,
    struct,
)
from pyspark.sql.types import IntegralType

from monthmill.operators.rows import latest_per_key, union_by_name
from monthmill.session import can_broadcast, temporary_copy
from monthmill.tables.commits import is_built
from monthmill.tables.compaction import TARGET_FILE_BYTES, get_partition_usage
from monthmill.tables.partitions import (
    Partition,
    as_stored,
    in_partitions,
    collect_partitions,
)
from monthmill.tables.table import Table
from monthmill.tables.writers import append_rows, replace_partitions

# Extra files a partition may have, beyond what its size needs, before append_changes compacts it.
MAX_SMALL_FILES = 64


def upsert(
    table: Table, batch_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> None:
    """Insert new keys, and update existing rows where the batch has a greater ``order_by``.

    The result is independent of batch arrival order. Every changed partition is rewritten, which
    suits bulk loads; for many small batches, see :func:`append_changes`.
    """
    spark = batch_df.sparkSession
    if not is_built(spark, table):
        append_changes(table, batch_df, key, order_by)
        return
    with temporary_copy(
        _select_newer_rows(table, batch_df, key, order_by, batch_df)
    ) as changes_df:
        if affected_partitions := collect_partitions(changes_df, table.partition_by):
            unchanged_df = _join_null_safe(
                read_partitions(spark, table, affected_partitions),
                changes_df,
                key,
                "anti",
            )
            replace_partitions(table, union_by_name([changes_df, unchanged_df]))


def append_changes(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    same_keys: DataFrame | None = None,
) -> None:
    """Upsert with merge-on-read: append only rows that are new or supersede an existing row.

    Readers select the row with the greatest ``order_by`` per key. Superseded rows are removed when
    their partition exceeds ``MAX_SMALL_FILES`` extra files and is compacted. If the batch is
    expensive to compute, pass ``same_keys`` to read its keys and partitions from there instead.
    """
    spark = batch_df.sparkSession
    affected_partitions = append_rows(
        table, _select_newer_rows(table, batch_df, key, order_by, same_keys or batch_df)
    )
    fragmented_partitions = [
        partition
        for partition, usage in get_partition_usage(
            spark, table, affected_partitions
        ).items()
        if usage.n_files > MAX_SMALL_FILES + 4 * usage.n_bytes // TARGET_FILE_BYTES
    ]
    if fragmented_partitions:
        existing_df = read_partitions(spark, table, fragmented_partitions)
        replace_partitions(table, latest_per_key(existing_df, key, order_by))


def insert_missing(table: Table, batch_df: DataFrame, key: Sequence[str]) -> None:
    """Append one row for each key not yet in the table. Rows sharing a key must be identical.

    Existing rows are never modified, and only their key columns are read.
    """
    new_df = _normalize_partition_values(table, batch_df).dropDuplicates(list(key))
    if is_built(batch_df.sparkSession, table):
        new_df = _join_null_safe(
            new_df, _read_candidate_rows(table, batch_df, key), key, "anti"
        )
    append_rows(table, new_df)


def read_matching_rows(
    table: Table, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the existing rows whose key appears in the batch."""
    keys_df = _normalize_partition_values(table, batch_df).select(*key).distinct()
    return _join_null_safe(
        _read_pruned_rows(table, batch_df, key), keys_df, key, "semi"
    )


def read_partitions(
    spark: SparkSession, table: Table, partitions: Collection[Partition]
) -> DataFrame:
    """Read the given partitions, pruning all others from the scan."""
    return table.read(spark).filter(in_partitions(table.partition_by, partitions))


def _select_newer_rows(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keys_df: DataFrame,
) -> DataFrame:
    """Return the batch's latest row per key, unless the table has one at least as recent."""
    latest_df = latest_per_key(
        _normalize_partition_values(table, batch_df), key, order_by
    )
    if not is_built(batch_df.sparkSession, table):
        return latest_df
    existing_is_current = struct(*(f"_other_{name}" for name in order_by)) >= struct(
        *order_by
    )
    return _join_null_safe(
        latest_df,
        _read_candidate_rows(table, keys_df, key),
        key,
        "anti",
        existing_is_current,
    )


def _read_candidate_rows(
    table: Table, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read a superset of the existing rows that match the batch's keys.

    If only the keys are small enough to broadcast, a semi join avoids shuffling unmatched rows.
    """
    existing_df = _read_pruned_rows(table, batch_df, key)
    keys_df = _normalize_partition_values(table, batch_df).select(*key)
    if can_broadcast(keys_df) and not can_broadcast(existing_df):
        return _join_null_safe(existing_df, broadcast(keys_df), key, "semi")
    return existing_df


def _read_pruned_rows(
    table: Table, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read existing rows within the batch's partitions and its min/max range of each integer key.

    The range filters are pushed down to the scan, so old row groups are skipped when IDs increase
    over time.
    """
    integer_keys = [
        name for name in key if isinstance(batch_df.schema[name].dataType, IntegralType)
    ]
    stats_exprs = (
        struct(F.min(c), F.max(c), count(c) == count("*")) for c in integer_keys
    )
    partition_expr = array(*map(as_stored, table.partition_by))
    partition_stats = (
        batch_df.groupBy(partition_expr).agg(struct(*stats_exprs)).collect()
    )

    existing_df = read_partitions(
        batch_df.sparkSession, table, [tuple(values) for values, _ in partition_stats]
    )
    for name, key_stats in zip(
        integer_keys, zip(*(stats for _, stats in partition_stats))
    ):
        min_values, max_values, non_null_flags = zip(*key_stats)
        if all(non_null_flags):
            existing_df = existing_df.filter(
                col(name).between(min(min_values), max(max_values))
            )
    return existing_df


def _normalize_partition_values(table: Table, batch_df: DataFrame) -> DataFrame:
    """Normalize empty and null partition values to match what the table returns on read."""
    string_keys = [
        name for name in table.partition_by if (name, "string") in batch_df.dtypes
    ]
    normalize = coalesce if table.empty_keys else nullif
    return batch_df.withColumns(
        {name: normalize(name, lit("")) for name in string_keys}
    )


def _join_null_safe(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Perform a null-safe semi or anti join on ``key``.

    In ``conditions``, refer to the columns of ``other`` as ``_other_<name>``.
    """
    prefixed_df = other.toDF(*(f"_other_{name}" for name in other.columns))
    key_conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in key]
    return df.join(prefixed_df, [*key_conditions, *conditions], how)
