"""Compact the small files produced by appends into fewer, larger files."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched
from typing import NamedTuple

from pyspark.sql import SparkSession

from monthmill.operators.rows import parallel_union
from monthmill.sources.filesystem import StorageUsage, get_data_usage
from monthmill.tables.catalog import list_partitions
from monthmill.tables.commits import open_table
from monthmill.tables.partitions import Partition, in_partitions, list_partition_folders
from monthmill.tables.table import Table
from monthmill.tables.writers import StagedWrite, Kept, validate_table_compatibility

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each partition adds a branch to the write's query plan; this limit keeps the plan small.
_PARTITIONS_PER_WRITE = 64


class CompactionResult(NamedTuple):
    """Storage usage per partition ``before`` compaction, and replaced files that were ``kept``."""

    before: dict[Partition, StorageUsage]
    kept: Kept


def get_partition_usage(
    spark: SparkSession, table: Table, partitions: Collection[Partition] | None = None
) -> dict[Partition, StorageUsage]:
    """Return the data file count and total size per partition, based on file listings.

    ``partitions`` defaults to all registered partitions.
    """
    if partitions is None:
        partitions = (
            list_partitions(spark, table.full_name) if table.partition_by else {()}
        )
    folders = list_partition_folders(spark, table.location, table.partition_by)
    return {
        p: get_data_usage(spark, folder)
        for p, folder in folders.items()
        if p in partitions
    }


def compact_partitions(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each fragmented partition into files of about ``target_bytes``, without a shuffle.

    New files are published only once they are fully written, so an interruption loses no rows and
    a rerun resumes with the remaining partitions. Partitions that are already compact are skipped.
    """
    open_table(spark, table)
    spark.catalog.refreshTable(table.full_name)
    table = table.typed_like(table.read(spark))
    validate_table_compatibility(spark, table)
    usage_before = get_partition_usage(spark, table)
    retained = {}
    target_file_counts = {
        p: max(1, round(usage.n_bytes / target_bytes))
        for p, usage in usage_before.items()
    }
    fragmented_partitions = [
        p for p, usage in usage_before.items() if usage.n_files > target_file_counts[p]
    ]
    for partition_batch in batched(fragmented_partitions, _PARTITIONS_PER_WRITE):
        existing_df = table.read(spark)
        coalesced_dfs = [
            existing_df.filter(in_partitions(table.partition_by, [p])).coalesce(
                target_file_counts[p]
            )
            for p in partition_batch
        ]
        with StagedWrite(spark, table) as staged_write:
            staged_write.save(parallel_union(coalesced_dfs))
            retained = staged_write.publish_partitions(
                replaced=staged_write.partitions()
            )
    return CompactionResult(usage_before, retained)
