"""Purge a table's data and catalog entry."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from monthmill.sources.filesystem import get_folder_usage
from monthmill.tables import catalog, commits
from monthmill.tables.record import METADATA_FILE
from monthmill.tables.table import Table
from monthmill.tables.writers import Kept, report_unused_folders


@dataclass(frozen=True)
class PurgeResult:
    """Result of a purge: whether the table was registered, and the files and directories left."""

    was_registered: bool
    files_left: int
    kept: Kept = field(default_factory=dict)


def purge_table(spark: SparkSession, table: Table) -> PurgeResult:
    """Clear a built table's location, then drop its catalog entry.

    Purging a nonexistent table is not an error. Files written by the current run are deleted.
    Files from earlier runs are retired (hidden from readers) and reported. The location is left
    untouched if this library did not build the table there.
    """
    metadata = commits.finish_commit(spark, table.database, table.location)
    if metadata and metadata.table.name.lower() == table.name.lower():
        metadata_path = f"{table.location}/{METADATA_FILE}"
        commits.retire(spark, table, [*commits.contents(spark, table), metadata_path])
    was_registered = catalog.unregister_table(spark, table.full_name)
    files_left = get_folder_usage(spark, table.location).n_files
    return PurgeResult(was_registered, files_left, report_unused_folders(spark, table))
