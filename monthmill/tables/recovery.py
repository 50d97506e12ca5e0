"""Re-register tables from storage to populate a new catalog or rebuild a lost one."""

from __future__ import annotations

from pyspark.sql import SparkSession

from monthmill.sources.filesystem import list_subfolders
from monthmill.tables.commits import finish_commit, restore_entry
from monthmill.tables.record import read_record
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse


def recover_tables(
    spark: SparkSession, warehouse: Warehouse, finish_commits: bool = True
) -> list[Table]:
    """Discover built tables directly under the warehouse root and register any that are missing.

    Restores each table's schema, format, comments and partitions, even if the table is empty. No
    data files are read. Returns the definitions of all discovered tables.

    Interrupted commits are completed. Disable ``finish_commits`` if another process may be writing
    to the warehouse, since an in-progress commit is indistinguishable from an interrupted one.
    """
    tables = []
    load_metadata = finish_commit if finish_commits else read_record
    for name in list_subfolders(spark, warehouse.root):
        if metadata := load_metadata(spark, warehouse.database, warehouse.folder(name)):
            if not metadata.table.exists(spark):
                restore_entry(spark, metadata)
            tables.append(metadata.table)
    return tables
