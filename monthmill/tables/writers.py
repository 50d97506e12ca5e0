"""Table writers: overwrite a table, overwrite selected partitions, or append.

Assumes a single writer per table. Readers see only complete files, and no changes are visible
until all rows of a staged write have been written.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from monthmill.sources import files
from monthmill.tables import catalog, commits
from monthmill.tables.partitions import Partition, list_partition_folders
from monthmill.tables.quoting import sql_name
from monthmill.tables.record import TableMetadata
from monthmill.tables.table import Table

log = logging.getLogger(__name__)

# Folders from other runs that remain in storage after a write, mapped to their size in bytes.
type Kept = Mapping[str, int]


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], carry: Sequence[str] = ()
) -> DataFrame:
    """Reorder and cast ``df`` to match ``columns`` by name, rejecting missing or extra columns."""
    input_columns = sorted(name.lower() for name in df.columns if name not in carry)
    if input_columns != sorted(name.lower() for name in columns):
        raise ValueError(
            f"The rows have the columns {input_columns}, but the table has {sorted(columns)}"
        )
    cast_exprs = (
        f"CAST({sql_name(c)} AS {dtype}) AS {sql_name(c)}"
        for c, dtype in columns.items()
    )
    return df.selectExpr(*cast_exprs, *carry)


class StagedWrite:
    """Stages one or more writes to a table, keeping them hidden from readers until published.

    Each write goes to its own folder and is tracked only once it completes, so any Hadoop output
    committer works. If ``visible_partitions`` is given, only those partitions are registered.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        visible_partitions: Collection[Partition] | None = None,
    ) -> None:
        self.spark = spark
        self.table = table
        self.listed = visible_partitions
        self.earlier = commits.open_table(spark, table)
        catalog.create_database(spark, table.database)
        self.folder = commits.make_draft(spark, table)
        self.written: list[tuple[Partition, str]] = []
        self._write_numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not commits.is_pending(self.spark, self.table):
            commits.discard_draft(self.spark, self.table, self.folder)

    def write(self, df: DataFrame) -> None:
        """Prepare ``df`` and write it to the staging folder."""
        self.save(self.prepare(df))

    def prepare(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance it if the table is configured to.

        The ``carry`` columns pass through unchanged. A table without a declared schema infers it
        from the first DataFrame it receives.
        """
        self.table = self.table.typed_like(df.drop(*carry))
        conformed_df = conform_to_schema(df, self.table.columns, carry)
        return (
            files.rebalance_partitions(conformed_df, self.table.partition_by)
            if self.table.rebalance
            else conformed_df
        )

    def save(self, prepared_df: DataFrame) -> None:
        """Write a prepared DataFrame to the staging folder."""
        folder = f"{self.folder}/{next(self._write_numbers)}"
        partition_cols = self.table.partition_by
        files.save(prepared_df, folder, self.table.storage, partition_cols)
        if partitions := list(
            list_partition_folders(self.spark, folder, partition_cols).items()
        ):
            commits.claim_write(self.spark, self.table, partitions[0][1])
            self.written += partitions

    def partitions(self) -> set[Partition]:
        """Return the partitions staged so far."""
        return {partition for partition, _ in self.written}

    def publish(self, months: Collection[str] = ()) -> Kept:
        """Overwrite the whole table with the staged data and record ``months`` as built."""
        spark = self.spark
        metadata = TableMetadata(self.table, months, self._unlisted())
        staged_paths = [folder for _, folder in self.written]
        replaced_paths = commits.contents(spark, self.table)
        commits.commit(
            spark,
            metadata,
            self.folder,
            staged_paths,
            replaced_paths,
            lambda: metadata.register(spark),
        )
        return self._kept()

    def publish_partitions(
        self, months: Collection[str] = (), replaced: Collection[Partition] = ()
    ) -> Kept:
        """Add the staged data to the table, removing existing data in the ``replaced`` partitions.

        Records ``months`` as built. Raises ``ValueError`` if the staged schema or storage layout
        differs from the existing table's.
        """
        spark, table = self.spark, self.table
        if not table.exists(spark):
            return self.publish(months)
        validate_table_compatibility(spark, table)
        previous = self.earlier or TableMetadata(table)
        metadata = replace(
            previous,
            table=replace(previous.table, name=table.name, columns=table.columns),
            built_months={
                *(m for m in previous.built_months if (m,) not in replaced),
                *months,
            },
            hidden=set(previous.hidden).difference(replaced, self.partitions())
            | self._unlisted(),
        )
        if replaced and table.partition_by:
            existing = list_partition_folders(spark, table.location, table.partition_by)
            replaced_paths = [
                folder
                for partition, folder in existing.items()
                if partition in replaced
            ]
        else:
            replaced_paths = commits.contents(spark, table) if replaced else []

        def update_catalog() -> None:
            if table.partition_by:
                catalog.register_partitions(
                    spark, table, self.partitions() - self._unlisted()
                )
                catalog.unregister_partitions(
                    spark, table, set(replaced) - self.partitions()
                )
            spark.catalog.refreshTable(table.full_name)

        staged_paths = [folder for _, folder in self.written]
        commits.commit(
            spark, metadata, self.folder, staged_paths, replaced_paths, update_catalog
        )
        return self._kept() if replaced else {}

    def _unlisted(self) -> set[Partition]:
        return (
            set() if self.listed is None else self.partitions().difference(self.listed)
        )

    def _kept(self) -> Kept:
        commits.discard_draft(self.spark, self.table, self.folder)
        return report_unused_folders(self.spark, self.table)


def report_unused_folders(spark: SparkSession, table: Table) -> Kept:
    """Return the table's unused folders and log a warning if there are any."""
    if unused := commits.unused_folders(spark, table):
        log.warning(
            "%s keeps %d unused bytes in %s",
            table.name,
            sum(unused.values()),
            list(unused),
        )
    return unused


def replace_table(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df`` and return it as read back from the catalog."""
    with StagedWrite(df.sparkSession, table) as staged:
        staged.write(df)
        staged.publish()
    return table.read(df.sparkSession)


def append_rows(table: Table, df: DataFrame) -> set[Partition]:
    """Append ``df`` to the table, creating it if needed, and return the partitions written.

    Existing files are never modified. Raises ``ValueError`` on a schema mismatch.
    """
    with StagedWrite(df.sparkSession, table) as staged:
        staged.write(df)
        staged.publish_partitions()
        return staged.partitions()


def replace_partitions(
    table: Table, df: DataFrame, drop_if_empty: Collection[Partition] = ()
) -> Kept:
    """Overwrite the partitions present in ``df``, leaving files in other partitions untouched.

    Partitions listed in ``drop_if_empty`` are dropped if ``df`` has no rows for them.
    """
    with StagedWrite(df.sparkSession, table) as staged:
        staged.write(df)
        return staged.publish_partitions(
            replaced=staged.partitions().union(drop_if_empty)
        )


def drop_partitions(
    spark: SparkSession, table: Table, partitions: Collection[Partition]
) -> Kept:
    """Remove partitions from the table location and the catalog."""
    commits.open_table(spark, table)
    with StagedWrite(spark, table.typed_like(table.read(spark))) as staged:
        return staged.publish_partitions(replaced=partitions)


def validate_table_compatibility(spark: SparkSession, table: Table) -> None:
    """Raise ``ValueError`` unless schema, format, partitioning and location match the catalog."""
    existing_dtypes = spark.table(table.full_name).dtypes
    declared_dtypes = table.empty(spark).dtypes
    if dict(existing_dtypes) != dict(declared_dtypes):
        raise ValueError(
            f"{table.name} has the columns {existing_dtypes}, not {declared_dtypes}"
        )
    entry = catalog.describe(spark, table.full_name)
    layout = (table.storage.file_format, tuple(table.partition_by))
    if layout != (entry.file_format, entry.partition_by):
        raise ValueError(
            f"{table.name} is stored as {entry.file_format} partitioned by {entry.partition_by}"
        )
    if not entry.lies_at(spark, table.location):
        raise ValueError(
            f"{table.name} lies at {entry.location}, not at {table.location}"
        )
