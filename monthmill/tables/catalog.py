"""Manage catalog entries and their partitions without writing or deleting data files."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from monthmill.sources.filesystem import qualified
from monthmill.tables.partitions import (
    HIVE_DEFAULT_PARTITION,
    Partition,
    parse_partition_specs,
    parse_partition,
)
from monthmill.tables.quoting import (
    sql_name,
    format_sql_options,
    quote_qualified_name,
    quote_string_literal,
)
from monthmill.tables.table import Table

log = logging.getLogger(__name__)

# Write modes: overwrite the whole table, or append to it.
OVERWRITE = "overwrite"
APPEND = "append"
MODES = (OVERWRITE, APPEND)


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a registered table."""

    location: str
    file_format: str
    partition_by: tuple[str, ...]
    external: bool

    def lies_at(self, spark: SparkSession, location: str) -> bool:
        """Return whether the entry points to ``location``, comparing fully qualified paths."""
        return qualified(spark, self.location) == qualified(spark, location)


def validate_write_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is a supported write mode."""
    if mode not in MODES:
        raise ValueError(f"Mode {mode!r} is not one of {MODES}")


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    if not spark.catalog.databaseExists(name):
        location_clause = (
            f" LOCATION {quote_string_literal(location)}" if location else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(name)}{location_clause}"
        )


def describe(spark: SparkSession, table_name: str) -> CatalogEntry:
    """Return the catalog entry for a table."""
    details = _describe_extended(spark, quote_qualified_name(table_name))
    return CatalogEntry(
        location=details.get("location", ""),
        file_format=details.get("provider", "").lower(),
        partition_by=tuple(details.get("partition_columns", ())),
        external=details["type"] == "EXTERNAL",
    )


def register_table(
    spark: SparkSession,
    table: Table,
    mode: str = OVERWRITE,
    partitions: Collection[Partition] | None = None,
) -> None:
    """Register a table over existing files, using its declared schema, format and comments.

    Registers ``partitions`` if given, otherwise all partitions found at the table's location.
    Append mode keeps an existing entry. Overwrite mode first builds the replacement under a
    temporary name, so readers never see an incomplete set of partitions.
    """
    validate_write_mode(mode)
    if not table.columns:
        raise ValueError(
            f"Table {table.name} declares no columns; infer them from its files"
        )

    def add_or_recover_partitions(table_name: str) -> None:
        if partitions is not None:
            _add_partitions(spark, table_name, table.partition_by, partitions)
        elif table.partition_by:
            spark.catalog.recoverPartitions(table_name)

    def create_table(table_name: str) -> None:
        _create_catalog_entry(spark, table, table_name)
        try:
            add_or_recover_partitions(table_name)
        except BaseException:
            unregister_table(spark, table_name)
            raise

    if not table.exists(spark):
        create_table(table.full_name)
    elif mode == APPEND:
        add_or_recover_partitions(table.full_name)
    else:
        _require_external(spark, table.full_name)
        temp_name = f"{table.full_name}_{uuid.uuid4().hex[:8]}"
        create_table(temp_name)
        unregister_table(spark, table.full_name)
        name_without_catalog = ".".join(table.full_name.split(".")[-2:])
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(temp_name)} RENAME TO {quote_qualified_name(name_without_catalog)}"
        )


def unregister_table(spark: SparkSession, table_name: str) -> bool:
    """Drop an external table from the catalog, keeping its files. Return whether it existed."""
    if not spark.catalog.tableExists(table_name):
        return False
    _require_external(spark, table_name)
    spark.sql(f"DROP TABLE {quote_qualified_name(table_name)}")
    return True


def list_partitions(spark: SparkSession, table_name: str) -> set[Partition]:
    """Return the registered partitions of a partitioned table."""
    rows = spark.sql(f"SHOW PARTITIONS {quote_qualified_name(table_name)}").collect()
    return {parse_partition(row.partition) for row in rows}


def repair_partitions(spark: SparkSession, table_name: str) -> set[Partition]:
    """Register partition directories added by other writers and return the new partitions.

    Raises if the repair fails. For an unpartitioned table, only refreshes the file listing.
    """
    if not describe(spark, table_name).partition_by:
        spark.catalog.refreshTable(table_name)
        return set()
    existing_partitions = list_partitions(spark, table_name)
    spark.catalog.recoverPartitions(table_name)
    new_partitions = list_partitions(spark, table_name) - existing_partitions
    log.info(
        "The repair of %s succeeded and found %d new partitions",
        table_name,
        len(new_partitions),
    )
    return new_partitions


def add_partitions(
    spark: SparkSession, table_name: str, specs: Iterable[Mapping[str, object]]
) -> None:
    """Register the given partition specs without listing the table's entire location.

    Empty, duplicate and already registered specs are ignored.
    """
    keys = describe(spark, table_name).partition_by
    _add_partitions(spark, table_name, keys, parse_partition_specs(keys, specs))


def register_partitions(
    spark: SparkSession, table: Table, partitions: Collection[Partition]
) -> None:
    """Register the given partitions of ``table`` in a single statement."""
    _add_partitions(spark, table.full_name, table.partition_by, partitions)


def unregister_partitions(
    spark: SparkSession, table: Table, partitions: Collection[Partition]
) -> None:
    """Drop partitions of an external table from the catalog, keeping their files."""
    if partitions:
        _require_external(spark, table.full_name)
        clauses = ", ".join(
            _build_partition_clause(table.partition_by, partition)
            for partition in partitions
        )
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table.full_name)} DROP IF EXISTS {clauses}"
        )


def add_columns(spark: SparkSession, table: Table) -> None:
    """Add any declared columns that are missing from the registered table.

    Raises ``ValueError`` if a column type or the partition keys differ from those in the catalog.
    """
    registered_types = {
        name.lower(): dtype for name, dtype in spark.table(table.full_name).dtypes
    }
    declared_types = table.empty(spark).dtypes
    if mismatched_cols := [
        name
        for name, dtype in declared_types
        if registered_types.get(name.lower(), dtype) != dtype
    ]:
        raise ValueError(
            f"{table.name} is registered with other types for {mismatched_cols}"
        )
    if (keys := describe(spark, table.full_name).partition_by) != tuple(
        table.partition_by
    ):
        raise ValueError(f"{table.name} is registered with the partition keys {keys}")
    if missing_cols := [
        name for name in table.columns if name.lower() not in registered_types
    ]:
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table.full_name)} ADD COLUMNS ({_build_columns_ddl(table, missing_cols)})"
        )


def _build_columns_ddl(table: Table, columns: Iterable[str]) -> str:
    return ", ".join(
        f"{sql_name(column)} {table.columns[column]}"
        + (
            f" COMMENT {quote_string_literal(table.comments[column])}"
            if column in table.comments
            else ""
        )
        for column in columns
    )


def _create_catalog_entry(spark: SparkSession, table: Table, table_name: str) -> None:
    create_database(spark, table.database)
    clauses = [
        f"CREATE TABLE {quote_qualified_name(table_name)} ({_build_columns_ddl(table, table.columns)})",
        f"USING {table.storage.file_format} OPTIONS {format_sql_options(table.storage.read_options)}",
        f"LOCATION {quote_string_literal(table.location)}",
    ]
    if table.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(sql_name, table.partition_by))})"
        )
    if table.description:
        clauses.append(f"COMMENT {quote_string_literal(table.description)}")
    spark.sql(" ".join(clauses))


def _add_partitions(
    spark: SparkSession,
    table_name: str,
    keys: Sequence[str],
    partitions: Collection[Partition],
) -> None:
    if partitions:
        clauses = " ".join(
            _build_partition_clause(keys, partition) for partition in partitions
        )
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table_name)} ADD IF NOT EXISTS {clauses}"
        )


def _require_external(spark: SparkSession, table_name: str) -> None:
    if not describe(spark, table_name).external:
        raise ValueError(
            f"{table_name} is not an external table, so dropping it could destroy data"
        )


def _describe_extended(spark: SparkSession, quoted_name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {quoted_name} AS JSON").first()[0])


def _build_partition_clause(keys: Sequence[str], partition: Partition) -> str:
    values = (
        quote_string_literal(value or HIVE_DEFAULT_PARTITION) for value in partition
    )
    pairs = (
        f"{sql_name(key)} = {value}" for key, value in zip(keys, values, strict=True)
    )
    return f"PARTITION ({', '.join(pairs)})"
