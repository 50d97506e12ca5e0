"""Register existing Parquet files as a table, inferring the schema from the files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from monthmill.errors import SPARK_ERRORS, summarize
from monthmill.sources.filesystem import list_subfolders
from monthmill.tables import catalog
from monthmill.tables.partitions import Partition
from monthmill.tables.quoting import format_sql_type
from monthmill.tables.table import Table


@dataclass(frozen=True)
class InferredSchema:
    """Column types, partition key types and partitions inferred from storage."""

    columns: dict[str, str]
    partition_types: dict[str, str]
    partitions: set[Partition]


def infer_table(
    spark: SparkSession, table: Table, mode: str = catalog.OVERWRITE
) -> InferredSchema:
    """Register a table with the merged schema of its Parquet files and all of its partitions.

    Executors read every file footer, so columns added through schema evolution are included.
    Partition keys come from directory names and are typed as strings, which keeps ``01`` distinct
    from ``1``. Comments on columns not yet present in any file are omitted. In append mode, new
    columns are added to the existing catalog entry. Raises ``ValueError`` if there are no files,
    or if column types conflict between files or, in append mode, with the existing entry.
    """
    if table.storage.file_format != "parquet":
        raise ValueError("Only Parquet files carry a schema to infer")
    keys = _infer_partition_keys(spark, table.location)
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    try:
        schema = reader.parquet(table.location).schema
    except SPARK_ERRORS as error:
        raise ValueError(
            f"No single schema at {table.location}: {summarize(error)}"
        ) from error
    columns = {
        field.name: format_sql_type(field.dataType)
        for field in schema
        if field.name not in keys
    }
    key_types = dict.fromkeys(keys, "string")
    comments = {
        name: comment
        for name, comment in table.comments.items()
        if name in columns | key_types
    }
    inferred_table = replace(
        table, columns=columns | key_types, partition_by=keys, comments=comments
    )
    if mode == catalog.APPEND and table.exists(spark):
        catalog.add_columns(spark, inferred_table)
    catalog.register_table(spark, inferred_table, mode)
    partitions = catalog.list_partitions(spark, table.full_name) if keys else set()
    return InferredSchema(columns, key_types, partitions)


def _infer_partition_keys(spark: SparkSession, folder: str) -> list[str]:
    """Infer partition keys from nested ``key=value`` directories, outermost first."""
    partition_dir = next(
        (name for name in list_subfolders(spark, folder) if "=" in name), None
    )
    if partition_dir is None:
        return []
    return [
        partition_dir.partition("=")[0],
        *_infer_partition_keys(spark, f"{folder}/{partition_dir}"),
    ]
