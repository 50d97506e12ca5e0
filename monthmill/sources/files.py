"""Export query results as files and read them back, without using the catalog."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthmill.sources.formats import SNAPPY_PARQUET, Storage


def export(
    df: DataFrame,
    folder: str,
    storage: Storage = SNAPPY_PARQUET,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write ``df`` under ``folder``, in ``key=value`` partitions if ``partition_by`` is given.

    Existing files are never overwritten: the folder must not exist unless ``append`` is set. A
    failed export leaves no data files behind. ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    limits the output file size, regardless of the input split size.
    """
    save(
        rebalance_partitions(df, partition_by),
        folder,
        storage,
        partition_by,
        append,
        _isolated_commit_options(),
    )


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that a small partition yields one file and a large one evenly sized files."""
    return df.hint("rebalance", *partition_by)


def save(
    df: DataFrame,
    folder: str,
    storage: Storage,
    partition_by: Sequence[str],
    append: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` without repartitioning it."""
    (
        df.write.format(storage.file_format)
        .options(
            **storage.write_options(len(df.columns) - len(partition_by)),
            **options or {},
        )
        .partitionBy(*partition_by)
        .mode("append" if append else "errorifexists")
        .save(folder)
    )


def _isolated_commit_options() -> dict[str, str]:
    """Return options that make a write commit only its own files, once all are complete.

    By default, writes to the same folder share a staging directory, so a successful job also
    commits any files left there by a killed one.
    """
    return {
        "mapreduce.fileoutputcommitter.algorithm.version": "1",
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
    }


def read_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    storage: Storage = SNAPPY_PARQUET,
) -> DataFrame:
    """Read exported files. The schema also covers partition columns, so ``01`` stays a string."""
    reader = spark.read.format(storage.file_format).options(**storage.read_options)
    return reader.schema(schema).load(folder)
