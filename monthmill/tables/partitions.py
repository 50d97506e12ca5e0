"""Parse, discover and filter table partitions.

A partition is represented as a tuple of string values, outermost key first. Storage does not
distinguish null from the empty string, so both map to None. Partition lists are catalog metadata:
their size scales with the number of directories, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from monthmill.sources.filesystem import list_subfolders

type Partition = tuple[str | None, ...]

# The placeholder Spark uses in directory names for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition(path: str) -> Partition:
    """The values in a relative path such as ``anomes=202501/branch=n%2Fa``."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple(None if value == HIVE_DEFAULT_PARTITION else value for value in values)


def parse_partition_specs(
    keys: Sequence[str], specs: Iterable[Mapping[str, object]]
) -> set[Partition]:
    """Convert partition specs (key-to-value mappings) to partitions, skipping empty specs."""
    partitions = set()
    for spec in filter(None, specs):
        if set(spec) != set(keys):
            raise ValueError(
                f"{dict(spec)} does not name the partition keys {list(keys)}"
            )
        partitions.add(
            tuple(None if spec[key] in (None, "") else str(spec[key]) for key in keys)
        )
    return partitions


def list_partition_folders(
    spark: SparkSession, base_path: str, keys: Sequence[str]
) -> dict[Partition, str]:
    """Map each partition under ``base_path`` to its directory."""
    partition_paths: dict[Partition, str] = {(): base_path}
    for key in keys:
        partition_paths = {
            values + parse_partition(name): f"{parent}/{name}"
            for values, parent in partition_paths.items()
            for name in list_subfolders(spark, parent)
            if name.startswith(f"{key}=")
        }
    return partition_paths


def collect_partitions(df: DataFrame, keys: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df``."""
    return {tuple(row) for row in df.select(*map(as_stored, keys)).distinct().collect()}


def in_partitions(keys: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a predicate that matches rows in ``partitions`` and supports partition pruning."""
    if not partitions or not keys:
        return lit(bool(partitions))
    predicate = lit(True)
    for index, key in enumerate(keys):
        values = {partition[index] for partition in partitions}
        in_values = col(key).cast("string").isin(sorted(values - {None}))
        predicate &= (
            (in_values | as_stored(key).isNull()) if None in values else in_values
        )
    if len(keys) == 1:
        return predicate
    partition_literals = [
        lit(list(partition)).cast("array<string>") for partition in partitions
    ]
    return predicate & array(*map(as_stored, keys)).isin(partition_literals)


def as_stored(key: str) -> Column:
    """Cast a partition column to string, converting empty strings to null."""
    value = col(key).cast("string")
    return when(value != "", value)
