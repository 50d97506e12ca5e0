"""Table metadata stored alongside the data, so a table can be restored from storage alone."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from monthmill.sources.filesystem import read_text
from monthmill.sources.formats import Storage
from monthmill.tables import catalog
from monthmill.tables.partitions import Partition, list_partition_folders
from monthmill.tables.table import Table

METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class TableMetadata:
    """A table definition plus state that cannot be inferred from the directory layout.

    Attributes:
        table: The definition, including all column types. Database and location are not persisted.
        built_months: Months that have been built, including those with no rows.
        hidden: Partitions that were written but intentionally excluded from the catalog.
        backfill_id: ID of the backfill that created the table, if any.
        backfilled: Row count per month for that backfill.
    """

    table: Table
    built_months: Collection[str] = ()
    hidden: Collection[Partition] = ()
    backfill_id: str | None = None
    backfilled: Mapping[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize to the JSON stored in the metadata file."""
        fields = asdict(self) | {"built_months": sorted(self.built_months)}
        del fields["table"]["database"], fields["table"]["location"]
        return json.dumps(fields, indent=1, default=list)

    @classmethod
    def from_json(cls, text: str, database: str, location: str) -> TableMetadata:
        """Deserialize metadata from JSON for a table in ``database`` at ``location``."""
        fields = json.loads(text)
        table_kwargs = fields["table"] | {
            "storage": Storage(**fields["table"]["storage"])
        }
        table = Table(database=database, location=location, **table_kwargs)
        return cls(
            **fields | {"table": table, "hidden": list(map(tuple, fields["hidden"]))}
        )

    def register(self, spark: SparkSession) -> None:
        """Register the table and the partitions found in storage, excluding hidden ones."""
        keys = self.table.partition_by
        partition_paths = (
            list_partition_folders(spark, self.table.location, keys) if keys else {}
        )
        catalog.register_table(
            spark, self.table, partitions=partition_paths.keys() - set(self.hidden)
        )


def read_record(
    spark: SparkSession, database: str, location: str
) -> TableMetadata | None:
    """Read the table metadata at ``location``, or return None if no table was built there."""
    text = read_text(spark, f"{location}/{METADATA_FILE}")
    return TableMetadata.from_json(text, database, location) if text else None
