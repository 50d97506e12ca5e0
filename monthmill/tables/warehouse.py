"""The database and storage root shared by a set of tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from monthmill.session import new_scratch_path
from monthmill.tables.catalog import create_database
from monthmill.tables.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A database and a root folder under which each of its tables gets a folder of its own."""

    database: str
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in the cluster's shared scratch directory, for trial runs."""
        root = new_scratch_path(spark, "monthmill")
        database = root.rpartition("/")[2]
        create_database(spark, database, root)
        return cls(database, root)

    def folder(self, name: str) -> str:
        """Return the path of the ``name`` subdirectory under the root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, **description: Any) -> Table:
        """Define a table in this warehouse. Keyword arguments are passed to :class:`Table`."""
        return Table(self.database, name, self.folder(name), **description)
