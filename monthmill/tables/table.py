"""Table definition: name, location, schema, partitioning and storage format."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthmill.functions.months import MONTH
from monthmill.operators.rows import create_empty_df
from monthmill.sources.formats import SNAPPY_PARQUET, Storage
from monthmill.tables.quoting import format_sql_type


@dataclass(frozen=True)
class Table:
    """Definition of an external catalog table. Raises ``ValueError`` if invalid.

    Attributes:
        database: Database name, optionally qualified as ``catalog.database``.
        name: Table name within the database.
        location: Directory for the table's files. Must not be shared with another table.
        columns: Spark type of every column, including partition keys. If empty, the schema is
            inferred from the DataFrame being written.
        partition_by: Partition keys, outermost first. May be empty.
        storage: File format and compression.
        description: Stored as the table comment.
        comments: Stored as column comments.
        empty_keys: Whether :meth:`read` converts null partition values to empty strings. Both are
            stored in the same partition and read back as null, so set this only if the keys are
            never null.
        rebalance: Whether writes shuffle rows into a few evenly sized files. Otherwise each task
            writes one file per partition, which suits data that is already evenly distributed.
    """

    database: str
    name: str
    location: str
    columns: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = (MONTH,)
    storage: Storage = SNAPPY_PARQUET
    description: str = ""
    comments: Mapping[str, str] = field(default_factory=dict)
    empty_keys: bool = False
    rebalance: bool = True

    def __post_init__(self) -> None:
        for identifier in (*self.database.split(".", 1), self.name, *self.partition_by):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(
                    f"Name {identifier!r} may hold only letters, digits and underscores"
                )
        path = urlsplit(self.location).path
        if not path.startswith("/") or not path.strip("/"):
            raise ValueError(
                f"Location {self.location!r} is not an absolute folder below a root"
            )
        keys = self.partition_by
        if isinstance(keys, str) or len(set(keys)) < len(keys):
            raise ValueError(
                f"Partition keys of {self.name} must be a list of different names"
            )
        if self.columns:
            self._check_against_columns()
        object.__setattr__(self, "location", self.location.rstrip("/"))

    def _check_against_columns(self) -> None:
        if untyped_keys := [
            key for key in self.partition_by if key not in self.columns
        ]:
            raise ValueError(
                f"Partition keys {untyped_keys} of {self.name} have no declared type"
            )
        if unknown_cols := [name for name in self.comments if name not in self.columns]:
            raise ValueError(
                f"Comments of {self.name} describe undeclared columns {unknown_cols}"
            )
        if len(self.columns) == len(self.partition_by):
            raise ValueError(
                f"Table {self.name} needs a column besides its partition keys"
            )

    @property
    def full_name(self) -> str:
        """The qualified table name used in the catalog."""
        return f"{self.database}.{self.name}"

    def typed_like(self, df: DataFrame) -> Table:
        """Return a copy with the schema of ``df``, or this table if it already declares columns."""
        if self.columns:
            return self
        return replace(
            self, columns={c.name: format_sql_type(c.dataType) for c in df.schema}
        )

    def check_types(self) -> None:
        """Validate that Spark can parse the declared types. Requires an active session."""
        for name, dtype in self.columns.items():
            try:
                lit(None).cast(dtype)
            except AnalysisException as error:
                raise ValueError(
                    f"{self.name}.{name} has the unknown type {dtype!r}"
                ) from error

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the catalog."""
        return spark.catalog.tableExists(self.full_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table from the catalog.

        Returns an empty DataFrame if the table declares columns but is not registered.
        """
        if self.columns and not self.exists(spark):
            return self.empty(spark)
        df = spark.table(self.full_name)
        return df.fillna("", list(self.partition_by)) if self.empty_keys else df

    def empty(self, spark: SparkSession) -> DataFrame:
        """No rows, with the declared columns in the catalog's order: partition keys last."""
        data_cols = [name for name in self.columns if name not in self.partition_by]
        return create_empty_df(
            spark,
            {name: self.columns[name] for name in (*data_cols, *self.partition_by)},
        )
