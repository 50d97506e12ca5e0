"""Write feature tables to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table


def store_features(
    df: DataFrame, warehouse: Warehouse | None, table_name: str
) -> DataFrame:
    """Overwrite and register a month-partitioned feature table, and return the stored data."""
    warehouse = warehouse or Warehouse.scratch(df.sparkSession)
    return replace_table(warehouse.table(table_name, empty_keys=True), df)
