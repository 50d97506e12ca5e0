"""Views over the raw sources, used as inputs to table builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthmill.jobs.dates import DEFAULT_RUN, WINDOW_LENGTH, MonthlyRun
from monthmill.jobs.facts import CUSTOMER, legacy_column_mapping
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import trailing_months
from monthmill.sources.layouts import Layout, union_layouts
from monthmill.tables.catalog import create_database
from monthmill.tables.warehouse import Warehouse


def select_trailing_events(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Select web events from the three calendar months ending with the reference month."""
    events = RawTables(spark, data_dir)["web_events"]
    projected_df = events.select("event_id", CUSTOMER, "event_ts", "event_name")
    return trailing_months(projected_df, "event_ts", run.reference, WINDOW_LENGTH)


def pool_snapshot_layouts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Union the snapshots from the current and legacy systems' databases.

    All rows are kept and tagged with their source database. Unparseable legacy values become null.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    layouts = []
    for label, table_name, column_mapping in (
        ("database9", "publico_layout9", {}),
        ("database7", "publico_layout7", legacy_column_mapping()),
    ):
        database = f"{warehouse.database}_{label}"
        create_database(spark, database, warehouse.folder(label))
        raw.register(database, table_name)
        layouts.append(Layout(label, f"{database}.{table_name}", column_mapping))
    return union_layouts(spark, layouts)
