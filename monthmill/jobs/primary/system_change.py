"""Unified contract snapshot history across the cutover from the legacy to the current system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from monthmill.functions.months import MONTH
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.raw import RawTables
from monthmill.plans.build import TableBuild, build_and_read
from monthmill.plans.queries import SqlTemplate
from monthmill.tables.warehouse import Warehouse

LAST_LEGACY_MONTH = "202407"

LATEST_SNAPSHOTS_SQL = """
SELECT contract_id, kept.*, 'database{layout}.publico_layout{layout}' AS source_table,
       '{anomes}' AS anomes
FROM (
    SELECT {contract} AS contract_id,
           max_by(struct({customer} AS customer_id, {days} AS days_past_due),
                  struct({loaded}, {id})) AS kept
    FROM database{layout}.publico_layout{layout}
    WHERE {month} = CAST('{anomes}' AS {month_type})
    GROUP BY {contract}
)
"""

# Template placeholder values for each source system.
LEGACY_TEMPLATE_PARAMS = {
    "layout": 7,
    "id": "row_id",
    "contract": "contract_no",
    "customer": "client_no",
    "month": "ref_month",
    "month_type": "int",
    "days": "days_late",
    "loaded": "load_ts",
}
CURRENT_TEMPLATE_PARAMS = {
    "layout": 9,
    "id": "snapshot_id",
    "contract": "contract_id",
    "customer": "customer_id",
    "month": "anomes",
    "month_type": "string",
    "days": "days_past_due",
    "loaded": "loaded_at",
}


def backfill_across_systems(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
    template: str = LATEST_SNAPSHOTS_SQL,
    periods: Sequence[Mapping[str, object]] | None = None,
) -> DataFrame:
    """Backfill a year of snapshots from each month's system of record, using one SQL template.

    Each period specifies its database, table and columns. There is no fallback to the other system.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    RawTables(spark, data_dir).register_systems(warehouse)
    periods = periods or [
        {MONTH: month}
        | (
            LEGACY_TEMPLATE_PARAMS
            if month <= LAST_LEGACY_MONTH
            else CURRENT_TEMPLATE_PARAMS
        )
        for month in run.year
    ]
    table = warehouse.table("snapshots_by_system")
    return build_and_read(spark, TableBuild(table, SqlTemplate(template), periods))
