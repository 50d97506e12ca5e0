"""Maintain the contract snapshot history, with one row per contract and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from monthmill.functions.months import MONTH, is_valid_month
from monthmill.jobs.facts import (
    CONTRACT,
    CONTRACT_MONTH,
    CUSTOMER,
    SNAPSHOT_ORDER,
    current_snapshots,
    legacy_column_mapping,
    with_balance_cents,
)
from monthmill.jobs.raw import RawTables
from monthmill.tables.merge import insert_missing, upsert
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table

SNAPSHOT_COLUMNS = {
    "snapshot_id": "bigint",
    CONTRACT: "bigint",
    CUSTOMER: "bigint",
    "days_past_due": "int",
    "balance": "decimal(14,2)",
    "loaded_at": "timestamp_ntz",
    MONTH: "string",
}

_HISTORY_VALUE_COLUMNS = (CUSTOMER, "days_past_due", "balance_cents", "next_due_date")


def merge_snapshots(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch of new and corrected snapshots and return the updated table.

    The merge is idempotent and accepts batches in any order: the table always holds the latest
    snapshot seen so far for each contract and month.
    """
    table = warehouse.table("snapshots", columns=SNAPSHOT_COLUMNS, empty_keys=True)
    upsert(table, updates.select(*SNAPSHOT_COLUMNS), CONTRACT_MONTH, SNAPSHOT_ORDER)
    return table.read(updates.sparkSession)


def merge_legacy_history(
    legacy_df: DataFrame, history: Table, quarantine: Table
) -> None:
    """Insert legacy snapshots for the contract-months missing from ``history``.

    ``quarantine`` is overwritten with the raw rows that have an invalid month or due date, plus the
    rejection reason. They are removed before deduplication, so they never supersede a valid row.
    """
    has_invalid_date = col("next_due").isNotNull() & col("next_due_date").isNull()
    rejection_reason = when(~is_valid_month(MONTH), "ref_month").when(
        has_invalid_date, "next_due"
    )
    flagged_df = legacy_df.withColumns(legacy_column_mapping()).withColumn(
        "bad_column", rejection_reason
    )
    is_valid = col("bad_column").isNull()
    replace_table(
        quarantine,
        flagged_df.filter(~is_valid).select(*legacy_df.columns, "bad_column"),
    )
    latest_df = current_snapshots(flagged_df.filter(is_valid), *_HISTORY_VALUE_COLUMNS)
    insert_missing(
        history, latest_df.withColumn("origin", lit("layout7")), CONTRACT_MONTH
    )


def migrate_legacy_layout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the current system's snapshots and backfill gaps from the legacy system."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    history = warehouse.table("snapshot_history", empty_keys=True)
    quarantine = warehouse.table("snapshot_history_rejected", partition_by=())
    current_df = current_snapshots(
        with_balance_cents(raw["publico_layout9"]), *_HISTORY_VALUE_COLUMNS
    )
    replace_table(history, current_df.withColumn("origin", lit("layout9")))
    merge_legacy_history(raw["publico_layout7"], history, quarantine)
    return history.read(spark)
