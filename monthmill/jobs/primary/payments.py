"""Row-level payments for recent months, written in overwrite or append mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from monthmill.functions.months import MONTH, in_months, month_key
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.raw import RawTables
from monthmill.plans.build import TableBuild, build_and_read
from monthmill.plans.queries import OnePass
from monthmill.tables.catalog import APPEND, OVERWRITE
from monthmill.tables.commits import open_table
from monthmill.tables.warehouse import Warehouse

TABLE = "monthly_payments"
COLUMNS = {
    "payment_id": "bigint",
    "contract_id": "bigint",
    "paid_at": "timestamp_ntz",
    "amount": "decimal(14,2)",
    MONTH: "string",
}


def store_payments(
    raw: RawTables, warehouse: Warehouse, months: Sequence[str], mode: str
) -> DataFrame:
    """Write the payments made in ``months`` without deduplicating, and return the full table."""

    def load_payments(months: list[str]) -> DataFrame:
        payments = raw["payments"].filter(in_months("paid_at", months))
        return payments.withColumn(MONTH, month_key("paid_at")).select(*COLUMNS)

    table = warehouse.table(TABLE, columns=COLUMNS)
    return build_and_read(
        raw.spark, TableBuild(table, OnePass(load_payments), months, mode)
    )


def overwrite_payment_window(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite the payments table with the run's three-month window."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return store_payments(raw, warehouse, run.window, OVERWRITE)


def append_payment_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Append the reference month's payments to the table, unless that month is already built."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    commit_record = open_table(spark, warehouse.table(TABLE))
    if commit_record and run.reference in commit_record.built_months:
        return commit_record.table.read(spark)
    return store_payments(raw, warehouse, [run.reference], APPEND)
