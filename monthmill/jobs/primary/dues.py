"""Next due dates from the legacy system, which stores them as possibly malformed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from monthmill.functions.months import MONTH
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import CONTRACT, legacy_column_mapping
from monthmill.jobs.raw import RawTables
from monthmill.plans.build import TableBuild, build_table
from monthmill.plans.log import BuildLog
from monthmill.plans.queries import ERROR_COLUMN, OnePass
from monthmill.plans.report import audit_row_counts
from monthmill.tables.warehouse import Warehouse

DUES_COLUMNS = {CONTRACT: "bigint", "next_due_date": "date", MONTH: "string"}


def parse_legacy_dues(legacy: DataFrame, months: list[str]) -> DataFrame:
    """Parse legacy due dates for ``months``. A malformed date yields null and an error message."""
    is_malformed = col("next_due").isNotNull() & col("next_due_date").isNull()
    error_message = concat(lit("next_due is not a date: '"), "next_due", lit("'"))
    return (
        legacy.filter(col("ref_month").isin(*map(int, months)))
        .withColumns(legacy_column_mapping())
        .select(*DUES_COLUMNS, when(is_malformed, error_message).alias(ERROR_COLUMN))
    )


def dues_build(
    raw: RawTables, warehouse: Warehouse, run: MonthlyRun, strict: bool
) -> TableBuild:
    """Define the build for a year of due dates. If ``strict``, a malformed date fails its month."""

    def load_dues(months: list[str]) -> DataFrame:
        dues = parse_legacy_dues(raw["publico_layout7"], months)
        return dues if strict else dues.drop(ERROR_COLUMN)

    return TableBuild(
        warehouse.table("dues", columns=DUES_COLUMNS), OnePass(load_dues), run.year
    )


def backfill_dues(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Backfill a year of due dates and report on each month. Failed months do not block others."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return audit_row_counts(
        spark, [build_table(spark, dues_build(raw, warehouse, run, strict=True))]
    )


def backfill_dues_with_retry(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Backfill due dates in strict mode, retry failed months in lenient mode, and return the log.

    The build log keeps an audit trail of months with malformed dates and of gate status over time.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    log = BuildLog.of(warehouse)
    log.record(
        spark, [build_table(spark, dues_build(raw, warehouse, run, strict=True))]
    )
    log.record(spark, [log.retry(spark, dues_build(raw, warehouse, run, strict=False))])
    return log.with_gates(spark).drop("log_id")
