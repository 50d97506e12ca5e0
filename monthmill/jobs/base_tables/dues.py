"""A base table of due dates, guarded against the legacy system's malformed dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from monthmill.functions.months import MONTH
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import CONTRACT, CONTRACT_MONTH, CUSTOMER
from monthmill.jobs.primary.dues import DUES_COLUMNS, parse_legacy_dues
from monthmill.jobs.raw import RawTables
from monthmill.plans.build import TableBuild
from monthmill.plans.model import build_model
from monthmill.plans.queries import ERROR_COLUMN, OnePass
from monthmill.plans.report import BuildReport
from monthmill.tables.warehouse import Warehouse

COLUMNS = {
    CONTRACT: "bigint",
    CUSTOMER: "bigint",
    "next_due_date": "date",
    MONTH: "string",
}


def run_dues_model(
    raw: RawTables, warehouse: Warehouse, months: Sequence[str]
) -> list[BuildReport]:
    """Build each contract's earliest due date and, if every month succeeds, the base table."""
    dues = warehouse.table("dues", columns=DUES_COLUMNS)
    abt = warehouse.table("abt_dues", columns=COLUMNS)

    def get_earliest_due_dates(months: list[str]) -> DataFrame:
        parsed_df = parse_legacy_dues(raw["publico_layout7"], months)
        min_exprs = (
            F.min(name).alias(name) for name in ("next_due_date", ERROR_COLUMN)
        )
        return parsed_df.groupBy(*CONTRACT_MONTH).agg(*min_exprs)

    def join_customers(months: list[str]) -> DataFrame:
        contracts_df = raw["credit_contracts"].select(CONTRACT, CUSTOMER)
        return (
            dues.read(raw.spark)
            .filter(col(MONTH).isin(months))
            .join(contracts_df, CONTRACT, "left")
        )

    builds = [
        TableBuild(dues, OnePass(get_earliest_due_dates), months),
        TableBuild(
            abt, OnePass(join_customers), months, after=[dues.name], keep_partial=False
        ),
    ]
    return build_model(raw.spark, builds)


def keep_last_good_base_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Run the due date model as of two months ago and now, keeping the last good base table.

    A malformed date in any month blocks that run and leaves the base table unchanged.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    run_dues_model(raw, warehouse, run.shifted(-2).window)
    _, abt_report = run_dues_model(raw, warehouse, run.window)
    return abt_report.table.read(spark)
