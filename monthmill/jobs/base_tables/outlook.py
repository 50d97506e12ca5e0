"""A contract-level base table with a lookahead window, refreshed incrementally by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from monthmill.functions.calendar import add_months
from monthmill.functions.months import MONTH, in_months
from monthmill.jobs.dates import MonthlyRun
from monthmill.jobs.facts import (
    CONTRACT,
    CONTRACT_MONTH,
    contract_payments,
    current_snapshots,
)
from monthmill.jobs.features.arrears import TARGET_HORIZON
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import calendar_window, with_month_index
from monthmill.plans.abt import join_features
from monthmill.plans.build import TableBuild
from monthmill.plans.incremental import refresh_model
from monthmill.plans.log import BuildLog
from monthmill.plans.queries import OnePass
from monthmill.tables.warehouse import Warehouse


def refresh_outlook_model(
    raw: RawTables, warehouse: Warehouse, run: MonthlyRun, since: datetime
) -> DataFrame:
    """Refresh the base table with snapshots and payments that arrived at or after ``since``.

    The first call builds the run's full year. Later calls rebuild the months with new rows and,
    because of the lookahead window, the three months before each changed snapshot month. Rebuilt
    periods are recorded in the warehouse's build log; ``build_no`` is the run id that wrote a row.
    """
    spark = raw.spark
    build_log = BuildLog.of(warehouse)
    builds = _create_outlook_builds(
        raw, warehouse, run, build_no=build_log.next_run_id(spark)
    )
    reports = refresh_model(spark, builds, since)
    build_log.record(spark, reports)
    for report in reports:
        report.raise_on_failure()
    return builds[-1].table.read(spark)


def _create_outlook_builds(
    raw: RawTables, warehouse: Warehouse, run: MonthlyRun, build_no: int
) -> list[TableBuild]:
    population, payments, abt = map(warehouse.table, ("publico", "pay", "abt_outlook"))
    month_offsets = range(TARGET_HORIZON + 1)
    raw.register(warehouse.database, "publico_layout9", "payments")

    def get_latest_snapshots(months: list[str]) -> DataFrame:
        snapshots_df = raw["publico_layout9"].filter(col(MONTH).isin(months))
        return current_snapshots(snapshots_df, "days_past_due")

    def count_payments(months: list[str]) -> DataFrame:
        payments_df = raw["payments"].filter(in_months("paid_at", months))
        return contract_payments(payments_df).drop("paid_cents")

    def build_outlook(months: list[str]) -> DataFrame:
        input_months = sorted(
            {add_months(month, offset) for month in months for offset in month_offsets}
        )
        history_df = with_month_index(
            population.read(raw.spark).filter(col(MONTH).isin(input_months))
        )
        max_future_dpd = F.max("days_past_due").over(
            calendar_window(CONTRACT, 1, TARGET_HORIZON)
        )
        outlook_df = history_df.withColumn("worst_days_ahead", max_future_dpd).filter(
            col(MONTH).isin(months)
        )
        payments_df = payments.read(raw.spark).filter(col(MONTH).isin(months))
        return join_features(outlook_df, {"pay": payments_df}, CONTRACT_MONTH).select(
            *(CONTRACT, "days_past_due", "pay_n_payments", "worst_days_ahead"),
            lit(build_no).alias("build_no"),
            MONTH,
        )

    snapshot_arrivals = {"publico_layout9": (MONTH, "loaded_at")}
    payment_arrivals = {"payments": ("paid_at", "posted_at")}
    return [
        TableBuild(
            population,
            OnePass(get_latest_snapshots),
            run.year,
            arrivals=snapshot_arrivals,
        ),
        TableBuild(
            payments, OnePass(count_payments), run.year, arrivals=payment_arrivals
        ),
        TableBuild(
            abt,
            OnePass(build_outlook),
            run.year,
            after=[population.name, payments.name],
            reads_months={population.name: month_offsets},
        ),
    ]
