"""A point-in-time base table whose features use only data available before each month began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from monthmill.functions.calendar import add_months
from monthmill.functions.months import (
    MONTH,
    in_months,
    index_to_key,
    key_to_index,
    month_index,
)
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    CUSTOMER,
    CUSTOMER_MONTH,
    deduplicate_customer_events,
    aggregate_customer_payments,
)
from monthmill.jobs.raw import RawTables
from monthmill.plans.abt import base_table_build
from monthmill.plans.build import TableBuild
from monthmill.plans.model import build_all
from monthmill.plans.queries import OnePass
from monthmill.tables.warehouse import Warehouse


def build_lagged_base_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Backfill a year of a base table with point-in-time features lagged by one month.

    Late-arriving rows are unavailable at scoring time, so they must be excluded from training too.
    This also makes the features reproducible when the table is rebuilt later.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)

    def select_customers(months: list[str]) -> DataFrame:
        snapshots_df = raw["publico_layout9"].filter(col(MONTH).isin(months))
        keys_df = (
            snapshots_df.select(*CUSTOMER_MONTH)
            .filter(col(CUSTOMER).isNotNull())
            .distinct()
        )
        return keys_df.withColumn("process_month", _shifted_month(-1))

    def aggregate_payments(months: list[str]) -> DataFrame:
        on_time_df = raw["payments"].filter(
            _is_prior_month_on_time(months, "paid_at", "posted_at")
        )
        totals_df = aggregate_customer_payments(on_time_df, raw["credit_contracts"])
        return totals_df.withColumn(MONTH, _shifted_month(1))

    def count_events(months: list[str]) -> DataFrame:
        on_time_df = raw["web_events"].filter(
            _is_prior_month_on_time(months, "event_ts", "received_at")
        )
        totals_df = (
            deduplicate_customer_events(on_time_df)
            .groupBy(*CUSTOMER_MONTH)
            .agg(count("*").alias("n_events"))
        )
        return totals_df.withColumn(MONTH, _shifted_month(1))

    population = TableBuild(
        warehouse.table("publico_lagged"), OnePass(select_customers), run.year
    )
    payments = TableBuild(
        warehouse.table("pay_lagged"), OnePass(aggregate_payments), run.year
    )
    web_events = TableBuild(
        warehouse.table("web_lagged"), OnePass(count_events), run.year
    )
    table = warehouse.table("abt_lagged")
    abt = base_table_build(
        table, population, {"pay": payments, "web": web_events}, [CUSTOMER]
    )
    build_all(spark, [population, payments, web_events, abt])
    return table.read(spark)


def _is_prior_month_on_time(
    months: list[str], event_time_col: str, arrival_time_col: str
) -> Column:
    """Match events that both occurred in and arrived by the month before one of ``months``."""
    process_months = [add_months(month, -1) for month in months]
    return in_months(event_time_col, process_months) & (
        month_index(arrival_time_col) <= month_index(event_time_col)
    )


def _shifted_month(n_months: int) -> Column:
    return index_to_key(key_to_index(MONTH) + n_months)
