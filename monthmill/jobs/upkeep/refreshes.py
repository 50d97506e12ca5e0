"""Incrementally refresh tables built as of the process month, minimising partition rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from monthmill.functions.months import is_on_or_before_month, in_months
from monthmill.jobs.dates import DEFAULT_RUN, WINDOW_LENGTH, MonthlyRun
from monthmill.jobs.facts import (
    CUSTOMER_MONTH,
    contract_payments,
    deduplicate_customer_events,
)
from monthmill.jobs.raw import RawTables
from monthmill.plans.incremental import refresh_late_months, roll_window
from monthmill.plans.queries import OnePass
from monthmill.tables.commits import is_built
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table


def refresh_payment_totals(
    payments: DataFrame, warehouse: Warehouse, run: MonthlyRun
) -> DataFrame:
    """Recompute months with payments posted after the process month, or all on the first run.

    ``build_no`` is an incrementing build number that identifies which call wrote each month.
    """
    spark = payments.sparkSession
    table = warehouse.table("contract_payments")
    if not is_built(spark, table):
        return replace_table(
            table, contract_payments(payments).withColumn("build_no", lit(1))
        )
    build_no = (table.read(spark).agg(F.max("build_no")).first()[0] or 1) + 1

    def aggregate_payments(months: list[str]) -> DataFrame:
        period_payments = payments.filter(in_months("paid_at", months))
        return contract_payments(period_payments).withColumn("build_no", lit(build_no))

    late_arrivals = payments.filter(~is_on_or_before_month("posted_at", run.process))
    refresh_late_months(
        table, OnePass(aggregate_payments), late_arrivals, moment="paid_at"
    )
    return table.read(spark)


def refresh_rolling_event_counts(
    events: DataFrame, warehouse: Warehouse, run: MonthlyRun
) -> DataFrame:
    """Roll the event counts table to the run's three-month window, computing only new months."""

    def count_events(months: list[str]) -> DataFrame:
        distinct_events = deduplicate_customer_events(
            events.filter(in_months("event_ts", months)), "received_at"
        )
        return distinct_events.groupBy(*CUSTOMER_MONTH).agg(
            count("*").alias("n_events"), F.max("received_at").alias("last_received_at")
        )

    spark = events.sparkSession
    table = warehouse.table("recent_web_events")
    roll_window(spark, table, OnePass(count_events), run.reference, WINDOW_LENGTH)
    return table.read(spark)


def refresh_late_payments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Refresh payment totals per contract, recomputing only months with late-arriving rows.

    The first run builds all months.
    """
    payments = RawTables(spark, data_dir)["payments"]
    return refresh_payment_totals(payments, warehouse or Warehouse.scratch(spark), run)


def roll_web_window(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Advance the three-month rolling window of event counts to the reference month.

    Only new months are computed. Retained months are not updated with late-arriving events.
    """
    events = RawTables(spark, data_dir)["web_events"]
    return refresh_rolling_event_counts(
        events, warehouse or Warehouse.scratch(spark), run
    )
