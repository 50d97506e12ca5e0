"""Base tables of contract, payment and web features, for the full population or per audience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, lit

from monthmill.functions.months import day_bit, in_months
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    AUDIENCE_CONDITIONS,
    CUSTOMER,
    CUSTOMER_MONTH,
    deduplicate_customer_events,
    aggregate_customer_payments,
)
from monthmill.jobs.primary.population import current_population_build
from monthmill.jobs.raw import RawTables
from monthmill.operators.rows import union_by_name
from monthmill.plans.abt import base_table_build
from monthmill.plans.audiences import audience_build, audience_table_name
from monthmill.plans.build import TableBuild
from monthmill.plans.model import build_all
from monthmill.plans.queries import OnePass
from monthmill.tables.warehouse import Warehouse


def build_base_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build the population, payment and web tables and join them into the base table.

    The result has one row per population row. Features are null for customer-months without data.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)

    def aggregate_payments(months: list[str]) -> DataFrame:
        payments = raw["payments"].filter(in_months("paid_at", months))
        return aggregate_customer_payments(payments, raw["credit_contracts"])

    population = current_population_build(raw, warehouse, run.window)
    payment_build = TableBuild(
        warehouse.table("pay"), OnePass(aggregate_payments), run.window
    )
    web_query = _web_totals_query(
        raw["web_events"],
        per_event=day_bit("event_ts").alias("day"),
        total=bit_count(bit_or("day")).cast("bigint").alias("active_days"),
    )
    web_build = TableBuild(warehouse.table("web"), web_query, run.window)
    abt = base_table_build(
        warehouse.table("abt"),
        population,
        {"pay": payment_build, "web": web_build},
        [CUSTOMER],
    )
    build_all(spark, [population, payment_build, web_build, abt])
    return abt.table.read(spark)


def build_audience_base_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build one base table for paid-up customers and one for those in arrears.

    The web features are built once and shared by both tables.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    full_population = current_population_build(raw, warehouse, run.window)
    web_query = _web_totals_query(
        raw["web_events"],
        per_event=(col("event_name") == "renegotiation_view").alias("is_renegotiation"),
        total=count_if("is_renegotiation").alias("n_renegotiation_views"),
    )
    web_build = TableBuild(warehouse.table("web"), web_query, run.window)
    builds = [full_population, web_build]
    base_tables = {}
    for audience, condition in AUDIENCE_CONDITIONS.items():
        population = audience_build(full_population, audience, condition)
        table = base_tables[audience] = warehouse.table(
            audience_table_name("abt", audience)
        )
        builds += [
            population,
            base_table_build(table, population, {"web": web_build}, [CUSTOMER]),
        ]
    build_all(spark, builds)
    return union_by_name(
        table.read(spark)
        .select(lit(audience).alias("audience"), "*")
        .drop("n_contracts")
        for audience, table in base_tables.items()
    )


def _web_totals_query(events: DataFrame, per_event: Column, total: Column) -> OnePass:
    """Return a customer-month query for ``n_events`` and ``total``, a ``per_event`` aggregate."""

    def aggregate_events(months: list[str]) -> DataFrame:
        deduplicated = deduplicate_customer_events(
            events.filter(in_months("event_ts", months)), per_event
        )
        return deduplicated.groupBy(*CUSTOMER_MONTH).agg(
            count("*").alias("n_events"), total
        )

    return OnePass(aggregate_events)
