"""The population of customers with open contracts, and tables derived from its snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from monthmill.functions.months import MONTH
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    AUDIENCE_CONDITIONS,
    CUSTOMER,
    LAYOUT_MONTHS,
    current_snapshots,
    customer_months,
)
from monthmill.jobs.raw import RawTables
from monthmill.operators.rows import union_by_name
from monthmill.plans.audiences import DEFAULT_AUDIENCE, audience_build
from monthmill.plans.build import TableBuild, build_and_read
from monthmill.plans.model import build_all
from monthmill.plans.queries import OnePass, SqlTemplate
from monthmill.tables.warehouse import Warehouse

COMBINED_POPULATION_SQL = """
WITH pooled AS (
    SELECT 9 AS layout, loaded_at, snapshot_id, contract_id, anomes, customer_id, days_past_due,
           CAST(balance * 100 AS BIGINT) AS balance_cents
    FROM publico_layout9
    WHERE anomes BETWEEN :first_month AND :last_month
    UNION ALL
    SELECT 7, load_ts, row_id, contract_no, string(ref_month), client_no, days_late, balance_cents
    FROM publico_layout7
    WHERE ref_month BETWEEN int(:first_month) AND int(:last_month)
),
contracts AS (
    SELECT anomes,
           max_by(struct(customer_id, days_past_due, balance_cents),
                  struct(layout, loaded_at, snapshot_id)) AS kept
    FROM pooled
    GROUP BY contract_id, anomes
)
SELECT kept.customer_id,
       count(*) AS n_contracts,
       sum(kept.balance_cents) AS balance_cents,
       max(kept.days_past_due) AS max_days_past_due,
       anomes
FROM contracts
WHERE kept.customer_id IS NOT NULL
GROUP BY kept.customer_id, anomes
"""


def combined_population_build(
    raw: RawTables, warehouse: Warehouse, months: Sequence[str]
) -> TableBuild:
    """Define the population build from both layouts, preferring the current layout on overlap."""
    table = warehouse.table(
        "publico",
        columns={
            CUSTOMER: "bigint",
            "n_contracts": "bigint",
            "balance_cents": "bigint",
            "max_days_past_due": "int",
            MONTH: "string",
        },
        description="Customers with an open contract at the end of each month, in either system",
    )
    raw.register(warehouse.database, *LAYOUT_MONTHS)
    query = SqlTemplate(COMBINED_POPULATION_SQL, warehouse.database)
    return TableBuild(table, query, months, inputs=LAYOUT_MONTHS)


def current_population_build(
    raw: RawTables, warehouse: Warehouse, months: Sequence[str]
) -> TableBuild:
    """Define the population build from the current system only."""
    table = warehouse.table(
        "publico",
        columns={
            CUSTOMER: "bigint",
            "n_contracts": "bigint",
            "max_days_past_due": "int",
            MONTH: "string",
        },
        description="Customers with an open contract in the current system at each month's end",
    )
    snapshots = raw["publico_layout9"]
    query = OnePass(
        lambda target_months: customer_months(
            snapshots.filter(col(MONTH).isin(target_months))
        )
    )
    return TableBuild(table, query, months)


def build_population(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build the monthly population table from both source layouts, with an explicit schema.

    If either layout is missing one of the months, nothing is written and no rows are returned.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_and_read(spark, combined_population_build(raw, warehouse, run.window))


def build_audience_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build the full population and its paid-up and in-arrears audiences as three tables.

    Customers with null days past due appear only in the full population.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    population_build = current_population_build(raw, warehouse, run.window)
    builds = {DEFAULT_AUDIENCE: population_build} | {
        audience: audience_build(population_build, audience, condition)
        for audience, condition in AUDIENCE_CONDITIONS.items()
    }
    build_all(spark, list(builds.values()))
    return union_by_name(
        build.table.read(spark).select(lit(audience).alias("audience"), "*")
        for audience, build in builds.items()
    )


def build_latest_complete_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build three months of current snapshots, then advance the window if the next month has data.

    The input check runs before anything is written, so a premature build of the open month leaves
    the last complete table in place.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    raw.register(warehouse.database, "publico_layout9")
    table = warehouse.table(
        "current_snapshots",
        columns={
            "contract_id": "bigint",
            CUSTOMER: "bigint",
            "days_past_due": "int",
            "balance": "decimal(14,2)",
            MONTH: "string",
        },
    )

    def load_snapshots(months: list[str]) -> DataFrame:
        snapshots = raw["publico_layout9"].filter(col(MONTH).isin(months))
        return current_snapshots(snapshots, CUSTOMER, "days_past_due", "balance")

    for months in (run.window, run.shifted(1).window):
        build = TableBuild(
            table, OnePass(load_snapshots), months, inputs={"publico_layout9": MONTH}
        )
        build_and_read(spark, build)
    return table.read(spark)
