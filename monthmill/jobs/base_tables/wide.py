"""The model's full base table, with every feature table and the target."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, nullif, when

from monthmill.functions.calendar import add_months, month_range
from monthmill.functions.months import (
    MONTH,
    is_on_or_before_month,
    in_months,
    month_key,
)
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    CUSTOMER,
    CUSTOMER_MONTH,
    LAYOUT_MONTHS,
    partition_events_by_customer_hour,
    aggregate_by_customer_month,
    pooled_snapshots,
)
from monthmill.jobs.features import arrears, customers, payments, products, web
from monthmill.jobs.primary.web_activity import ACTIVITY_COLUMNS, web_activity
from monthmill.jobs.raw import RawTables
from monthmill.plans.abt import base_table_build
from monthmill.plans.build import TableBuild
from monthmill.plans.inputs import find_missing_months
from monthmill.plans.model import build_all
from monthmill.plans.queries import OnePass
from monthmill.session import run_concurrently
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table


@dataclass(frozen=True)
class _FactTables:
    """The large source tables, column-pruned, deduplicated and partitioned by month."""

    snapshots: DataFrame
    payments: DataFrame
    events: DataFrame


def build_wide_base_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build a year of the full base table: the population, nine feature tables and the target.

    Population, arrears, product mix and target all derive from the same merged snapshots of both
    source systems. ``missing_sources`` lists the systems with no data for the row's month; the
    build also reports these gaps. Each feature column is prefixed with its table's name and uses
    no data after the row's month; only the ``label_`` columns use future data.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    facts = _store_facts(raw, warehouse, run)

    def aggregate_snapshots(months: list[str]) -> DataFrame:
        return aggregate_by_customer_month(_filter_months(months, facts.snapshots))

    history = TableBuild(
        _table(warehouse, "customer_months"),
        OnePass(aggregate_snapshots),
        _get_required_months(run),
    )
    population = _population_build(raw, warehouse, run, history.table)
    features = _feature_builds(raw, facts, warehouse, run, history.table)
    table = _table(
        warehouse, "abt_wide", description="All features and the arrears target"
    )
    abt = base_table_build(table, population, features, [CUSTOMER])
    build_all(spark, [history, population, *features.values(), abt])
    return abt.table.read(spark)


def _table(warehouse: Warehouse, name: str, description: str = "") -> Table:
    """Define a table that skips the rebalance shuffle, as its rows are already evenly spread."""
    return warehouse.table(name, description=description, rebalance=False)


def _get_required_months(run: MonthlyRun) -> list[str]:
    """Return the months of the run's year plus the arrears lookback and the target horizon."""
    return month_range(
        add_months(run.year[0], 1 - arrears.LONG_WINDOW),
        add_months(run.year[-1], arrears.TARGET_HORIZON),
    )


def _filter_months(months: list[str], df: DataFrame) -> DataFrame:
    return df.filter(col(MONTH).isin(months))


def _store_facts(raw: RawTables, warehouse: Warehouse, run: MonthlyRun) -> _FactTables:
    """Materialize each large source so it is scanned, shuffled and deduplicated only once."""
    payments_to_date = raw["payments"].filter(
        is_on_or_before_month("paid_at", run.reference)
    )
    event_columns = (*ACTIVITY_COLUMNS, "traffic_source", *web.intent_columns())
    facts = {
        "wide_snapshots": pooled_snapshots(
            raw["publico_layout9"], raw["publico_layout7"], _get_required_months(run)
        ),
        "wide_payments": payments.deduplicate_payments(payments_to_date).withColumn(
            MONTH, month_key("paid_at")
        ),
        "wide_events": partition_events_by_customer_hour(
            raw["web_events"], *event_columns
        ),
    }

    def write_fact_table(name: str) -> DataFrame:
        return replace_table(_table(warehouse, name), facts[name])

    return _FactTables(*run_concurrently(raw.spark, write_fact_table, facts))


def _population_build(
    raw: RawTables, warehouse: Warehouse, run: MonthlyRun, history: Table
) -> TableBuild:
    """Define the population build, flagging months with missing source data.

    The inputs are optional because the legacy system has gaps that will never be backfilled.
    """
    raw.register(warehouse.database, *LAYOUT_MONTHS)

    def flag_missing_sources(months: list[str]) -> DataFrame:
        source_flags = (
            when(col(MONTH).isin(find_missing_months(raw[name], column, months)), name)
            for name, column in LAYOUT_MONTHS.items()
        )
        missing_sources = nullif(concat_ws(",", *source_flags), lit(""))
        return _filter_months(months, history.read(raw.spark)).withColumn(
            "missing_sources", missing_sources
        )

    return TableBuild(
        _table(warehouse, "wide_publico"),
        OnePass(flag_missing_sources),
        run.year,
        after=[history.name],
        optional_inputs=LAYOUT_MONTHS,
    )


def _feature_builds(
    raw: RawTables,
    facts: _FactTables,
    warehouse: Warehouse,
    run: MonthlyRun,
    history: Table,
) -> dict[str, TableBuild]:
    spark = raw.spark
    contracts = raw["credit_contracts"]
    builds = {}

    def add_build(
        prefix: str, compute: Callable[[list[str]], DataFrame], *upstream_tables: Table
    ) -> None:
        table = _table(warehouse, f"wide_{prefix}")
        dependencies = [upstream.name for upstream in upstream_tables]
        query = OnePass(compute, drop_other_months=True)
        builds[prefix] = TableBuild(table, query, run.year, after=dependencies)

    def compute_product_mix(months: list[str]) -> DataFrame:
        return products.product_mix(
            _filter_months(months, facts.snapshots), contracts, raw["credit_products"]
        )

    def count_signed_contracts(months: list[str]) -> DataFrame:
        touchpoints = web.add_web_touchpoints(
            contracts.filter(in_months("signed_at", months)), facts.events
        )
        return touchpoints.groupBy(*CUSTOMER_MONTH).agg(
            count("*").alias("n_contracts"),
            count_if(col("n_events_7d") > 0).alias("n_after_web_visit"),
        )

    def compute_attributes(months: list[str]) -> DataFrame:
        versions = raw["customer_versions"].filter(
            is_on_or_before_month("valid_from", months[-1])
        )
        return customers.attributes_as_of(
            _filter_months(months, history.read(spark)), versions
        )

    def compute_recency(months: list[str]) -> DataFrame:
        population = _filter_months(months, history.read(spark))
        return customers.recency(population, facts.payments, contracts, facts.events)

    add_build(
        "arrears", lambda _: arrears.arrears_history(history.read(spark)), history
    )
    add_build("mix", compute_product_mix)
    add_build("signed", count_signed_contracts)
    add_build(
        "pay",
        lambda months: payments.compute_payment_features(
            _filter_months(months, facts.payments), contracts
        ),
    )
    add_build("profile", compute_attributes, history)
    add_build("recency", compute_recency, history)
    add_build("web", lambda months: web_activity(_filter_months(months, facts.events)))
    add_build("session", lambda _: web.compute_session_features(facts.events))
    add_build(
        "intent",
        lambda months: web.compute_credit_intent_features(
            _filter_months(months, facts.events)
        ),
    )
    add_build(
        "label", lambda _: arrears.compute_arrears_target(history.read(spark)), history
    )
    return builds
