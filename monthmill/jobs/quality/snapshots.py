"""Contract snapshot profiling and comparisons across systems, loads and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract

from monthmill.functions.months import MONTH, is_on_or_before_month
from monthmill.functions.units import to_cents
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    CONTRACT_MONTH,
    CUSTOMER,
    CUSTOMER_MONTH,
    current_snapshots,
    customer_months,
    legacy_column_mapping,
)
from monthmill.jobs.raw import RawTables
from monthmill.operators.compare import ADDED, CHANGED, EQUAL, REMOVED, compare_tables
from monthmill.operators.profiling import profile_columns, compute_psi
from monthmill.tables.partitions import in_partitions, collect_partitions

PROFILED_COLUMNS = (
    CUSTOMER,
    "product_code",
    "days_past_due",
    "balance",
    "next_due_date",
    "rating",
)

# Inclusive upper bounds of the days-past-due bins. Larger values fall into an overflow bin.
DAYS_PAST_DUE_BIN_EDGES = (0, 30, 90)


def profile_snapshot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile snapshot columns by month to detect a bad load before it is used."""
    return profile_columns(
        RawTables(spark, data_dir)["publico_layout9"], MONTH, PROFILED_COLUMNS
    )


def reconcile_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy and current systems per contract and month.

    The gap columns hold the current value minus the legacy value.
    """
    raw = RawTables(spark, data_dir)
    legacy, current = (
        current_snapshots(snapshots, CUSTOMER, "days_past_due", "balance_cents")
        for snapshots in (
            raw["publico_layout7"].withColumns(legacy_column_mapping()),
            raw["publico_layout9"].withColumn("balance_cents", to_cents("balance")),
        )
    )

    def compute_diff(column: str) -> Column:
        return try_subtract(col(f"new.{column}").cast("bigint"), f"old.{column}")

    comparison = compare_tables(legacy, current, CONTRACT_MONTH).select(
        *CONTRACT_MONTH,
        col("change_type").alias("outcome"),
        compute_diff("balance_cents").alias("balance_gap_cents"),
        compute_diff("days_past_due").alias("days_gap"),
    )
    outcome_labels = {
        REMOVED: "only_layout7",
        ADDED: "only_layout9",
        CHANGED: "differs",
    }
    return comparison.replace(outcome_labels, subset="outcome")


def diff_population_builds(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """List population rows that a rebuild adds, removes or changes versus the process month build.

    Only months with snapshots loaded after the process month can differ, so only those are
    computed twice.
    """
    snapshots = RawTables(spark, data_dir)["publico_layout9"]
    is_on_time = is_on_or_before_month("loaded_at", run.process)
    affected_partitions = collect_partitions(snapshots.filter(~is_on_time), [MONTH])
    affected_snapshots = snapshots.filter(in_partitions([MONTH], affected_partitions))
    old, new = (
        customer_months(df, with_balance=True).drop("max_days_past_due")
        for df in (affected_snapshots.filter(is_on_time), affected_snapshots)
    )
    changes = compare_tables(old, new, CUSTOMER_MONTH).filter(
        col("change_type") != EQUAL
    )
    return changes.select(
        *CUSTOMER_MONTH,
        "change_type",
        col("old.n_contracts").alias("old_contracts"),
        col("new.n_contracts").alias("new_contracts"),
        col("old.balance_cents").alias("old_balance_cents"),
        col("new.balance_cents").alias("new_balance_cents"),
    )


def measure_population_stability(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Measure drift (PSI) in ratings, products and arrears from process to reference month."""
    snapshots = RawTables(spark, data_dir)["publico_layout9"]
    comparison_snapshots = snapshots.filter(col(MONTH).isin(run.process, run.reference))
    bins = {
        "rating": col("rating"),
        "product_code": col("product_code"),
        "days_past_due": sum(
            (col("days_past_due") > edge).cast("int")
            for edge in DAYS_PAST_DUE_BIN_EDGES
        ),
    }
    is_reference_month = col(MONTH) == run.reference
    return compute_psi(
        current_snapshots(comparison_snapshots, *bins), is_reference_month, bins
    )
