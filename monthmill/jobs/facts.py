"""Definitions shared across jobs: snapshots, audiences, payments and events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    rtrim,
    spark_partition_id,
    when,
    zeroifnull,
)

from monthmill.functions.months import MONTH, index_to_key, month_index
from monthmill.functions.text import parse_strict_date
from monthmill.functions.units import (
    to_cents,
    timestamp_ntz_to_micros,
    from_cents,
    time_bucket,
    total_cents,
)
from monthmill.operators.rows import latest_per_key, roll_up_subtotals, union_by_name
from monthmill.operators.skew import join_lookup

CUSTOMER = "customer_id"
CONTRACT = "contract_id"
CUSTOMER_MONTH = [CUSTOMER, MONTH]
CONTRACT_MONTH = [CONTRACT, MONTH]

# A correction loaded later supersedes the earlier snapshot; the snapshot ID breaks ties.
SNAPSHOT_ORDER = ["loaded_at", "snapshot_id"]

# Month column of the legacy and current snapshot tables.
LAYOUT_MONTHS = {"publico_layout7": "ref_month", "publico_layout9": MONTH}

# Audiences: paid-up customers and customers in arrears.
PAID_UP = "em_dia"
IN_ARREARS = "em_atraso"
AUDIENCE_CONDITIONS = {
    PAID_UP: "max_days_past_due <= 0",
    IN_ARREARS: "max_days_past_due > 0",
}

# Arrears are considered serious above this many days past due.
SERIOUS_ARREARS_DAYS = 30

LEGACY_DATE_FORMAT = "dd/MM/yyyy"


def classify_audience(days_past_due_col: str) -> Column:
    """Map days past due to an audience, or to null if the value is null."""
    days = col(days_past_due_col)
    return when(days > 0, IN_ARREARS).when(days <= 0, PAID_UP)


def legacy_column_mapping() -> dict[str, Column]:
    """Return the expressions that map the legacy snapshot schema to the current schema."""
    return {
        "snapshot_id": col("row_id"),
        CONTRACT: col("contract_no"),
        CUSTOMER: col("client_no"),
        MONTH: col("ref_month").cast("string"),
        "product_code": rtrim("product"),
        "days_past_due": col("days_late"),
        "balance": from_cents("balance_cents"),
        "next_due_date": parse_strict_date("next_due", LEGACY_DATE_FORMAT),
        "loaded_at": col("load_ts"),
    }


def current_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot per contract and month, with its keys and ``columns``."""
    required_cols = dict.fromkeys([*CONTRACT_MONTH, *SNAPSHOT_ORDER, *columns])
    latest = latest_per_key(
        snapshots.select(*required_cols), CONTRACT_MONTH, SNAPSHOT_ORDER
    )
    return latest.select(*CONTRACT_MONTH, *columns)


def pooled_snapshots(
    current: DataFrame, legacy: DataFrame, months: list[str]
) -> DataFrame:
    """Merge both systems' snapshots for ``months``, keeping the latest per contract and month.

    The current system takes precedence over the legacy system.
    """
    output_cols = [
        *CONTRACT_MONTH,
        CUSTOMER,
        "product_code",
        "days_past_due",
        "balance_cents",
    ]
    snapshots_by_layout = {
        7: legacy.filter(col("ref_month").isin(*map(int, months))).withColumns(
            legacy_column_mapping()
        ),
        9: with_balance_cents(current.filter(col(MONTH).isin(months))),
    }
    combined = union_by_name(
        df.select(*output_cols, lit(layout).alias("layout"), *SNAPSHOT_ORDER)
        for layout, df in snapshots_by_layout.items()
    )
    return latest_per_key(combined, CONTRACT_MONTH, ["layout", *SNAPSHOT_ORDER]).select(
        *output_cols
    )


def with_balance_cents(snapshots: DataFrame) -> DataFrame:
    """Add ``balance_cents`` to snapshots from the current system."""
    return snapshots.withColumn("balance_cents", to_cents("balance"))


def aggregate_by_customer_month(contract_months: DataFrame) -> DataFrame:
    """Aggregate contract snapshots into the population, with one row per customer and month.

    Computes ``n_contracts``, ``max_days_past_due`` and, if present in the input, ``balance_cents``.
    """
    balance_cols = {"balance_cents"}.intersection(contract_months.columns)
    return (
        contract_months.filter(col(CUSTOMER).isNotNull())
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            count("*").alias("n_contracts"),
            F.max("days_past_due").alias("max_days_past_due"),
            *(zeroifnull(F.sum(name)).alias(name) for name in balance_cols),
        )
    )


def customer_months(snapshots: DataFrame, with_balance: bool = False) -> DataFrame:
    """Compute the population from the current system only, optionally with balances.

    Snapshots with a null customer are dropped only after corrections are applied, since a
    correction may set the customer to null.
    """
    balance_cols = ["balance_cents"] if with_balance else []
    snapshots = with_balance_cents(snapshots) if with_balance else snapshots
    return aggregate_by_customer_month(
        current_snapshots(snapshots, CUSTOMER, "days_past_due", *balance_cols)
    )


def join_customer_id(df: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the customer ID of each row's contract, dropping rows with no matching contract."""
    return df.join(contracts.select(CONTRACT, CUSTOMER), CONTRACT)


def join_customer_id_salted(
    df: DataFrame, contracts: DataFrame, same_keys: DataFrame | None = None
) -> DataFrame:
    """Add the customer ID like :func:`join_customer_id`, salting hot keys in unaggregated rows.

    A contract has about one payment per month, so pre-aggregating by month would add a shuffle and
    barely reduce the row count. See ``join_lookup`` for ``same_keys``.
    """
    customer_lookup = contracts.select(CONTRACT, CUSTOMER)
    return join_lookup(
        df, customer_lookup, CONTRACT, spark_partition_id(), same_keys=same_keys
    )


def deduplicate_by_month(
    df: DataFrame, timestamp_col: str, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` and the month of ``timestamp_col``, then drop duplicates.

    ``columns`` must include the record ID. This is the largest shuffle in most jobs, so the month
    is shuffled as a compact integer index.
    """
    deduplicated = df.select(
        *columns, month_index(timestamp_col).alias(MONTH)
    ).distinct()
    return deduplicated.withColumn(MONTH, index_to_key(col(MONTH)))


def payment_aggregates() -> list[Column]:
    """Return the ``n_payments`` and ``paid_cents`` aggregates for deduplicated payments."""
    return [count("*").alias("n_payments"), total_cents("amount").alias("paid_cents")]


def contract_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments and aggregate them by contract and payment month."""
    deduplicated = deduplicate_by_month(
        payments, "paid_at", "payment_id", CONTRACT, "amount"
    )
    return deduplicated.groupBy(*CONTRACT_MONTH).agg(*payment_aggregates())


def aggregate_customer_payments(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute ``n_payments`` and ``paid_cents`` per customer and month.

    Pre-aggregating by contract avoids join skew: a hot key contributes only one row per month.
    """
    per_contract = join_customer_id(contract_payments(payments), contracts)
    return roll_up_subtotals(per_contract, CUSTOMER_MONTH, ["n_payments", "paid_cents"])


def deduplicate_customer_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events that have a customer and timestamp, keeping IDs, month and ``columns``."""
    return deduplicate_by_month(
        _filter_attributed_events(events), "event_ts", "event_id", CUSTOMER, *columns
    )


def partition_events_by_customer_hour(
    events: DataFrame, *columns: Column | str
) -> DataFrame:
    """Repartition events by customer and hour, then apply :func:`deduplicate_customer_events`.

    ``columns`` must include ``event_ts``. Deduplication reuses the same shuffle. A visit's events
    are co-located on disk, so readers can partially aggregate them before shuffling, regardless of
    the number of files per month. Including the hour spreads high-volume customers across tasks.
    """
    projected = _filter_attributed_events(events).select("event_id", CUSTOMER, *columns)
    hour = time_bucket(timestamp_ntz_to_micros("event_ts"), timedelta(hours=1))
    partitioned = projected.withColumn("_hour", hour).repartition(CUSTOMER, "_hour")
    return deduplicate_customer_events(
        partitioned, *partitioned.drop("event_id", CUSTOMER).columns
    ).drop("_hour")


def _filter_attributed_events(events: DataFrame) -> DataFrame:
    return events.filter(col(CUSTOMER).isNotNull() & col("event_ts").isNotNull())
