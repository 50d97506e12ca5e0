"""Streaming ingestion for the lender's tables.

Each function processes the records that arrived since the last checkpoint and returns the table.
Results are independent of arrival order, duplicates, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from monthmill.functions.months import MONTH, month_key
from monthmill.jobs.facts import (
    CONTRACT,
    CUSTOMER,
    CUSTOMER_MONTH,
    SNAPSHOT_ORDER,
    classify_audience,
    payment_aggregates,
)
from monthmill.jobs.operations.outcomes import RUN_TABLE_KEY, compute_table_states
from monthmill.jobs.raw import RawTables
from monthmill.operators.skew import join_lookup
from monthmill.streaming.runner import Sink, run_until_caught_up
from monthmill.streaming.sinks import (
    DeduplicatingSink,
    UpsertSink,
    AggregatingSink,
    hash_bucket,
)
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse

# Tables with no month partition are hash-partitioned by key so they can be compacted per bucket.
# The bucket count does not affect what a batch writes, and must not change once a table exists.
BUCKET = "bucket"
N_BUCKETS = 8

PAYMENT_MONTH_COLUMNS = {
    CUSTOMER: "bigint",
    "n_payments": "bigint",
    "paid_cents": "bigint",
    "last_paid_at": "timestamp_ntz",
    MONTH: "string",
}


def append_web_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append deduplicated web events, partitioned by event month (arrival month if null)."""
    month = month_key(coalesce("event_ts", "received_at")).alias(MONTH)
    stream_df = events.select(
        "event_id",
        "visitor_id",
        CUSTOMER,
        "event_ts",
        "received_at",
        "event_name",
        month,
    )
    table = warehouse.table("web_event_log").typed_like(stream_df)
    _run_stream(stream_df, DeduplicatingSink(table, ["event_id"]), table)
    return table.read(stream_df.sparkSession)


def update_payment_months(
    payments: DataFrame, contracts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update monthly payment totals per customer. Late-arriving rows update their payment month."""

    def aggregate_payments(distinct_payments: DataFrame) -> DataFrame:
        last_paid_at = F.max("paid_at").alias("last_paid_at")
        return distinct_payments.groupBy(*CUSTOMER_MONTH).agg(
            *payment_aggregates(), last_paid_at
        )

    def join_customers(batch: DataFrame) -> DataFrame:
        enriched_df = join_lookup(
            batch, contracts.select(CONTRACT, CUSTOMER), CONTRACT, "payment_id"
        )
        return enriched_df.withColumn(MONTH, month_key("paid_at")).drop(CONTRACT)

    table = warehouse.table("payment_months", columns=PAYMENT_MONTH_COLUMNS)
    upsert_sink = _latest(table, CUSTOMER_MONTH, order_by=["n_payments"])
    sink = AggregatingSink(
        warehouse.table("payment_ledger"),
        upsert_sink,
        aggregate_payments,
        join_customers,
    )
    _run_stream(
        payments.select("payment_id", CONTRACT, "paid_at", "amount"), sink, table
    )
    return upsert_sink.read(payments.sparkSession)


def update_current_audiences(
    snapshots: DataFrame, warehouse: Warehouse, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Upsert the latest snapshot and audience per contract. Older months never overwrite newer."""
    stream_df = snapshots.select(
        CONTRACT,
        MONTH,
        *SNAPSHOT_ORDER,
        CUSTOMER,
        "days_past_due",
        classify_audience("days_past_due").alias("audience"),
        hash_bucket(CONTRACT, n_buckets).alias(BUCKET),
    )
    table = warehouse.table("current_audiences", partition_by=[BUCKET]).typed_like(
        stream_df
    )
    upsert_sink = _latest(table, [CONTRACT], order_by=[MONTH, *SNAPSHOT_ORDER])
    _run_stream(stream_df, upsert_sink, table)
    return upsert_sink.read(stream_df.sparkSession).drop("loaded_at", BUCKET)


def update_build_states(
    attempts: DataFrame, warehouse: Warehouse, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Update the build state of each run's tables from their per-period outcomes."""
    bucket = hash_bucket("run_id", n_buckets)

    def compute_states(distinct_attempts: DataFrame) -> DataFrame:
        return compute_table_states(distinct_attempts).withColumn(BUCKET, bucket)

    table = warehouse.table("build_states", partition_by=[BUCKET]).typed_like(
        compute_states(attempts)
    )
    upsert_sink = _latest(table, RUN_TABLE_KEY, order_by=["n_attempts"])
    ledger = warehouse.table("attempt_ledger", partition_by=[BUCKET])
    sink = AggregatingSink(
        ledger,
        upsert_sink,
        compute_states,
        lambda batch: batch.withColumn(BUCKET, bucket),
    )
    _run_stream(attempts.drop("error_text"), sink, table)
    return upsert_sink.read(attempts.sparkSession).drop(BUCKET)


def stream_raw_table(
    raw: RawTables, name: str, warehouse: Warehouse, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Run the streaming job for the raw table ``name`` and return the updated target table."""
    match name:
        case "web_events":
            return append_web_events(raw.stream(name), warehouse)
        case "payments":
            return update_payment_months(
                raw.stream(name), raw["credit_contracts"], warehouse
            )
        case "publico_layout9":
            return update_current_audiences(raw.stream(name), warehouse, n_buckets)
        case "build_log":
            return update_build_states(raw.stream(name), warehouse, n_buckets)
    raise ValueError(f"No table is streamed from {name}")


def _latest(target: Table, key: Sequence[str], order_by: Sequence[str]) -> UpsertSink:
    """Create an upsert sink that exposes ``target`` as a view over the table ``<name>_changes``."""
    changelog = replace(
        target, name=f"{target.name}_changes", location=f"{target.location}_changes"
    )
    return UpsertSink(changelog, target.full_name, key, order_by)


def _run_stream(stream_df: DataFrame, sink: Sink, table: Table) -> None:
    run_until_caught_up(stream_df, sink, checkpoint=f"{table.location}_checkpoint")
