"""Extracts for other teams. Each job writes its files, reads them back and returns the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from monthmill.functions.months import MONTH, month_key
from monthmill.functions.units import total_cents
from monthmill.jobs.raw import RawTables
from monthmill.operators.rows import union_by_name
from monthmill.session import new_scratch_path, run_concurrently
from monthmill.sources.files import export, read_files
from monthmill.sources.filesystem import get_data_usage
from monthmill.sources.formats import SNAPPY_PARQUET, Storage
from monthmill.tables.warehouse import Warehouse

BENCHMARK_STORAGE_FORMATS = (
    Storage("parquet", "snappy"),
    Storage("csv", "gzip"),
    Storage("json", "bzip2"),
    Storage("parquet", None),
)


def export_events_as_parquet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all web events, including nested columns, as Snappy Parquet."""
    events = RawTables(spark, data_dir)["web_events"]
    return _export_and_read(
        events, _new_extract_folder(spark, warehouse, "events_parquet"), SNAPPY_PARQUET
    )


def export_events_as_json(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export each web event's source, device and parameters as one nested JSON object per line."""
    events = RawTables(spark, data_dir)["web_events"].select(
        "event_id", "customer_id", "event_ts", "traffic_source", "device", "params"
    )
    return _export_and_read(
        events,
        _new_extract_folder(spark, warehouse, "events_json"),
        Storage("json", None),
    )


def export_contracts_as_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all contracts as CSV, preserving their free-text notes verbatim."""
    contracts = RawTables(spark, data_dir)["credit_contracts"]
    output_dir = _new_extract_folder(spark, warehouse, "contracts_csv")
    return _export_and_read(contracts, output_dir, Storage("csv", None))


def export_payments_by_branch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all payments, partitioned by month and collecting branch.

    Payments with a null or empty branch share one partition and are read back with a null branch.
    """
    payments = RawTables(spark, data_dir)["payments"].withColumn(
        MONTH, month_key("paid_at")
    )
    partition_cols = [MONTH, "branch_code"]
    extract = payments.select(
        "payment_id", "contract_id", "paid_at", "amount", *partition_cols
    )
    output_dir = _new_extract_folder(spark, warehouse, "payments_by_branch")
    return _export_and_read(extract, output_dir, SNAPPY_PARQUET, partition_cols)


def compare_compressions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all payments in each benchmark format and report its size and control totals."""
    payments = RawTables(spark, data_dir)["payments"]

    def export_and_summarize(storage: Storage) -> DataFrame:
        output_dir = _new_extract_folder(
            spark, warehouse, f"payments_{storage.file_format}_{storage.codec}"
        )
        exported = _export_and_read(payments, output_dir, storage)
        return exported.agg(
            lit(storage.file_format).alias("file_format"),
            lit(storage.codec).alias("compression"),
            count("*").alias("n_rows"),
            count_distinct("payment_id").alias("n_payments"),
            count_if(col("amount").isNull()).alias("n_null_amounts"),
            total_cents("amount").alias("paid_cents"),
            F.max("posted_at").alias("last_posted_at"),
            lit(get_data_usage(spark, output_dir).n_bytes)
            .cast("bigint")
            .alias("n_bytes"),
        )

    return union_by_name(
        run_concurrently(spark, export_and_summarize, BENCHMARK_STORAGE_FORMATS)
    )


def _new_extract_folder(
    spark: SparkSession, warehouse: Warehouse | None, name: str
) -> str:
    """Return a new output path so that reruns do not overwrite earlier extracts."""
    if warehouse is None:
        return new_scratch_path(spark, name)
    return warehouse.folder(f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def _export_and_read(
    df: DataFrame, output_dir: str, storage: Storage, partition_by: Sequence[str] = ()
) -> DataFrame:
    export(df, output_dir, storage, partition_by)
    return read_files(df.sparkSession, output_dir, df.schema, storage)
