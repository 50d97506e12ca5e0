"""Schemas and readers for the lender's raw tables, the input to all jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from monthmill.sources.filesystem import resolve_path
from monthmill.streaming.runner import FILES_PER_BATCH, read_landing_folder
from monthmill.tables.catalog import create_database, register_table
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse

# Maps the database of each source system (legacy and current) to its snapshot table.
SYSTEMS = {"database7": "publico_layout7", "database9": "publico_layout9"}

# The first column of each table is its record key: rows with the same key are duplicates.
COLUMNS = {
    "publico_layout9": {
        "snapshot_id": "bigint",
        "contract_id": "bigint",
        "customer_id": "bigint",
        "anomes": "string",
        "product_code": "string",
        "days_past_due": "int",
        "balance": "decimal(14,2)",
        "next_due_date": "date",
        "rating": "string",
        "loaded_at": "timestamp_ntz",
    },
    "publico_layout7": {
        "row_id": "bigint",
        "contract_no": "bigint",
        "client_no": "bigint",
        "ref_month": "int",
        "product": "string",
        "days_late": "int",
        "balance_cents": "bigint",
        "next_due": "string",
        "load_ts": "timestamp_ntz",
    },
    "credit_contracts": {
        "contract_id": "bigint",
        "customer_id": "bigint",
        "product_code": "string",
        "signed_at": "timestamp_ntz",
        "principal": "decimal(14,2)",
        "term_months": "int",
        "monthly_rate": "double",
        "channel": "string",
        "replaces_id": "bigint",
        "notes": "string",
    },
    "credit_products": {
        "product_code": "string",
        "product_family": "string",
        "product_name": "string",
    },
    "payments": {
        "payment_id": "bigint",
        "contract_id": "bigint",
        "due_date": "date",
        "paid_at": "timestamp_ntz",
        "posted_at": "timestamp_ntz",
        "amount": "decimal(14,2)",
        "pay_method": "string",
        "branch_code": "string",
    },
    "customer_versions": {
        "version_id": "bigint",
        "customer_id": "bigint",
        "valid_from": "timestamp_ntz",
        "segment": "string",
        "region_code": "string",
        "monthly_income": "decimal(14,2)",
    },
    "web_events": {
        "event_id": "bigint",
        "visitor_id": "string",
        "customer_id": "bigint",
        "event_ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "event_name": "string",
        "page_url": "string",
        "traffic_source": "string",
        "engagement_ms": "int",
        "device": "struct<category:string,os:string,app_version:string>",
        "params": "array<struct<param_key:string,param_value:string>>",
    },
    "score_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "file_format": "string",
        "line_text": "string",
    },
    "build_log": {
        "log_id": "bigint",
        "run_id": "bigint",
        "table_name": "string",
        "anomes": "string",
        "state": "string",
        "finished_at": "timestamp_ntz",
        "error_text": "string",
    },
    "table_specs": {
        "table_name": "string",
        "table_path": "string",
        "file_format": "string",
        "compression": "string",
        "write_mode": "string",
        "partitioned_by": "array<string>",
        "partitions_types": "array<struct<col_name:string,col_type:string>>",
        "depends_on": "array<string>",
    },
}


def get_schema_ddl(name: str) -> str:
    """Return a raw table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[name].items()
    )


@dataclass(frozen=True)
class RawTables:
    """Reader for raw tables stored in ``folder`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a raw table. Files are listed once, so every step of a job sees the same rows."""
        if name not in self._opened:
            reader = self.spark.read.schema(get_schema_ddl(name))
            self._opened.setdefault(name, reader.parquet(self.location(name)))
        return self._opened[name]

    def location(self, name: str) -> str:
        """Return the absolute path or URI of a raw table."""
        return f"{resolve_path(self.spark, str(self.folder))}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a raw table's existing and newly arriving files as a stream."""
        # A file stream cannot read a single file path, but accepts a glob pattern that matches it.
        pattern = f"{self.location(name).removesuffix('parquet')}{{parquet}}"
        return read_landing_folder(
            self.spark, pattern, get_schema_ddl(name), files_per_batch
        )

    def register(self, database: str, *names: str) -> None:
        """Register the named raw tables (all by default) in the catalog under ``database``."""
        for name in names or COLUMNS:
            table = Table(
                database, name, self.location(name), COLUMNS[name], partition_by=()
            )
            register_table(self.spark, table)

    def register_systems(self, warehouse: Warehouse) -> None:
        """Create each source system's database and register its snapshot table there."""
        for database, name in SYSTEMS.items():
            create_database(self.spark, database, warehouse.folder(database))
            self.register(database, name)
