"""Tables of newly signed contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthmill.functions.months import MONTH, in_months, month_key
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.raw import RawTables
from monthmill.operators.rows import union_by_name
from monthmill.plans.build import TableBuild, build_and_read
from monthmill.plans.model import build_all
from monthmill.plans.queries import OnePass, SqlTemplate
from monthmill.sources.formats import Storage
from monthmill.tables.warehouse import Warehouse

SIGNING_TOTALS_SQL = """
SELECT customer_id,
       count(*) AS n_contracts,
       coalesce(sum(principal), 0) * 100 AS principal_cents,
       min(signed_at) AS first_signed_at
FROM credit_contracts
WHERE signed_at >= :period_start AND signed_at < :period_end
GROUP BY customer_id
"""

SIGNING_COLUMNS = {
    "contract_id": "bigint",
    "customer_id": "bigint",
    "signed_at": "timestamp_ntz",
    "principal": "decimal(14,2)",
    "notes": "string",
    MONTH: "string",
}


def build_signing_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build an unpartitioned table of contract totals, one row per customer and signing month."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    raw.register(warehouse.database, "credit_contracts")
    table = warehouse.table(
        "signing_totals",
        columns={
            "customer_id": "bigint",
            "n_contracts": "bigint",
            "principal_cents": "bigint",
            "first_signed_at": "timestamp_ntz",
        },
        partition_by=(),
    )
    query = SqlTemplate(SIGNING_TOTALS_SQL, warehouse.database)
    return build_and_read(spark, TableBuild(table, query, run.window))


def build_signings_as_text(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Write the newly signed contracts to a gzip CSV table and a bzip2 JSON table.

    The catalog stores the format options, so both can be read back losslessly by table name.
    """
    raw, warehouse = RawTables(spark, data_dir), warehouse or Warehouse.scratch(spark)

    def load_signings(months: list[str]) -> DataFrame:
        contracts = raw["credit_contracts"].filter(in_months("signed_at", months))
        return contracts.withColumn(MONTH, month_key("signed_at")).select(
            *SIGNING_COLUMNS
        )

    tables = [
        warehouse.table(
            f"signings_{storage.file_format}", columns=SIGNING_COLUMNS, storage=storage
        )
        for storage in (Storage("csv", "gzip"), Storage("json", "bzip2"))
    ]
    build_all(
        spark,
        [TableBuild(table, OnePass(load_signings), run.window) for table in tables],
    )
    return union_by_name(
        table.read(spark).select(
            lit(table.storage.file_format).alias("file_format"), "*"
        )
        for table in tables
    )
