"""Persistent build log with one row per attempt to build a period."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, when

from monthmill.functions.months import MONTH
from monthmill.operators.rows import create_literal_df
from monthmill.plans.build import TableBuild
from monthmill.plans.incremental import rebuild_periods
from monthmill.plans.report import FAIL, OK, BuildReport
from monthmill.tables.commits import open_table
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import append_rows

COLUMNS = {
    "log_id": "bigint",
    "run_id": "bigint",
    "table_name": "string",
    MONTH: "string",
    "period_id": "string",
    "state": "string",
    "n_rows": "bigint",
    "n_bytes": "bigint",
    "finished_at": "timestamp_ntz",
    "error_text": "string",
}


@dataclass(frozen=True)
class BuildLog:
    """Build log backed by a table. Run and attempt ids start at 1, and timestamps are in UTC."""

    table: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> BuildLog:
        """Return the build log backed by the warehouse's ``run_log`` table."""
        return cls(warehouse.table("run_log", columns=COLUMNS, partition_by=()))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all logged attempts."""
        open_table(spark, self.table)
        return self.table.read(spark)

    def next_run_id(self, spark: SparkSession) -> int:
        """Return the id that will be assigned to the next recorded run."""
        return self._next_ids(spark)[0]

    def _next_ids(self, spark: SparkSession) -> list[int]:
        max_ids = self.read(spark).agg(F.max("run_id"), F.max("log_id")).first()
        return [(max_id or 0) + 1 for max_id in max_ids]

    def record(self, spark: SparkSession, reports: Iterable[BuildReport]) -> int:
        """Append every period result in ``reports`` as a new run and return its run id."""
        run_id, first_log_id = self._next_ids(spark)
        attempts = [
            (report.table.name, result)
            for report in reports
            for result in report.outcomes
        ]
        records = (
            {
                "log_id": log_id,
                "run_id": run_id,
                "table_name": name,
                MONTH: dict(result.period.values).get(MONTH),
                "period_id": result.period.id_in(name),
                "state": result.state,
                "n_rows": result.n_rows,
                "n_bytes": result.n_bytes,
                "finished_at": result.finished_at.replace(tzinfo=None).isoformat(),
                "error_text": result.error,
            }
            for log_id, (name, result) in enumerate(attempts, start=first_log_id)
        )
        string_schema = ", ".join(f"{name} string" for name in COLUMNS)
        append_rows(self.table, create_literal_df(spark, records, string_schema))
        return run_id

    def failed_months(self, spark: SparkSession, table_name: str) -> list[str]:
        """Return the table's months that contain a period whose latest attempt failed."""
        attempts_df = self.read(spark).filter(col("table_name") == table_name)
        latest_state = max_by("state", "log_id").alias("state")
        latest_df = attempts_df.groupBy("period_id", MONTH).agg(latest_state)
        failed_df = latest_df.filter(col("state") == FAIL).select(MONTH).dropna()
        return sorted({month for (month,) in failed_df.collect()})

    def retry(
        self,
        spark: SparkSession,
        build: TableBuild,
        upstream: Iterable[BuildReport] = (),
    ) -> BuildReport:
        """Rebuild the months logged as failed, leaving files for other months untouched."""
        return rebuild_periods(
            spark, build, self.failed_months(spark, build.table.name), upstream
        )

    def with_gates(self, spark: SparkSession) -> DataFrame:
        """Return all attempts with a ``gate`` column: the table's status at the end of that run.

        The status is ``fail`` if any period's latest attempt failed. Each attempt changes the number
        of failed periods by at most one, so that number is a running sum of those changes over runs.
        """
        is_failed = (col("state") == FAIL).cast("int")
        period_window = Window.partitionBy("period_id").orderBy("log_id")
        cumulative_window = Window.partitionBy("table_name").orderBy("run_id")
        attempts_df = self.read(spark)
        failure_counts_df = (
            attempts_df.withColumn(
                "change", is_failed - lag(is_failed, 1, 0).over(period_window)
            )
            .groupBy("table_name", "run_id")
            .agg(F.sum(F.sum("change")).over(cumulative_window).alias("n_failed"))
        )
        table_status = when(col("n_failed") > 0, FAIL).otherwise(OK).alias("gate")
        return attempts_df.join(failure_counts_df, ["table_name", "run_id"]).select(
            *COLUMNS, table_status
        )
