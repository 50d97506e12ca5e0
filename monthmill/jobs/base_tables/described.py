"""Build a complete model from its model file."""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from monthmill.jobs.raw import RawTables
from monthmill.plans.config import model_builds, read_model_file
from monthmill.plans.model import build_model
from monthmill.plans.report import audit_row_counts
from monthmill.tables.warehouse import Warehouse

PRESENCE_MODEL = resources.files(__package__) / "presence_model.toml"


def run_described_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_file: str | Traversable = PRESENCE_MODEL,
) -> DataFrame:
    """Build a model's primary tables and status-gated base table, and report each period.

    The default model flags which customers in the population paid or used the portal each month.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    builds = model_builds(read_model_file(model_file), warehouse)
    RawTables(spark, data_dir).register(warehouse.database)
    reports = build_model(spark, builds)
    return audit_row_counts(spark, reports).select(
        "table_name", "period_id", "state", "n_rows"
    )
