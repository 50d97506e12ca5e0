"""Config-driven table builds, defined in a model file with no custom Python code."""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthmill.jobs.raw import RawTables
from monthmill.operators.rows import union_by_name
from monthmill.plans.config import model_builds, read_model_file
from monthmill.plans.model import build_all
from monthmill.tables.warehouse import Warehouse

CUSTOMER_OVERVIEW_MODEL = resources.files(__package__) / "customer_overview.toml"
CONTRACT_AUDIENCES_MODEL = resources.files(__package__) / "contract_audiences.toml"


def build_described_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_file: str | Traversable = CUSTOMER_OVERVIEW_MODEL,
) -> DataFrame:
    """Build a table from a user's SQL, parameters, periods, schema, format, compression and mode.

    The SQL can query any raw table. Returns the last table defined in the model file. The default
    file builds a monthly customer overview from seven raw tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    builds = model_builds(read_model_file(model_file), warehouse)
    RawTables(spark, data_dir).register(warehouse.database)
    build_all(spark, builds)
    return builds[-1].table.read(spark)


def build_described_audiences(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_file: str | Traversable = CONTRACT_AUDIENCES_MODEL,
) -> DataFrame:
    """Build a table and its audience tables from a model file, using both systems' databases.

    Returns the union of these tables, read from the catalog and labelled by ``audience``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    builds = model_builds(read_model_file(model_file), warehouse)
    RawTables(spark, data_dir).register_systems(warehouse)
    build_all(spark, builds)
    return union_by_name(
        build.table.read(spark).select(lit(build.audience).alias("audience"), "*")
        for build in builds
    )
