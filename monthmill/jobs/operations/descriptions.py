"""Reports on the manually maintained table specs of all models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, explode, when, zeroifnull

from monthmill.jobs.raw import RawTables
from monthmill.operators.graphs import compute_dependency_depths
from monthmill.sources.formats import COMPRESSIONS, FILE_FORMATS
from monthmill.tables.catalog import MODES

# URI scheme required for production table paths.
PRODUCTION_SCHEME = "s3://"


def extract_dependencies(table_specs: DataFrame) -> DataFrame:
    """Return one row per ``table_name`` and ``upstream`` dependency."""
    return table_specs.select("table_name", explode("depends_on").alias("upstream"))


def validate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table spec and report the first rule that it violates.

    Settings must match exactly. No defaults are applied and no storage paths are accessed.
    """
    rules = {
        "format": col("file_format").isin(*FILE_FORMATS),
        "compression": col("compression").isin(*COMPRESSIONS)
        | col("compression").isNull(),
        "mode": col("write_mode").isin(*MODES),
        "partitions": ~_is_non_empty("partitioned_by")
        | _is_non_empty("partitions_types"),
        "path": col("table_path").startswith(PRODUCTION_SCHEME),
    }
    failed_rule = coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in rules.items())
    )
    return RawTables(spark, data_dir)["table_specs"].select(
        "table_name",
        failed_rule.isNull().alias("is_valid"),
        failed_rule.alias("broken_rule"),
    )


def _is_non_empty(array_col: str) -> Column:
    return zeroifnull(array_size(array_col)) > 0


def order_table_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort tables into waves, so that each is built after its dependencies.

    ``wave`` is null for tables that cannot be built because of a dependency cycle. Upstream names
    without a table spec are treated as raw sources and ignored.
    """
    table_specs = RawTables(spark, data_dir)["table_specs"]
    defined_tables = table_specs.select(col("table_name").alias("upstream"))
    edges = extract_dependencies(table_specs).join(
        defined_tables, "upstream", "left_semi"
    )
    depths = compute_dependency_depths(edges.select("table_name", "upstream"))
    reads_only_sources = col("n_reached").isNull()
    return table_specs.join(depths, col("table_name") == col("source"), "left").select(
        "table_name",
        when(reads_only_sources, 0).otherwise(col("height")).alias("wave"),
        zeroifnull("n_reached").alias("n_upstream"),
    )
