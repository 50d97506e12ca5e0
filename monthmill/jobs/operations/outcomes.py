"""Build gate checks over the log of all past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from monthmill.functions.months import MONTH
from monthmill.jobs.operations.descriptions import extract_dependencies
from monthmill.jobs.raw import RawTables
from monthmill.operators.graphs import reachable_pairs
from monthmill.operators.rows import union_by_name
from monthmill.plans.report import FAIL, OK, SUCCESS

RUN_TABLE_KEY = ["run_id", "table_name"]


def compute_table_states(attempts: DataFrame) -> DataFrame:
    """Aggregate per-period build attempts into one state per run and table.

    Only the latest attempt for each period counts, so a retry overrides an earlier failure or
    success. A table fails if any of its periods fails.
    """
    last_attempt_failed = max_by(col("state") == FAIL, struct("finished_at", "log_id"))
    period_states = attempts.groupBy(*RUN_TABLE_KEY, MONTH).agg(
        count("*").alias("n_attempts"), last_attempt_failed.alias("failed")
    )
    return period_states.groupBy(*RUN_TABLE_KEY).agg(
        F.sum("n_attempts").alias("n_attempts"),
        count("*").alias("n_periods"),
        count_if("failed").alias("n_failed_periods"),
        when(bool_or("failed"), FAIL).otherwise(SUCCESS).alias("state"),
    )


def check_run_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's failed tables and whether its base table can be built."""
    has_failed = col("state") == FAIL
    failed_names = sort_array(collect_list(when(has_failed, col("table_name"))))
    table_states = compute_table_states(RawTables(spark, data_dir)["build_log"])
    return table_states.groupBy("run_id").agg(
        count("*").alias("n_tables"),
        count_if(has_failed).alias("n_failed"),
        array_join(failed_names, ",").alias("failed_tables"),
        when(bool_or(has_failed), FAIL).otherwise(OK).alias("gate"),
    )


def list_blocked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, list the tables that did not fail but have a failed upstream dependency.

    Transitive dependencies are computed once for all runs, then joined to the failed tables.
    """
    raw = RawTables(spark, data_dir)
    failed = (
        compute_table_states(raw["build_log"])
        .filter(col("state") == FAIL)
        .select(*RUN_TABLE_KEY)
    )
    transitive_deps = reachable_pairs(extract_dependencies(raw["table_specs"]))
    downstream = failed.join(
        transitive_deps, col("table_name") == col("target")
    ).select("run_id", col("source").alias("table_name"), "distance")
    return (
        union_by_name([downstream, failed.withColumn("distance", lit(0))])
        .groupBy(*RUN_TABLE_KEY)
        .agg(F.min("distance").alias("distance"), count("*").alias("n_failed_upstream"))
        .filter(col("distance") > 0)
    )
