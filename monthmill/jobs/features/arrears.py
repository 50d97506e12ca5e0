"""Trailing arrears features and the forward-looking arrears target for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from monthmill.functions.months import MONTH
from monthmill.jobs.facts import CUSTOMER, SERIOUS_ARREARS_DAYS, customer_months
from monthmill.jobs.features.storage import store_features
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import calendar_window, with_month_index
from monthmill.tables.warehouse import Warehouse

# Window lengths in calendar months.
SHORT_WINDOW = 3
LONG_WINDOW = 6
TARGET_HORIZON = 3


def arrears_history(population: DataFrame) -> DataFrame:
    """Compute trailing arrears and the monthly balance change for a population with balances."""
    days_past_due = col("max_days_past_due")
    short_window, long_window = (
        calendar_window(CUSTOMER, 1 - n, 0) for n in (SHORT_WINDOW, LONG_WINDOW)
    )
    previous_balance = F.max("balance_cents").over(calendar_window(CUSTOMER, -1, -1))
    return with_month_index(population).select(
        CUSTOMER,
        F.max(days_past_due).over(short_window).alias(f"max_days_{SHORT_WINDOW}m"),
        F.max(days_past_due).over(long_window).alias(f"max_days_{LONG_WINDOW}m"),
        count("*").over(long_window).alias(f"months_seen_{LONG_WINDOW}m"),
        count_if(days_past_due > 0)
        .over(long_window)
        .alias(f"months_late_{LONG_WINDOW}m"),
        (col("balance_cents") - previous_balance).alias("balance_change_cents"),
        MONTH,
    )


def compute_arrears_target(population: DataFrame) -> DataFrame:
    """Label each population row by whether the customer is in serious arrears within the horizon.

    The target is 1 if any month is in serious arrears. Otherwise it is 0 if every month of the
    horizon was observed and null if not, so censored customers are not labeled as good payers.
    """
    horizon_window = calendar_window(CUSTOMER, 1, TARGET_HORIZON)
    outcome = with_month_index(population).select(
        CUSTOMER,
        MONTH,
        count("max_days_past_due").over(horizon_window).alias("months_observed"),
        F.max("max_days_past_due").over(horizon_window).alias("worst_days"),
    )
    has_serious_arrears = col("worst_days") > SERIOUS_ARREARS_DAYS
    is_fully_observed = col("months_observed") == TARGET_HORIZON
    return outcome.withColumn(
        "target", when(has_serious_arrears, 1).when(is_fully_observed, 0)
    )


def build_arrears_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of each customer's arrears over the last three and six months."""
    population = customer_months(
        RawTables(spark, data_dir)["publico_layout9"], with_balance=True
    )
    return store_features(arrears_history(population), warehouse, "arrears_history")


def build_arrears_target(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the target table, flagging customers over 30 days past due in the next three months."""
    population = customer_months(RawTables(spark, data_dir)["publico_layout9"])
    return store_features(
        compute_arrears_target(population), warehouse, "arrears_target"
    )
