"""Point-in-time customer features as of each month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, zeroifnull

from monthmill.functions.months import MONTH, last_date, month_index
from monthmill.jobs.facts import CONTRACT, CUSTOMER, join_customer_id_salted
from monthmill.jobs.features.storage import store_features
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import (
    MONTH_INDEX,
    aggregate_as_of_month_end,
    with_month_index,
)
from monthmill.tables.warehouse import Warehouse

ATTRIBUTES = ("segment", "region_code", "monthly_income")


def attributes_as_of(population: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest customer version as of month end for each customer-month in ``population``.

    All attributes come from the same version; nulls are not forward-filled from older versions.
    """
    changes = versions.select(
        CUSTOMER,
        month_index("valid_from").alias(MONTH_INDEX),
        lit(1).alias("n_versions"),
        struct("valid_from", "version_id", *ATTRIBUTES).alias("latest"),
    )
    as_of_versions = aggregate_as_of_month_end(
        with_month_index(population),
        [changes],
        CUSTOMER,
        {"n_versions": F.sum, "latest": F.max},
    )
    n_versions = zeroifnull("n_versions").alias("n_versions")
    return as_of_versions.select(CUSTOMER, n_versions, "latest.*", MONTH).drop(
        "valid_from"
    )


def recency(
    population: DataFrame, payments: DataFrame, contracts: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute days since the last payment, last web event and first contract as of month end."""
    positive_payments = payments.filter(col("amount") > 0).select(
        CONTRACT, col("paid_at").cast("date")
    )
    facts = [
        _select_customer_dates(
            join_customer_id_salted(positive_payments, contracts), "paid_at", "payment"
        ),
        _select_customer_dates(events, "event_ts", "web_event"),
        _select_customer_dates(contracts, "signed_at", "first_contract"),
    ]
    aggregations = {"payment": F.max, "web_event": F.max, "first_contract": F.min}
    as_of_dates = aggregate_as_of_month_end(
        with_month_index(population), facts, CUSTOMER, aggregations
    )
    month_end = last_date(col(MONTH_INDEX))
    recency_cols = (
        datediff(month_end, name).alias(f"days_since_{name}") for name in aggregations
    )
    return as_of_dates.select(CUSTOMER, *recency_cols, MONTH)


def _select_customer_dates(
    df: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    date = col(timestamp_col).cast("date")
    return df.select(
        CUSTOMER, month_index(date).alias(MONTH_INDEX), date.alias(output_col)
    )


def build_customer_attributes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of customer attributes as of each month end."""
    raw = RawTables(spark, data_dir)
    features = attributes_as_of(raw["publico_layout9"], raw["customer_versions"])
    return store_features(features, warehouse, "customer_attributes")


def build_recency_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of days since the last payment, last visit and first contract."""
    raw = RawTables(spark, data_dir)
    features = recency(
        raw["publico_layout9"],
        raw["payments"],
        raw["credit_contracts"],
        raw["web_events"],
    )
    return store_features(features, warehouse, "recency_features")
