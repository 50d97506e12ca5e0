"""Product mix features: customer balances by product family and weighted interest rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from monthmill.jobs.facts import (
    CONTRACT,
    CUSTOMER,
    CUSTOMER_MONTH,
    current_snapshots,
    with_balance_cents,
)
from monthmill.jobs.features.storage import store_features
from monthmill.jobs.raw import RawTables
from monthmill.operators.skew import join_lookup
from monthmill.tables.warehouse import Warehouse

FAMILIES = ("personal", "vehicle", "card", "payroll", "home")


def product_mix(
    snapshots: DataFrame,
    contracts: DataFrame,
    products: DataFrame,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Compute product family balances and the balance-weighted interest rate per customer-month.

    ``snapshots`` must have one row per contract and month. See ``join_lookup`` for ``same_keys``.
    Unknown products count toward ``other_cents``, so the families always sum to the total balance.
    """
    family_lookup = products.select("product_code", "product_family")
    holdings = (
        join_lookup(
            snapshots,
            family_lookup,
            "product_code",
            CONTRACT,
            how="left",
            same_keys=same_keys,
        )
        .filter(col(CUSTOMER).isNotNull())
        .join(contracts.select(CONTRACT, "monthly_rate"), CONTRACT, "left")
    )
    raw_family = col("product_family")
    family = when(raw_family.isin(*FAMILIES), raw_family).otherwise("other")
    balance = col("balance_cents")
    rate = col("monthly_rate")
    weight = when((balance > 0) & rate.isNotNull(), balance)
    return holdings.groupBy(*CUSTOMER_MONTH).agg(
        *(
            zeroifnull(F.sum(when(family == name, balance))).alias(f"{name}_cents")
            for name in (*FAMILIES, "other")
        ),
        (F.sum(weight * rate) / F.sum(weight)).alias("weighted_rate"),
    )


def build_product_mix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of each customer's product family balances and interest rate."""
    raw = RawTables(spark, data_dir)
    snapshots = with_balance_cents(raw["publico_layout9"])
    latest = current_snapshots(snapshots, CUSTOMER, "product_code", "balance_cents")
    features = product_mix(
        latest, raw["credit_contracts"], raw["credit_products"], snapshots
    )
    return store_features(features, warehouse, "product_mix")
