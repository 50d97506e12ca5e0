"""Customer payment features: amounts, delays and payment methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from monthmill.functions.months import MONTH, month_key
from monthmill.functions.units import total_cents
from monthmill.jobs.facts import CONTRACT, CUSTOMER_MONTH, join_customer_id_salted
from monthmill.jobs.features.storage import store_features
from monthmill.jobs.raw import RawTables
from monthmill.tables.warehouse import Warehouse

_TOTAL_COLUMNS = ["paid_cents", "n_reversals", "n_paid", "n_late"]


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Select the payment columns required for features and drop duplicates."""
    required_cols = (
        "payment_id",
        CONTRACT,
        "paid_at",
        "due_date",
        "amount",
        "pay_method",
    )
    return payments.select(*required_cols).distinct()


def compute_payment_features(
    payments: DataFrame, contracts: DataFrame, same_keys: DataFrame | None = None
) -> DataFrame:
    """Compute amounts, delays and the most frequent payment method per customer and month.

    ``payments`` must be deduplicated. Reversals (negative amounts) reduce ``paid_cents``. Delay and
    method features use only positive payments. Ties for ``top_method`` resolve to the first method
    in code point order. See ``join_lookup`` for ``same_keys``.
    """
    is_paid = col("amount") > 0
    payment_details = payments.select(
        CONTRACT,
        "amount",
        month_key("paid_at").alias(MONTH),
        when(is_paid, datediff("paid_at", "due_date")).alias("delay"),
        when(is_paid, lower(trim("pay_method"))).alias("method"),
    )
    customer_payments = join_customer_id_salted(payment_details, contracts, same_keys)
    per_method = customer_payments.groupBy(*CUSTOMER_MONTH, "method").agg(
        total_cents("amount").alias("paid_cents"),
        count_if(col("amount") < 0).alias("n_reversals"),
        count_if(is_paid).alias("n_paid"),
        count_if(col("delay") > 0).alias("n_late"),
        count("delay").alias("n_delays"),
        F.sum("delay").alias("delay_days"),
        F.max("delay").alias("max_delay_days"),
    )
    method_sort_key = when(col("method").isNotNull(), struct(-col("n_paid"), "method"))
    return per_method.groupBy(*CUSTOMER_MONTH).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        F.max("max_delay_days").alias("max_delay_days"),
        try_divide(F.sum("delay_days"), F.sum("n_delays")).alias("mean_delay_days"),
        F.min(method_sort_key)["method"].alias("top_method"),
    )


def build_payment_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of customer payment amounts, delays and most frequent method."""
    raw = RawTables(spark, data_dir)
    payments = raw["payments"]
    features = compute_payment_features(
        deduplicate_payments(payments), raw["credit_contracts"], payments
    )
    return store_features(features, warehouse, "payment_features")
