"""The distribution of contract balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get, lit, percentile_approx, posexplode

from monthmill.functions.months import MONTH
from monthmill.functions.units import to_cents
from monthmill.jobs.facts import classify_audience, current_snapshots
from monthmill.jobs.raw import RawTables

PERCENTILES = [10, 25, 50, 75, 90, 99]

# The relative rank error is at most 1 / accuracy, or 0.05 percentage points.
PERCENTILE_ACCURACY = 2000


def estimate_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles per month and audience.

    Each task emits a small mergeable quantile sketch per group, avoiding a full sort of each month.
    """
    snapshots = RawTables(spark, data_dir)["publico_layout9"]
    probabilities = [pct / 100 for pct in PERCENTILES]
    group_quantiles = (
        current_snapshots(snapshots, "days_past_due", "balance")
        .dropna(subset=["days_past_due", "balance"])
        .groupBy(MONTH, classify_audience("days_past_due").alias("audience"))
        .agg(
            count("*").alias("n_contracts"),
            percentile_approx(
                to_cents("balance"), probabilities, PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return group_quantiles.select(
        "*", posexplode(lit(PERCENTILES)).alias("position", "pct")
    ).select(
        MONTH,
        "audience",
        "pct",
        "n_contracts",
        get("quantiles", "position").alias("balance_cents"),
    )
